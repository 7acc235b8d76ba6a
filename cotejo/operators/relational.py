"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cotejo.functions.literals import typed_literal
from cotejo.functions.text import quoted, text_array

# DataFrames keyed by lowercase table name.
Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame from literals, so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, f"array<{schema.simpleString()}>"))
    )


def publish_metrics(
    spark: SparkSession, view_name: str, **metrics: Column | float
) -> None:
    """Publish job metrics as a single-row temporary view."""
    metrics_df = spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in metrics.items())
    )
    metrics_df.createOrReplaceTempView(view_name)


def unpivot_text(
    df: DataFrame,
    id_columns: Sequence[Column | str],
    value_columns: Sequence[str],
    name_column: str = "column_name",
) -> DataFrame:
    """Unpivot ``value_columns`` into rows of ``id_columns``, ``name_column`` and a string ``value``."""
    cells = arrays_zip(
        typed_literal(value_columns, "array<string>"), text_array(value_columns)
    )
    return df.select(*id_columns, inline(cells).alias(name_column, "value"))


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name and coalesced to 0."""
    return [
        expr(f"coalesce(sum({quoted(name)}), 0) AS {quoted(name)}") for name in names
    ]


def split_into_batches(
    df: DataFrame, n_batches: int, by: Sequence[str]
) -> list[DataFrame]:
    """Hash-partition rows into batches so that rows with the same ``by`` values are in the same batch."""
    batch_id = pmod(xxhash64(*by), lit(n_batches))
    return [df.filter(batch_id == index) for index in range(n_batches)]


def with_sequential_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns in order, evaluating each exactly once. A column may reference earlier ones.

    Spark inlines a column's expression into every filter on it, and whole-stage codegen emits a single method that the
    JVM compiles slowly or not at all. A generator, even a single-row one, prevents both.
    """
    for name, expression in columns.items():
        df = df.select("*", inline(array(struct(expression.alias(name)))))
    return df
