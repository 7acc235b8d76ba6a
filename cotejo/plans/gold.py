"""Queries that look up published fields in the gold layer and profile the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.compare import compare_nullable
from cotejo.functions.text import column_text, is_missing, or_empty, trimmed
from cotejo.layout import GOLD_EXECUTION_IDS, GOLD_KEY, LOAD_TIME, GoldTable
from cotejo.operators import gold, reports
from cotejo.operators.relational import (
    create_small_table,
    union_all,
    unpivot_text,
    with_sequential_columns,
)
from cotejo.plans import stages
from cotejo.scaling import join_summary, repartition_if_small
from cotejo.sources.lakehouse import Lakehouse, Source

_LOOKUP_OUTPUT_COLUMNS = (
    "archivo_json",
    "rfc",
    "ejercicio",
    "id_concepto",
    "iddeclaracion",
    "clave",
    "origen_campo",
    "clave_pivote",
    "valor_pivote",
    "tipo_registro",
    "tabla_real",
    "campo_real",
    "valor_json",
    "valor_oro",
)


def gold_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mapped field with its gold value, or the reason the lookup failed."""
    lookups_df = stages.gold_lookups(Lakehouse(spark, source), with_ids=True)
    return lookups_df.select(*_LOOKUP_OUTPUT_COLUMNS, *GOLD_EXECUTION_IDS, "status")


def compare_json_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each published value with its gold value.

    ``estado`` is the reported result, which treats null as an empty string. ``estado_query`` compares the
    raw values and treats null versus zero as a format-only difference.
    """
    raw_comparison = {
        "estado_query": compare_nullable("valor_json", "valor_oro", "estado")
    }
    comparisons_df = with_sequential_columns(
        stages.comparisons(Lakehouse(spark, source)), raw_comparison
    )
    return comparisons_df.select(*_LOOKUP_OUTPUT_COLUMNS, "estado_query", "estado")


def not_found_in_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Return mapped fields with no gold row, indicating whether the item, key or entire declaration is missing."""
    lake = Lakehouse(spark, source)
    not_found_df = stages.gold_lookups(lake).filter(col("status") == words.NOT_FOUND)
    return reports.misses(gold.with_miss_cause(not_found_df, lake.gold), then=["cause"])


def lookup_audit_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Generate the statements an auditor can run to reproduce each failed or mismatched lookup."""
    return (
        stages.gold_lookups(Lakehouse(spark, source))
        .filter((col("status") != words.FOUND) | (col("estado") == words.DIFFERENT))
        .groupBy(gold.audit_statement().alias("statement"))
        .agg(count("*").alias("n_fields"))
    )


def declaration_execution_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the execution ID and silver download ID recorded in gold for each published declaration."""
    lake = Lakehouse(spark, source)
    return gold.resolve_execution_ids(stages.mapped_fields(lake), lake.gold)


def gold_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate gold keys with conflicting column values, which make lookups ambiguous."""
    lake = Lakehouse(spark, source)
    group_keys = ("tabla", *GOLD_KEY, "pivots", "column_name")
    specs = [spec for spec in lake.layout.gold if spec.name in lake.gold]
    return (
        union_all(
            _unpivot_duplicate_key_rows(lake.gold[spec.name], spec) for spec in specs
        )
        .groupBy(*group_keys, "value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_values"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
        )
        .filter(col("n_values") > 1)
    )


def _unpivot_duplicate_key_rows(df: DataFrame, spec: GoldTable) -> DataFrame:
    """Unpivot only the rows with duplicate keys, skipping the vast majority that are unique."""
    pivot_columns = [
        name for name in df.columns if name in map(gold.key_column, spec.pivot_keys)
    ]
    keys = [*GOLD_KEY, "pivots"]
    keyed_df = df.withColumn(
        "pivots",
        concat_ws("|", *(or_empty(column_text(name)) for name in pivot_columns)),
    )
    duplicate_keys_df = keyed_df.groupBy(*keys).count().filter(col("count") > 1)
    value_columns = [
        name for name in gold.value_columns(df) if name not in pivot_columns
    ]
    duplicate_rows_df = join_summary(keyed_df, duplicate_keys_df, keys, "left_semi")
    return unpivot_text(
        duplicate_rows_df, [lit(spec.name).alias("tabla"), *keys], value_columns
    )


def gold_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each gold column: null, placeholder and distinct counts, and maximum value length."""
    lake = Lakehouse(spark, source)
    tables = {
        name: repartition_if_small(df.drop(LOAD_TIME)) for name, df in lake.gold.items()
    }
    values_df = union_all(
        unpivot_text(df, [lit(name).alias("tabla")], df.columns)
        for name, df in tables.items()
    )
    # Take the column list from the schemas so that empty tables are included.
    columns = [(name, column) for name, df in tables.items() for column in df.columns]
    is_placeholder = isnotnull("bare") & is_missing("bare")
    return (
        values_df.groupBy("tabla", "column_name", trimmed("value").alias("bare"))
        .agg(count("*").alias("n"), F.max(length("value")).alias("length"))
        .groupBy("tabla", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(isnull("bare"), col("n"))).alias("n_null"),
            F.sum(when(is_placeholder, col("n"))).alias("n_placeholder"),
            count_if(~is_missing("bare")).alias("n_distinct"),
            F.max("length").alias("max_length"),
        )
        .join(
            create_small_table(spark, columns, "tabla string, column_name string"),
            ["tabla", "column_name"],
            "right",
        )
        .fillna(0, ["n_rows", "n_null", "n_placeholder", "n_distinct"])
    )
