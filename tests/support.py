"""Test helpers for comparing Spark results with the reference SQL definitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from cotejo.sql_definitions import definitions, dependencies


class SqlResults:
    """Query a folder of Parquet tables with DuckDB. Each SQL definition is materialized once, on first use."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self._db = duckdb.connect()
        self._computed: set[str] = set()
        for path in Path(folder).glob("*.parquet"):
            self._db.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )

    def result(self, name: str) -> pa.Table:
        for table_name in (*dependencies(name), name) if name in definitions() else ():
            if table_name not in self._computed:
                self._db.execute(
                    f"CREATE TABLE {table_name} AS {definitions()[table_name]}"
                )
                self._computed.add(table_name)
        return self.run(f"SELECT * FROM {name}")

    def run(self, statement: str) -> pa.Table:
        return self._db.sql(statement).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.result(name).to_pylist()


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        zip(*(map(normalize, column.to_pylist()) for column in table.columns))
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, including duplicate counts but ignoring row order."""
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), actual.schema
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"{len(extra)} extra: {extra[:2]}; {len(missing)} missing: {missing[:2]}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final AQE plan if ``df`` has been executed."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def evaluate(
    spark: SparkSession, expression: Column, **columns: Sequence[str | None]
) -> list:
    """Evaluate an expression over the given string columns and return one value per row."""
    df = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )
    return [row[0] for row in df.select(expression).collect()]
