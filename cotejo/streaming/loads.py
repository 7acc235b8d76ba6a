"""Streaming jobs that process gold loads and silver downloads.

Exact distinct counts come from a second, deduplicated branch of the stream that flags first occurrences.
This keeps small state rows per value, whereas a set per group would grow into one very large row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cotejo.functions import json
from cotejo.functions.text import normalize_download_id, quoted, text_array
from cotejo.layout import GOLD_EXECUTION_IDS, GOLD_KEY, LOAD_TIME, SilverTable
from cotejo.operators import silver
from cotejo.operators.flatten import ROW_NUMBER
from cotejo.operators.relational import union_all
from cotejo.sinks.tables import KeyedTable
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import resolve_output_folder
from cotejo.streaming.runner import build_append_writer, backfill, build_upsert_writer

# Ordering columns for a declaration's gold returns. The row that sorts highest is the current one.
RETURN_PRECEDENCE = (
    LOAD_TIME,
    *GOLD_EXECUTION_IDS,
    "idestatuspago",
    "sat_24006",
    "sat_62004",
    "sat_64006",
)


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, across micro-batches.

    Streaming deduplication happens only after the shuffle, so a salted first pass reduces the skew from repeated rows.
    The salt is the input partition ID, which is stable across task retries. The state stores each row's SHA-256
    digest instead of the full row.
    """
    digest = unhex(sha2(to_json(text_array(df.columns)), 256))
    salted_df = df.withColumns({"_digest": digest, "_salt": spark_partition_id()})
    return (
        salted_df.dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_salt")
    )


def _with_first_occurrences(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Union ``df`` with the first occurrence of each row in ``values_df``, flagged with ``is_new``."""
    return union_all(
        [df, _deduplicate_stream(values_df).withColumn("is_new", lit(True))]
    )


class CurrentGoldRows:
    """Upserts the full gold row that ranks highest by ``precedence`` for each declaration, with a load count.

    Rows with a null key column are quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        precedence: Sequence[str] = RETURN_PRECEDENCE,
    ):
        self._spark = spark
        self._folder = folder
        self._precedence = precedence
        self._table = KeyedTable(spark, f"{folder}/current", GOLD_KEY)

    def writers(self, loads_df: DataFrame) -> list[DataStreamWriter]:
        has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in GOLD_KEY))
        valid_df = loads_df.filter(has_key)
        other_columns = [
            quoted(name)
            for name in loads_df.columns
            if name not in (*GOLD_KEY, *self._precedence)
        ]
        versions_df = valid_df.select(
            *GOLD_KEY, struct(*self._precedence, *other_columns).alias("row")
        )
        current_df = (
            _with_first_occurrences(versions_df, valid_df.select(*GOLD_KEY, LOAD_TIME))
            .groupBy(*GOLD_KEY)
            .agg(F.max("row").alias("row"), count("is_new").alias("n_loads"))
            .select(*GOLD_KEY, "row.*", "n_loads")
        )
        return [
            build_upsert_writer(
                current_df, self._table, f"{self._folder}/progress/current"
            ),
            build_append_writer(
                loads_df.filter(~has_key),
                f"{self._folder}/quarantine",
                f"{self._folder}/progress/quarantine",
            ),
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantine(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/quarantine")


def stream_gold_upsert(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Stream the gold returns through :class:`CurrentGoldRows` and return keys, precedence columns and load counts."""
    current_rows = CurrentGoldRows(spark, resolve_output_folder(spark, folder, "gold"))
    backfill([Lakehouse(spark, source).table("gold_returns")], current_rows.writers)
    return current_rows.read().select(*GOLD_KEY, *RETURN_PRECEDENCE, "n_loads")


class HourlyLoadAggregator:
    """Counts a silver table's rows, distinct operations, missing keys and invalid JSON per hour and download."""

    KEY = ("window_start", "id_norm")

    def __init__(self, spark: SparkSession, folder: str, spec: SilverTable):
        self._folder = folder
        self._spec = spec
        self._table = KeyedTable(spark, f"{folder}/hours", self.KEY)

    def writers(self, downloads_df: DataFrame) -> list[DataStreamWriter]:
        operation_key = ["rfcdeclarante", "numerooperacion"]
        window_start = window(LOAD_TIME, "1 hour")["start"]
        keyed_df = downloads_df.withColumns(
            {
                "window_start": window_start,
                "id_norm": normalize_download_id("id_ejecucion"),
            }
        )
        flagged_df = keyed_df.select(
            *self.KEY,
            isnull(concat(*operation_key)).alias("lacks_key"),
            json.any_invalid_object(self._spec.json_text_columns).alias("has_bad_json"),
        )
        hourly_df = (
            _with_first_occurrences(
                flagged_df,
                keyed_df.select(*self.KEY, *operation_key).dropna(subset=operation_key),
            )
            .groupBy(*self.KEY)
            .agg(
                count("lacks_key").alias("n_rows"),
                count("is_new").alias("n_operations"),
                count_if("lacks_key").alias("n_no_key"),
                count_if("has_bad_json").alias("n_bad_json"),
            )
        )
        return [build_upsert_writer(hourly_df, self._table, f"{self._folder}/progress")]

    def read(self) -> DataFrame:
        return self._table.read()


def stream_silver_load_windows(
    spark: SparkSession,
    source: Source,
    table: str = "silver_returns",
    folder: str | None = None,
) -> DataFrame:
    """Stream a silver table through :class:`HourlyLoadAggregator` and return the hourly metrics."""
    lake = Lakehouse(spark, source)
    aggregator = HourlyLoadAggregator(
        spark,
        resolve_output_folder(spark, folder, "hours"),
        lake.layout.silver_table(table),
    )
    backfill([lake.table(table)], aggregator.writers)
    return aggregator.read()


class FlattenedRowStore:
    """Flattens, deduplicates and appends the numbered rows of a silver table as downloads arrive.

    JSON members can't be inferred from a stream in advance, so ``spec`` must declare the row schema.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: SilverTable):
        self._spark = spark
        self._folder = folder
        self._spec = spec

    def writers(self, downloads_df: DataFrame) -> list[DataStreamWriter]:
        flattened_df = silver.flatten_table(downloads_df, self._spec)
        deduplicated_df = _deduplicate_stream(
            flattened_df.filter(isnotnull(ROW_NUMBER)).drop("id_ejecucion")
        )
        return [
            build_append_writer(
                deduplicated_df, f"{self._folder}/rows", f"{self._folder}/progress"
            )
        ]

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/rows")


def stream_flatten_losses(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Stream the losses through a :class:`FlattenedRowStore` and return the stored rows."""
    lake = Lakehouse(spark, source)
    losses_df = lake.table("silver_losses")
    spec = lake.layout.silver_table("silver_losses")
    store = FlattenedRowStore(
        spark, resolve_output_folder(spark, folder, "losses"), spec
    )
    backfill([losses_df], store.writers)
    return store.read()
