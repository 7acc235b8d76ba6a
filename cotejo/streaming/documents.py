"""Streaming jobs that validate published files and monitor their arrival."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, make_dt_interval, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cotejo import vocabulary as words
from cotejo.functions.compare import count_matching, verdict_counts
from cotejo.layout import LOAD_TIME, Layout
from cotejo.operators import manifest, reports
from cotejo.operators.gold import GoldLookup
from cotejo.plans import stages
from cotejo.sinks.tables import CommitLog, KeyedTable
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize, resolve_output_folder, scratch_scope
from cotejo.streaming.runner import backfill, build_upsert_writer


class DocumentValidator:
    """Validates files against gold as they are published.

    Each micro-batch appends per-file counts and the mismatched fields in a single commit.
    """

    def __init__(self, spark: SparkSession, layout: Layout, folder: str):
        self._layout = layout
        self._folder = folder
        self._log = CommitLog(spark, f"{folder}/results")

    def writers(self, files_df: DataFrame) -> list[DataStreamWriter]:
        """Build the writers for a stream of ``archivo_json``, ``modified_at`` and ``content``.

        Gold is indexed once in this call, so every micro-batch is validated against the same snapshot.
        """
        lake = Lakehouse(files_df.sparkSession, self._layout)
        lookup = stages.gold_lookup(lake, with_ids=True)
        lookup.index.store()
        writer = files_df.writeStream.option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        return [writer.foreachBatch(partial(self._validate, lake, lookup))]

    def _validate(
        self, lake: Lakehouse, lookup: GoldLookup, files_df: DataFrame, batch_id: int
    ) -> None:
        if self._log.has(batch_id):
            return
        finding = when(
            col("estado") == words.DIFFERENT, struct(*reports.two_way_columns())
        )
        with scratch_scope():
            validated_df = stages.validate_records(
                stages.records(lake, files_df.select("archivo_json", "content")), lookup
            )
            validated_df = materialize(
                validated_df.select(
                    "archivo_json", "status", "estado", finding.alias("finding")
                ),
                "batch",
            )
            counts_df = validated_df.groupBy("archivo_json").agg(
                *verdict_counts(),
                count_matching("status", words.NOT_FOUND).alias("n_not_found"),
                count_matching("status", *words.LOOKUP_ERRORS).alias("n_errors"),
                count_matching("status", words.UNMAPPED).alias("n_unmapped"),
            )
            outputs = {
                "counts": files_df.select("archivo_json", "modified_at")
                .join(counts_df, "archivo_json", "left")
                .fillna(0),
                "findings": validated_df.filter(isnotnull("finding")).select(
                    "finding.*"
                ),
            }
            self._log.publish(self._log.write(outputs), batch_id)

    def counts(self) -> DataFrame:
        return self._log.read("counts")

    def findings(self) -> DataFrame:
        return self._log.read("findings")


def stream_validate_documents(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Stream all published files through a :class:`DocumentValidator` and return each file's counts."""
    lake = Lakehouse(spark, source)
    validator = DocumentValidator(
        spark, lake.layout, resolve_output_folder(spark, folder, "validator")
    )
    backfill([lake.files], validator.writers)
    return validator.counts()


class ArrivalMonitor:
    """Tracks whether each file listed in the manifest was published on time.

    The two streams are unioned and aggregated by file name rather than joined, so the state is a single
    row per file and the two sides can arrive in either order with any delay.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline_hours: int = 24):
        self._folder = folder
        self._deadline = make_dt_interval(hours=lit(deadline_hours))
        self._table = KeyedTable(spark, f"{folder}/arrivals", ["archivo_json"])

    def writers(
        self, manifest_df: DataFrame, files_df: DataFrame
    ) -> list[DataStreamWriter]:
        """Build the writers for a manifest stream and a file stream of ``archivo_json`` and ``modified_at``."""
        listings_df = manifest.naming_rows(manifest_df).select(
            "archivo_json",
            struct(col(LOAD_TIME).alias("listed_at"), "id_ejecucion").alias("listing"),
        )
        listed_at = col("listing.listed_at")
        modified_at = col("modified_at")
        status = (
            when(modified_at.isNull(), words.FILE_MISSING)
            .when(modified_at < listed_at, "STALE")
            .when(modified_at <= listed_at + self._deadline, "ON_TIME")
            .otherwise("LATE")
        )
        arrivals_df = (
            listings_df.unionByName(
                files_df.select("archivo_json", "modified_at"), allowMissingColumns=True
            )
            .groupBy("archivo_json")
            .agg(
                F.max("listing").alias("listing"),
                F.max("modified_at").alias("modified_at"),
            )
            .filter(isnotnull("listing"))
            .select(
                "archivo_json",
                "listing.id_ejecucion",
                listed_at,
                modified_at,
                status.alias("status"),
            )
        )
        return [
            build_upsert_writer(arrivals_df, self._table, f"{self._folder}/progress")
        ]

    def read(self) -> DataFrame:
        return self._table.read()


def stream_manifest_arrivals(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Stream the manifest and the files through an :class:`ArrivalMonitor` and return each file's status."""
    lake = Lakehouse(spark, source)
    monitor = ArrivalMonitor(spark, resolve_output_folder(spark, folder, "arrivals"))
    backfill([lake.manifest, lake.file_times], monitor.writers)
    return monitor.read()
