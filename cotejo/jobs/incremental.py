"""Persisted results that are updated incrementally by processing only changed data."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import DataType

from cotejo import vocabulary as words
from cotejo.functions import json
from cotejo.functions.compare import count_matching
from cotejo.functions.literals import timestamp
from cotejo.functions.text import normalize_download_id, text_array
from cotejo.layout import LOAD_TIME, SILVER_KEY
from cotejo.operators import silver
from cotejo.operators.flatten import ROW_NUMBER, flatten
from cotejo.operators.relational import split_into_batches, sums, union_all
from cotejo.plans import stages
from cotejo.sinks.tables import KeyedTable
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize, scratch_folder


class LatestRows:
    """Table of the numbered rows in a JSON ``column``, taken from each operation's latest valid download.

    If an operation's latest download has no rows, a tombstone with a null row number is stored. The tombstone is
    hidden from readers and prevents a late-arriving older download from restoring the rows.
    """

    KEY = ("rfcdeclarante", "numerooperacion")

    def __init__(self, spark: SparkSession, folder: str, column: str, shape: DataType):
        self._table = KeyedTable(spark, folder, self.KEY)
        self._column = column
        self._shape = shape

    def merge(self, downloads: DataFrame) -> None:
        """Upsert silver rows. Merges are idempotent and order-independent."""
        sort_key = struct(LOAD_TIME, "id_norm", "source_text")
        latest = (
            downloads.dropna(subset=list(SILVER_KEY))
            .filter(json.is_object_text(self._column))
            .withColumns(
                {
                    "id_norm": normalize_download_id("id_ejecucion"),
                    "source_text": col(self._column),
                }
            )
            .groupBy(*self.KEY)
            .agg(F.max(sort_key).alias("best"))
        )
        existing = self._table.read(keys=downloads)
        if existing is not None:
            existing_latest = existing.groupBy(*self.KEY).agg(
                F.max(sort_key).alias("held")
            )
            latest = latest.join(existing_latest, list(self.KEY), "left").filter(
                "held IS NULL OR best > held"
            )
        rows = latest.select(
            *self.KEY, "best.id_norm", f"best.{LOAD_TIME}", "best.source_text"
        )
        self._table.upsert(
            flatten(
                rows.withColumn(self._column, col("source_text")),
                {self._column: self._shape},
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(isnotnull(ROW_NUMBER)).drop("source_text")


def merge_latest_silver_losses(
    spark: SparkSession, source: Source, folder: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Merge all loss downloads in batches into the table of latest loss rows, and return that table."""
    lake = Lakehouse(spark, source)
    losses = lake.table("silver_losses")
    schema = silver.declared_json_schemas(lake.layout.silver_table("silver_losses"))[
        "perdidas"
    ]
    latest = LatestRows(
        spark, folder or scratch_folder(spark, "losses"), "perdidas", schema
    )
    for batch in split_into_batches(losses, n_batches, by=["id_ejecucion"]):
        latest.merge(batch)
    return latest.read()


class FileFindings:
    """Per-file counts of mismatched and not-found fields, as of a stored cutoff.

    Each file's counts are stored with their dependencies: its modification time, its declarations, and the count and
    checksum of their gold rows. An update compares these with the current values without parsing any documents, so it
    also detects late-arriving files and rows with old timestamps. A change to the dictionary or the pivot keys can
    affect any result, so it triggers a full revalidation.
    """

    COUNTS = ("n_diferente", "n_not_found")

    def __init__(self, lake: Lakehouse, folder: str):
        self._lake = lake
        self._table = KeyedTable(lake.spark, folder, ["archivo_json"])

    @property
    def cutoff(self) -> datetime | None:
        """The timestamp up to which files and gold rows have been validated."""
        stored = self._fact("cutoff")
        return datetime.fromisoformat(stored) if stored else None

    def _fact(self, name: str) -> str | None:
        latest_commit = next(self._table.log.newest_first(), None)
        return latest_commit.facts.get(name) if latest_commit else None

    def update(self, until: datetime) -> int:
        """Validate changes as of ``until`` or the stored cutoff, whichever is later.

        Returns this update's version, which is stored as ``validated_in`` for the files it validated.
        """
        previous_cutoff = self.cutoff
        version = self._table.log.next_version()
        until = max(until, previous_cutoff or until)
        lake = self._lake.as_of(until)
        checksums = materialize(_gold_checksums(lake), "gold-states")
        rules_checksum = _rules_checksum(lake)
        incremental = rules_checksum == self._fact("rules")
        files = (
            materialize(lake.files_named(self._changed(lake, checksums)), "changed")
            if incremental
            else lake.files
        )
        counts = (
            stages.validate_fields(
                lake, files.select("archivo_json", "content"), selective=incremental
            )
            .filter(isnotnull("tabla_real"))
            .groupBy("archivo_json", "iddeclaracion")
            .agg(
                count_matching("estado", words.DIFFERENT).alias("n_diferente"),
                count_matching("status", words.NOT_FOUND).alias("n_not_found"),
            )
        )
        declarations = collect_list(struct("iddeclaracion", "gold_state")).alias(
            "declarations"
        )
        counts = counts.join(checksums, "iddeclaracion", "left")
        file_counts = counts.groupBy("archivo_json").agg(
            *sums(*self.COUNTS), declarations
        )
        audit_columns = {
            "validated_until": timestamp(until),
            "validated_in": lit(version),
        }
        validated = files.select("archivo_json", "modified_at").withColumns(
            audit_columns
        )
        findings = validated.join(file_counts, "archivo_json", "left")
        self._table.upsert(
            findings.fillna(0),
            version,
            facts={"cutoff": until.isoformat(), "rules": rules_checksum},
        )
        return version

    def _changed(self, lake: Lakehouse, checksums: DataFrame) -> DataFrame:
        stored = self.read()
        previous_checksums = stored.select(
            "archivo_json", inline("declarations").alias("iddeclaracion", "then")
        )
        gold_changes = previous_checksums.join(
            checksums, "iddeclaracion", "left"
        ).filter("NOT `then` <=> gold_state")
        file_changes = lake.file_times.subtract(
            stored.select("archivo_json", "modified_at")
        )
        return gold_changes.select("archivo_json").union(
            file_changes.select("archivo_json")
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _gold_checksums(lake: Lakehouse) -> DataFrame:
    """Return the gold row count and a checksum over all columns for each ``iddeclaracion``, as ``gold_state``."""
    hashes = union_all(
        table.select(
            "identificadordeclaracion",
            xxhash64(lit(name), to_json(text_array(table.columns))),
        ).toDF("iddeclaracion", "row_hash")
        for name, table in lake.gold.items()
    )
    gold_state = expr(
        "struct(count(*) AS n_rows, sum(CAST(row_hash AS DECIMAL(28))) AS checksum) AS gold_state"
    )
    return hashes.groupBy("iddeclaracion").agg(gold_state)


def _rules_checksum(lake: Lakehouse) -> str:
    """Return a checksum of the dictionary entries and pivot keys that is independent of row order."""
    hashes = union_all(
        table.select(xxhash64(to_json(text_array(table.columns))).alias("row_hash"))
        for table in (lake.dictionary, lake.pivot_keys)
    )
    return str(hashes.selectExpr("sum(CAST(row_hash AS DECIMAL(28)))").first()[0])


def _get_latest_timestamps(lake: Lakehouse) -> tuple[datetime, datetime]:
    """Return the times of the latest file write and the latest file or gold change. Each defaults to now."""
    load_times = [table.select(LOAD_TIME) for table in lake.gold.values()]
    timestamps = union_all(
        [
            lake.listing.selectExpr("modified_at", f"modified_at AS {LOAD_TIME}"),
            *load_times,
        ]
    )
    last_file_time, last_change_time = timestamps.agg(
        F.max("modified_at"), F.max(LOAD_TIME)
    ).first()
    return last_file_time or datetime.now(), last_change_time or datetime.now()


def revalidate_changed_documents(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    lookback_days: int = 90,
) -> DataFrame:
    """Update the stored findings and return each file's counts before and after the update.

    Only files that are new, modified or have reloaded gold rows are validated, unless the dictionary or the pivot keys
    changed. A folder without findings is first initialized as of ``lookback_days`` before the latest file.
    """
    lake = Lakehouse(spark, source)
    last_file_time, last_change_time = _get_latest_timestamps(lake)
    findings = FileFindings(lake, folder or scratch_folder(spark, "findings"))
    if findings.cutoff is None:
        findings.update(until=last_file_time - timedelta(days=lookback_days))
    before = findings.read().selectExpr(
        "archivo_json", *(f"{name} AS {name}_before" for name in FileFindings.COUNTS)
    )
    version = findings.update(until=last_change_time)
    return (
        findings.read()
        .join(lake.file_times, "archivo_json", "left_semi")
        .join(before, "archivo_json", "left")
        .select(
            "archivo_json",
            (col("validated_in") == version).alias("changed"),
            *before.columns[1:],
            *FileFindings.COUNTS,
        )
    )
