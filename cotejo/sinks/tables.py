"""Parquet tables with atomic, exactly-once commits.

Each change is written to its own folder and becomes visible only when a versioned commit log entry references
that folder. Readers never see partial writes from a failed job, and no data is ever overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from cotejo.operators.relational import Tables
from cotejo.scaling import run_concurrently, keep_matching
from cotejo.storage import Folder


@dataclass(frozen=True)
class Commit:
    """A commit log entry: the data folder, the schema of each part, and custom metadata in ``facts``."""

    folder: str
    schemas: dict[str, dict]
    facts: dict[str, str]


class CommitLog:
    """An append-only commit log for a set of named tables (*parts*) that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._data = Folder(spark, f"{path}/data")
        self._notes = Folder(spark, f"{path}/commits")

    def has(self, version: int) -> bool:
        return self._notes.has(str(version))

    def next_version(self) -> int:
        return max(map(int, self._notes.names()), default=-1) + 1

    def newest_first(self) -> Iterator[Commit]:
        for name in sorted(self._notes.names(), key=int, reverse=True):
            entry = json.loads(self._notes.read_note(name))
            yield Commit(entry["folder"], entry["schemas"], entry["facts"])

    def write(
        self,
        parts: Tables,
        facts: Mapping[str, str] | None = None,
        partition_by: Mapping[str, str] | None = None,
    ) -> Commit:
        """Stage each part's data without committing it. ``partition_by`` maps a part to its partition column."""
        folder, partition_by = uuid.uuid4().hex, partition_by or {}

        def write_part(name: str) -> None:
            parts[name].write.parquet(
                self._data / f"{folder}/{name}", partitionBy=partition_by.get(name)
            )

        run_concurrently(self._spark, write_part, parts)
        schemas = {name: df.schema.jsonValue() for name, df in parts.items()}
        return Commit(folder, schemas, dict(facts or {}))

    def publish(self, commit: Commit, version: int) -> None:
        """Make staged data visible to readers. Fails if another writer has already committed ``version``."""
        self._notes.write_note(str(version), json.dumps(asdict(commit)))

    def read(
        self, part: str, commits: Sequence[Commit] | None = None
    ) -> DataFrame | None:
        """Read a part from the given commits (all by default). Return None if none of them contains it."""
        part_commits = [
            commit
            for commit in (self.newest_first() if commits is None else commits)
            if part in commit.schemas
        ]
        if not part_commits:
            return None
        reader = self._spark.read.schema(
            StructType.fromJson(part_commits[0].schemas[part])
        )
        paths = [self._data / f"{commit.folder}/{part}" for commit in part_commits]
        return reader.parquet(*paths)


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all existing rows for the incoming keys.

    An upsert writes only the incoming rows, and readers select the latest version of each key. Every
    ``snapshot_every`` upserts, a full snapshot is written instead, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.log = CommitLog(spark, path)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def _live_commits(self) -> list[Commit]:
        live_commits = []
        for commit in self.log.newest_first():
            live_commits.append(commit)
            if "snapshot" in commit.facts:
                break
        return live_commits

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """Read the current rows, optionally for just the non-null ``keys``. Return None before the first upsert."""
        live_commits = self._live_commits()
        versions_df = self.log.read("rows", live_commits)
        if versions_df is None:
            return None
        if keys is not None:
            versions_df = keep_matching(versions_df, keys.select(*self._keys))
        return (
            self._newest(versions_df) if len(live_commits) > 1 else versions_df
        ).drop("_version")

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        facts: Mapping[str, str] | None = None,
        alongside: Tables | None = None,
    ) -> None:
        """Upsert rows by key, including the ``facts`` metadata and the extra parts in ``alongside`` in the same commit.

        ``version`` defaults to the next available version. Fails if that version already exists.
        """
        version = self.log.next_version() if version is None else version
        df = df.withColumn("_version", lit(version).cast("bigint"))
        facts = dict(facts or {})
        live_commits = self._live_commits()
        if len(live_commits) >= self._snapshot_every:
            df = self._newest(df.unionByName(self.log.read("rows", live_commits)))
            facts["snapshot"] = "true"
        self.log.publish(
            self.log.write({"rows": df, **(alongside or {})}, facts), version
        )
