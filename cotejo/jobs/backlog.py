"""Resumable, idempotent validation of many executions into persistent tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.types import StructType

from cotejo import vocabulary as words
from cotejo.functions.compare import count_matching, verdict_counts
from cotejo.jobs.intake import Fetch
from cotejo.jobs.validation import RUN_COLUMNS
from cotejo.operators import manifest, reports
from cotejo.operators.ordering import number_rows
from cotejo.operators.relational import split_into_batches
from cotejo.plans import stages
from cotejo.scaling import broadcast_if_small, join_summary
from cotejo.sinks.tables import Commit, CommitLog, KeyedTable
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import (
    Folder,
    materialize,
    scratch_folder,
    scratch_scope,
    write_table,
)


class Backlog:
    """Stores the report rows of all executions and tracks which executions have completed or failed.

    Rows are stored in ``<folder>/rows``, a plain Parquet table partitioned by ``id_ejecucion``. Each group of
    executions is validated in one pass into a staging directory, committed, and only then moved into that table. The
    table therefore never contains uncommitted rows, and an interrupted move is completed on restart.
    """

    def __init__(self, lake: Lakehouse, folder: str):
        self._lake = lake
        self._folder = Folder(lake.spark, folder)
        self._log = CommitLog(lake.spark, folder)

    def _newest(self) -> list[Commit]:
        """Return the latest commit, if any. Its run history includes that of all earlier commits."""
        return list(islice(self._log.newest_first(), 1))

    def _record(self) -> DataFrame | None:
        return self._log.read("runs", self._newest())

    def _move_in(self) -> None:
        self._folder.make("rows")
        for commit in self._newest():
            staging_path = f"data/{commit.folder}/rows"
            for partition in Folder(
                self._lake.spark, self._folder / staging_path
            ).names():
                self._folder.rename(f"{staging_path}/{partition}", f"rows/{partition}")

    def _unrecorded(self) -> DataFrame:
        executions = (
            manifest.naming_rows(self._lake.manifest).select("id_ejecucion").distinct()
        )
        committed_runs = self._record()
        return (
            executions
            if committed_runs is None
            else executions.join(committed_runs, "id_ejecucion", "left_anti")
        )

    def pending(self, limit: int) -> list[str]:
        """Return up to ``limit`` uncommitted execution ids in ascending order."""
        return [
            row.id_ejecucion
            for row in self._unrecorded().orderBy("id_ejecucion").take(limit)
        ]

    def _groups(
        self, group_size: int, max_groups: int | None
    ) -> Iterator[tuple[list[str], Lakehouse]]:
        """Yield groups of pending executions, each with a lakehouse containing its files.

        If there is only one group, it may be empty. With multiple groups, the published files are scanned once and
        written out partitioned by group.
        """
        pending_ids = self.pending(group_size + 1)
        if len(pending_ids) <= group_size or max_groups == 1:
            yield pending_ids[:group_size], self._lake
            return
        ranked = number_rows(self._unrecorded(), "id_ejecucion", "rank")
        groups = ranked.selectExpr(
            "id_ejecucion", f"(rank - 1) div {group_size} AS group"
        )
        groups = materialize(
            groups if max_groups is None else groups.filter(col("group") < max_groups),
            "groups",
        )
        file_groups = manifest.named_files(self._lake.manifest).join(
            broadcast_if_small(groups, groups), "id_ejecucion"
        )
        file_groups = materialize(
            file_groups.select("archivo_json", "group").distinct(), "named"
        )
        files = self._lake.files_named(file_groups).join(
            broadcast_if_small(file_groups, file_groups), "archivo_json"
        )
        partitioned_files = write_table(
            files, scratch_folder(self._lake.spark, "dealt"), partition_by="group"
        )
        for group_id in range(groups.select("group").distinct().count()):
            in_group = col("group") == group_id
            executions = [row.id_ejecucion for row in groups.filter(in_group).collect()]
            yield executions, self._lake.with_files(
                partitioned_files.filter(in_group).drop("group")
            )

    def validate(self, executions: list[str], lake: Lakehouse | None = None) -> Commit:
        """Validate the given executions and stage their report rows without committing them.

        ``lake`` may be a subset of the backlog's lakehouse that contains all their files.
        """
        lake = lake or self._lake
        status = when(col("exitosos") > 0, words.RUN_DONE).otherwise(words.RUN_FAILED)
        with scratch_scope():
            fetch = Fetch.of(lake, executions)
            committed_runs = self._record()
            validated_fields = stages.validate_fields(
                lake, fetch.files, with_ids=True, selective=True
            )
            runs = fetch.tally.select(
                "id_ejecucion", status.alias("status"), col("exitosos").alias("n_files")
            )
            tables = {
                "rows": reports.two_way(
                    fetch.per_run(validated_fields), keep=RUN_COLUMNS
                ),
                "runs": runs if committed_runs is None else runs.union(committed_runs),
            }
            return self._log.write(tables, partition_by={"rows": "id_ejecucion"})

    def work_off(self, group_size: int = 100, max_groups: int | None = None) -> None:
        """Validate and commit the currently pending executions by group. Call again to resume after an interruption."""
        self._move_in()
        with scratch_scope():
            groups = islice(self._groups(group_size, max_groups), max_groups)
            for version, (executions, lake) in enumerate(
                groups, self._log.next_version()
            ):
                # Publish the initial commit even if it is empty, so that the tables exist.
                if executions or version == 0:
                    self._log.publish(self.validate(executions, lake), version)
                    self._move_in()

    def rows(self) -> DataFrame:
        (commit,) = self._newest()
        return self._lake.spark.read.schema(
            StructType.fromJson(commit.schemas["rows"])
        ).parquet(self._folder / "rows")

    def summary(self) -> DataFrame:
        """Return each committed execution with its status and the verdict counts of its stored rows."""
        counts = self.rows().groupBy("id_ejecucion").agg(*verdict_counts())
        return self._record().join(counts, "id_ejecucion", "left").fillna(0)


def resume_validation_runs(
    spark: SparkSession, source: Source, folder: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Process all executions with a simulated crash and restart, and return a summary of the stored results.

    The first attempt commits ``stop_after`` executions and stops at the worst-case point: the next execution's rows
    are staged but not committed. The second attempt recovers from the output directory alone and processes the rest.
    """
    lake = Lakehouse(spark, source)
    folder = folder or scratch_folder(spark, "backlog")
    interrupted = Backlog(lake, folder)
    interrupted.work_off(group_size=stop_after, max_groups=1)
    interrupted.validate(interrupted.pending(1))

    restarted = Backlog(lake, folder)
    restarted.work_off()
    return restarted.summary()


class DeclarationResults:
    """Table of the latest validation result per file and declaration, upserted from execution reports."""

    KEY = ("archivo_json", "iddeclaracion")

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.KEY)

    def merge(self, findings: DataFrame) -> None:
        """Upsert the :func:`declaration_findings` of complete executions, which may arrive in any order.

        Execution ids are committed together with the rows, so replayed executions are skipped.
        """
        merged_ids = self._table.log.read("executions")
        if merged_ids is not None:
            findings = findings.join(
                broadcast_if_small(merged_ids, merged_ids), "id_ejecucion", "left_anti"
            )
            if findings.isEmpty():
                return
        order_cols = ("started_at", "id_ejecucion")
        updates = findings.select(
            *self.KEY,
            struct(*order_cols).alias("first"),
            struct(*order_cols, "n_fields", "n_diferente").alias("last"),
            lit(1).cast("bigint").alias("n_runs"),
        )
        existing = self._table.read(keys=findings)
        self._table.upsert(
            (updates if existing is None else updates.unionByName(existing))
            .groupBy(*self.KEY)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("n_runs").alias("n_runs"),
            ),
            alongside={"executions": findings.select("id_ejecucion").distinct()},
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            *self.KEY,
            "first.id_ejecucion AS first_ejecucion",
            "last.id_ejecucion AS last_ejecucion",
            "n_runs",
            "last.n_fields",
            "last.n_diferente",
        )


def declaration_findings(lake: Lakehouse) -> DataFrame:
    """Count report rows and mismatches per execution, file and declaration, and include ``started_at``."""
    declaration_counts = (
        stages.comparisons(lake)
        .groupBy(*DeclarationResults.KEY)
        .agg(
            count("*").alias("n_fields"),
            count_matching("estado", words.DIFFERENT).alias("n_diferente"),
        )
    )
    manifest_files = manifest.named_files(lake.manifest)
    start_times = manifest.execution_starts(lake.manifest)
    runs = join_summary(
        manifest_files, start_times, ["id_ejecucion"], may_be_small=True
    )
    return declaration_counts.join(runs, "archivo_json")


def upsert_declaration_results(
    spark: SparkSession, source: Source, folder: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert all executions' findings into the declaration results table, and return the table.

    The first batch is replayed at the end to simulate a retry, which is a no-op.
    """
    findings = materialize(declaration_findings(Lakehouse(spark, source)), "findings")
    results = DeclarationResults(spark, folder or scratch_folder(spark, "results"))
    batches = split_into_batches(findings, n_batches, by=["id_ejecucion"])
    for batch in (*batches, batches[0]):
        results.merge(batch)
    return results.read()
