"""The two validation jobs: documents against gold, and documents and gold against silver.

Each execution is a run over the files listed in its manifest. All runs are processed in a single pass that copies and
parses each file once.
"""

from __future__ import annotations

import operator
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    length,
    lower,
    when,
)

from cotejo import vocabulary as words
from cotejo.errors import InputError, IntegrityError
from cotejo.functions.compare import count_matching
from cotejo.functions.text import or_empty
from cotejo.jobs.intake import Fetch, for_each_run, report_failed_runs
from cotejo.jobs.silver_views import prepare_views
from cotejo.layout import GOLD_EXECUTION_IDS
from cotejo.operators import documents, mapping, melt, reports
from cotejo.operators.relational import union_all
from cotejo.operators.totals import lookup_counts, totals_by_layer
from cotejo.plans import stages
from cotejo.plans.documents import FIELD_COLUMNS, UNPROCESSED_COLUMNS
from cotejo.scaling import run_concurrently
from cotejo.sinks.files import write_reports
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize, scratch_folder, write_table

RUN_COLUMNS = ("id_ejecucion", "numero_json")
# Report rows are sorted by gold table name, so that column is retained until they are written.
_LEADING_COLUMNS = (*RUN_COLUMNS, "tabla_real")
_REPORT_ORDER = ("numero_json", "tabla_real", "ruta_json_precarga")
# Columns of the validated fields required by the gold report and its side outputs.
_CHECKED_COLUMNS = (
    *(name for name in (*FIELD_COLUMNS, "valor_pivote") if name not in RUN_COLUMNS),
    *("tipo_registro", "tabla_real", "tabla_completa", "campo_real"),
    *("status", "valor_oro", *GOLD_EXECUTION_IDS, "estado"),
)


@dataclass(frozen=True)
class Validation:
    """The results of a validation job.

    ``report`` has one row per run and field, and ``report_files`` maps each run to its CSV path.
    ``side_outputs`` are Parquet tables under ``side_output_folder``; the ``runs`` table records which
    runs completed and which failed.
    """

    report: DataFrame
    report_files: dict[str, str]
    side_outputs: dict[str, DataFrame]
    side_output_folder: str


def validate_against_gold(
    lake: Lakehouse, output: str, execution_id: str | None = None
) -> Validation:
    """Validate the fields of one or all executions against gold and write a CSV report per run.

    A run with no files is marked as failed without affecting the others, or raises if requested by ``execution_id``.
    The side outputs are ``runs``, ``totals``, ``unprocessed``, ``unmapped``, ``not_found`` and ``lookup_errors``.
    """
    fetch = _fetch(lake, execution_id)
    validated = stages.validate_fields(
        lake, fetch.files_with_runs, with_ids=True, selective=execution_id is not None
    )
    validated = materialize(
        for_each_run(validated).select(*RUN_COLUMNS, *_CHECKED_COLUMNS),
        "checked",
        dense=True,
    )
    rows = reports.two_way(validated, keep=_LEADING_COLUMNS)
    side_outputs = {
        "runs": _with_run_status(fetch.tally, failed=col("exitosos") == 0),
        "totals": _totals(fetch, validated),
        "unprocessed": _unprocessed(fetch),
        "unmapped": validated.filter(col("status") == words.UNMAPPED).select(
            "id_ejecucion", *FIELD_COLUMNS
        ),
        "not_found": reports.misses(
            validated.filter(col("status") == words.NOT_FOUND), keep=RUN_COLUMNS
        ),
        "lookup_errors": reports.lookup_errors(validated, keep=["id_ejecucion"]),
    }
    return _save(rows, side_outputs, output, save_report=True)


def validate_against_silver(
    lake: Lakehouse,
    output: str,
    execution_id: str | None = None,
    save_report: bool = False,
) -> Validation:
    """Trace the fields of one or all executions back to silver and compare all three layers.

    A run with no files or no mapped fields is marked as failed without affecting the others, or raises if requested by
    ``execution_id``. The side outputs are ``runs``, ``totals``, ``silver_tables``, ``unprocessed`` and ``unmapped``.

    A run's downloads and pivot columns are resolved from its own files, so its rows don't depend on the other runs.
    """
    fetch = _fetch(lake, execution_id)
    lineage = stages.SilverLineage(lake, fetch.files_with_runs, for_each_run)
    records = lineage.parsed
    requests = lineage.requests

    source_tables = (
        stages.targets(lake)
        .filter(mapping.has_origin())
        .select(lower("tabla_origen").alias("tabla"))
    )
    views = prepare_views(lake, source_tables, lambda _name: requests)
    traced = lineage.in_both_layers(
        views.tables, with_ids=True, selective=execution_id is not None
    )
    rows = reports.three_way(
        traced, keep=[*_LEADING_COLUMNS, "status", "silver_status"]
    )
    rows = materialize(rows, "traced", dense=True)
    if execution_id is not None and rows.isEmpty():
        raise InputError(
            f"execution {execution_id} has no field that the dictionary maps"
        )

    runs = fetch.tally.join(
        rows.groupBy("id_ejecucion").count(), "id_ejecucion", "left"
    )
    unmapped = mapping.unmapped(melt.to_fields(records), stages.targets(lake))
    side_outputs = {
        "runs": _with_run_status(runs, failed=isnull("count")),
        "totals": _totals(fetch, rows),
        "silver_tables": views.status,
        "unprocessed": _unprocessed(fetch),
        "unmapped": unmapped.select("id_ejecucion", *FIELD_COLUMNS),
    }
    return _save(
        rows.drop("status", "silver_status"), side_outputs, output, save_report
    )


def _fetch(lake: Lakehouse, execution_id: str | None) -> Fetch:
    if execution_id is None:
        return Fetch.of(lake)
    fetch = Fetch.of(lake, [execution_id])
    if fetch.available.isEmpty():
        raise InputError(f"execution {execution_id} has no published file")
    return fetch


def _with_run_status(runs: DataFrame, failed: Column) -> DataFrame:
    status = when(failed, words.RUN_FAILED).otherwise(words.RUN_DONE)
    return runs.select("id_ejecucion", status.alias("status"), "exitosos", "fallidos")


def _totals(fetch: Fetch, fields: DataFrame) -> DataFrame:
    runs = fetch.available.select("id_ejecucion").distinct()
    return totals_by_layer(
        union_all([runs, lookup_counts(fields, "id_ejecucion")]), "id_ejecucion"
    )


def _unprocessed(fetch: Fetch) -> DataFrame:
    unprocessed = documents.find_documents_without_fields(fetch.files)
    return fetch.per_run(unprocessed).select("id_ejecucion", *UNPROCESSED_COLUMNS)


def _csv_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("id_ejecucion", "tabla_real")]


def _save(
    df: DataFrame, side_outputs: Mapping[str, DataFrame], output: str, save_report: bool
) -> Validation:
    folder = f"{output}/side_outputs/{datetime.now():%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:8]}"

    def write_csv() -> dict[str, str]:
        return (
            write_reports(
                df, _csv_columns(df), _REPORT_ORDER, f"{output}/reports"
            ).paths
            if save_report
            else {}
        )

    writers = [
        partial(write_table, table, f"{folder}/{name}")
        for name, table in side_outputs.items()
    ]
    report_files, *tables = run_concurrently(
        df.sparkSession, operator.call, [write_csv, *writers]
    )
    saved_outputs = dict(zip(side_outputs, tables))
    report_failed_runs(
        saved_outputs["runs"].filter(col("status") == words.RUN_FAILED),
        "with nothing to validate",
    )
    return Validation(df.drop("tabla_real"), report_files, saved_outputs, folder)


def json_vs_gold_validation(
    spark: SparkSession,
    source: Source,
    execution_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Validate every published field of one or all executions against gold and write the reports.

    Returns the report rows. Use :func:`validate_against_gold` to also get the side outputs.
    """
    output = output or scratch_folder(spark, "output")
    return validate_against_gold(Lakehouse(spark, source), output, execution_id).report


def silver_gold_json_validation(
    spark: SparkSession,
    source: Source,
    execution_id: str | None = None,
    output: str | None = None,
    save_report: bool = False,
) -> DataFrame:
    """Trace every published field of one or all executions to silver and compare it with gold and the JSON.

    Returns the report rows. Use :func:`validate_against_silver` to also get the side outputs.
    """
    output = output or scratch_folder(spark, "output")
    return validate_against_silver(
        Lakehouse(spark, source), output, execution_id, save_report
    ).report


def publish_report_csv(
    spark: SparkSession,
    source: Source,
    execution_id: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write each execution's gold validation report as a CSV file, read it back and return its metrics.

    Raises ``IntegrityError`` if a file's metrics, including a checksum of all values, don't match the source rows.
    """
    lake = Lakehouse(spark, source)
    fetch = _fetch(lake, execution_id)
    validated = stages.validate_fields(
        lake, fetch.files_with_runs, with_ids=True, selective=execution_id is not None
    )
    rows = materialize(
        reports.two_way(for_each_run(validated), keep=_LEADING_COLUMNS),
        "report",
        dense=True,
    )
    columns = _csv_columns(rows)
    written = write_reports(
        rows, columns, _REPORT_ORDER, folder or scratch_folder(spark, "reports")
    )

    metrics = [
        count("*").alias("n_rows"),
        count_matching("estado", words.DIFFERENT).alias("n_diferente"),
        count_distinct("archivo_json").alias("n_files"),
        F.sum(length(concat_ws("", "valor_json_precarga", "valor_oro_precarga"))).alias(
            "value_chars"
        ),
        F.sum(F.hash(*(or_empty(col(name).cast("string")) for name in columns))).alias(
            "checksum"
        ),
    ]
    csv_summary = written.read().groupBy("id_ejecucion", "report_name").agg(*metrics)
    summaries = [csv_summary, rows.groupBy("id_ejecucion").agg(*metrics)]
    actual, expected = run_concurrently(
        spark, partial(materialize, label="figures"), summaries
    )
    mismatch = expected.join(actual, expected.columns, "left_anti").first()
    if mismatch:
        raise IntegrityError(
            f"the saved report of execution {mismatch.id_ejecucion} differs from its rows"
        )
    return actual.drop("checksum")
