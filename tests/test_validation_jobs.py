"""End-to-end tests for the validation jobs: single runs, failures, side outputs and saved reports."""

import csv
import re
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pytest

from cotejo import GoldTable, Lakehouse, Layout, SilverTable
from cotejo.errors import InputError
from cotejo.jobs import validation
from cotejo.jobs.validation import (
    publish_report_csv,
    validate_against_gold,
    validate_against_silver,
)
from cotejo.layout import ANNUAL_GOLD, ANNUAL_SILVER
from cotejo.plans.silver import silver_audit_statements
from tests.builders import (
    make_json_file_row,
    period,
    write_lakehouse,
    write_small_lakehouse,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def read_csv(path: str) -> list[dict]:
    with open(path.removeprefix("file:"), newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_failed_run_is_isolated_and_all_side_outputs_are_saved(spark, tmp_path):
    lakehouse = Lakehouse(
        spark,
        Layout(
            write_small_lakehouse(tmp_path),
            gold=(*ANNUAL_GOLD, GoldTable("gold_absent")),
        ),
    )
    result = validate_against_gold(lakehouse, str(tmp_path / "out"))

    def read_side_output(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(f"{result.side_output_folder}/{name}").select(*columns)
        )

    status_df = result.report.select(
        "ruta_json_precarga", "valor_json_precarga", "valor_oro_precarga", "estado"
    )
    assert collect_sorted_tuples(status_df) == [
        ("0101. 62004", "7.0", "7", "DIFERENTE_FORMATO"),
        ("0101. 64001", "8", "9", "DIFERENTE"),
    ]
    assert read_side_output("runs", "*") == [
        ("run1", "DONE", 2, 1),
        ("run2", "FAILED", 0, 1),
        ("run3", "DONE", 1, 0),
    ]
    assert read_side_output("totals", "*") == [
        ("run1", "ORO", 4, 2, 1, 0, 1),
        ("run3", "ORO", 0, 0, 0, 0, 0),
    ]
    assert read_side_output("unprocessed", "id_ejecucion", "numero_json", "rfc") == [
        ("run1", 2, "BBB"),
        ("run3", 1, "BBB"),
    ]
    assert read_side_output("unmapped", "id_ejecucion", "clave") == [("run1", "24006")]
    assert read_side_output("not_found", "clave", "idejecucionnpsi") == [
        ("71001", "NO_DISPONIBLE")
    ]
    assert read_side_output("lookup_errors", "*") == [
        ("run1", "gold_absent", "SAT_67001", "TABLA_NO_EXISTE", 1)
    ]
    assert list(result.report_files) == ["run1"]


@pytest.mark.parametrize(
    ("job", "execution", "message"),
    [
        (validate_against_gold, " \t", "blank"),
        (validate_against_silver, "", "blank"),
        (validate_against_gold, "run2", "no published file"),
        (validate_against_gold, "unknown", "no published file"),
        (validate_against_silver, "run3", "no field"),
    ],
)
def test_single_run_without_data_raises_input_error(
    spark, tmp_path, job, execution, message
):
    with pytest.raises(InputError, match=message):
        job(
            Lakehouse(spark, write_small_lakehouse(tmp_path)),
            str(tmp_path / "out"),
            execution,
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [validation.json_vs_gold_validation, validation.silver_gold_json_validation]
)
def test_single_run_output_matches_filtered_multi_run_output(spark, awkward, job):
    expected = awkward.result(job.__name__)
    ((execution_id, _),) = Counter(expected["id_ejecucion"].to_pylist()).most_common(1)
    assert_same_rows(
        job(spark, awkward.folder, execution_id),
        expected.filter(pc.field("id_ejecucion") == execution_id),
    )


def test_missing_or_corrupt_silver_tables_are_reported_without_failing_job(
    spark, tmp_path
):
    folder = write_small_lakehouse(tmp_path)
    (tmp_path / "silver_losses.parquet").write_text(
        "Made up for the test: this is not Parquet."
    )
    lakehouse = Lakehouse(
        spark, Layout(folder, silver=(*ANNUAL_SILVER, SilverTable("silver_absent")))
    )
    result = validate_against_silver(lakehouse, str(tmp_path / "out"))

    assert collect_sorted_tuples(result.side_outputs["silver_tables"]) == [
        ("silver_absent", "tabla_inexistente", 0, 0),
        ("silver_losses", "error_lectura", 0, 0),
        ("silver_returns", "ok", 1, 1),
    ]
    assert collect_sorted_tuples(
        result.report.select(
            "ruta_json_precarga", "valor_silver_descarga", "estado_oro", "estado_json"
        )
    ) == [
        ("0101.62004", "7", "IGUAL", "DIFERENTE_FORMATO"),
        ("0101.64001", "9", "IGUAL", "DIFERENTE"),
        ("0101.67001", "ERROR: silver_absent.x", "DIFERENTE", "DIFERENTE"),
        ("0101.71001", "ERROR: silver_losses.factor", "DIFERENTE", "DIFERENTE"),
    ]
    assert [run[:2] for run in collect_sorted_tuples(result.side_outputs["runs"])] == [
        ("run1", "DONE"),
        ("run2", "FAILED"),
        ("run3", "FAILED"),
    ]
    assert not (tmp_path / "out" / "reports").exists()


def test_silver_report_is_saved_when_requested(spark, tmp_path):
    lakehouse = Lakehouse(spark, write_small_lakehouse(tmp_path))
    result = validate_against_silver(
        lakehouse, str(tmp_path / "out"), "run1", save_report=True
    )
    assert [
        row["ruta_json_precarga"] for row in read_csv(result.report_files["run1"])
    ] == ["0101.67001", "0101.71001", "0101.62004", "0101.64001"]


def test_audit_statements_for_found_values_return_rows_from_saved_tables(
    spark, awkward, tmp_path
):
    audit_rows = (
        silver_audit_statements(spark, awkward.folder, str(tmp_path))
        .filter("status = 'ENCONTRADO'")
        .collect()
    )
    audit_session = spark.newSession()
    for table_path in tmp_path.iterdir():
        audit_session.read.parquet(str(table_path)).createTempView(table_path.name)
    assert audit_rows and all(
        audit_session.sql(row.statement).collect() for row in audit_rows
    )


def test_download_id_resolution_is_isolated_per_run(spark, tmp_path):
    source_mapping = {"tabla_origen": "silver_returns", "campo_origen": "ejercicio"}
    folder = write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(period({"24006": "op1", "1": 1})),
            make_json_file_row(period({"62004": 1}), rfc="BBB"),
        ],
        run_manifest=[
            {},
            {"id_ejecucion": "both"},
            {"id_ejecucion": "both", "rfc": "BBB"},
        ],
        field_dictionary=[
            {
                "nombre_campo": "SAT_1",
                "estado": "ADICIONAL",
                "nombre_tabla": "gold_returns.ejercicio",
                **source_mapping,
            },
            {"nombre_campo": "SAT_62004"},
        ],
        gold_returns=[{}],
        silver_returns=[{}],
    )
    report_df = validation.silver_gold_json_validation(spark, folder).filter(
        "rfc = 'AAA'"
    )
    assert collect_sorted_tuples(
        report_df.select("id_ejecucion", "valor_silver_descarga")
    ) == [("both", "2024"), ("run1", "Sin resultados")]


def test_saved_reports_are_complete_sorted_and_standard_csv(
    spark, settings, tables, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = validate_against_gold(Lakehouse(spark, tables.folder), str(tmp_path))
    saved_row_counts = Counter()
    for execution_id, path in result.report_files.items():
        rows = read_csv(path)
        sort_keys = [
            (
                int(row["numero_json"]),
                row["ruta_oro_precarga"].split(".")[1],
                row["ruta_json_precarga"],
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        saved_row_counts.update((execution_id, *row.values()) for row in rows)
    assert saved_row_counts == Counter(
        tuple(map(str, row.values())) for row in tables.rows("json_vs_gold_validation")
    )


def test_published_reports_round_trip_without_overwriting_existing_files(
    spark, awkward, tmp_path
):
    published_df = publish_report_csv(spark, awkward.folder, folder=str(tmp_path))
    assert_same_rows(published_df.drop("report_name"), awkward.result("report_figures"))
    reports = published_df.collect()
    for report in reports:
        assert re.fullmatch(
            re.escape(report.id_ejecucion) + r"_\d\d-\d\d-\d{4}_\d\d-\d\d-\d\d\.csv",
            report.report_name,
        )

    original_contents = {path: path.read_bytes() for path in Path(tmp_path).iterdir()}
    publish_report_csv(spark, awkward.folder, reports[0].id_ejecucion, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == len(reports) + 1
    assert {path: path.read_bytes() for path in original_contents} == original_contents
