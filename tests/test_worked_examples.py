"""Test queries against hand-computed results to catch bugs shared by a query and its reference SQL."""

import json

import pytest
from pyspark.errors import PySparkException

from cotejo.cli import available_queries
from cotejo.storage import scratch_scope
from tests.builders import (
    make_timestamp,
    document,
    entries,
    make_json_file_row,
    period,
    write_lakehouse,
    write_small_lakehouse,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark, tmp_path):
    """Return a function that runs a query on the test's tables and collects the selected columns as sorted tuples."""

    def run_query(query_name: str, *columns: str) -> list[tuple]:
        with scratch_scope():
            return collect_sorted_tuples(
                available_queries()[query_name](spark, str(tmp_path)).select(
                    *columns or ["*"]
                )
            )

    return run_query


def entry(
    key: str,
    source_table: str | None = None,
    source_column: str | None = None,
    **overrides,
) -> dict:
    return {
        "nombre_campo": f"SAT_{key}",
        "tabla_origen": source_table,
        "campo_origen": source_column,
        **overrides,
    }


def item(fields: dict) -> dict:
    return {"Campos": entries(fields)}


def make_gold_row(declaration_id: str | None, **overrides) -> dict:
    return {"identificadordeclaracion": declaration_id, **overrides}


LOSS_YEAR_PIVOT = {"nombre_array": "Losses", "clave_pivote": "0412001"}


def test_selects_minimum_download_id_nulls_last_for_original_fields_only(
    rows, tmp_path
):
    id_pairs = [("e2", "B"), ("e2", "B"), (None, "B"), ("e0", "a"), ("e0", None)]
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                period({"62004": 1}), period({"62004": 1}, "d2"), period({"9": 1}, "d3")
            )
        ],
        field_dictionary=[
            entry("62004"),
            entry("9", estado="ADICIONAL", nombre_tabla="gold_returns.rfc"),
        ],
        gold_returns=[
            make_gold_row(
                "d1",
                rfc="other",
                idejecucionprecarga=preload_id,
                idejecucionnpsi=download_id,
            )
            for preload_id, download_id in id_pairs
        ]
        + [make_gold_row("d3")],
        gold_losses=[make_gold_row("d1", idejecucionnpsi="A")],
    )
    assert rows("declaration_execution_ids") == [
        ("d1", "e2", "B", 4),
        ("d2", None, None, 0),
    ]


def test_silver_pivot_keys_work_plan_fallbacks_and_lookup_misses(rows, tmp_path):
    losses = [item({"0412001": 2021, "71001": 1}), item({"0412001": 2022, "71001": 2})]
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(period({"24006": "op1", "1": 1, "2": 1}, Losses=losses))
        ],
        pivot_keys=[LOSS_YEAR_PIVOT],
        field_dictionary=[
            entry("0412001", "Silver_Losses", "anioPerdida", campo_anidado="Perdidas"),
            entry("0412001", "NULL", "aaa"),
            entry("71001", "silver_losses", "absent", campo_anidado="extra"),
            entry("1", "silver_returns", "absent"),
            entry("2", "silver_incentives", "mes"),
        ],
        gold_returns=[{"idejecucionnpsi": " RUN1"}],
        silver_losses=[
            {
                "perdidas": '{"fila3": {"anioPerdida": 2021}, "fila12": {"anioPerdida": 2021}}'
            }
        ],
        silver_returns=[
            {"ejercicio": None, "tipodeclaracion": " None"},
            {"ejercicio": None, "observaciones": "a"},
        ],
        silver_incentives=[{"id_ejecucion": "another"}],
    )
    assert rows("translate_pivot_keys") == [
        ("0412001", "silver_losses", "anioperdida", 2, 4)
    ]
    assert rows("silver_work_plan") == [("silver_losses", "extra,perdidas", 1, 1, 1, 1)]
    assert rows(
        "silver_first_value_fallback",
        "clave",
        "valor_pivote",
        "fallback_column",
        "valor",
    ) == [
        ("1", None, "tipodeclaracion", "NULL"),
        ("71001", "2021", "fila", "12"),
        ("71001", "2022", None, "SIN_RESULTADOS"),
    ]
    assert rows(
        "not_found_in_silver", "tabla_origen", "valor_pivote", "n_fields", "cause"
    ) == [
        ("silver_incentives", None, 1, "DOWNLOAD"),
        ("silver_losses", "2022", 1, "PIVOT"),
    ]


def test_mismatch_is_attributed_to_outlier_layer(rows, tmp_path):
    cases = {
        "agreed": ("7.0", 7, "007"),
        "json": (" nan", 1, 1),
        "gold": (1, 2, 1),
        "silver": (1, 1, 2),
        "all": (1, 2, 3),
    }
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                *(
                    period({"24006": name, "62004": layer_values[0]}, name)
                    for name, layer_values in cases.items()
                )
            )
        ],
        field_dictionary=[entry("62004", "silver_returns", "observaciones")],
        gold_returns=[
            make_gold_row(name, sat_62004=layer_values[1])
            for name, layer_values in cases.items()
        ],
        silver_returns=[
            {"numerooperacion": name, "observaciones": str(layer_values[2])}
            for name, layer_values in cases.items()
        ],
    )
    assert rows(
        "fault_layer_attribution", "iddeclaracion", "valor_json", "odd_layer"
    ) == [
        ("all", "1", "UNCLEAR"),
        ("gold", "1", "ORO"),
        ("json", "NULL", "JSON"),
        ("silver", "1", "SILVER"),
    ]


def test_reports_values_missing_from_gold_or_json(rows, tmp_path):
    losses = [item({"0412001": year, "71001": 1}) for year in (2020, 2021)]
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                period({"62004": None}, Losses=losses),
                period({"62004": 1}, "d2"),
                period({"62004": 1}, None),
            )
        ],
        pivot_keys=[LOSS_YEAR_PIVOT],
        field_dictionary=[
            entry("62004"),
            entry("64001"),
            entry("71001", nombre_tabla="gold_losses"),
        ],
        gold_returns=[
            {"sat_64001": 9},
            {"sat_64001": 10},
            make_gold_row("d2", ejercicio=2023),
        ],
        gold_losses=[
            {"sat_0412001": year, "sat_71001": 1} for year in ("2020", "2020", "")
        ],
    )
    assert rows("not_found_in_gold", "iddeclaracion", "valor_pivote", "cause") == [
        ("", "", "DECLARATION"),
        ("d1", "2021", "PIVOT"),
        ("d2", "", "KEY"),
    ]
    sql_template = (
        "SELECT SAT_{}, idEjecucionPrecarga, idEjecucionNPSI FROM fiscal_anual.gold_{} "
        "WHERE RFC = 'AAA' AND Ejercicio = 2024 AND IdentificadorDeclaracion = '{}'"
    )
    assert rows("lookup_audit_statements") == [
        (sql_template.format(62004, "returns", ""), 1),
        (sql_template.format(62004, "returns", "d2"), 1),
        (sql_template.format(71001, "losses", "d1") + " AND SAT_0412001 = '2021'", 1),
    ]
    assert rows("unpublished_gold_values") == [
        ("AAA", 2024, "d1", 101, "SAT_64001", "10")
    ]
    assert rows("detail_rows_reconciliation", "valor_pivote", "side", "n_shared") == [
        ("", "ONLY_GOLD", 1),
        ("2021", "ONLY_JSON", 1),
    ]
    assert rows("gold_key_conflicts") == [
        ("gold_returns", "AAA", 2024, "d1", "", "sat_64001", 2, 2, "10", "9")
    ]


def test_reports_document_structure_and_integrity_errors(rows, tmp_path):
    nested_period = period(
        {"24006": " op1"},
        Outer=[item({}) | {"Inner": [item({}), {"Campos": None}, item({})]}],
        Never=[],
    )
    duplicate_key_period = {
        "IdDeclaracion": "d2",
        "Campos": entries({"24006": "op1"}) + entries({"24006": "op2"}),
    }
    # The truncated JSON is synthetic test data.
    invalid_files = {
        "cut.json": '{"RFC": ',
        "odd.json": json.dumps(
            [document(period({}, ""), concept="101"), document(concept="x")]
        ),
    }
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                nested_period, duplicate_key_period, period({"24006": "NaN"}, "d3")
            )
        ]
        + [
            {"file_name": name, "content": content}
            for name, content in invalid_files.items()
        ],
        field_dictionary=[entry("1")],
        pivot_keys=[LOSS_YEAR_PIVOT],
    )
    assert rows("discover_nested_arrays") == [
        ("Outer", "Outer", 1, 1, 1),
        ("Outer.Inner", "Inner", 2, 2, 1),
    ]
    assert rows("concept_inventory") == [
        ("0101", 101, 1, 3, True, 1),
        ("101", 101, 1, 1, True, 1),
        ("x", None, 1, 0, False, 0),
    ]
    assert rows("operation_number_conflicts") == [
        ("d1", "op1", 1, 2),
        ("d2", "op1", 2, 2),
        ("d2", "op2", 2, 1),
    ]
    assert rows("document_integrity_check") == [
        ("AAA-2024.json", "REPEATED_KEY", 1),
        ("cut.json", "UNREADABLE", 1),
        ("odd.json", "BAD_CONCEPT_ID", 2),
        ("odd.json", "NAME_MISMATCH", 2),
        ("odd.json", "NO_DECLARATION_ID", 1),
        ("odd.json", "NO_OPERATION", 1),
    ]


def test_value_conflicts_include_array_items_and_ignore_numeric_formatting(
    rows, tmp_path
):
    losses = [
        item({"0412001": year, "71001": loss})
        for year, loss in ((2020, 1), (2021, 2), (2021, 3), (None, 4), (None, 5))
    ]
    versions = [
        period({"1": "7", "2": None, "3": "a"}, Losses=losses),
        period({"1": "7.00", "2": "nan", "3": "A"}),
    ]
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(version, file_name=str(i))
            for i, version in enumerate(versions)
        ],
        pivot_keys=[LOSS_YEAR_PIVOT],
    )
    assert [row[4:] for row in rows("conflicting_published_values")] == [
        (None, None, "3", 2, 2, "A", "a"),
        ("Losses", "2021", "71001", 2, 1, "2", "3"),
    ]


def test_field_dictionary_validation_coverage_and_mapping_suggestions(rows, tmp_path):
    declaration_ids = [f"d{i}" for i in range(1, 6)]
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                *(
                    period({"62004": 1, "1": 1, "8": " 5", "9": 3}, declaration_id)
                    for declaration_id in declaration_ids
                )
            )
        ],
        field_dictionary=[
            *[entry("62004", "SILVER_RETURNS", "Total")] * 2,
            entry("1", "gold_returns", "rfc", nombre_tabla="absent"),
            entry("2", "silver_returns", "absent", estado="ADICIONAL"),
            entry("3", "NULL", "x", nombre_tabla=None),
        ],
        gold_returns=[
            make_gold_row(declaration_id, capital_aportado=5, sat_64001=5)
            for declaration_id in declaration_ids[:4]
        ]
        + [make_gold_row("d5", sat_64006=3)],
    )
    assert rows(
        "dictionary_target_check",
        "nombre_columna",
        "n_copies",
        "gold_status",
        "silver_status",
    ) == [
        ("SAT_1", 1, "TABLA_NO_EXISTE", "TABLA_NO_EXISTE"),
        ("SAT_2", 1, "COLUMNA_NO_EXISTE", "COLUMNA_NO_EXISTE"),
        ("SAT_3", 1, "SIN_MAPEO", "VALOR_SOLO_EN_PRECARGA"),
        ("SAT_62004", 2, "OK", "OK"),
    ]
    assert [row[1:] for row in rows("dictionary_coverage")] == [
        ("SAT_1", "USED", 5, 1, 1),
        ("SAT_2", "UNUSED", 0, 1, 0),
        ("SAT_62004", "USED", 5, 2, 1),
        ("SAT_8", "UNMAPPED", 5, 0, 1),
        ("SAT_9", "UNMAPPED", 5, 0, 1),
    ]
    assert rows("most_queried_tables") == [
        ("ORO", 1, "gold_returns", 10, 10 / 15),
        ("SILVER", 1, "silver_returns", 10, 10 / 15),
    ]
    assert rows("suggest_field_mappings") == [("8", "capital_aportado", 5, 4, 0.8)]


def test_mismatch_counts_rankings_and_totals(rows, tmp_path):
    declarations_by_rfc = {
        "AAA": {"d1": (10, "10.0"), "d2": (10, 7)},
        "BBB": {"d3": (12.5, 13), "lost": (1, "x")},
    }
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                *(
                    period({"62004": income, "64001": profit}, declaration_id)
                    for declaration_id, (income, profit) in declarations.items()
                ),
                rfc=rfc,
            )
            for rfc, declarations in declarations_by_rfc.items()
        ],
        run_manifest=[
            {"id_ejecucion": "z"},
            {"id_ejecucion": "a", "rfc": "BBB", "fecha_carga": make_timestamp(1)},
        ],
        field_dictionary=[entry("62004"), entry("64001")],
        gold_returns=[
            make_gold_row(declaration_id, rfc=rfc, sat_62004=10, sat_64001=10)
            for declaration_id, rfc in (
                ("d1", "AAA"),
                ("d1", "AAA"),
                ("d2", "AAA"),
                ("d3", "BBB"),
            )
        ],
    )
    assert rows("field_mismatch_rates") == [
        (101, "62004", 3, 2, 0, 1, 1, 1 / 3, 2),
        (101, "64001", 3, 0, 1, 2, 2, 2 / 3, 1),
    ]
    assert rows("taxpayer_scorecard") == [
        ("AAA", 1, 2, 4, 0, 1, 0.75, "64001"),
        ("BBB", 1, 2, 4, 2, 2, 0.0, "62004"),
    ]
    assert [(row[0], *row[4:]) for row in rows("mismatch_rollup")] == [
        (level, 6, 1, 3, 3, 2) for level in range(8)
    ]
    assert rows(
        "largest_amount_differences", "clave", "iddeclaracion", "difference", "position"
    ) == [("62004", "d3", 2.5, 1), ("64001", "d2", -3, 1), ("64001", "d3", 3, 1)]
    assert rows("execution_quality_trend") == [
        ("a", make_timestamp(1), 2, 2, 1.0, 0.25, True),
        ("z", make_timestamp(0), 4, 1, 0.25, None, False),
    ]
    assert rows("control_totals") == [
        (2024, "62004", 4, 3, 33.5, 30, 3.5),
        (2024, "64001", 3, 3, 30, 30, 0),
    ]


def test_reports_missing_declarations_and_files(rows, tmp_path):
    write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(period({"24006": "op1"}), period({"24006": "op1"}, "D1"))
        ]
        + [
            {"file_name": f"{rfc}-2024.json", "content": content}
            for rfc, content in (("B", ""), ("C", "ñ"), ("D", ""))
        ],
        run_manifest=[
            {},
            {"id_ejecucion": "run2"},
            {"rfc": "B"},
            {"rfc": "C"},
            {"rfc": "D", "id_ejecucion": " "},
            make_gold_row("listed", rfc="E"),
        ],
        gold_returns=[{}, make_gold_row("stored", sat_24006=None)],
        silver_returns=[{}, {"numerooperacion": None}],
    )
    assert rows("declaration_presence") == [
        ("D1", True, False, False, True),
        ("listed", False, False, True, False),
        ("stored", False, True, False, False),
    ]
    assert [
        row[1:]
        for row in rows("manifest_coverage", "archivo_json", "status", "n_executions")
    ] == [("OK", 2), ("EMPTY", 1), ("SMALL", 1), ("UNLISTED", 0), ("MISSING", 1)]


def test_temp_view_creation_failure_returns_error_status(
    spark, rows, tmp_path, monkeypatch
):
    def raise_spark_error(*_):
        raise PySparkException("a failure made up for the test")

    write_lakehouse(
        tmp_path,
        json_files=[make_json_file_row(period({"24006": "op1"}))],
        field_dictionary=[
            entry("24006", "silver_returns", "total", campo_anidado="ingresos")
        ],
        gold_returns=[{}],
    )
    monkeypatch.setattr(
        type(spark.range(0)), "createOrReplaceTempView", raise_spark_error
    )
    assert rows("prepare_silver_tables") == [("silver_returns", "error_vista", 0, 0)]


def test_unprocessed_documents_are_registered_as_view(spark, tmp_path):
    available_queries()["extract_document_fields"](
        spark, write_small_lakehouse(tmp_path)
    )
    assert collect_sorted_tuples(
        spark.table("unprocessed_documents").select("archivo_json", "rfc")
    ) == [("BBB-2024.json", "BBB")]
