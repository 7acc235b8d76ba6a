"""Tests for melting documents into field rows, using inputs small enough to verify manually."""

import json

import pytest

from cotejo.operators import melt
from cotejo.operators.relational import create_small_table
from tests.builders import document, entries, period
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture
def fields_of(spark):
    pivot_keys_df = create_small_table(
        spark,
        [("101", "Losses", "07")],
        "id_concepto string, nombre_array string, clave_pivote string",
    )

    def melt_documents(*contents):
        rows = [
            (
                f"{index}.json",
                content if isinstance(content, str) else json.dumps(content),
            )
            for index, content in enumerate(contents)
        ]
        files_df = create_small_table(
            spark, rows, "archivo_json string, content string"
        )
        return melt.to_fields(melt.extract_lookup_records(files_df, pivot_keys_df))

    return melt_documents


def test_extracts_period_entries_status_and_scalar_attributes(fields_of):
    attributes = {
        "IdEstatusPago": 2,
        "Vigente": True,
        "Nota": "[1]",
        "FechaPago": "x",
        "Extra": {"a": 1},
        "Nada": None,
    }
    fields_df = fields_of(
        document(period({"1": " a ", "2": None, None: "keyless"}, **attributes))
    )
    assert collect_sorted_tuples(
        fields_df.select("campo_sat", "valor_json", "origen_campo")
    ) == [
        ("IdEstatusPago", "2", "Metadato_SAT"),
        ("SAT_1", " a ", "Campos_Directos"),
        ("SAT_2", None, "Campos_Directos"),
        ("SAT_Nota", "[1]", "CampoDirecto"),
        ("SAT_Vigente", "true", "CampoDirecto"),
    ]


def test_array_items_use_first_value_matching_pivot_key(fields_of):
    losses = [
        {"Campos": entries({"7": "no", " 07": 2020, "07": 2021})},
        {"Clave": "07", "Valor": "bare"},
        None,
        5,
    ]
    fields_df = fields_of(
        document(period({}, Losses=losses, Others=[{"Campos": entries({"07": "x"})}]))
    )
    assert collect_sorted_tuples(
        fields_df.select("origen_campo", "valor_json", "clave_pivote", "valor_pivote")
    ) == [
        ("Losses", "2020", "07", "2020"),
        ("Losses", "2021", "07", "2020"),
        ("Losses", "bare", "07", None),
        ("Losses", "no", "07", "2020"),
        ("Others", "x", None, None),
    ]


def test_operation_numbers_propagate_only_within_same_declaration_and_file(fields_of):
    fields_df = fields_of(
        [
            document(
                period({"k": "two numbers"}),
                period({"k": "no id", "24006": "C"}, declaration=None),
            ),
            document(
                period({"24006": "A"}), period({"24006": None}), period({"24006": "A"})
            ),
            document(period({"k": "other taxpayer"}), rfc="BBB"),
        ],
        document(period({"k": "other file"})),
    )
    assert collect_sorted_tuples(
        fields_df.filter("clave = 'k'").select("valor_json", "numerooperacion")
    ) == [
        ("no id", None),
        ("other file", None),
        ("other taxpayer", None),
        ("two numbers", None),
        ("two numbers", "A"),
    ]


def test_skips_malformed_data_and_keeps_valid_fields(fields_of):
    # The truncated and wrongly typed documents are synthetic.
    valid_json = json.dumps(document(period({"k": 1.5}))).replace("1.5", "1.50")
    mistyped_document = {
        "Conceptos": [
            7,
            {"Periodos": "x"},
            {"Periodos": [[], {"Campos": [3, {"Clave": "k", "Valor": "kept"}]}]},
        ]
    }
    fields_df = fields_of(
        valid_json,
        valid_json[:-1],
        valid_json + "}",
        "",
        [1, mistyped_document],
        valid_json.replace("Conceptos", "conceptos"),
    )
    assert collect_sorted_tuples(fields_df.select("archivo_json", "valor_json")) == [
        ("0.json", "1.50"),
        ("4.json", "kept"),
    ]


def test_melts_all_declarations_in_large_file(fields_of):
    periods = [
        period({"24006": f"op{index}"}, declaration=f"d{index}")
        for index in range(30_000)
    ]
    fields_df = fields_of(document(*periods))
    assert fields_df.filter(
        "substr(numerooperacion, 3) = substr(iddeclaracion, 2)"
    ).count() == len(periods)


def test_each_document_is_parsed_once(fields_of):
    assert (
        get_executed_plan(
            fields_of(document()).filter("clave = 'k' AND rfc = 'AAA'")
        ).count("parseJson")
        == 1
    )
