"""Tests for flattening nested columns with unknown schemas."""

import json
import re
from collections import Counter
from itertools import chain, product

import pytest
from pyspark.sql.types import DataType

from cotejo.errors import InputError
from cotejo.operators import members
from cotejo.operators.flatten import flatten
from cotejo.operators.members import find_members, flatten_all_columns, flatten_members
from cotejo.operators.relational import create_small_table
from cotejo.plans.silver import (
    flatten_dictionary_columns,
    flatten_silver_returns,
    flatten_unknown_schema,
    silver_lookup,
)
from tests.builders import make_json_file_row, period, write_lakehouse
from tests.support import collect_sorted_tuples


def flatten_json_texts(spark, *texts, **options):
    df = create_small_table(spark, enumerate(texts), "id int, data string")
    return flatten_members(df, find_members(df, ["data"]), ["data"], **options).rows


def test_sibling_arrays_explode_to_cartesian_product_and_empty_arrays_keep_rows(spark):
    flat_df = flatten_json_texts(
        spark,
        '{"a": [1, 2], "b": [{"c": "x"}, {"c": "y"}]}',
        '{"a": [], "b": null}',
        "broken",
        None,
    )
    assert flat_df.columns == ["id", "a", "c"]
    assert collect_sorted_tuples(flat_df) == [
        *((0, a, c) for a in "12" for c in "xy"),
        *((row_id, None, None) for row_id in (1, 2, 3)),
    ]


def test_column_names_are_unique_with_mixed_case_and_special_characters(spark):
    first_json = '{"ID": "a", "Total": "b", "total": "c", "in": {"total": "d"}, "x.`y z": "e", "none": {}}'
    schema = "id string, id_1_1 string, first string, second string"
    df = create_small_table(spark, [("t", "u", first_json, '{"total": "f"}')], schema)
    flat_df = flatten_all_columns(df).drop("first_text", "second_text")
    assert flat_df.first().asDict() == {
        "id": "t",
        "id_1_1": "u",
        "id_1_2": "a",
        "total": "b",
        "total_1": "c",
        "total_2": "d",
        "x.`y z": "e",
        "total_2_1": "f",
    }


def test_numbered_fields_become_rows_even_if_missing_from_schema(spark):
    text = '{"FILA02": {"v": 1.50}, "fila31": {}, "fila4": 7, "filas": {"v": 0}}'
    flat_df = flatten(
        create_small_table(spark, [(text,)], "data string"),
        {"data": DataType.fromDDL("fila1 struct<v: string>")},
    )
    assert collect_sorted_tuples(flat_df) == [(2, "1.50"), (31, None)]


def test_numbered_struct_fields_keep_their_types(spark):
    df = spark.sql(
        "SELECT named_struct('fila1', named_struct('v', 1), 'fila2', named_struct('w', true)) AS data"
    )
    assert collect_sorted_tuples(flatten(df, {})) == [(1, 1, None), (2, None, True)]


def test_values_beyond_max_depth_stay_json_and_mixed_types_get_separate_columns(spark):
    assert collect_sorted_tuples(
        flatten_json_texts(spark, '{"a": {"b": {"c": "x"}}}', max_passes=2)
    ) == [(0, '{"c":"x"}')]
    assert collect_sorted_tuples(
        flatten_json_texts(spark, '{"a": {"b": 1}}', '{"a": 2}')
    ) == [(0, None, "1"), (1, "2", None)]


def test_preserves_scalars_with_mixed_root_types_numbered_rows_and_mostly_invalid_json(
    spark,
):
    nested_values = [
        {
            "fila1": {"a": "numbered"},
            "FILA2": {"a": {"b": "deeper"}},
            "fila3": "no row",
            "total": "sibling",
        },
        [{"a": "in array"}, "bare", ["nested"]],
        {"total": ["listed"], "rare": True},
    ]
    raw_strings = ["plain words"] * 2000 + ['{"cut": ', "7", ""]
    flat_df = flatten_all_columns(
        create_small_table(
            spark,
            enumerate([*map(json.dumps, nested_values), *raw_strings]),
            "id int, data string",
        )
    )
    actual = [
        (row[0], sorted(str(cell) for cell in row[1:] if cell is not None))
        for row in flat_df.collect()
    ]
    assert sorted(actual) == sorted(
        (n, sorted(row))
        for n, value in enumerate(nested_values + raw_strings)
        for row in expansions(value)
    )


def test_too_many_dynamic_keys_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(members, "MAX_PATHS", 5)
    with pytest.raises(InputError, match="keyed by data"):
        flatten_json_texts(spark, *(json.dumps({f"key{n}": 1}) for n in range(9)))


def test_unexpected_return_fields_extend_wide_view_without_changing_existing_columns(
    spark, tmp_path
):
    clean_row = {
        "determinacion": '{"isr": {"causado": 5}}',
        "ingresos": '{"intereses": 9}',
    }
    drifted_row = {
        "determinacion": '{"intereses": 1, "causado": 2, "isr": {"recargo": [3]}}',
        "numerooperacion": "op2",
    }
    folder = write_lakehouse(
        tmp_path,
        silver_returns=[clean_row, drifted_row],
        json_files=[make_json_file_row(period({"24006": "op1", "62004": 9}))],
        field_dictionary=[
            {
                "nombre_campo": "SAT_62004",
                "tabla_origen": "silver_returns",
                "campo_origen": "intereses",
            }
        ],
        gold_returns=[{}],
    )
    flat_df = flatten_silver_returns(spark, folder)
    wide_df = spark.table("wide_silver_returns")
    assert collect_sorted_tuples(
        flat_df.select("numerooperacion", "causado", "intereses")
    ) == [("op1", "5", "9"), ("op2", None, None)]
    assert silver_lookup(spark, folder).first().valor_silver == "9"
    assert wide_df.columns[: len(flat_df.columns)] == flat_df.columns
    extra_fields = (
        wide_df.filter("numerooperacion = 'op2'").drop(*flat_df.columns).first()
    )
    assert extra_fields.asDict() == {
        "causado_1": "2",
        "intereses_1_1": "1",
        "recargo": "[3]",
    }


def test_flattens_only_columns_listed_in_field_dictionary(spark, tmp_path):
    entries = [
        ("Silver_Returns", "Ingresos"),
        ("silver_returns", "determinacion"),
        ("silver_returns", "absent"),
    ]
    entries += [("silver_absent", "x"), ("silver_taxpayers", "regimenes")]
    numbered_json = '{"fila1": {"v": 1}, "FILA02": {"v": "1"}, "fila3": {}, "filas": 3, "Ejercicio": 1, "none": null}'
    folder = write_lakehouse(
        tmp_path,
        field_dictionary=[
            {"tabla_origen": table, "campo_anidado": column}
            for table, column in entries
        ],
        silver_returns=[
            {
                "determinacion": numbered_json,
                "ingresos": '{"v": [7, 8], "a": {"V": 9}}',
            },
            {"ingresos": "[1]"},
        ],
        silver_taxpayers=[{"regimenes": [{"obligaciones": ["x", "y"]}]}, {}],
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(flatten_dictionary_columns(spark, folder))
    ] == [
        ("determinacion", "$.Ejercicio", "ejercicio_1_1", 7, 6, 1),
        ("determinacion", "$.filaN.v", "v", 7, 4, 1),
        ("determinacion", "$.filas", "filas", 7, 6, 1),
        ("ingresos", "$.a.V", "v_2", 7, 6, 1),
        ("ingresos", "$.v[]", "v_2_1", 7, 6, 2),
        ("regimenes", "$[].obligaciones[]", "obligaciones", 3, 2, 2),
    ]
    assert {"rfcdeclarante", "observaciones", "fila"} <= set(
        spark.table("unnested_silver_returns").columns
    )


def expansions(value) -> list[tuple]:
    """Flatten a value into rows, each a tuple of its non-null scalars as strings."""
    if isinstance(value, dict):
        row_keys = [
            key
            for key, row in value.items()
            if re.fullmatch(r"(?i)fila\d+", key) and isinstance(row, dict)
        ]
        children = [[{"fila": int(key[4:]), **value[key]} for key in row_keys]]
        children += [child for key, child in value.items() if key not in row_keys]
        return [
            tuple(chain(*child_rows))
            for child_rows in product(*map(expansions, children))
        ]
    if isinstance(value, list):
        return [row for element in value for row in expansions(element)] or [()]
    return (
        [()]
        if value is None
        else [(json.dumps(value) if isinstance(value, bool) else str(value),)]
    )


def parse_if_nested(text: str | None) -> dict | list | str | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return text
    return value if isinstance(value, dict | list) else text


def test_flatten_unknown_schema_matches_python_reference(spark, generated):
    expected = Counter()
    for table_name in (
        "silver_returns",
        "silver_losses",
        "silver_incentives",
        "silver_taxpayers",
    ):
        for row in generated.rows(table_name):
            parsed = {
                column: parse_if_nested(row.get(column))
                for column in (
                    "determinacion",
                    "ingresos",
                    "perdidas",
                    "anexo",
                    "estructura",
                )
            }
            expected.update(
                tuple(sorted(scalars))
                for scalars in expansions({"table": table_name} | row | parsed)
            )
    flat_df = flatten_unknown_schema(spark, generated.folder)
    assert len({name.lower() for name in flat_df.columns}) == len(flat_df.columns)
    rows = flat_df.toArrow().to_pylist()
    assert (
        Counter(
            tuple(sorted(str(value) for value in row.values() if value is not None))
            for row in rows
        )
        == expected
    )


@pytest.mark.parametrize(
    "name",
    ["", "1e3", "select", "a.b", "`", "ñ", "OBJECT<", "a\\b'", "${x}", "*", "ID", " "],
)
def test_arbitrary_field_names_become_columns(spark, name):
    flat_df = flatten_json_texts(spark, json.dumps({name: [{name: "value"}]}))
    assert flat_df.columns[1] == ("id_1_1" if name == "ID" else name.lower())
    assert collect_sorted_tuples(flat_df) == [(0, "value")]


@pytest.mark.parametrize(
    "shape", ["struct<a: string>", "struct<fila1: struct<a: string>>"]
)
def test_json_exceeding_parser_limits_raises_but_malformed_json_returns_nulls(
    spark, shape
):
    def flatten_and_collect(text: str) -> list[tuple]:
        df = create_small_table(spark, [(text,)], "data string").toDF("my.data")
        return collect_sorted_tuples(
            flatten(df, {"my.data": DataType.fromDDL(shape)}).select("a")
        )

    # The deeply nested JSON and its truncated copy are synthetic test data.
    nested_json = f'{{"a": 1, "b": {"[" * 1500}{"]" * 1500}}}'
    assert flatten_and_collect(nested_json[:-1]) == [(None,)]
    with pytest.raises(
        Exception, match="3015 bytes in column `my.data` is JSON, but too large"
    ):
        flatten_and_collect(nested_json)
