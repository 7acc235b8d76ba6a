"""Tests that the data shuffled and stored by the validations is compact and lossless."""

import re
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from cotejo import scaling
from cotejo.operators import gold, melt
from cotejo.operators.cells import CellIndex, ReferencedColumns
from cotejo.operators.relational import create_small_table
from cotejo.plans import silver, stages
from cotejo.sources.lakehouse import Lakehouse
from tests.builders import make_json_file_row, period, write_lakehouse
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples

# Synthetic strings built from characters that have special meaning in the packed encoding.
EDGE_CASE_STRINGS = [
    None,
    *(
        "".join(chars)
        for length in range(3)
        for chars in product("\0\1\2\x030nvñ", repeat=length)
    ),
]


def attach_index_to_requests(index: CellIndex, df):
    requests_df = df.selectExpr(
        "key", "string(NULL) AS valor_pivote", "0 AS slot"
    ).distinct()
    return index.attach(requests_df, col("valor_pivote"))


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the executed plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_executed_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_index_row_deduplicates_shared_ids(spark):
    column_names = [f"c{i}" for i in range(30)]
    execution_id = "e" * 36
    df = spark.range(1).selectExpr(
        "id AS key",
        f"'{execution_id}' AS execution",
        *(f"7 AS {name}" for name in column_names),
    )
    index = CellIndex(
        "cells",
        {"t": df},
        {"key": "key"},
        ReferencedColumns(frozenset(column_names), frozenset()),
        ["execution"],
    )
    (cells,) = attach_index_to_requests(index, df).selectExpr("string(cells)").first()
    assert cells.count(execution_id) == 1 and len(cells) < 150


def test_index_selects_minimum_cell_with_special_characters(spark):
    cells = [
        (value, execution_id)
        for value in EDGE_CASE_STRINGS
        for execution_id in (None, "", "\0", "\1")
    ]
    pairs = [
        (cell, cells[(i + offset) % len(cells)])
        for i, cell in enumerate(cells)
        for offset in (1, 3, 37)
    ]
    rows = [(key, *cell) for key, pair in enumerate(pairs) for cell in pair]
    df = create_small_table(spark, rows, "key int, c string, execution string")
    index = CellIndex(
        "cells",
        {"t": df},
        {"key": "key"},
        ReferencedColumns(frozenset("c"), frozenset()),
        ["execution"],
    )
    result_df = attach_index_to_requests(index, df).withColumn(
        "cell", index.cell("slot")
    )
    assert collect_sorted_tuples(
        result_df.select("key", index.read("cell"), index.read("cell", "execution"))
    ) == [
        (key, *min(pair, key=lambda cell: [(text is not None, text) for text in cell]))
        for key, pair in enumerate(pairs)
    ]


def test_verdicts_by_path_avoids_shuffling_paths_per_declaration(spark, awkward):
    shuffles = get_shuffled_columns(silver.verdicts_by_path(spark, awkward.folder))
    assert shuffles and not any(
        {"iddeclaracion", "ruta_json_precarga"} <= columns for columns in shuffles
    )


def test_three_way_join_avoids_shuffling_unpacked_entries(spark, awkward):
    shuffles = get_shuffled_columns(silver.three_way_values(spark, awkward.folder))
    assert shuffles and not any("entries" in columns for columns in shuffles)


def test_packing_records_preserves_fields(spark):
    entries = [
        (key, value) for key in EDGE_CASE_STRINGS[:12] for value in EDGE_CASE_STRINGS
    ]
    rows = [
        (1, None, entries),
        (0, "items", [None, ("1", "2")]),
        (0, None, []),
        (0, None, None),
    ]
    records_df = spark.createDataFrame(
        rows, f"n_attributes int, nombre_array string, entries {melt.ENTRIES_SCHEMA}"
    )
    assert collect_sorted_tuples(
        melt.to_fields(melt.pack_records(records_df))
    ) == collect_sorted_tuples(melt.to_fields(records_df))


def write_declarations(folder: Path, declaration_ids: list[str]) -> str:
    """Write a lakehouse with one JSON file per item in `declaration_ids`.

    Each ID is also used as the operation number. The single mapped field has the same value in all layers.
    """
    distinct_ids = sorted(set(declaration_ids))
    return write_lakehouse(
        folder,
        json_files=[
            make_json_file_row(
                period({"24006": declaration_id, "62004": 7}, declaration_id),
                file_name=f"{i}.json",
            )
            for i, declaration_id in enumerate(declaration_ids)
        ],
        field_dictionary=[
            {
                "nombre_campo": "SAT_62004",
                "tabla_origen": "silver_returns",
                "campo_origen": "total_2_1",
            }
        ],
        gold_returns=[
            {"identificadordeclaracion": declaration_id, "sat_62004": 7}
            for declaration_id in distinct_ids
        ],
        silver_returns=[
            {"numerooperacion": declaration_id, "ingresos": '{"total": 7}'}
            for declaration_id in distinct_ids
        ],
    )


def test_hot_declaration_key_triggers_skew_join_in_silver_and_gold(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    values_df = silver.three_way_values(
        spark, write_declarations(tmp_path, ["hot"] * 3000 + ["cold"])
    )
    assert [
        (row.valor_silver_descarga, row.valor_oro_precarga)
        for row in values_df.collect()
    ] == [("7", "7")] * 3001
    skew_join_keys = re.findall(
        r"\) SortMergeJoin\(skew=true\).*\nLeft keys (.*)", get_executed_plan(values_df)
    )
    assert sum("_pivot_value" in keys for keys in skew_join_keys) == 2


@pytest.mark.parametrize(
    ("key", "size", "expected"),
    [
        ("id", "1", False),
        ("IF(id < 500, NULL, id)", "1", True),
        ("0", "1", True),
        ("id", "IF(id = 0, 900, 1)", True),
    ],
)
def test_detects_skew_from_row_count_or_row_size(spark, key, size, expected):
    df = spark.range(1000).selectExpr(f"{key} AS key", f"{size} AS size")
    assert scaling.is_skewed(df, ["key"], col("size")) is expected


def test_execution_ids_are_shuffled_per_declaration_and_not_per_table(spark):
    field_rows = [("d1", "A"), ("d1", "b"), ("d2", "a"), ("d3", "a")]
    fields_df = create_small_table(
        spark, field_rows, "iddeclaracion string, tabla_real string"
    )
    rows_by_table = {
        "a": [("d1", "e", "2"), ("d1", None, None)],
        "b": [("d1", "e", "2")],
        "c": [("d1", "e", "1"), ("d2", "e", "1")],
    }
    schema = "identificadordeclaracion string, idejecucionprecarga string, idejecucionnpsi string"
    gold_tables = {
        name: create_small_table(spark, rows, schema)
        for name, rows in rows_by_table.items()
    }
    execution_ids_df = gold.resolve_execution_ids(
        fields_df.withColumn("tipo_registro", lit("ORIGINAL")).repartition(2),
        gold_tables,
    )
    assert collect_sorted_tuples(execution_ids_df) == [
        ("d1", "e", "2", 2),
        ("d2", None, None, 0),
        ("d3", None, None, 0),
    ]
    shuffles = get_shuffled_columns(execution_ids_df)
    assert shuffles and not any("tabla" in columns for columns in shuffles)


def test_large_table_is_filtered_to_requested_downloads_before_shuffle(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic notes of random hex digits inflate the table size.
    notes = [Random(seed).randbytes(1500).hex() for seed in range(6000)]
    downloads = [
        {"id_ejecucion": f"Run{i}", "observaciones": note}
        for i, note in enumerate(notes)
    ]
    lakehouse = Lakehouse(spark, write_lakehouse(tmp_path, silver_returns=downloads))
    requests_df = create_small_table(
        spark,
        [("AAA", "op1", "run7")] * 2,
        "rfc string, numerooperacion string, id_norm string",
    )
    flattened_df = stages.flatten_silver_table(lakehouse, "silver_returns", requests_df)
    assert [row.observaciones for row in flattened_df.collect()] == [notes[7]]
    plan = get_executed_plan(flattened_df)
    assert (
        max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan))) < 10
    )
    assert "RoundRobinPartitioning" not in plan


@pytest.mark.parametrize("n_words", [1, 1 << 10])
def test_prefilter_matches_semi_join_regardless_of_filter_saturation(
    spark, monkeypatch, n_words
):
    monkeypatch.setattr(scaling, "FILTER_WORDS", n_words)
    df = spark.range(3000).selectExpr(
        "id % 2 AS `a.b`", "string(nullif(id % 500, 0)) AS key", "id % 3 AS part"
    )
    keys_df = spark.range(900).selectExpr(
        "id % 2 AS part", "string(nullif(id % 300, 0)) AS key"
    )
    expected_df = df.join(keys_df, ["key", "part"], "left_semi").select(
        "`a.b`", "key", "part"
    )
    assert (
        collect_sorted_tuples(scaling.sift_matching(df, keys_df))
        == collect_sorted_tuples(expected_df)
        != []
    )


def test_prefiltering_silver_tables_preserves_results(spark, awkward, monkeypatch):
    monkeypatch.setattr(scaling, "SIFT_ABOVE_BYTES", 0)
    assert_same_rows(
        silver.three_way_values(spark, awkward.folder),
        awkward.result("three_way_values"),
    )
