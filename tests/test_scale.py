"""Tests for the operators that replace windows, self-joins and all-pairs joins, and for the main physical plans."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cotejo import GoldTable, Layout, scaling
from cotejo.operators import cells
from cotejo.operators.agreement import count_verdicts
from cotejo.operators.chains import find_roots
from cotejo.operators.relational import create_small_table
from cotejo.plans.dictionary import map_fields
from cotejo.plans.gold import gold_lookup
from cotejo.plans.silver import three_way_values
from tests.builders import DEFAULTS, make_json_file_row, period, write_lakehouse
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples


def test_find_roots_handles_long_broken_and_cyclic_chains(spark):
    long_chain = [("a", node, node - 1 if node else None) for node in range(300)]
    broken_chain = [("b", 1, 0), ("b", 2, 1), ("b", 3, 1)]
    cyclic_chain = [("c", 1, 1), ("c", 2, 3), ("c", 3, 4), ("c", 4, 2), ("c", 5, 4)]
    roots_df = find_roots(
        create_small_table(
            spark,
            long_chain + broken_chain + cyclic_chain,
            "owner string, node int, link int",
        ),
        ["owner"],
    )
    assert collect_sorted_tuples(roots_df) == [
        *(("a", node, 0, node, False) for node in range(300)),
        *[("b", 1, 1, 0, True), ("b", 2, 1, 1, True), ("b", 3, 1, 1, True)],
        *(("c", node, None, None, None) for node in range(1, 6)),
    ]


def test_counts_hot_key_pairs_without_materializing_them(spark):
    n_rows = 100_000
    hot_key_df = spark.range(n_rows).withColumn("key", lit("hot"))
    left_df = hot_key_df.selectExpr("key", "array(string(id)) AS left_values")
    right_df = hot_key_df.selectExpr(
        "key", "1 AS rule", "array(concat(id, IF(id < 30, '.0', ''))) AS right_values"
    )
    rules_df = create_small_table(
        spark, [(1, 0, 0)], "rule int, left_at int, right_at int"
    )
    (counts,) = count_verdicts(left_df, right_df, ["key"], rules_df, "rule").collect()
    assert (counts.n_igual, counts.n_formato, counts.n_diferente) == (
        n_rows - 30,
        30,
        n_rows**2 - n_rows,
    )


def test_numbers_within_tolerance_match_across_bucket_boundaries(spark):
    def make_values_df(column_name: str, *values: str):
        return create_small_table(
            spark,
            [("key", 1, [value]) for value in values],
            f"key string, rule int, {column_name} array<string>",
        )

    rules_df = create_small_table(
        spark, [(1, 0, 0)], "rule int, left_at int, right_at int"
    )
    left_df = make_values_df("left_values", "4.9e-10", "-1e-11", "nan")
    right_df = make_values_df("right_values", "5.1e-10", "0", " ")
    (counts,) = count_verdicts(left_df, right_df, ["key"], rules_df, "rule").collect()
    assert (counts.n_igual, counts.n_formato, counts.n_diferente) == (1, 2, 6)


@pytest.fixture
def one_hot_declaration(tmp_path):
    """Write a skewed lakehouse where one declaration accounts for a third of the files and of the gold rows."""
    declarations = ["hot" if index % 3 == 0 else f"d{index}" for index in range(6000)]
    return write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                period({"62004": Random(index).random()}, declaration),
                file_name=f"{index}.json",
            )
            for index, declaration in enumerate(declarations)
        ],
        gold_returns=[
            {"identificadordeclaracion": declaration, "sat_62004": 1}
            for declaration in declarations
        ],
        field_dictionary=[{"nombre_campo": "SAT_62004"}],
    )


def test_hot_key_uses_skew_join_without_duplicating_rows(
    spark, settings, one_hot_declaration
):
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    lookup_df = gold_lookup(spark, one_hot_declaration)
    assert [row.valor_oro for row in lookup_df.collect()] == ["1"] * 6000
    assert "skew=true" in get_executed_plan(lookup_df)


def test_gold_lookup_prunes_unmapped_columns(spark, one_hot_declaration):
    plan = get_executed_plan(gold_lookup(spark, one_hot_declaration))
    (gold_scan,) = re.findall(r"ReadSchema: struct<(rfc.*)>", plan)
    assert re.findall(r"sat_\w+", gold_scan) == ["sat_62004"]
    assert len(re.findall(r"\) SortMergeJoin", plan)) == 1


def test_dictionary_is_broadcast_only_within_size_limit(spark, awkward, monkeypatch):
    assert "SortMergeJoin" not in get_executed_plan(map_fields(spark, awkward.folder))
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", 0)
    shuffled_df = gold_lookup(spark, awkward.folder)
    assert_same_rows(shuffled_df, awkward.result("gold_lookup"))
    assert "BroadcastHashJoin" not in get_executed_plan(shuffled_df)


def test_large_tables_are_parsed_without_repartitioning(spark, awkward, monkeypatch):
    monkeypatch.setattr(scaling, "ROW_GROUP_BYTES", 1)
    assert "RoundRobinPartitioning" not in get_executed_plan(
        map_fields(spark, awkward.folder)
    )


def test_results_are_unchanged_when_tables_share_and_span_pages(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(cells, "PAGE_SLOTS", 3)
    assert_same_rows(
        three_way_values(spark, awkward.folder), awkward.result("three_way_values")
    )


def test_gold_lookup_handles_wide_table(spark, tmp_path):
    keys = range(600)
    folder = write_lakehouse(
        tmp_path,
        json_files=[make_json_file_row(period({str(key): key for key in keys}))],
        field_dictionary=[
            {"nombre_campo": f"SAT_{key}", "nombre_tabla": "wide"} for key in keys
        ],
    )
    pq.write_table(
        pa.Table.from_pylist([DEFAULTS | {f"sat_{key}": key for key in keys}]),
        tmp_path / "wide.parquet",
    )
    lookup_df = gold_lookup(spark, Layout(folder, gold=[GoldTable("wide")]))
    assert lookup_df.filter("valor_json = valor_oro").count() == len(keys)
