"""Tests for backfilling gold from silver, rebuilding documents from gold, and matching orphan records."""

import json
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from cotejo import Layout
from cotejo.functions.text import lossless_cast_text
from cotejo.jobs.recovery import backfill_gold_from_silver, rebuild_documents_from_gold
from cotejo.operators.relational import create_small_table
from cotejo.operators.similarity import find_best_matches
from cotejo.plans.documents import extract_document_fields
from tests.builders import (
    make_timestamp,
    entries,
    make_json_file_row,
    period,
    get_spark_schema,
    write_lakehouse,
)
from tests.support import assert_same_rows, evaluate, collect_sorted_tuples


@pytest.mark.parametrize(
    ("spark_type", "fitting", "unfit"),
    [
        (
            "int",
            {"007": "7", "-7.00": "-7", "1.5E+2": "150", "1200e-2": "12", "0e999": "0"},
            ["7.5", "7,000", "3e9", "1d"],
        ),
        (
            "decimal(6,2)",
            {".5": "0.50", "+5.": "5.00", "1.250": "1.25"},
            ["1.255", "10000", "1e-99", "1." + "0" * 50 + "1"],
        ),
        (
            "date",
            {"2024-02-29": "2024-02-29"},
            ["2023-02-29", "2024-2-9", "2024-02-29T00:00"],
        ),
    ],
)
def test_lossless_cast_accepts_only_exactly_representable_values(
    spark, spark_type, fitting, unfit
):
    actual = evaluate(
        spark, lossless_cast_text(col("text"), spark_type), text=[*fitting, *unfit]
    )
    assert actual == [*fitting.values(), *[None] * len(unfit)]


def test_backfill_matches_sql_reference(spark, tables):
    expected = tables.result("recoverable_values")
    backfill_df = backfill_gold_from_silver(spark, tables.folder).withColumn(
        "has_source", expr("status != 'NO_SOURCE'")
    )
    assert_same_rows(backfill_df.select(expected.column_names), expected)


def test_backfill_stages_values_with_gold_schema_and_quarantines_rejects(
    spark, tmp_path
):
    source_fields = {
        "61002": "fechapresentacion",
        "62004": "total",
        "64001": "causado",
        "64002": "coeficiente",
        "64006": "none",
    }
    dictionary = [
        {
            "nombre_campo": f"SAT_{key}",
            "tabla_origen": "silver_returns",
            "campo_origen": name,
        }
        for key, name in source_fields.items()
    ]
    losses_mapping = {"nombre_tabla": "gold_losses", "tabla_origen": "silver_losses"}
    dictionary += [
        losses_mapping | {"nombre_campo": f"SAT_{key}", "campo_origen": name}
        for key, name in (("0412001", "anioPerdida"), ("71001", "factor"))
    ]
    loss_item = {"Campos": entries({"0412001": 2021, "71001": 1})}
    latest_row = {
        "determinacion": '{"total": "7.5", "causado": " nan", "coeficiente": " 0.5"}',
        "fechapresentacion": "2025-03-01",
    }
    folder = write_lakehouse(
        tmp_path,
        json_files=[
            make_json_file_row(
                period(
                    {"24006": "op1", **dict.fromkeys(source_fields, 1)},
                    Losses=[loss_item],
                ),
                period({"62004": 1}, "misfiled"),
            )
        ],
        field_dictionary=dictionary,
        pivot_keys=[{"nombre_array": "Losses", "clave_pivote": "0412001"}],
        gold_returns=[{"identificadordeclaracion": "misfiled", "rfc": "aaa"}],
        silver_returns=[
            {"determinacion": '{"total": 1}'},
            latest_row | {"id_ejecucion": "later", "fecha_carga": make_timestamp(1)},
        ],
        silver_losses=[
            {
                "perdidas": json.dumps(
                    {
                        f"fila{n}": {"anioPerdida": 2020 + n, "factor": 5 * n}
                        for n in (1, 2)
                    }
                )
            }
        ],
    )
    backfill_df = backfill_gold_from_silver(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        backfill_df.select("gold_column", "valor_oro", "status")
    ) == [
        ("sat_0412001", "2021", "FILLED"),
        ("sat_61002", "2025-03-01", "FILLED"),
        ("sat_62004", None, "REJECTED"),
        ("sat_64001", None, "EMPTY"),
        ("sat_64002", "0.5000", "FILLED"),
        ("sat_64006", None, "NO_SOURCE"),
        ("sat_71001", "5", "FILLED"),
    ]
    returns_df, losses_df = (
        spark.read.parquet(f"{tmp_path}/out/staging/{name}")
        for name in ("gold_returns", "gold_losses")
    )
    assert returns_df.schema == get_spark_schema("gold_returns")
    assert collect_sorted_tuples(
        returns_df.select("rfc", "sat_61002", "sat_62004", "sat_64002")
    ) == [("AAA", date(2025, 3, 1), None, Decimal("0.5"))]
    assert collect_sorted_tuples(
        losses_df.select("identificadordeclaracion", "sat_0412001", "sat_71001")
    ) == [("d1", "2021", 5)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("valor_silver")
    ) == [("7.5",)]


def test_rebuilt_documents_round_trip_through_melt(spark, generated, tmp_path):
    written_fields = rebuild_documents_from_gold(
        spark, generated.folder, str(tmp_path)
    ).toArrow()
    melted_df = extract_document_fields(
        spark, Layout(generated.folder, documents_folder=str(tmp_path))
    )
    assert written_fields.num_rows
    assert_same_rows(
        melted_df.select(written_fields.column_names).distinct(), written_fields
    )


def test_best_matches_equal_brute_force_jaccard_search(spark):
    rng = Random(0)
    left, right = (
        {key: {0, *rng.sample(range(14), rng.randint(0, 7))} for key in range(80)}
        for _ in range(2)
    )
    expected = []
    for key, left_set in left.items():
        neg_similarity, right_key = min(
            (-len(left_set & right_set) / len(left_set | right_set), right_key)
            for right_key, right_set in right.items()
        )
        expected += (
            [(key, right_key, -neg_similarity)] if -neg_similarity >= 0.6 else []
        )
    input_dfs = (
        create_small_table(
            spark, [(key, n) for key in sets for n in sets[key]], "key int, element int"
        )
        for sets in (left, right)
    )
    assert (
        collect_sorted_tuples(find_best_matches(*input_dfs, Fraction(3, 5))) == expected
    )
