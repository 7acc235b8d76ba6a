"""Tests for sampling and sketch-based estimates against exact results."""

from collections import Counter, defaultdict
from math import ceil, floor
from random import Random

import pyarrow.parquet as pq
import pytest

from cotejo.jobs.spot_check import sampled_mismatch_rate
from cotejo.layout import ANNUAL_SILVER
from cotejo.plans.documents import approx_field_cardinality
from cotejo.plans.findings import approx_difference_quantiles
from cotejo.plans.history import approx_heavy_taxpayers
from tests.builders import make_arrow_table, write_lakehouse
from tests.support import SqlResults, collect_sorted_tuples


def test_distinct_counts_are_within_five_percent(spark, tables):
    estimates = {
        row.clave: row
        for row in approx_field_cardinality(spark, tables.folder).collect()
    }
    exact = tables.rows("exact_field_cardinality")
    assert len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["clave"]]
        assert estimate.n_fields == row["n_fields"]
        assert estimate.approx_values == pytest.approx(row["n_values"], rel=0.05)
        assert estimate.approx_taxpayers == pytest.approx(row["n_taxpayers"], rel=0.05)


def test_difference_quantiles_are_within_rank_error_tolerance(spark, tables):
    abs_diffs = defaultdict(list)
    for row in tables.rows("gold_differences"):
        if None not in (row["amount_json"], row["amount_oro"]):
            abs_diffs[row["clave"]].append(
                float(abs(row["amount_json"] - row["amount_oro"]))
            )
    estimates = approx_difference_quantiles(spark, tables.folder).collect()
    assert {row.clave for row in estimates} == set(abs_diffs)
    for row in estimates:
        exact = sorted(abs_diffs[row.clave])
        assert (row.n_gaps, row.max_gap) == (len(exact), exact[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(floor((quantile - 0.005) * len(exact)), 1)
            max_rank = ceil((quantile + 0.005) * len(exact))
            assert estimate in exact[min_rank - 1 : max_rank]


def assert_heavy_hitter_estimates(spark, tables: SqlResults) -> None:
    estimates = approx_heavy_taxpayers(spark, tables.folder).collect()
    for table in ANNUAL_SILVER:
        exact = Counter(
            tables.result(table.name)["rfcdeclarante"].drop_null().to_pylist()
        )
        heavy_hitters, total = [
            row for row in estimates if row.tabla == table.name
        ], exact.total()
        assert {row.rfcdeclarante for row in heavy_hitters} >= {
            tax_id for tax_id, n in exact.items() if n >= 0.01 * total
        }
        for row in heavy_hitters:
            assert row.n_rows == total
            assert (
                abs(row.approx_rows - exact[row.rfcdeclarante])
                <= 0.005 * row.n_rows
                <= exact[row.rfcdeclarante]
            )


def test_finds_all_heavy_hitter_taxpayers(spark, tables):
    assert_heavy_hitter_estimates(spark, tables)


def test_finds_heavy_hitters_when_merging_saturated_sketches(
    spark, settings, tmp_path, monkeypatch
):
    taxpayers = (
        ["heavy"] * 610 + ["light"] * 290 + [f"single{i}" for i in range(60_000)]
    )
    Random(0).shuffle(taxpayers)
    folder = write_lakehouse(tmp_path)
    losses = make_arrow_table(
        "silver_losses", [{"rfcdeclarante": t} for t in taxpayers]
    )
    pq.write_table(losses, tmp_path / "silver_losses.parquet", row_group_size=6000)
    settings({"spark.sql.files.maxPartitionBytes": "40k"})
    monkeypatch.setattr("cotejo.plans.history._SKETCHES_PER_MERGE", 3)
    assert_heavy_hitter_estimates(spark, SqlResults(folder))


@pytest.mark.parametrize("sample_size", [3, 200])
def test_mismatch_rate_is_computed_from_sampled_files(
    spark, generated, tmp_path, sample_size
):
    path = str(tmp_path / "verdicts")
    rates_df = sampled_mismatch_rate(
        spark, generated.folder, sample_size, verdicts_path=path
    )
    mismatched = {row["archivo_json"] for row in generated.rows("gold_differences")}
    population = defaultdict(set)
    sampled = defaultdict(set)
    for row in generated.rows("run_files"):
        population[row["id_ejecucion"]].add(row["archivo_json"])
    for row in spark.read.parquet(path).collect():
        assert row.faulty == (row.archivo_json in mismatched)
        assert row.archivo_json in population[row.id_ejecucion]
        sampled[row.id_ejecucion].add(row.archivo_json)
    assert collect_sorted_tuples(rates_df) == [
        (
            run,
            len(files),
            min(sample_size, len(files)),
            len(sampled[run] & mismatched) / min(sample_size, len(files)),
        )
        for run, files in sorted(population.items())
    ]
