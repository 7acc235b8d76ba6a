"""Tests for the ML models, evaluated on held-out rows and injected errors."""

import logging
from random import Random

import pandas as pd
import pytest

from cotejo.learning.anomalies import amount_anomaly_scores, score_amounts
from cotejo.learning.patterns import cluster_failure_patterns, cluster_patterns
from cotejo.learning.risk import mismatch_risk_model, score_risk
from cotejo.operators.relational import create_small_table
from tests.builders import write_lakehouse

EXAMPLE_SCHEMA = "id int, traits array<int>, label boolean, is_test boolean"


def compute_roc_auc(scored_pdf: pd.DataFrame) -> float:
    n_positive = scored_pdf.label.sum()
    return (
        (
            scored_pdf.risk.rank()[scored_pdf.label].sum()
            - n_positive * (n_positive + 1) / 2
        )
        / n_positive
        / (len(scored_pdf) - n_positive)
    )


def test_risk_model_meets_auc_threshold_on_test_set(spark, data_root, caplog):
    with caplog.at_level(logging.INFO, "cotejo"):
        scored_pdf = mismatch_risk_model(spark, data_root / "sf0.1").toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert (
        scored_pdf.is_test == scored_pdf.iddeclaracion.str[-1].isin(list("0123"))
    ).all()
    auc = compute_roc_auc(scored_pdf[scored_pdf.is_test])
    assert auc >= 0.7
    assert float(caplog.messages[-1].split()[-1]) == pytest.approx(auc, abs=0.01)


def test_every_compared_declaration_is_labelled(spark, awkward):
    mismatched_ids = {row["iddeclaracion"] for row in awkward.rows("gold_differences")}
    expected = {
        (row["iddeclaracion"], row["iddeclaracion"] in mismatched_ids)
        for row in awkward.rows("compare_json_gold")
    }
    labelled_df = mismatch_risk_model(spark, awkward.folder).select(
        "iddeclaracion", "label"
    )
    assert sorted(labelled_df.collect()) == sorted(expected)


def test_held_out_labels_do_not_leak_into_risk_scores(spark):
    def compute_risk_scores(flipped: bool) -> list[float]:
        rows = [
            (n, [n % 5], (n % 5 < 2 or n % 7 == 0) != (flipped and n < 20), n < 20)
            for n in range(100)
        ]
        scored_df, _ = score_risk(create_small_table(spark, rows, EXAMPLE_SCHEMA))
        return [row.risk for row in scored_df.orderBy("id").collect()]

    assert compute_risk_scores(flipped=False) == compute_risk_scores(flipped=True)


@pytest.mark.parametrize(
    ("training_labels", "risk"), [([], 0.5), ([True], 1.0), ([False, False], 0.0)]
)
def test_risk_is_constant_for_empty_or_single_class_training_set(
    spark, training_labels, risk
):
    rows = [
        (0, [1], True, True),
        *((1, [2], label, False) for label in training_labels),
    ]
    scored_df, auc = score_risk(create_small_table(spark, rows, EXAMPLE_SCHEMA))
    assert ({row.risk for row in scored_df.collect()}, auc) == ({risk}, None)


def test_failure_clusters_meet_explained_variance_threshold(spark, tables):
    clustered_pdf = cluster_failure_patterns(spark, tables.folder).toPandas()
    failed_keys = (
        tables.result("gold_differences").to_pandas().groupby("iddeclaracion").clave
    )
    assert dict(zip(clustered_pdf.iddeclaracion, clustered_pdf.claves)) == {
        declaration_id: ",".join(sorted(set(keys)))
        for declaration_id, keys in failed_keys
    }
    assert clustered_pdf.cluster_id.between(0, 7).all()
    assert (clustered_pdf.groupby("claves").cluster_id.nunique() == 1).all()
    assert (
        clustered_pdf.groupby("cluster_id").claves.transform("size")
        == clustered_pdf.cluster_size
    ).all()
    features = clustered_pdf.claves.str.get_dummies(",")
    squared_errors = (
        features - features.groupby(clustered_pdf.cluster_id).transform("mean")
    ) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.8 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_assigns_one_cluster_per_pattern_when_k_equals_pattern_count(spark):
    patterns_df = create_small_table(
        spark,
        [(["a"], 1000), (["a", "b"], 1), (["a,b"], 1)],
        "keys array<string>, weight long",
    )
    assert sorted(
        row.cluster_id for row in cluster_patterns(patterns_df, 3).collect()
    ) == [0, 1, 2]


def test_detects_and_attributes_injected_errors_regardless_of_company_size(spark):
    rng, rows = Random(0), []
    for index in range(2000):
        sales = 10 ** rng.uniform(4, 9)
        costs = sales * rng.uniform(0.3, 0.8)
        row = {
            "sales": sales,
            "costs": costs,
            "profit": sales - costs,
            "tax": 0.3 * (sales - costs),
            "ratio": costs / sales,
        }
        corrupted_column = (
            rng.choice(["profit", "tax", "ratio"]) if index % 20 == 0 else None
        )
        original_value = row.get(corrupted_column)
        if corrupted_column:
            row[corrupted_column] *= (
                rng.choice([-1, 100]) if corrupted_column != "ratio" else 100
            )
        rows.append((corrupted_column, original_value, *row.values()))
    rows.append((None, None, None, 0.0, 0.0, None, 0.0))
    columns = ["sales", "costs", "profit", "tax", "ratio"]
    amounts_df = create_small_table(
        spark,
        rows,
        "planted string, truth double, "
        + ", ".join(f"{name} double" for name in columns),
    )
    scored_pdf = score_amounts(amounts_df.repartition(3), columns).toPandas()

    assert (scored_pdf.is_anomaly == scored_pdf.planted.notna()).all()
    anomalies_pdf = scored_pdf[scored_pdf.is_anomaly]
    assert (anomalies_pdf.suspect_column == anomalies_pdf.planted).mean() >= 0.9
    tax_anomalies_pdf = anomalies_pdf[anomalies_pdf.planted == "tax"]
    assert (
        tax_anomalies_pdf.expected_value / tax_anomalies_pdf.truth
    ).median() == pytest.approx(1, abs=0.05)


def test_flags_gold_rows_with_inconsistent_totals(spark, generated):
    returns_pdf = generated.result("gold_returns").to_pandas()
    component_sums = returns_pdf[["sat_62001", "sat_62002", "sat_62003"]].sum(axis=1)
    inconsistent_ids = set(
        returns_pdf.identificadordeclaracion[
            (component_sums / returns_pdf.sat_62004 - 1).abs() > 0.2
        ].dropna()
    )
    scored_pdf = amount_anomaly_scores(spark, generated.folder).toPandas()
    assert len(scored_pdf) == len(returns_pdf)
    assert inconsistent_ids and inconsistent_ids <= set(
        scored_pdf.identificadordeclaracion[scored_pdf.is_anomaly]
    )
    assert scored_pdf.is_anomaly.mean() < 0.15


@pytest.mark.parametrize("rows", [[], [{}], [{"sat_62004": 5}] * 3])
def test_empty_or_constant_input_has_no_anomalies(spark, tmp_path, rows):
    scored_rows = amount_anomaly_scores(
        spark, write_lakehouse(tmp_path, gold_returns=rows)
    ).collect()
    assert [row.is_anomaly for row in scored_rows] == [False] * len(rows)
