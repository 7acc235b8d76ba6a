"""Tests for the LLM queries: reference SQL and held-out accuracy on generated tables, plus empty inputs."""

import pyarrow.parquet as pq
import pytest

from cotejo.llm import queries, statements
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.warc_round_trip, statements.ARCHIVED_PAGES, id="archives"),
        pytest.param(
            queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS, id="search"
        ),
        pytest.param(
            queries.near_duplicate_documents,
            statements.NEAR_DUPLICATE_GROUPS,
            id="duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, generated, query, statement):
    assert_same_rows(query(spark, generated.folder), generated.run(statement))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_is_accurate_on_held_out_labels(spark, data_root, query, label):
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pandas()
    scores = query(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(labels)
    is_correct = held_out.predicted == held_out[label]
    assert is_correct.mean() > 0.97
    assert is_correct.groupby(held_out[label]).mean().min() > 0.85


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, generated
):
    expected = generated.run(
        """SELECT doc_id, EXISTS (SELECT 1 FROM benchmark b WHERE contains(d.text, b.text)) AS contaminated
           FROM documents d"""
    )
    assert_same_rows(
        queries.benchmark_contamination(spark, generated.folder).select(
            expected.column_names
        ),
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.personal_data_spans,
        queries.nearest_embeddings,
        queries.near_duplicate_documents,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.passage_deduplication,
        queries.language_model_scores,
        queries.packed_sequences,
        queries.benchmark_contamination,
    ],
)
def test_empty_tables_produce_empty_result(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []
