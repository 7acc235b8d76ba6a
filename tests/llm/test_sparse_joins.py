"""Tests for Bloom filter joins against regular joins, and for operators with broadcasting disabled."""

import pytest

from cotejo import scaling
from cotejo.llm import queries, sparse_joins, statements
from cotejo.llm.corpus import join_findings, text_hash
from cotejo.llm.near_duplicates import drop_near_duplicates
from cotejo.llm.passages import remove_repeated_passages
from cotejo.llm.sparse_joins import join_sparse, split_by_possible_match
from cotejo.storage import materialize
from tests.llm.samples import make_corpus_df, text
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", -1)


@pytest.mark.parametrize("n_words", [2, 1 << 20])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_at_any_filter_saturation(
    spark, monkeypatch, how, n_words
):
    monkeypatch.setattr(sparse_joins, "_FILTER_WORDS", n_words)
    left_df = spark.range(600).selectExpr(
        "id AS own", "nullif(id % 300 - 100, 0) AS key"
    )
    right_df = spark.range(60).selectExpr(
        "nullif(id % 50 * 7 - 70, 0) AS key", "id AS theirs"
    )
    assert collect_sorted_tuples(
        join_sparse(left_df, right_df, "key", how)
    ) == collect_sorted_tuples(left_df.join(right_df, "key", how))


def test_bloom_filter_false_positive_rate_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(sparse_joins, "_FILTER_WORDS", 1 << 10)
    unmatched_df = spark.range(100_000, 200_000)
    assert split_by_possible_match(unmatched_df, spark.range(0), "id")[0].count() == 0
    assert (
        split_by_possible_match(unmatched_df, spark.range(5_000), "id")[0].count()
        < 2_000
    )
    assert (
        split_by_possible_match(unmatched_df, spark.range(20_000), "id")[0].count()
        < 25_000
    )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        split_by_possible_match(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


def test_join_findings_handles_null_and_duplicate_ids(spark):
    docs_df = make_corpus_df(
        spark,
        [(None, "hit"), (None, "miss"), (1, "hit"), (1, "hit"), (1, "miss"), (2, None)],
    )
    findings_df = materialize(
        docs_df.filter("text = 'hit'").select("doc_id", text_hash()).distinct(),
        "findings",
    )
    flagged_df = join_findings(docs_df, findings_df).selectExpr(
        "doc.*", "finding IS NOT NULL"
    )
    assert collect_sorted_tuples(flagged_df) == collect_sorted_tuples(
        docs_df.selectExpr("*", "text <=> 'hit'")
    )


def test_drops_near_duplicates_with_int32_ids(spark):
    shared = text("same", 40)
    docs_df = make_corpus_df(
        spark, [(2, shared), (2, shared), (3, shared + " x"), (4, None), (None, shared)]
    )
    docs_df = docs_df.withColumn("doc_id", docs_df["doc_id"].cast("int"))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (None, shared),
        (2, shared),
        (4, None),
    ]


def test_removes_repeated_passages(spark):
    shared = text("shared", 80)
    other = text("other", 80)
    docs_df = make_corpus_df(
        spark, [(1, shared), (2, f"own {shared}"), (3, other), (None, None)]
    )
    deduped_df = remove_repeated_passages(docs_df).select(
        "doc_id", "source_doc_ids", "text"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (None, [], None),
        (1, [], shared),
        (2, [1], "own "),
        (3, [], other),
    ]


def test_warc_round_trip_matches_reference_sql(spark, generated):
    assert_same_rows(
        queries.warc_round_trip(spark, generated.folder),
        generated.run(statements.ARCHIVED_PAGES),
    )
