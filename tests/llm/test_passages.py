"""Tests for repeated passage detection against recursive and brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cotejo.llm.compact_windows import compact_windows, overlaps
from cotejo.llm.passages import remove_repeated_passages, find_repeated_passages
from cotejo.llm.window_tiles import whole_groups
from tests.llm.samples import make_corpus_df, generate_words, text, words_of
from tests.support import collect_sorted_tuples


def build_cartesian_tree(
    values: list[int], left: int, right: int, min_width: int
) -> list[tuple]:
    if right - left + 1 < min_width:
        return []
    root = min(range(left, right + 1), key=values.__getitem__)
    left_nodes = build_cartesian_tree(values, left, root - 1, min_width)
    right_nodes = build_cartesian_tree(values, root + 1, right, min_width)
    return [*left_nodes, (left, root, right), *right_nodes]


@examples(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(2, 9),
)
def test_compact_windows_match_cartesian_tree_nodes(sequences, min_width):
    hashes = np.array(sum(sequences, []), np.uint64) << 32
    windows = compact_windows(hashes, np.cumsum([0, *map(len, sequences)]), min_width)
    trees = [
        build_cartesian_tree(values, 0, len(values) - 1, min_width)
        for values in sequences
    ]
    assert list(zip(*windows)) == [
        (i, *node) for i, tree in enumerate(trees) for node in tree
    ]


def test_overlaps_returns_ranges_meeting_min_count_per_group():
    groups, starts, ends = np.array(
        [(0, 0, 10), (0, 5, 20), (0, 10, 12), (0, 20, 30), (1, 25, 40)]
    ).T
    assert list(zip(*overlaps(groups, starts, ends, 2))) == [(0, 5, 12)]


def passages_of(content: str) -> list[frozenset]:
    words = words_of(content)
    shingles = [
        hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)
    ]
    return [frozenset(shingles[start : start + 46]) for start in range(len(words) - 49)]


def test_finds_all_exact_repeats_among_common_phrases_without_false_positives(spark):
    rng = random.Random(0)
    phrases = [text(f"phrase{i}", 17) for i in range(7)]
    texts = [
        f"{text(n, 30)} {' '.join(rng.sample(phrases, rng.randint(1, 4)))} end{n}"
        for n in range(150)
    ]
    reported = {
        (span.doc_id, start, span.source_id)
        for span in find_repeated_passages(
            make_corpus_df(spark, enumerate(texts))
        ).collect()
        for start in range(span.start, span.end - 49)
    }
    passages = list(map(passages_of, texts))
    seen = set()
    exact_repeats = set()
    for doc_id, doc_passages in enumerate(passages):
        exact_repeats |= {
            (doc_id, start)
            for start, passage in enumerate(doc_passages)
            if passage in seen
        }
        seen.update(doc_passages)
    assert exact_repeats and exact_repeats <= {
        (doc_id, start) for doc_id, start, _ in reported
    }
    for doc_id, start, source_id in reported:
        passage = passages[doc_id][start]
        assert source_id < doc_id
        assert any(
            len(passage & other) >= 0.8 * len(passage | other)
            for other in passages[source_id]
        )


def test_consecutive_repeated_words_do_not_cause_self_matches(spark):
    rows = [
        (n, " ".join(f"{word}{n}" for word in generate_words(n, 30) for _ in range(8)))
        for n in range(5)
    ]
    assert find_repeated_passages(make_corpus_df(spark, rows)).collect() == []


def test_removes_only_later_occurrences(spark):
    shared = generate_words("shared", 200)
    original = " ".join(shared)
    long = text("long", 60_000)
    edited = " ".join(
        [*shared[:60], "changed", *shared[61:130], "inserted", *shared[130:]]
    ).upper()
    rows = [
        (1, original),
        (1, original),
        (2, edited),
        (3, " ".join(shared[:49])),
        (4, None),
        (5, ""),
        (None, original),
    ]
    rows += [
        (6, long),
        (7, long),
        (7, "another version"),
        (8, "again " * 3000),
        (9, f"Él  {text(9, 20)} {original}"),
    ]
    actual = collect_sorted_tuples(
        remove_repeated_passages(make_corpus_df(spark, rows))
    )
    assert actual[:-1] == [
        (None, 200, 0, [], original),
        (1, 200, 0, [], original),
        (1, 200, 0, [], original),
        (2, 201, 201, [1], ""),
        (3, 49, 0, [], rows[3][1]),
        (4, 0, 0, [], None),
        (5, 0, 0, [], ""),
        (6, 60_000, 0, [], long),
        (7, 2, 0, [], "another version"),
        (7, 60_000, 60_000, [6], ""),
        (8, 3000, 2998, [8], "again again "),
    ]
    assert actual[-1] == (9, 221, 200, [1], f"Él  {text(9, 20)} ")


@pytest.mark.parametrize("tile_windows", [None, 2])
def test_near_duplicates_match_brute_force_with_edit_chains_and_common_phrases(
    spark, monkeypatch, tile_windows
):
    if tile_windows:
        monkeypatch.setattr("cotejo.llm.passages._TILE_WINDOWS", tile_windows)
    # The passages and their edits are synthetic test data.
    texts = []
    for chain_id in range(30):
        words = generate_words(f"chain{chain_id}", 50)
        if chain_id % 2:
            texts += [
                " ".join([*words[i : i + 20], text(f"host{chain_id} {i}", 30)])
                for i in range(0, 40, 10)
            ]
        for position in (10, 25, 40, 17):
            texts.append(" ".join(words))
            words[position] = "changed"
    passages = [passages_of(content)[0] for content in texts]
    similar_pairs = {
        (doc_id, source_id)
        for doc_id, passage in enumerate(passages)
        for source_id, other in enumerate(passages[:doc_id])
        if len(passage & other) >= 0.8 * len(passage | other)
    }
    result_df = find_repeated_passages(make_corpus_df(spark, enumerate(texts))).select(
        "doc_id", "source_id", "start", "end"
    )
    assert len(similar_pairs) == 90 and set(collect_sorted_tuples(result_df)) == {
        (*pair, 0, 50) for pair in similar_pairs
    }


def test_skips_comparing_documents_that_share_only_boilerplate(spark, monkeypatch):
    n_compared = spark.sparkContext.accumulator(0)

    def whole_groups_spy(batches):
        for batch in whole_groups(batches):
            n_compared.add(len(batch))
            yield batch

    monkeypatch.setattr("cotejo.llm.passages._TILE_WINDOWS", 8)
    monkeypatch.setattr("cotejo.llm.passages.whole_groups", whole_groups_spy)
    texts = [f"{text('header', 30)} {text(doc_id, 30)}" for doc_id in range(400)]
    assert (
        find_repeated_passages(make_corpus_df(spark, enumerate(texts))).collect() == []
    )
    assert n_compared.value < len(texts)


def test_splitting_skewed_groups_by_rare_tokens_preserves_recall(spark, monkeypatch):
    # The template and its edits are synthetic test data.
    rng = random.Random(1)
    template = [*generate_words("template", 90), *["to", "fro"] * 24]
    texts = [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < 0.04 else w for w in template
        )
        for _ in range(200)
    ]
    docs_df = make_corpus_df(spark, enumerate(texts))
    baseline = collect_sorted_tuples(
        remove_repeated_passages(docs_df).drop("source_doc_ids")
    )
    monkeypatch.setattr("cotejo.llm.passages._TILE_WINDOWS", 32)
    assert sum(row[2] > 0 for row in baseline) > 100
    assert (
        collect_sorted_tuples(remove_repeated_passages(docs_df).drop("source_doc_ids"))
        == baseline
    )
