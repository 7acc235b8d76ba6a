"""Tests that the unigram baseline matches a Python reference and the mixer yields a valid probability distribution."""

import math
from collections import Counter

import numpy as np
import pytest

from cotejo.llm.context_mixing import (
    ContextMixer,
    Events,
    count_cells,
    initial_parameters,
)
from cotejo.llm.language_model import fit_language_model, score_texts
from tests.llm.samples import make_corpus_df, text, words_of

TRAINING_ROWS = [
    (doc_id, text(doc_id, 150) + " red wine" * 5 + " hot soup" * 5)
    for doc_id in range(200)
] + [(0, None)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_corpus_df(spark, TRAINING_ROWS), n_slots=1 << 17, max_common_words=100
    )


def scores(spark, model, *texts: str) -> list[float]:
    return [
        row.score
        for row in score_texts(make_corpus_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_unigram_baseline_counts_common_and_rare_words_exactly(spark, model):
    counts = Counter(
        token for _, content in TRAINING_ROWS for token in [*words_of(content), None]
    )
    rows = [
        *TRAINING_ROWS[:5],
        TRAINING_ROWS[4],
        (None, "RED\x0bÉ wine"),
        (7, None),
        (8, " "),
        (9, text(9, 40_000)),
        (10, "x" * 20_000),
    ]
    scored_rows = score_texts(make_corpus_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        token_counts = [
            counts[token] for token in [*words_of(dict(rows)[row.doc_id]), None]
        ]
        expected_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert row[1:5] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
            pytest.approx(expected_score, rel=1e-10),
        )
        assert row.score < 0 < row.bits_per_byte


def test_byte_probabilities_sum_to_one(model):
    contexts = np.full((4, 256), ord("a"), np.uint64)
    events = Events(
        np.arange(256, dtype=np.uint8), contexts, np.full(256, 2), np.arange(256)
    )
    bits = ContextMixer(model.table.value, model.parameters).cost(events)
    assert np.exp2(-bits).sum() == pytest.approx(1, abs=1e-4)
    assert bits[ord(" ")] < 4 < bits[ord("a")]


def test_in_distribution_spelling_and_word_order_score_higher(spark, model):
    held_out_text = text("fresh", 300)
    forward_score, reversed_score, seen_order_score, unseen_order_score = scores(
        spark,
        model,
        held_out_text,
        held_out_text[::-1],
        "red wine hot soup",
        "red soup hot wine",
    )
    assert (
        forward_score > 0.7 * reversed_score
        and seen_order_score > unseen_order_score + 1
    )


def test_online_learning_brings_held_out_loss_close_to_entropy(spark, model):
    held_out_text = text("fresh", 3000)
    entropy = sum(
        math.log10(3) + len(word) / 2 * math.log10(60) for word in held_out_text.split()
    )
    (trained_score,), (untrained_score,) = (
        scores(spark, variant, held_out_text)
        for variant in (model, model._replace(parameters=initial_parameters()))
    )
    assert entropy < -trained_score < min(-untrained_score, 1.1 * entropy)


def test_empty_training_corpus_gives_uniform_distribution(spark):
    (row,) = score_texts(
        make_corpus_df(spark, [(1, "a b")]),
        fit_language_model(make_corpus_df(spark, []), n_slots=16),
    ).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (
        0,
        pytest.approx(0),
        pytest.approx(8),
    )


def test_scores_are_independent_of_context_table_size(spark, model):
    texts = TRAINING_ROWS[0][1], text("fresh", 300), "red wine"
    low_memory_model = fit_language_model(
        make_corpus_df(spark, TRAINING_ROWS), n_slots=1 << 11, max_common_words=0
    )
    assert scores(spark, low_memory_model, *texts) == scores(spark, model, *texts)


def test_count_cells_matches_brute_force_context_counts():
    rng = np.random.default_rng(0)
    values = rng.integers(95, 100, 200, np.uint8)
    contexts = rng.integers(0, 8, (4, 200), np.uint64)
    weights = rng.integers(0, 3, 200)
    cells = count_cells(
        Events(values, contexts, np.zeros(200), np.arange(200)), weights
    )
    for predictor, row, depth in np.ndindex(cells.shape):
        context_mask = (contexts[1] == contexts[1, row]) & (
            contexts[predictor + 1] == contexts[predictor + 1, row]
        )
        node = int(values[row]) >> (8 - depth) << 1
        n_zeros, n_ones = (
            weights[context_mask & (values >> (7 - depth) == node + bit)].sum()
            for bit in (0, 1)
        )
        decoded_counts = [
            code if code < 16 else 16 * 1.12 ** (code - 16)
            for code in divmod(cells[predictor, row, depth], 256)
        ]
        assert decoded_counts == pytest.approx([n_zeros, n_ones], rel=0.06)
