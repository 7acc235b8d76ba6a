"""Tests for the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cotejo.llm import batches
from cotejo.llm.words import split_terms, split_words
from tests.llm.samples import words_of


def get_word_lists(words) -> list[list[str]]:
    flat_words = [
        words.data[start : start + length].tobytes().decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@examples(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉ😀\0 \t\n\x0b\x1c\xa0", max_size=40), min_size=2)
)
def test_split_words_matches_regex_and_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    assert get_word_lists(words) == list(map(words_of, texts[1:]))
    flat_words = sum(get_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_split_terms_lowercases_and_strips_punctuation():
    assert get_word_lists(split_terms(pa.array(["¿Qué—“ÉTÉ”, x2?", None]))) == [
        ["qué", "été", "x2"],
        [],
    ]


def test_accumulate_merges_task_results_in_two_stages(spark, monkeypatch):
    def update_counts(counts, record_batches):
        for batch in record_batches:
            np.add.at(counts, batch["id"].to_numpy() % len(counts), 1)

    monkeypatch.setattr(batches, "_FAN_IN", 1)
    assert (
        batches.accumulate(spark.range(120_000), update_counts, 40_000, np.int64) == 3
    ).all()
