"""Tests for tokenization and sequence packing against the uncached tokenizer and brute-force search."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotejo.llm.packing import Chunk, solve_subset_sum, pack_sequences, pack_documents
from cotejo.llm.tokenization import CachingEncoder, read_tokenizer
from tests.llm.samples import make_corpus_df, text

FRAGMENTS = [
    "a",
    "The",
    "'s",
    "'",
    "12",
    "é",
    "😀",
    "。",
    ".",
    "<|endoftext|>",
    *" \n\t\r\0\x1c\x85\xa0 　",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer())


@examples(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_caching_encoder_matches_uncached_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected


@examples(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(available, capacity):
    selected = solve_subset_sum(available, capacity)
    assert all(count <= available[length] for length, count in selected.items())
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    assert sum(length * count for length, count in selected.items()) == max(
        n for n in map(sum, candidates) if n <= capacity
    )


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, tokenizer):
    texts = (
        [text(i, i % 70) for i in range(200)]
        + [text("hot", 20)] * 100
        + [None, text(0, 30_000)]
    )
    chunks = pack_documents(
        make_corpus_df(spark, enumerate(texts)),
        capacity=64,
        max_slack=1,
        pool_tokens=500,
    ).collect()

    tokens_by_doc = defaultdict(list)
    sequence_sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, 4 * chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(content or "", add_special_tokens=False).ids, 0]
        for doc_id, content in enumerate(texts)
    }
    for chunk in chunks:
        assert (chunk.offset, chunk.doc_tokens) == (
            sequence_sizes[chunk.sequence_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        sequence_sizes[chunk.sequence_id] += chunk.length
    assert max(sequence_sizes.values()) == 64
    assert all(
        size >= 63
        for sequence_id, size in sequence_sizes.items()
        if sequence_id + 1 in sequence_sizes
    )


@examples(deadline=None)
@given(st.lists(st.integers(1, 150), max_size=30), st.integers(0, 2))
def test_binary_tail_emits_only_full_or_power_of_two_sequences(lengths, max_slack):
    documents = [
        Chunk(doc_id, 0, length, np.arange(length, dtype="<u4").tobytes())
        for doc_id, length in enumerate(lengths)
    ]
    sequences = list(
        pack_sequences(documents, 64, max_slack, pool_tokens=200, binary_tail=True)
    )
    sizes = [sum(chunk.length for chunk in chunks) for chunks in sequences]
    tail_sizes = [size for size in sizes if not 64 - max_slack <= size <= 64]
    assert len(set(tail_sizes)) == len(tail_sizes) and set(tail_sizes) <= {
        1,
        2,
        4,
        8,
        16,
        32,
    }
    chunks = sorted(chunk for chunks in sequences for chunk in chunks)
    assert all(
        chunk.length and np.frombuffer(chunk.ids, "<u4")[0] == chunk.start
        for chunk in chunks
    )
    assert b"".join(chunk.ids for chunk in chunks) == b"".join(
        document.ids for document in documents
    )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    chunks = pack_documents(
        make_corpus_df(spark, [(1, "a"), (1, "a"), (None, "")])
    ).collect()
    assert sorted((chunk.length, chunk.doc_id) for chunk in chunks) == [
        (1, None),
        (2, 1),
        (2, 1),
    ]
