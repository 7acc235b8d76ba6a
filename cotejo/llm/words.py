"""Tokenize batches of text into words and shingles and hash them, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cotejo.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    true_runs,
)
from cotejo.llm.batches import raw_bytes

# Lookup tables marking the byte values that are part of a word.
_NOT_WHITE_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_NOT_PUNCTUATION = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 byte prefixes of Latin-1 punctuation and typographic punctuation, respectively.
_LATIN_PUNCTUATION = b"\xc2"
_GENERAL_PUNCTUATION = b"\xe2\x80"

LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch as spans of ``data``. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, newline-terminated texts and their byte offsets. Nulls are treated as empty."""
    return raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def _byte_mask(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = true_runs(word_mask)
    starts = np.ascontiguousarray(starts)
    return Words(data, starts, ends - starts, np.searchsorted(starts, text_offsets))


def split_words(texts: pa.Array) -> Words:
    """Lower-case ASCII letters and split the texts on ASCII whitespace."""
    data, offsets = to_terminated_bytes(pc.ascii_lower(texts))
    return _words_from_mask(data, offsets, _byte_mask(data, _NOT_WHITE_SPACE))


def split_terms(texts: pa.Array) -> Words:
    """Lower-case the texts and split them on whitespace and punctuation."""
    data, offsets = to_terminated_bytes(pc.utf8_lower(texts))
    word_mask = _byte_mask(data, _NOT_PUNCTUATION)
    for prefix in (_LATIN_PUNCTUATION, _GENERAL_PUNCTUATION):
        punct_starts = np.flatnonzero(data == prefix[0])
        punct_starts = punct_starts[data[punct_starts + len(prefix) - 1] == prefix[-1]]
        word_mask[punct_starts[:, None] + np.arange(len(prefix) + 1)] = False
    return _words_from_mask(data, offsets, word_mask)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(tail_blocks ^ mix64(offsets)))
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and each text's offsets into them.

    A text with fewer than ``width`` words produces a single shingle, and a text with no words produces none.
    """
    counts = words.counts
    padded = np.zeros(len(words.starts) + width * len(counts), np.uint64)
    padded[np.arange(len(words.starts)) + width * lengths_to_segment_ids(counts)] = (
        words.hashes()
    )
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    positions = concat_ranges(
        words.bounds[:-1] + width * np.arange(len(counts)), n_shingles
    )
    return rolling_hashes(padded, width)[positions], lengths_to_offsets(n_shingles)
