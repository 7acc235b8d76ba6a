"""Byte-level BPE for batches of texts, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cotejo.errors import InputError
from cotejo.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find,
    slice_by_size,
    concat_ranges,
)
from cotejo.llm.batches import raw_bytes
from cotejo.llm.words import hash_spans

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
_MAX_CACHED_IDS = 1 << 23
_CALL_BYTES = 1 << 11


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and its contents are shipped to the executors with the tasks.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("name a tokenizer file or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not splits_words
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise InputError(
            f"{file} is no byte-level BPE that splits at white space and leaves the text as it is"
        )
    return tokenizer_json


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Check that the character before each end isn't whitespace, conservatively rejecting UTF-8 ranges with any."""
    last, second_last, third_last = (
        data[np.maximum(ends - offset, 0)] for offset in (1, 2, 3)
    )
    return (last > 0x20) & (
        (last < 0x80)
        | ((second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3)))
    )


class CachingEncoder:
    """A caching encoder that produces exactly the tokenizer's ids, several times faster.

    No token spans a non-whitespace character and the whitespace after it, so texts can be split there into *chunks*,
    usually a space and a word, that encode independently. The token ids of recent chunks are cached by 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._ids, self._bounds = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _learn(
        self,
        hashes: np.ndarray,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Encode and cache new chunks, batching tokenizer calls wherever the chunk boundaries are safe split points."""
        chunk_bytes = data[concat_ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)
        boundaries = offsets[1:-1]
        unsafe_boundaries = boundaries[
            ~(
                _is_space(chunk_bytes[boundaries])
                & _ends_with_non_whitespace(chunk_bytes, boundaries)
            )
        ]
        split_points = np.union1d(
            unsafe_boundaries,
            [
                0,
                *(offsets[batch.stop] for batch in slice_by_size(lengths, _CALL_BYTES)),
            ],
        ).tolist()
        text, ids = chunk_bytes.tobytes(), []
        for start, end in zip(split_points, split_points[1:]):
            ids += self._tokenizer.encode(
                text[start:end].decode(), add_special_tokens=False
            ).ids
        ids = np.array(ids, ID_TYPE)
        id_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets[1:], "right"
        )

        insert_positions = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries, insert_positions, len(self._hashes) + np.arange(len(hashes))
        )
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._bounds = np.append(self._bounds, len(self._ids) + id_ends)
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning their concatenated token ids and each text's offsets into them."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        data, text_offsets = raw_bytes(texts)
        spaces = np.flatnonzero(_is_space(data))
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[spaces[_ends_with_non_whitespace(data, spaces)]] = (
            is_split_point[text_offsets]
        ) = True
        split_points = np.flatnonzero(is_split_point)
        starts = split_points[:-1]
        lengths = np.diff(split_points)

        hashes, unique_indices, inverse = distinct(hash_spans(data, starts, lengths))
        if (is_miss := find(self._hashes, hashes) < 0).any():
            self._learn(
                hashes[is_miss],
                data,
                starts[unique_indices[is_miss]],
                lengths[unique_indices[is_miss]],
            )
        entries = self._entries[np.searchsorted(self._hashes, hashes)]
        id_starts = self._bounds[entries]
        counts = (self._bounds[entries + 1] - id_starts)[inverse]
        return (
            self._ids[concat_ranges(id_starts[inverse], counts)],
            lengths_to_offsets(counts)[np.searchsorted(split_points, text_offsets)],
        )
