"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Each document is first split into as many full sequences as possible, and its remainder is buffered in a pool. Every
other sequence combines the longest buffered chunk with the chunks that minimize unused capacity, found by solving
subset sum with an integer bitset. Each task packs its own partition, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cotejo.llm.batches import Batches, split_batches
from cotejo.llm.corpus import select_texts
from cotejo.llm.tokenization import ID_TYPE, CachingEncoder, read_tokenizer

_BATCH_TOKENS = 1 << 18
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


class Chunk(NamedTuple):
    """A contiguous span of one document's token ids, stored as little-endian unsigned 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, end: int) -> Chunk:
        token_ids = self.ids[start * ID_TYPE.itemsize : end * ID_TYPE.itemsize]
        return Chunk(self.doc_id, self.start + start, self.doc_tokens, token_ids)


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return how many chunks of each length to select to maximize their total length without exceeding ``capacity``.

    Bit ``s`` of ``reachable_sums`` is set if a subset of the chunks seen so far sums to ``s``. Lengths are tried in
    descending order and the search stops at an exact fit, which saves short chunks to fill gaps in later sequences.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= capacity), reverse=True
    ):
        history.append((length, reachable_sums))
        for _ in range(min(length_counts[length], capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected_counts = {}
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected_counts[length] = selected_counts.get(length, 0) + 1
    return selected_counts


class _ChunkPool:
    """A buffer of chunks shorter than a full sequence, indexed by length."""

    def __init__(self):
        self._waiting: dict[int, list[Chunk]] = {}
        self._counts: dict[int, int] = {}
        self.n_tokens = 0

    def add(self, chunk: Chunk) -> None:
        self._waiting.setdefault(chunk.length, []).append(chunk)
        self._counts[chunk.length] = len(self._waiting[chunk.length])
        self.n_tokens += chunk.length

    def _take(self, length: int) -> Chunk:
        self.n_tokens -= length
        self._counts[length] -= 1
        if not self._counts[length]:
            del self._counts[length]
        return self._waiting[length].pop()

    def next_sequence(self, capacity: int, max_slack: int) -> list[Chunk]:
        chunks = (
            [self._take(length)] if (length := max(self._counts)) <= capacity else []
        )
        remaining_capacity = capacity - sum(chunk.length for chunk in chunks)
        for length, count in solve_subset_sum(self._counts, remaining_capacity).items():
            chunks += [self._take(length) for _ in range(count)]
        slack = capacity - sum(chunk.length for chunk in chunks)
        if slack > max_slack and self._counts:
            longest = self._take(max(self._counts))
            chunks.append(longest.part(0, slack))
            self.add(longest.part(slack, longest.length))
        return chunks


def pack_sequences(
    documents: Iterable[Chunk],
    capacity: int,
    max_slack: int,
    pool_tokens: int,
    binary_tail: bool,
) -> Iterator[list[Chunk]]:
    """Yield packed sequences as lists of chunks, covering every input token exactly once."""
    pool = _ChunkPool()
    for document in documents:
        remainder_start = document.length - document.length % capacity
        yield from (
            [document.part(start, start + capacity)]
            for start in range(0, remainder_start, capacity)
        )
        if remainder_start < document.length:
            pool.add(document.part(remainder_start, document.length))
        while pool.n_tokens > max(pool_tokens, capacity):
            yield pool.next_sequence(capacity, max_slack)
    while pool.n_tokens:
        if binary_tail and pool.n_tokens < capacity - max_slack:
            yield pool.next_sequence(1 << pool.n_tokens.bit_length() - 1, 0)
        else:
            yield pool.next_sequence(capacity, max_slack)


def _tokenize_documents(
    batches: Batches, encoder: CachingEncoder, end_id: int
) -> Iterator[Chunk]:
    end_token_bytes = np.array(end_id, ID_TYPE).tobytes()
    for batch in split_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            yield Chunk(
                doc_id,
                0,
                len(doc_token_ids) + 1,
                doc_token_ids.tobytes() + end_token_bytes,
            )


def _to_record_batch(sequences: Iterable[tuple[int, list[Chunk]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, chunks in sequences:
        offset = 0
        for chunk in chunks:
            rows.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    chunk.length,
                    chunk.doc_tokens,
                    sequence_id,
                    offset,
                    chunk.ids,
                )
            )
            offset += chunk.length
    schema = pa.schema(
        {**dict.fromkeys(_INTEGER_COLUMNS, pa.int64()), "ids": pa.binary()}
    )
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 2,
    pool_tokens: int = 1 << 22,
    binary_tail: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per chunk.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``.
    ``start`` is the chunk's position in its document and ``offset`` its position in its sequence. ``ids`` holds its
    token ids as little-endian unsigned 32-bit integers. Chunks of the same sequence are in adjacent rows.

    ``end_id`` is appended to each document, and every token belongs to exactly one chunk. A remainder is split further
    only to fill a sequence whose best fit leaves more than ``max_slack`` positions unused, so only a task's last
    sequence can need more padding than that. With ``binary_tail``, that last sequence is replaced by sequences with
    power-of-two lengths, for trainers that accept them without padding. ``pool_tokens`` limits how many tokens each
    task buffers for packing.

    Sequence ids are unique but not consecutive. They are stable across task retries if rows are read in the same
    order, as they are from a table. A null or empty text produces only ``end_id``. Every row is packed, including
    duplicates and rows with a null id.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    def pack_partition(batches: Batches) -> Batches:
        documents = _tokenize_documents(
            batches, CachingEncoder(tokenizer_broadcast.value), end_id
        )
        sequences = pack_sequences(
            documents, capacity, max_slack, pool_tokens, binary_tail
        )
        sequences_with_ids = enumerate(sequences, TaskContext.get().partitionId() << 32)
        return map(
            _to_record_batch,
            batched(sequences_with_ids, max(1, _BATCH_TOKENS // capacity)),
        )

    return select_texts(docs).mapInArrow(
        pack_partition,
        ", ".join(f"{name} long" for name in _INTEGER_COLUMNS) + ", ids binary",
    )
