"""Compute TF-IDF vectors of overlapping passages and their top singular vectors using a distributed randomised SVD.

Terms are hashed into a fixed number of buckets. The passage matrix ``A`` is never materialized: one pass counts document
frequencies, and another multiplies a random matrix by ``A'A``. The Nyström approximation (Halko, Martinsson and Tropp,
2011) recovers the right singular vectors from that product, whose size is independent of the corpus size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cotejo.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_segment_ids,
    concat_ranges,
)
from cotejo.llm.batches import Batches, accumulate, split_batches
from cotejo.llm.words import split_terms

BLOCK_TERMS = 16
PASSAGE_TERMS = 2 * BLOCK_TERMS
_SLICE_BYTES = 2 << 20
_N_BUCKETS = 1 << 15
_PADDING_TERM = 0
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 512
_EPSILON = 1e-6


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.zeros((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        for column in indices[rows].T:
            sums[rows] += matrix.take(column, axis=0)
    return sums


class Passages:
    """A batch of texts split into passages: sliding windows of two blocks of terms, with a stride of one block.

    A text's last block is padded as needed. A single-block text has one passage, and a text without terms has none.
    """

    def __init__(self, texts: pa.Array):
        terms = split_terms(texts)
        self.terms = terms.hashes()
        self.bounds = terms.bounds
        n_passages = np.maximum(
            (terms.counts - 1) // BLOCK_TERMS, np.minimum(terms.counts, 1)
        )
        block_offsets = lengths_to_offsets(n_passages + (n_passages > 0))
        self._blocks = np.full(
            (block_offsets[-1], BLOCK_TERMS), _PADDING_TERM, np.int32
        )
        buckets = 1 + ((self.terms >> 32) * (_N_BUCKETS - 1) >> 32)
        self._blocks.reshape(-1)[
            concat_ranges(block_offsets[:-1] * BLOCK_TERMS, terms.counts)
        ] = buckets
        self._first = concat_ranges(block_offsets[:-1], n_passages)
        self.rows = lengths_to_segment_ids(n_passages)
        self.starts = concat_ranges(0, n_passages) * BLOCK_TERMS

    def terms_of(self, row: int) -> np.ndarray:
        return self.terms[self.bounds[row] : self.bounds[row + 1]]

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero term frequencies in COO format, as ``(passage, bucket, count)`` arrays."""
        buckets = np.sort(
            np.hstack([self._blocks[self._first], self._blocks[self._first + 1]]),
            axis=1,
        ).ravel()
        is_start = is_run_start(buckets)
        is_start[::PASSAGE_TERMS] = True
        run_starts = np.flatnonzero(is_start)
        return (
            run_starts // PASSAGE_TERMS,
            buckets[run_starts],
            np.diff(run_starts, append=len(buckets)),
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, as a column vector."""
        passage_ids, buckets, counts = self.frequencies()
        squared_norms = np.bincount(
            passage_ids, (counts * idf[buckets]) ** 2, len(self.rows)
        )
        return np.sqrt(squared_norms).astype(np.float32)[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the term frequency matrix by ``matrix``, which has one row per bucket."""
        block_sums = _sum_rows(matrix, self._blocks)
        return block_sums[self._first] + block_sums[self._first + 1]

    def add_transposed_times(self, matrix: np.ndarray, total: np.ndarray) -> None:
        """Multiply the transposed term frequency matrix by ``matrix`` (one row per passage) and add it to ``total``."""
        block_sums = np.zeros((len(self._blocks) + 1, matrix.shape[1]), matrix.dtype)
        block_sums[self._first] = matrix
        block_sums[self._first + 1] += matrix
        postings = (
            np.argsort(self._blocks.astype(np.uint16), axis=None, kind="stable")
            // BLOCK_TERMS
        )
        counts = np.bincount(self._blocks.ravel(), minlength=_N_BUCKETS)
        starts = lengths_to_offsets(counts)
        for count in np.unique(counts[counts > 0]):
            bucket_group = np.flatnonzero(counts == count)
            batch_size = max(1, _ROW_BATCH_SIZE // count)
            for buckets in np.split(
                bucket_group, range(batch_size, len(bucket_group), batch_size)
            ):
                total[buckets] += block_sums.take(
                    postings[starts[buckets] + np.arange(count)[:, None]], axis=0
                ).sum(axis=0)


class LatentSpace(NamedTuple):
    """Inverse document frequencies and the projection matrix of IDF-weighted singular vectors."""

    idf: np.ndarray
    projection: np.ndarray

    def coordinates(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return passages.times(self.projection) / passages.norms(self.idf)


def _count_document_frequencies(counts: np.ndarray, batches: Batches) -> None:
    """Count the passages containing each bucket. The padding bucket stores the total number of passages."""
    for batch in split_batches(batches):
        passages = Passages(batch["text"])
        doc_freqs = np.bincount(passages.frequencies()[1], minlength=_N_BUCKETS)
        doc_freqs[_PADDING_TERM] = len(passages.rows)
        counts += doc_freqs


def _random_matrix(n_columns: int) -> np.ndarray:
    return np.random.default_rng(0).random((_N_BUCKETS, n_columns), np.float32) - 0.5


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return a symmetric matrix's eigenvectors scaled by ``1 / sqrt(eigenvalue)``.

    Columns are sorted by descending eigenvalue, and those with negligible eigenvalues are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    is_significant = eigenvalues > _EPSILON * eigenvalues.max(initial=0)
    return (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))[
        :, ::-1
    ].astype(np.float32)


def fit_latent_space(corpora: list[DataFrame], rank: int) -> LatentSpace:
    """Fit a latent space of at most ``rank`` components to the passages in each DataFrame's ``text`` column.

    Each DataFrame gets the same total weight, so a large corpus doesn't dominate a small benchmark.
    """
    doc_freqs = [
        accumulate(
            texts.select("text"), _count_document_frequencies, _N_BUCKETS, np.int64
        )
        for texts in corpora
    ]
    idf = np.log1p(sum(doc_freqs)[_PADDING_TERM] / sum(doc_freqs).clip(min=1)).astype(
        np.float32
    )
    idf[_PADDING_TERM] = 0

    def update_sketch(total: np.ndarray, batches: Batches) -> None:
        random_projection = idf[:, None] * _random_matrix(total.shape[1])
        for batch in split_batches(batches, _SLICE_BYTES):
            passages = Passages(batch["text"])
            passages.add_transposed_times(
                passages.times(random_projection) / passages.norms(idf) ** 2, total
            )

    shape = _N_BUCKETS, rank + _OVERSAMPLING
    sketch = np.zeros(shape, np.float32)
    for texts, counts in zip(corpora, doc_freqs):
        sketch += accumulate(
            texts.select("text"), update_sketch, shape, np.float32
        ) / max(int(counts[_PADDING_TERM]), 1)
    sketch *= idf[:, None]
    factor = sketch @ _whitening_matrix(_random_matrix(shape[1]).T @ sketch)
    return LatentSpace(
        idf, idf[:, None] * (factor @ _whitening_matrix(factor.T @ factor)[:, :rank])
    )
