"""Shingle hashing, circulant MinHash signatures and exact Jaccard comparison for a single batch or tile."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cotejo.llm.arrays import mix64, is_run_start, lengths_to_segment_ids
from cotejo.llm.components import label_components
from cotejo.llm.words import shingles, split_words

_DIMENSIONS = 1 << 20
_BLOCK = 2048


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated 64-bit shingle hashes of each text."""
    hashes, offsets = shingles(split_words(texts), shingle_words)
    return [
        sorted_hashes[is_run_start(sorted_hashes)]
        for sorted_hashes in map(np.sort, np.split(hashes, offsets[1:-1]))
    ]


def bands_needed(threshold: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most ``miss_rate`` at the threshold."""
    return (
        1
        if threshold == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows_per_band)))
    )


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which computes a full signature from only two permutations.

    The first permutation maps a set's elements to random positions. Signature value ``k`` is the minimum of the
    second permutation, circularly shifted by ``k``, over those positions. An element's hash values for all ``k``
    therefore form one contiguous window of the second permutation.
    """

    def __init__(self, n_bands: int, rows_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._bands = n_bands, rows_per_band
        self.scatter = rng.permutation(_DIMENSIONS).astype(np.int32)
        self.circle = rng.permutation(_DIMENSIONS).astype(np.int32)
        n_hashes = n_bands * rows_per_band
        self._stretches = sliding_window_view(
            np.concatenate([self.circle, self.circle[: n_hashes - 1]]), n_hashes
        )

    def signature(self, elements: np.ndarray) -> np.ndarray:
        positions = self.scatter[elements % _DIMENSIONS]
        min_hashes = np.full(self._stretches.shape[1], _DIMENSIONS, np.int32)
        for start in range(0, len(positions), _BLOCK):
            np.minimum(
                min_hashes,
                self._stretches[positions[start : start + _BLOCK]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket key per set and band, hashed from the band's index and signature values."""
        bands = np.array(
            [self.signature(elements) for elements in sets], np.uint64
        ).reshape(len(sets), *self._bands)
        keys = mix64(np.arange(bands.shape[1]))
        for row in range(bands.shape[2]):
            keys = mix64(keys ^ bands[:, :, row])
        return keys.view(np.int64)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes from incidence matrix products. The diagonal is not meaningful."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_ids = lengths_to_segment_ids(np.array([len(hashes) for hashes in sets]))[order]
    element_ids = np.cumsum(is_run_start(elements[order])) - 1
    element_counts = np.bincount(element_ids)
    overlaps = np.full(
        (len(sets), len(sets)), np.count_nonzero(element_counts == len(sets))
    )

    is_partially_shared = ((element_counts > 1) & (element_counts < len(sets)))[
        element_ids
    ]
    set_ids = set_ids[is_partially_shared]
    column_ids = np.cumsum(is_run_start(element_ids[is_partially_shared])) - 1
    for start in range(0, column_ids.max(initial=-1) + 1, _BLOCK):
        block = slice(*np.searchsorted(column_ids, [start, start + _BLOCK]))
        incidence = np.zeros((len(sets), column_ids[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], column_ids[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def cluster_similar_sets(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its component, linking pairs with Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(hashes) for hashes in sets])
    overlaps = intersection_sizes(sets)
    is_similar = threshold.denominator * overlaps >= threshold.numerator * (
        sizes[:, None] + sizes - overlaps
    )
    return label_components(len(sets), *np.nonzero(np.triu(is_similar, 1)))
