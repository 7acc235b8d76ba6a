"""Compact windows (Peng, Wang and Deng, 2023), interval sweeps and passage comparison, for one batch at a time.

The Cartesian tree of a hash sequence has the minimum hash at its root and the trees of the two sides as children.
A node at ``centre`` whose subtree spans ``left`` to ``right`` is a *compact window*: every subsequence that contains
the centre and stays within the span has the centre's hash as its min-hash. Only nodes that span a whole passage
matter, which leaves about two nodes per passage length of text.
"""

from __future__ import annotations

import numpy as np

from cotejo.llm.arrays import coverage, is_run_start, concat_ranges, true_runs

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _nearest_smaller_before(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller element for each value, or -1 if there is none."""
    nearest = np.arange(len(values)) - 1
    pending = np.arange(len(values))
    while len(
        pending := pending[
            (nearest[pending] >= 0) & (values[nearest[pending]] > values[pending])
        ]
    ):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_width: int
) -> tuple[np.ndarray, ...]:
    """Return the sequence index, left, centre and inclusive right of each node spanning at least ``min_width``.

    Hashes are compared by their upper 32 bits, and on ties the leftmost is the ancestor. The tree is built without
    recursion: a node is wide enough if and only if it is the minimum of some window of ``min_width`` hashes, and its
    span ends at the nearest smaller hashes, which are its ancestors and therefore also wide enough.
    """
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = _sliding_minimum(keys, min_width)[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - min_width + 1, 0))
    ]
    nodes = minima[is_run_start(minima)]
    centres = (nodes & _POSITION_MASK).astype(np.int64)
    sequence_ids = np.searchsorted(offsets, centres, "right") - 1
    left_ancestors = np.append(centres, -1)[_nearest_smaller_before(nodes)]
    right_ancestors = np.append(centres[::-1], len(hashes))[
        _nearest_smaller_before(nodes[::-1])
    ][::-1]
    start = offsets[sequence_ids]
    end = offsets[sequence_ids + 1]
    lefts = np.maximum(left_ancestors + 1, start)
    rights = np.minimum(right_ancestors, end) - 1
    return sequence_ids, lefts - start, centres - start, rights - start


def overlaps(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return sorted ranges (group, start, end) covered by at least ``min_depth`` half-open intervals of a group."""
    points, events = np.unique(
        np.tile(groups, 2) << _POSITION_BITS | np.append(starts, ends),
        return_inverse=True,
    )
    start, stop = true_runs(
        coverage(events[: len(starts)], events[len(starts) :], len(points)) >= min_depth
    )
    return (
        points[start] >> _POSITION_BITS,
        points[start] & _POSITION_MASK,
        points[stop] & _POSITION_MASK,
    )


def in_overlap(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> np.ndarray:
    """Return whether each interval intersects one of the :func:`overlaps` of its group."""
    overlap_groups, overlap_starts, overlap_ends = overlaps(
        groups, starts, ends, min_depth
    )
    overlap_prefix = overlap_groups << _POSITION_BITS
    group_prefix = groups << _POSITION_BITS
    n_started = np.searchsorted(overlap_prefix | overlap_starts, group_prefix | ends)
    return n_started > np.searchsorted(
        overlap_prefix | overlap_ends, group_prefix | starts, "right"
    )


def passage_similarities(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the Jaccard similarity of aligned passages of ``width`` tokens in two equal-length sequences.

    Each token is matched at most once: at the same position if possible, otherwise with an equal token elsewhere.
    The result is exact when no token repeats, and a lower bound on the multiset similarity otherwise.
    """
    is_equal = left == right
    n_passages = len(left) - width + 1
    if is_equal.all():
        return np.ones(n_passages)
    matches = np.flatnonzero(is_equal)
    mismatches = np.flatnonzero(~is_equal)[::-1]
    left_pos, right_pos = (
        dict(zip(tokens[mismatches].tolist(), mismatches.tolist()))
        for tokens in (left, right)
    )
    min_pos = max_pos = matches
    if moved := [
        sorted((left_pos[token], right_pos[token]))
        for token in left_pos.keys() & right_pos.keys()
    ]:
        min_pos, max_pos = (np.append(matches, positions) for positions in zip(*moved))
    n_matched = coverage(max_pos - width + 1, min_pos + 1, n_passages)
    return n_matched / (2 * width - n_matched)
