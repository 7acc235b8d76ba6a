"""Compare each window with all earlier windows in its group, pruning pairs that cannot be similar.

A window is a row with ``group``, ``doc_id``, ``centre``, the ``start`` of its first passage, its passages' ``tokens``
as 32-bit hashes, and a per-passage ``unsettled`` flag marking unresolved passages. Where ``seeks`` is true, the window
queries its group for sources; otherwise it is only a candidate source. Rows are sorted by the first three columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cotejo.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
    true_runs,
)
from cotejo.llm.batches import Batches, raw_bytes
from cotejo.llm.compact_windows import passage_similarities

_WINDOW_BATCH_SIZE = 1 << 10
_POSTINGS_BATCH_SIZE = 1 << 7


def whole_groups(batches: Batches) -> Batches:
    """Rebatch rows into small batches without splitting any group."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        bounds = np.append(
            np.flatnonzero(is_run_start(batch["group"].to_numpy())), len(batch)
        )
        for groups in slice_by_size(np.diff(bounds), _WINDOW_BATCH_SIZE):
            part = batch[bounds[groups.start] : bounds[groups.stop]]
            if buffered and buffered[-1]["group"][-1] == part["group"][0]:
                buffered.append(part[: bounds[1]])
                part = part[bounds[1] :]
            if len(part):
                if buffered:
                    yield pa.concat_batches(buffered)
                buffered = [part]
    if buffered:
        yield pa.concat_batches(buffered)


def _rolling_count(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the true flags in each sliding window of ``width`` columns, per row."""
    prefix_sums = np.zeros((len(flags), flags.shape[1] + 1), np.int16)
    np.cumsum(flags, axis=1, dtype=np.int16, out=prefix_sums[:, 1:])
    return prefix_sums[:, width:] - prefix_sums[:, :-width]


def _align_and_pad(
    values: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, n_columns: int
) -> np.ndarray:
    """Build a matrix with one row per sequence, placed at its offset and zero-padded on both sides."""
    matrix = np.zeros((len(sizes), n_columns), values.dtype)
    columns = np.arange(n_columns)
    matrix[(columns >= offsets[:, None]) & (columns < (offsets + sizes)[:, None])] = (
        values
    )
    return matrix


def flatten_tokens(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all windows and the token count per window."""
    data, offsets = raw_bytes(windows["tokens"])
    return data.view(np.uint32), np.diff(offsets) // 4


def _unresolved_mask(windows: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the passages that belong to a query window and still need a source."""
    flags, offsets = raw_bytes(windows["unsettled"])
    return flags.view(bool) & np.repeat(
        windows["seeks"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )


def _min_overlap(width: int, threshold: float) -> int:
    """Return the minimum number of tokens two passages must share to reach the Jaccard threshold."""
    return next(
        (n for n in range(1, width + 1) if n / (2 * width - n) >= threshold), width + 1
    )


def select_rarest_tokens(
    windows: pa.RecordBatch, ranks: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return distinct (row, token) pairs for each passage's rarest tokens, flagging those of unresolved passages.

    ``ranks`` is 1-based and indexed by token modulo its length. This is prefix filtering: if two passages each have at
    most ``max_misses`` unshared tokens, their first ``max_misses + 1`` tokens overlap under any global ordering.
    """
    tokens, sizes = flatten_tokens(windows)
    offsets = windows["start"].to_numpy() - windows["centre"].to_numpy() + width - 1
    token_ranks = _align_and_pad(
        ranks[tokens % len(ranks)], offsets, sizes, 2 * width - 1
    )
    has_passage = (token_ranks[:, :width] > 0) & (token_ranks[:, width - 1 :] > 0)
    cutoffs = np.zeros(has_passage.shape, ranks.dtype)
    max_misses = max(width - _min_overlap(width, threshold), 0)
    cutoffs[has_passage] = np.sort(
        sliding_window_view(token_ranks, width, axis=1)[has_passage]
    )[:, max_misses]

    def is_within_cutoff(cutoffs: np.ndarray) -> np.ndarray:
        forward_max = np.maximum.accumulate(cutoffs, axis=1)
        backward_max = np.maximum.accumulate(cutoffs[:, :0:-1], axis=1)
        return (token_ranks <= np.hstack([forward_max, backward_max[:, ::-1]]))[
            token_ranks > 0
        ]

    in_prefix = is_within_cutoff(cutoffs)
    is_query = is_within_cutoff(
        cutoffs
        * _align_and_pad(_unresolved_mask(windows), offsets, sizes - width + 1, width)
    )
    packed = np.sort(
        lengths_to_segment_ids(sizes)[in_prefix] << 33
        | tokens[in_prefix].astype(np.int64) << 1
        | ~is_query[in_prefix]
    )
    packed = packed[is_run_start(packed >> 1)]
    return packed >> 33, packed >> 1 & 0xFFFFFFFF, packed & 1 == 0


def _source_limits(windows: pa.RecordBatch, min_distance: int) -> np.ndarray:
    """Return each window's exclusive upper bound on source rows: the first row that is too late or too close."""
    doc_ids, centres, groups = (
        windows[name].to_numpy() for name in ("doc_id", "centre", "group")
    )
    sort_keys = np.cumsum(is_run_start(groups) | is_run_start(doc_ids)) << 32 | centres
    return np.searchsorted(sort_keys, sort_keys - min_distance, "right")


def _candidate_window_mask(
    windows: pa.RecordBatch, width: int, min_overlap: int, min_distance: int
) -> np.ndarray:
    """Return a mask of the windows that may have or be a source. Hash collisions can only add false positives."""
    tokens, sizes = flatten_tokens(windows)
    rows = lengths_to_segment_ids(sizes).astype(np.int32)
    n_buckets = 2 << len(tokens).bit_length()
    buckets = (tokens ^ np.repeat(windows["group"].to_numpy(), sizes)) & (n_buckets - 1)
    passage_starts = concat_ranges(lengths_to_offsets(sizes)[:-1], sizes - width + 1)
    first_passages = lengths_to_offsets(sizes - width + 1)[:-1]

    def has_min_overlap(flags: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(flags)
        return (
            prefix_sums[passage_starts + width] - prefix_sums[passage_starts]
            >= min_overlap
        )

    first_rows = np.full(n_buckets, len(windows), np.int32)
    is_queried = np.zeros(n_buckets, bool)
    np.minimum.at(first_rows, buckets, rows)
    seen_earlier = first_rows[buckets] < np.repeat(
        _source_limits(windows, min_distance), sizes
    )
    may_have_source = np.logical_or.reduceat(
        has_min_overlap(seen_earlier) & _unresolved_mask(windows), first_passages
    )
    is_queried[buckets[np.repeat(may_have_source, sizes)]] = True
    return np.logical_or.reduceat(has_min_overlap(is_queried[buckets]), first_passages)


def _merge_postings(
    postings: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Merge sorted slices of ``postings``, yielding the distinct rows in ascending order and in small batches.

    Most searches stop after the first few rows, so the slices are merged lazily.
    """
    n_yielded, limit = 0, _POSTINGS_BATCH_SIZE
    while len(
        rows := np.unique(postings[concat_ranges(starts, np.minimum(counts, limit))])[
            n_yielded:limit
        ]
    ):
        yield from (
            rows[offset : offset + _POSTINGS_BATCH_SIZE]
            for offset in range(0, len(rows), _POSTINGS_BATCH_SIZE)
        )
        if n_yielded + len(rows) < limit:
            return
        n_yielded, limit = limit, 8 * limit


def find_similar_runs(
    windows: pa.RecordBatch, width: int, threshold: float, min_distance: int
) -> Iterator[tuple]:
    """Yield the row, start range, source id and minimum similarity of each run of unresolved near-duplicate passages.

    Windows are aligned on their centres. If at most ``k`` tokens of a passage are missing from its source, any
    ``k + 1`` include a shared one, so only earlier windows containing its rarest tokens need to be checked. A source
    in the same document must precede the passage by at least ``min_distance``.
    """
    min_overlap = _min_overlap(width, threshold)
    if not len(
        candidate_rows := np.flatnonzero(
            _candidate_window_mask(windows, width, min_overlap, min_distance)
        )
    ):
        return
    windows = windows.take(candidate_rows)
    doc_ids, centres, starts, groups = (
        windows[name].to_numpy() for name in ("doc_id", "centre", "start", "group")
    )
    (tokens, sizes), origins = flatten_tokens(windows), centres - width + 1

    # Inverted index: the rows for each (token, group) are contiguous in ``postings``; its term id is their offset + 1.
    rows = lengths_to_segment_ids(sizes)
    order = (
        np.sort(
            tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
        )
        & 0xFFFFFFFF
    ).view(int)
    postings = rows[order]
    is_list_start = is_run_start(tokens[order]) | is_run_start(groups[postings])
    is_new_posting = is_list_start | is_run_start(postings)
    postings = postings[is_new_posting]
    positions = np.cumsum(is_new_posting, dtype=np.int32) - 1
    list_starts = np.maximum.accumulate(positions * is_list_start)
    term_ids, n_earlier = np.empty((2, len(order)), np.int32)
    term_ids[order], n_earlier[order] = list_starts + 1, positions - list_starts
    term_ids, n_earlier = (
        _align_and_pad(values, starts - origins, sizes, 2 * width - 1)
        for values in (term_ids, n_earlier)
    )

    has_passage = (term_ids[:, :width] > 0) & (term_ids[:, width - 1 :] > 0)
    query_mask = _align_and_pad(
        _unresolved_mask(windows), starts - origins, sizes - width + 1, width
    )
    source_limits = _source_limits(windows, min_distance)
    query_mask &= (
        _rolling_count(
            (term_ids > 0) & (postings[term_ids - 1] < source_limits[:, None]), width
        )
        >= min_overlap
    )
    last_query_row = np.full(len(order) + 1, -1, np.int32)
    for row in np.flatnonzero(query_mask.any(axis=1)).tolist():
        unresolved = query_mask[row]
        query_terms = term_ids[row]
        passage_starts = np.flatnonzero(unresolved)[:, None]
        by_rarity = passage_starts + np.argsort(
            n_earlier[row][passage_starts + np.arange(width)], axis=1
        )
        rarest = np.unique(by_rarity[:, : width - min_overlap + 1])
        last_query_row[query_terms] = row
        for sources in _merge_postings(
            postings, query_terms[rarest] - 1, n_earlier[row, rarest]
        ):
            sources = sources[sources < source_limits[row]]
            may_match = has_passage[sources] & (
                _rolling_count(last_query_row[term_ids[sources]] == row, width)
                >= min_overlap
            )
            while len(
                remaining := np.flatnonzero((may_match & unresolved).any(axis=1))
            ):
                source = sources[remaining[0]]
                common_starts = np.flatnonzero(has_passage[row] & has_passage[source])
                low = common_starts[0]
                high = common_starts[-1] + 1
                scores = passage_similarities(
                    *term_ids[[row, source], low : high + width - 1], width
                )
                for run_start, run_end in zip(
                    *true_runs((scores >= threshold) & unresolved[low:high])
                ):
                    unresolved[low + run_start : low + run_end] = False
                    origin = origins[row] + low
                    yield candidate_rows[
                        row
                    ], origin + run_start, origin + run_end, doc_ids[source], scores[
                        run_start:run_end
                    ].min()
                may_match[remaining[0]] = False
            if not unresolved.any():
                break
