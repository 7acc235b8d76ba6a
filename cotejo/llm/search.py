"""Exact top-k inner-product search over integer vectors, pruned by segment statistics at several resolutions.

Split two vectors into segments of ``n`` components, with means ``m`` and standard deviations ``s``. Their squared
distance is at least the sum of ``n * ((m1 - m2)^2 + (s1 - s2)^2)`` over the segments, and finer segments give a
tighter bound. Since ``2 * q.x = |q|^2 + |x|^2 - distance^2``, the inner product is bounded above by the sum of
``n * (m1 * m2 + s1 * s2)``. A candidate is scored exactly only if it could beat the query's k-th best at every level.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)

from cotejo.llm.arrays import lengths_to_segment_ids, concat_ranges
from cotejo.scaling import default_parallelism
from cotejo.storage import materialize

SEGMENT_LENGTHS = (32, 8, 2)
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2048
_MAX_GATHER_COMPONENTS = 1 << 18
_SPARSE_DENSITY_THRESHOLD = 1 / 32
_ROUNDING_MARGIN = 1e-9
_NO_SCORE = np.iinfo(np.int64).min


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(x * scale)`` for each component ``x`` of ``embedding``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so two rows' dot product bounds that of their vectors."""
    segments = vectors.reshape(len(vectors), -1, segment_length).astype(np.float64)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _paired_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = max(1, _MAX_GATHER_COMPONENTS // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _prune_pairs(
    levels: list[tuple[np.ndarray, np.ndarray]],
    mask: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Mask out the pairs whose upper bound is below their query's score threshold, from coarse to fine levels."""
    for query_stats, candidate_stats in levels:
        if np.count_nonzero(mask) > _SPARSE_DENSITY_THRESHOLD * mask.size:
            mask &= query_stats @ candidate_stats.T >= thresholds[:, None]
        else:
            rows, columns = np.nonzero(mask)
            mask[rows, columns] = (
                _paired_products(query_stats, candidate_stats, rows, columns)
                >= thresholds[rows]
            )
    return mask


class _CandidateBlock:
    """A block of candidates sorted by id, so a later one needs a strictly higher score to replace an earlier one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.levels = [
            segment_statistics(vectors, length) for length in SEGMENT_LENGTHS
        ]
        self.greatest_norm = np.linalg.norm(self.levels[0], axis=1).max()

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        levels = [segment_statistics(queries, length) for length in SEGMENT_LENGTHS]
        score_bounds = np.linalg.norm(levels[0], axis=1) * self.greatest_norm
        if score_bounds.max() >= 2**62:
            raise OverflowError(
                "inner products of these vectors may not fit 64 bits; quantize with a smaller scale"
            )
        scores = np.full((len(queries), k), _NO_SCORE)
        indices = np.zeros((len(queries), k), np.int64)
        start = 0
        while start < len(self.ids):
            # Start with small batches, because nothing can be pruned until the queries have good top-k scores.
            batch = slice(start, start + min(max(start, 4 * k), _CANDIDATE_BATCH_SIZE))
            level_pairs = [
                (query_stats, block_stats[batch])
                for query_stats, block_stats in zip(levels, self.levels)
            ]
            thresholds = scores[:, -1] + 0.5 - _ROUNDING_MARGIN * score_bounds
            rows, columns = np.nonzero(
                _prune_pairs(
                    level_pairs, query_ids[:, None] != self.ids[batch], thresholds
                )
            )
            exact_scores = _paired_products(queries, self.vectors[batch], rows, columns)
            is_better = exact_scores > scores[rows, -1]
            scores, indices = _merge_top_k(
                scores,
                indices,
                rows[is_better],
                exact_scores[is_better],
                columns[is_better] + start,
            )
            start = batch.stop
        rows, ranks = np.nonzero(scores != _NO_SCORE)
        result = {
            "query_id": query_ids[rows],
            "vec_id": self.ids[indices[rows, ranks]],
            "score": scores[rows, ranks],
        }
        return pa.table(result)


def _merge_top_k(
    scores: np.ndarray,
    indices: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new entries into each row's top-k scores and candidate indices. Ties go to the earlier entry."""
    n_rows, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(n_rows), k), new_rows])
    scores = np.append(scores, new_scores)
    indices = np.append(indices, new_indices)
    order = np.lexsort([~scores, rows])
    top_k = order[
        np.searchsorted(rows[order], np.arange(n_rows))[:, None] + np.arange(k)
    ]
    return scores[top_k], indices[top_k]


def _to_ids_and_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[lengths_to_segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), matrix


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Drop duplicates and rows with nulls; return the materialized table, its row count and its maximum dimension."""
    valid_df = vectors.select("vec_id", "vector").filter(
        isnotnull("vec_id") & forall("vector", isnotnull)
    )
    materialized_df = materialize(valid_df.distinct(), "vectors")
    n_rows, max_dim = materialized_df.agg(count("*"), F.max(size("vector"))).first()
    return materialized_df, n_rows, max_dim or 0


def _replicate_for_block_join(
    vectors: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    block_id = pmod(F.hash("vec_id", "vector"), lit(n_blocks))
    return vectors.withColumns(
        {
            block_col: block_id,
            replica_col: explode(sequence(lit(0), lit(n_replicas - 1))),
        }
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both tables have a long ``vec_id`` and an integer array ``vector``. They are partitioned into blocks of about
    ``block_components`` values, and one task searches one pair of blocks, so neither side is broadcast or collected.

    Ties go to the smaller id, and candidates with the query's own id are excluded. Rows with a null id, vector or
    component are dropped, as are duplicates. Queries that share an id share one ranking. Shorter vectors are
    zero-padded. Vectors whose products might overflow 64 bits raise an error rather than get a wrong score.
    """
    queries, n_queries, query_dim = _prepare_vectors(queries)
    candidates, n_candidates, candidate_dim = _prepare_vectors(candidates)
    dim = (
        math.ceil(max(query_dim, candidate_dim, 1) / SEGMENT_LENGTHS[0])
        * SEGMENT_LENGTHS[0]
    )
    n_query_blocks = max(1, math.ceil(n_queries * dim / block_components))
    n_candidate_blocks = math.ceil(
        max(
            n_candidates * dim / block_components,
            default_parallelism(candidates) / n_query_blocks,
        )
    )

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and candidate_table.num_rows):
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.int64([]))
            )
        block = _CandidateBlock(*_to_ids_and_matrix(candidate_table, dim))
        batches = (
            query_table.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, query_table.num_rows, _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            block.best(*_to_ids_and_matrix(batch, dim), k) for batch in batches
        )

    block_keys = ["query_block", "candidate_block"]
    query_groups = _replicate_for_block_join(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    ).groupBy(*block_keys)
    candidate_groups = _replicate_for_block_join(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    ).groupBy(*block_keys)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
