"""Join wide rows, such as texts, to a table that matches only some of them, without shuffling the rest.

A small table is broadcast. For a larger one, a Bloom filter of its join keys is broadcast instead, and only rows that
pass it are shuffled into the exact join. The filter is a table of at most ``_FILTER_WORDS`` pairs of longs, regardless
of the key count. Its false positive rate is about 1% at 5 million keys and 20% at 20 million; far beyond that all
rows pass, which is slower but still correct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cotejo import bloom
from cotejo.scaling import is_broadcastable

_FILTER_WORDS = 1 << 20


def split_by_possible_match(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches. ``key`` must have the same type on both sides."""
    return bloom.split_by_bloom_filter(rows, table, key, _FILTER_WORDS)


def prefilter_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in a materialized table, plus possible false positives. Only keys are shuffled."""
    return (
        rows.join(broadcast(table), key, "left_semi")
        if is_broadcastable(table)
        else split_by_possible_match(rows, table, key)[0]
    )


def join_sparse(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    """Join ``rows`` to a materialized table with an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join.

    If the table is large and the join keeps unmatched rows, ``rows`` is scanned twice instead of being fully shuffled.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), key, how)
    candidate_df, unmatched_df = split_by_possible_match(rows, table, key)
    joined_df = candidate_df.join(table.hint("merge"), key, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
