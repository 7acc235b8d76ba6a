"""A Bloom filter implemented as a broadcast table, for filtering rows without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# Each key sets three bits in one 64-bit word. The bit positions are read from the key's hash at these offsets.
_BIT_OFFSETS = (40, 46, 52)


def _bits(key: str) -> Column:
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {offset}) & 63)" for offset in _BIT_OFFSETS
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, key: str, n_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``build_df`` and rows whose key is definitely absent.

    The key must have the same type on both sides. The filter holds at most ``n_words`` pairs of longs, regardless of
    the number of keys.
    """
    if df.select(key).dtypes != build_df.select(key).dtypes:
        raise TypeError(
            f"{key} must have the same type on both sides, or equal keys would hash differently"
        )
    word_index = pmod(xxhash64(key), lit(n_words))
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(_bits(key)).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
    return joined_df.filter(may_match).drop(*bloom_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)
