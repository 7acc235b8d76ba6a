"""Join, partitioning and concurrency tuning for the few execution choices that aren't left to Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, least, lit, median, pmod, xxhash64

from cotejo import bloom
from cotejo.functions.text import column_text, quoted

BROADCAST_LIMIT_BYTES = 8 << 20
ROW_GROUP_BYTES = 128 << 20
SIFT_ABOVE_BYTES = 8 << 20
FILTER_WORDS = 1 << 19
MAX_CONCURRENT_ACTIONS = 8
# AQE splits partitions over five times the median size. Sizes here are only estimates, so leave a margin.
SKEW_FACTOR = 3

Item = TypeVar("Item")
Result = TypeVar("Result")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. The estimate is huge if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame) -> DataFrame:
    """Broadcast ``df`` if the table that bounds its size is small; otherwise hint a sort-merge join."""
    return broadcast(df) if is_broadcastable(bounded_by) else df.hint("merge")


def default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it may have fewer row groups than there are cores.

    Use before parsing or unpivoting, which cost far more than the shuffle. Large tables are returned unchanged.
    """
    return (
        table.repartition(default_parallelism(table))
        if estimate_size_bytes(table) < default_parallelism(table) * ROW_GROUP_BYTES
        else table
    )


def task_count(table: DataFrame) -> int:
    """Return a task count that keeps all cores busy and limits each task to about one row group of data."""
    return max(
        default_parallelism(table), estimate_size_bytes(table) // ROW_GROUP_BYTES
    )


def is_skewed(table: DataFrame, keys: Sequence[str], row_bytes: Column) -> bool:
    """Check whether shuffling a materialized table by ``keys`` would produce a skewed partition. Scans it once."""
    n_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_sizes_df = table.groupBy(pmod(F.hash(*keys), lit(n_partitions))).agg(
        F.sum(row_bytes).alias("size")
    )
    # Empty partitions have no row here, so only the mean accounts for them.
    typical_size = least(median("size"), F.sum("size") / n_partitions)
    return bool(
        partition_sizes_df.select(F.max("size") > SKEW_FACTOR * typical_size).first()[0]
    )


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select("*", xxhash64(*map(column_text, keys)).alias("_key_hash"))


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    may_be_small: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``summary_df``, which is aggregated by the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an aggregate doesn't.
    Adding a hash of the keys to the join forces that shuffle on the summary and provides a cheap leading sort key.

    Spark badly underestimates the size of wide or exploded summaries, so an automatic broadcast join is only
    allowed when ``may_be_small`` is set.
    """
    right_df = _with_key_hash(
        summary_df if may_be_small else summary_df.hint("merge"), keys
    )
    return (
        _with_key_hash(rows, keys)
        .join(right_df, ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def keep_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``. Either side may be skewed."""
    matched_df = join_summary(
        rows, keys.distinct(), keys.columns, "left_semi", may_be_small=True
    )
    return matched_df.select(*map(quoted, rows.columns))


def should_prefilter(table: DataFrame) -> bool:
    return estimate_size_bytes(table) > SIFT_ABOVE_BYTES


def sift_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the same rows as :func:`keep_matching`, using a Bloom filter to drop most non-matches before the shuffle.

    The exact join then shuffles the remaining rows across all cores. A saturated filter doesn't affect the result.
    """
    join_keys = keys.columns
    candidates_df, _ = bloom.split_by_bloom_filter(
        _with_key_hash(rows, join_keys),
        _with_key_hash(keys, join_keys),
        "_key_hash",
        FILTER_WORDS,
    )
    # Use an inner join, because Spark would push a semi join below the Bloom filter.
    return join_summary(
        candidates_df.drop("_key_hash"), keys.distinct(), join_keys, "inner"
    ).select(*map(quoted, rows.columns))


def flag_matching(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether :func:`keep_matching` would keep each row."""
    return join_summary(
        rows, keys.distinct().withColumn(flag_column, lit(True)), keys.columns
    ).fillna(False, [flag_column])


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, each inheriting the caller's job group and scratch scope."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
