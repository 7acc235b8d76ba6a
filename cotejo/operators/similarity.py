"""Exact set similarity join that uses prefix filtering to avoid a cross join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    log2,
    struct,
    xxhash64,
)

from cotejo.scaling import join_summary
from cotejo.storage import materialize

_SET_KEY = ["is_left", "owner"]


def find_best_matches(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each left ``key`` with its best ``match`` on the right and their Jaccard ``similarity``.

    Both inputs have ``key`` and ``element`` columns. Keys with no match at or above ``threshold``, which must be
    positive, are omitted. Ties are broken by the smallest right key.

    Identical sets are deduplicated before comparison. Two similar sets must overlap in their *prefixes* (the rarest few
    elements of each), so only prefixes are joined, and an element common to nearly all sets generates no candidates.
    """
    sides = [side.select("key", "element").distinct() for side in (left, right)]
    digest = struct(
        *(
            F.sum(xxhash64(lit(seed), "element").cast("decimal(28)"))
            for seed in range(2)
        )
    )
    set_digests = [
        materialize(
            side.groupBy("key").agg(
                digest.cast("string").alias("owner"), count("*").alias("size")
            ),
            "sets",
        )
        for side in sides
    ]
    distinct_sets = [
        digests_df.groupBy("owner", "size").agg(F.min("key").alias("key"))
        for digests_df in set_digests
    ]
    left_elements, right_elements = (
        join_summary(side, sets, ["key"], "inner").select(
            lit(is_left).alias("is_left"), "owner", "size", "element"
        )
        for side, sets, is_left in zip(sides, distinct_sets, (True, False))
    )
    elements = materialize(left_elements.union(right_elements), "elements")

    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_df = df.filter(col("is_left") == (side == "left"))
        return side_df.selectExpr(
            "element", f"owner AS {side}_owner", f"size AS {side}_size"
        )

    prefixes = _select_prefixes(elements, threshold)
    pair_key = ["left_owner", "left_size", "right_owner", "right_size"]
    overlap = col("count")
    union_size = expr("left_size + right_size - count")
    scored_pairs = (
        select_side(prefixes, "left")
        .join(select_side(prefixes, "right"), "element")
        .select(*pair_key)
        .distinct()
        .join(select_side(elements, "left"), pair_key[:2])
        .join(select_side(elements, "right"), ["element", *pair_key[2:]])
        .groupBy(*pair_key)
        .count()
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .join(
            distinct_sets[1].selectExpr("owner AS right_owner", "key AS match"),
            "right_owner",
        )
    )
    best_matches = scored_pairs.groupBy(col("left_owner").alias("owner")).agg(
        F.min(
            struct(
                -overlap / union_size,
                "match",
                (overlap / union_size).alias("similarity"),
            )
        ).alias("best")
    )
    return join_summary(set_digests[0], best_matches, ["owner"], "inner").select(
        "key", "best.match", "best.similarity"
    )


def _select_prefixes(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's prefix: enough of its rarest elements that the rest alone can't reach the threshold.

    Frequencies are bucketed by powers of two, so the window has a few dozen rows per set regardless of set size.
    """
    n_pairs = count_if("is_left") * count_if(~col("is_left")).cast("double")
    frequency_buckets = elements.groupBy("element").agg(
        ceil(log2(1 + n_pairs)).alias("grade")
    )
    bucketed_df = materialize(
        join_summary(elements, frequency_buckets, ["element"], "inner"), "graded"
    )
    frequency_window = Window.partitionBy(*_SET_KEY).orderBy(desc("grade"))
    prefix_buckets = (
        bucketed_df.groupBy(*_SET_KEY, "size", "grade")
        .count()
        .withColumn("n_from_here", F.sum("count").over(frequency_window))
        .filter(
            col("n_from_here") * threshold.denominator
            >= col("size") * threshold.numerator
        )
    )
    return join_summary(
        bucketed_df.filter("grade > 0"),
        prefix_buckets.select(*_SET_KEY, "grade"),
        [*_SET_KEY, "grade"],
        "left_semi",
    )
