"""Compare all row pairs of a many-to-many join, column by column, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    posexplode,
    rint,
    when,
)

from cotejo.functions.compare import TOLERANCE, compare_texts
from cotejo.functions.text import as_numeral, cleaned
from cotejo.operators.relational import union_all, with_sequential_columns
from cotejo.scaling import join_summary, keep_matching
from cotejo.storage import materialize
from cotejo.vocabulary import EQUAL, FORMAT_ONLY

_GRID_STEP = 10 * TOLERANCE


def count_verdicts(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    rules: DataFrame,
    rule_key: str,
) -> DataFrame:
    """Count ``n_igual``, ``n_formato`` and ``n_diferente`` per rule over all row pairs that match on ``join_keys``.

    The inputs store their strings in the arrays ``left_values`` and ``right_values``. A rule applies to the right rows
    that match its ``rule_key``, and compares the cleaned strings at its ``left_at`` and ``right_at`` indexes.

    Almost every key has one distinct array of values on the left, however many rows it has, so each right row is
    compared with that array directly. For keys with conflicting values, blocking joins only the values that could
    match, so a key with m left and n right rows costs O(m + n), not O(m * n). All other pairs count as different.
    """
    unique_values = when(
        F.min("left_values") == F.max("left_values"), F.min("left_values")
    )
    left_summary = left.groupBy(*join_keys).agg(
        count("*").alias("n_left"), unique_values.alias("left_values")
    )
    matched = materialize(
        join_summary(right, left_summary, join_keys, "inner"), "pairs"
    )
    has_conflict = isnull("left_values")
    with_rules = matched.join(rules, rule_key).withColumn(
        "right", get("right_values", "right_at")
    )

    # Every right value counts towards ``n_pairs``; ``weight`` is the number of row pairs that a verdict represents.
    direct_pairs = with_rules.select(
        *rules.columns,
        get("left_values", "left_at").alias("left"),
        "right",
        col("n_left").alias("n_pairs"),
        when(~has_conflict, col("n_left")).otherwise(0).alias("weight"),
    )
    conflicting_left = keep_matching(
        left, matched.filter(has_conflict).select(*join_keys)
    )
    candidate_pairs = _join_similar_values(
        conflicting_left, with_rules.filter(has_conflict), join_keys
    )
    pairs = union_all(
        [
            direct_pairs,
            candidate_pairs.select(*rules.columns, "left", "right", "weight"),
        ]
    )
    pairs = with_sequential_columns(
        pairs,
        {
            "a": cleaned("left"),
            "b": cleaned("right"),
            "verdict": compare_texts("a", "b"),
        },
    )

    def count_pairs(verdict: str) -> Column:
        return F.sum(when(col("verdict") == verdict, col("weight")).otherwise(0))

    return pairs.groupBy(*rules.columns).agg(
        count_pairs(EQUAL).alias("n_igual"),
        count_pairs(FORMAT_ONLY).alias("n_formato"),
        (F.sum("n_pairs") - count_pairs(EQUAL) - count_pairs(FORMAT_ONLY)).alias(
            "n_diferente"
        ),
    )


def _blocking_key(col_name: str, offset: float = 0.0) -> Column:
    """Return a key shared by values that may match: the nearest grid point for numbers, otherwise the cleaned value."""
    # Adding zero normalizes -0.0 to 0.0.
    return coalesce(
        (rint((as_numeral(col_name) + offset) / _GRID_STEP) + 0.0).cast("string"),
        cleaned(col_name),
    )


def _join_similar_values(
    left: DataFrame, right_values: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each ``right`` value to the distinct ``left`` values in its block, with their row counts as ``weight``."""
    blocking_keys = array_distinct(
        array(_blocking_key("left", -TOLERANCE), _blocking_key("left", TOLERANCE))
    )
    keyed_left = (
        left.select(*join_keys, posexplode("left_values").alias("left_at", "left"))
        .groupBy(*join_keys, "left_at", "left")
        .agg(count("*").alias("weight"))
        .withColumn("point", explode(blocking_keys))
    )
    keyed_right = with_sequential_columns(
        right_values, {"point": _blocking_key("right")}
    )
    return join_summary(
        keyed_right, keyed_left, [*join_keys, "left_at", "point"], "inner"
    )
