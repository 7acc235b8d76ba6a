"""Expressions that compare pairs of values, and aggregates that count the verdicts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    lower,
    regexp_substr,
    when,
)

from cotejo.functions.text import (
    DATE_PATTERN,
    Text,
    as_numeral,
    is_missing,
    or_empty,
    trimmed,
)
from cotejo.vocabulary import DIFFERENT, EQUAL, FORMAT_ONLY

# Absolute tolerance for numeric equality.
TOLERANCE = 1e-10


def compare_texts(left: Text, right: Text) -> Column:
    """Return the verdict used in reports: equal, format-only (the same number written differently), or different.

    Leading and trailing whitespace is ignored, and null is treated as an empty string.
    """
    return (
        when(
            equal_null(left, right)
            | (trimmed(or_empty(left)) == trimmed(or_empty(right))),
            EQUAL,
        )
        .when(F.abs(as_numeral(left) - as_numeral(right)) < TOLERANCE, FORMAT_ONLY)
        .otherwise(DIFFERENT)
    )


def compare_nullable(left: Text, right: Text, text_verdict: Text) -> Column:
    """Return ``text_verdict`` unless exactly one side is null.

    Null versus zero is a format-only difference. Null versus any other value is different.
    """
    is_zero = F.abs(as_numeral(coalesce(left, right))) < TOLERANCE
    null_verdict = when(is_zero, FORMAT_ONLY).otherwise(DIFFERENT)
    return coalesce(when(isnull(left) != isnull(right), null_verdict), text_verdict)


def values_match(left: Text, right: Text) -> Column:
    """Return true if the values are equal or differ only in format."""
    return compare_texts(left, right) != DIFFERENT


def classify_mismatch(published: Text, gold: Text, a: Column, b: Column) -> Column:
    """Classify a mismatch by its most likely cause. ``a`` and ``b`` are ``published`` and ``gold`` as amounts."""
    amount_mismatch_type = (
        when(a + b == 0, "SIGN")
        .when(a.isin(b * 100, b * 1000) | b.isin(a * 100, a * 1000), "SCALE")
        .when(F.abs(a - b) <= 1, "ROUNDING")
        .otherwise("AMOUNT")
    )
    leading_date = lit("^" + DATE_PATTERN)
    left, right = trimmed(published), trimmed(gold)
    return (
        when(is_missing(published), "MISSING_JSON")
        .when(is_missing(gold), "MISSING_GOLD")
        .when(a.isNotNull() & b.isNotNull(), amount_mismatch_type)
        .when(
            regexp_substr(left, leading_date) == regexp_substr(right, leading_date),
            "TIME_OF_DAY",
        )
        .when(lower(left) == lower(right), "CASE")
        .otherwise("OTHER")
    )


def count_matching(column: str, *values: str) -> Column:
    """Return an aggregate that counts the rows where ``column`` is in ``values``."""
    return count_if(col(column).isin(*values))


def verdict_counts(verdict_col: str = "estado") -> list[Column]:
    """Return one count aggregate per verdict."""
    return [
        count_matching(verdict_col, EQUAL).alias("n_igual"),
        count_matching(verdict_col, FORMAT_ONLY).alias("n_formato"),
        count_matching(verdict_col, DIFFERENT).alias("n_diferente"),
    ]
