"""Expressions for trimming and cleaning strings and parsing them as numbers."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    regexp_extract,
    rlike,
    rtrim,
    trim,
    when,
)

from cotejo.vocabulary import NULL_MARKER

Text = Column | str

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Strings that upstream systems use for missing values.
PLACEHOLDERS = ("", "none", "nan", "null")

DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
NUMERAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NUMERAL_PARTS = r"^[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)"
AMOUNT_PATTERN = r"^-?[0-9]{1,20}(?:\.[0-9]{1,6})?\z"
# Amounts are computed at the lower precision, which leaves headroom for exact products, and reported at the higher one.
AMOUNT_TYPE = "decimal(26,6)"
REPORTED_AMOUNT_TYPE = "decimal(38,6)"


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def column_text(name: str) -> Column:
    """Cast a column to string. Decimals keep their declared scale, and dates are formatted as yyyy-MM-dd."""
    return col(quoted(name)).cast("string")


def text_array(names: Iterable[str]) -> Column:
    """Combine columns into an array of strings."""
    cast_exprs = ", ".join(f"string({quoted(name)})" for name in names)
    return expr(f"CAST(array({cast_exprs}) AS ARRAY<STRING>)")


def trimmed(text: Text) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: Text) -> Column:
    return coalesce(text, lit(""))


def is_missing(text: Text) -> Column:
    """Return true for null and placeholder strings, ignoring case and surrounding whitespace. Never null."""
    return lower(trimmed(or_empty(text))).isin(*PLACEHOLDERS)


def cleaned(text: Text) -> Column:
    """Trim the string and normalize all missing values to ``NULL_MARKER``."""
    return when(is_missing(text), NULL_MARKER).otherwise(trimmed(text))


def normalize_download_id(text: Text) -> Column:
    """Trim and lowercase a download id so it matches across gold and silver."""
    return lower(trim(text))


def as_integer(text: Text) -> Column:
    """Parse digits as an int, ignoring leading zeros and surrounding spaces. Return null if invalid or out of range."""
    return when(rlike(text, lit(r"^ *[0-9]+ *\z")), trim(text).try_cast("int"))


def as_numeral(text: Text) -> Column:
    """Parse a number in decimal or scientific notation as a double. Return null for anything else.

    A plain cast would also accept ``1d``, ``NaN`` and ``inf``.
    """
    stripped = trimmed(text)
    return when(stripped.rlike(NUMERAL_PATTERN), stripped.try_cast("double"))


def as_amount(text: Text) -> Column:
    """Parse an amount in fixed-point notation as an exact decimal. Return null for anything else."""
    stripped = trimmed(text)
    return when(stripped.rlike(AMOUNT_PATTERN), stripped.try_cast(AMOUNT_TYPE))


def lossless_cast_text(stripped: Column, spark_type: str) -> Column:
    """Cast a trimmed string to ``spark_type`` and back. Return null if it doesn't fit or would need rounding."""
    if spark_type == "date":
        return when(
            stripped.rlike(rf"^{DATE_PATTERN}\z"), stripped.try_cast("date")
        ).cast("string")
    exact_numeric_match = re.fullmatch(
        r"(?:tiny|small|big)?int|decimal\(\d+,(\d+)\)", spark_type
    )
    if not exact_numeric_match:
        return stripped.try_cast(spark_type).cast("string")
    scale = int(exact_numeric_match[1] or 0)
    integer_part, fraction, exponent = (
        regexp_extract(stripped, _NUMERAL_PARTS, group) for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    required_scale = (
        length(digits)
        - length(integer_part)
        - coalesce(exponent.try_cast("double"), lit(0))
    )
    castable = when(
        stripped.rlike(NUMERAL_PATTERN),
        when(digits == "", "0").when(required_scale <= scale, stripped),
    )
    return castable.try_cast(f"decimal(38,{scale})").try_cast(spark_type).cast("string")


def value_pattern(text: Text) -> Column:
    """Classify a value by its string format."""
    stripped = trimmed(text)
    return (
        when(stripped.rlike(r"^[+-]?[0-9]++\z"), "INTEGER")
        .when(is_missing(text), "MISSING")
        .when(stripped.rlike(DATE_PATTERN), "DATE")
        .when(lower(stripped).isin("true", "false"), "BOOLEAN")
        .when(stripped.rlike(NUMERAL_PATTERN), "NUMBER")
        .otherwise("TEXT")
    )
