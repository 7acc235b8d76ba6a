"""Builders for small test corpora. All words, addresses, numbers and keys in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Extra columns whose names collide with the operators' internal column names.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "id",
    "score",
    "spans",
    "text_hash",
    "finding",
    "kept",
    "has_digit",
    "count",
    "m",
    "s",
    "a.b",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]


def generate_words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, followed by those in ``CONFLICTING_COLUMN_NAMES``."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())
