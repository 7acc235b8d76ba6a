"""DataFrame helpers shared by the text operators: reading, fold assignment, sampling and joining findings back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from cotejo.errors import require_columns
from cotejo.llm.batches import limit_batch_bytes
from cotejo.llm.sparse_joins import join_sparse
from cotejo.scaling import default_parallelism, estimate_size_bytes

_MIN_TASK_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use all cores, sorting for a deterministic order."""
    size = estimate_size_bytes(df)
    if not 2 * _MIN_TASK_BYTES <= size < default_parallelism(df) * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(
        min(default_parallelism(df), size // _MIN_TASK_BYTES)
    ).sortWithinPartitions(df[0])


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string, and cap the Arrow batch size."""
    limit_batch_bytes(docs.sparkSession)
    require_columns(docs, ["doc_id", "text"], "the document table")
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def in_first_fold(n_folds: int) -> Column:
    """Return whether ``doc_id`` falls in the first of ``n_folds`` folds. Null IDs do, to keep them out of training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def sample_by_hash(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return a deterministic training sample of up to ``max_rows`` rows with the smallest hashes of ``key``.

    Rows whose hash is far above the expected cutoff are filtered out first to keep the final merge task small.
    """
    key_hash = xxhash64(key)
    return (
        df.filter((key_hash / 2.0**64 + 0.5) * df.count() <= 2 * max_rows)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def text_hash() -> Column:
    """Hash ``text``. Together with ``doc_id``, this identifies a document even when IDs are null or duplicated."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to materialized findings, which must be unique on ``doc_id`` and ``text_hash``.

    The result has a ``doc`` struct and, except for semi and anti joins, a ``finding`` struct.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    left = docs.select(
        struct(doc_id, text_hash()).alias("version"), struct("*").alias("doc")
    )
    right = findings.select(
        struct(doc_id, "text_hash").alias("version"), struct("*").alias("finding")
    )
    return join_sparse(left, right, "version", how).drop("version")
