"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns, regardless of column names
or null values. Every stage processes the full text without truncation and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cotejo.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    toxicity,
)
from cotejo.llm.corpus import read_table
from cotejo.llm.queries import with_token_checksums, training_labels
from cotejo.storage import scratch_folder, scratch_scope, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a model trained on the labeled source documents.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are scored
    like any other text with no toxicity features.
    """
    model = toxicity.fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8, keeping the lowest id in each cluster.

    Rows that share an id are reduced to one. Null and blank texts never match, and rows with a null id are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item.

    Null and empty texts are kept. Duplicate rows and rows with a null id are checked by text like any other row.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Overlapping spans are merged into one placeholder. A null text stays null
    and has a null length.
    """
    redacted = personal_data.redact(docs, personal_data.fit_on_synthetic_examples(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks, with their ids, into sequences of 1024 tokens or a smaller power of two.

    All rows are packed, including duplicates and rows with a null id. A null or empty text yields only the EOS token.
    """
    return with_token_checksums(
        packing.pack_documents(docs, capacity=1024, binary_tail=True)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared checkpoint directory and read back by the next, so losing an executor
    recomputes at most part of one stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
