"""End-to-end queries that run each operator on its full input table, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from cotejo.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality,
    search,
    toxicity,
    warc,
)
from cotejo.llm.corpus import in_first_fold, read_table
from cotejo.llm.span_patterns import RULES
from cotejo.storage import scratch_folder

# One fold of the documents is held out from training so that the models can be evaluated on it.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def warc_round_trip(
    spark: SparkSession, tables: str, folder: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC files to ``folder`` (default: scratch space) and summarize each record read back."""
    archives = warc.write_archives(
        read_table(spark, tables, "pages"), folder or scratch_folder(spark, "archives")
    )
    return warc.summarize_records(warc.read_archives(archives)).drop("record_id", "url")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return, per document, the counts and a digest of the rule-based PII spans, and the list of all spans."""
    docs = read_table(spark, tables, "documents")
    detections = personal_data.find_personal_data(
        docs, personal_data.fit_on_synthetic_examples(docs)
    )
    rule_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *map(count_spans, RULES),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th row of ``embeddings``, by inner product after quantization."""
    vectors = search.quantize(read_table(spark, tables, "embeddings"), scale=256)
    return search.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, tables, "documents"), threshold=0.85
    )


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the classifiers' training split of ``labels``."""
    return read_table(spark, tables, "labels").filter(~in_first_fold(CLASSIFIER_FOLDS))


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = in_first_fold(CLASSIFIER_FOLDS).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *scores.columns[2:])


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity probability and its prediction at a threshold of 0.5."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, tables))
    return _with_predictions(toxicity.score_toxicity(docs, model), 0.5)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality score and its prediction at a threshold of 0.3. Only positive labels are used."""
    trusted = training_labels(spark, tables).filter("quality = 1")
    return _with_predictions(
        quality.score_quality(read_table(spark, tables, "documents"), trusted), 0.3
    )


def passage_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of 50 words or more that duplicate earlier ones, at a similarity threshold of 0.8."""
    return passages.remove_repeated_passages(read_table(spark, tables, "documents"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log probability under language models fitted on the training split."""
    docs = read_table(spark, tables, "documents")
    held_out = in_first_fold(LANGUAGE_MODEL_FOLDS)
    scores = language_model.score_texts(
        docs, language_model.fit_language_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def with_token_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each packed piece's token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into sequences of 1024 tokens (or a smaller power of two) and return each piece's position."""
    pieces = packing.pack_documents(
        read_table(spark, tables, "documents"), capacity=1024, binary_tail=True
    )
    return with_token_checksums(pieces).drop("ids")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that quote or paraphrase a ``benchmark`` item, and report the best-matching item."""
    docs, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)
