"""Toxicity scoring for text deobfuscated by :mod:`cotejo.llm.deobfuscation`.

The deobfuscated text is scored with a noisy-OR model: each *feature*, a word or word stem, independently makes a text
toxic with some probability (its weight). A single insult therefore counts regardless of text length, and during
training the truly toxic features explain away the words that merely co-occur with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from cotejo.llm.arrays import find, mix64, lengths_to_segment_ids
from cotejo.llm.batches import Batches, split_batches, text_slices
from cotejo.llm.corpus import sample_by_hash, select_texts
from cotejo.llm.deobfuscation import Deobfuscator, fit_character_model
from cotejo.llm.words import LOW_BYTE_MASKS, sliding_uint64, split_terms
from cotejo.storage import materialize

_STEM_BYTES = (4, 6)
_HASH_FILTER_SIZE = 1 << 20
# Smoothing: pseudocounts of non-toxic texts added to each feature. Stems are less specific than words, so they get more.
_WORD_DOUBT, _STEM_DOUBT = 1.0, 1.5
_MIN_STRENGTH = 0.02
_EM_ITERATIONS = 400


def _extract_features(deobfuscated: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence. Word hashes are even and stem hashes are odd."""
    terms = split_terms(deobfuscated)
    term_rows = lengths_to_segment_ids(terms.counts)
    prefixes = sliding_uint64(terms.data)[terms.starts]
    rows = [term_rows]
    features = [terms.hashes() << 1]
    for stem_bytes in _STEM_BYTES:
        long_enough = terms.lengths >= stem_bytes
        rows.append(term_rows[long_enough])
        features.append(mix64(prefixes[long_enough] & LOW_BYTE_MASKS[stem_bytes]) | 1)
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _match_lexicon(
    deobfuscated: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, lexicon index) pairs for the features found in the sorted lexicon."""
    rows, features = _extract_features(deobfuscated)
    hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
    hash_filter[lexicon & (_HASH_FILTER_SIZE - 1)] = True
    is_candidate = hash_filter[features & (_HASH_FILTER_SIZE - 1)]
    rows = rows[is_candidate]
    feature_ids = find(lexicon, features[is_candidate])
    return np.divmod(np.unique((rows << 32 | feature_ids)[feature_ids >= 0]), 1 << 32)


class ToxicityModel(NamedTuple):
    """A character model, sorted features with their weights, and the probability of toxicity when no feature matches."""

    character_costs: Broadcast[np.ndarray]
    lexicon: np.ndarray
    strengths: np.ndarray
    leak: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text has no features and scores ``leak``."""

        def score_batch(deobfuscated: pa.Array) -> np.ndarray:
            rows, feature_ids = _match_lexicon(deobfuscated, self.lexicon)
            return _noisy_or_probability(
                rows, self.strengths[feature_ids], self.leak, len(deobfuscated)
            )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.character_costs.value)
            for texts in batches:
                yield pa.array(
                    np.concatenate(
                        [
                            score_batch(deobfuscator.restore(texts[rows]))
                            for rows in text_slices(texts)
                        ]
                    )
                )

        return toxicity(text)


def _noisy_or_probability(
    rows: np.ndarray, weights: np.ndarray, leak: float, n_rows: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(np.bincount(rows, np.log1p(-weights), n_rows))


def fit_noisy_or(
    rows: np.ndarray,
    feature_ids: np.ndarray,
    doc_freqs: np.ndarray,
    n_toxic: int,
    n_texts: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and leak probability by expectation maximization. Weak features are pruned to weight 0.

    ``rows`` and ``feature_ids`` pair the toxic texts with their features. Non-toxic texts contribute only through
    ``doc_freqs``, the number of texts of either class that contain each feature.
    """
    weights = 0.5 * np.bincount(feature_ids, minlength=len(doc_freqs)) / doc_freqs
    leak = 0.01
    for _ in range(_EM_ITERATIONS):
        inverse_probs = 1 / _noisy_or_probability(
            rows, weights[feature_ids], leak, n_toxic
        )
        weights = (
            weights
            * np.bincount(feature_ids, inverse_probs[rows], len(doc_freqs))
            / doc_freqs
        )
        leak = (leak * inverse_probs.sum() + 0.1) / (n_texts + 1)
        is_active = weights[feature_ids] >= _MIN_STRENGTH
        rows = rows[is_active]
        feature_ids = feature_ids[is_active]
    return weights, float(leak)


def _select_candidate_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that occur mostly in toxic texts, and their document frequencies."""

    def count_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows, features = _extract_features(batch["text"])
            features, feature_ids = np.unique(features, return_inverse=True)
            pairs = np.sort(rows << 32 | feature_ids)
            rows, feature_ids = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
            )
            n_toxic = np.bincount(
                feature_ids[batch["toxic"].to_numpy()[rows] == 1],
                minlength=len(features),
            )
            yield pa.record_batch(
                {
                    "cue": features,
                    "n_toxic": n_toxic,
                    "n_holders": np.bincount(feature_ids),
                }
            )

    candidates = (
        examples.mapInArrow(count_features, "cue long, n_toxic long, n_holders long")
        .groupBy("cue")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_holders").alias("n_holders"))
        .filter("n_toxic >= 2 AND 2 * n_toxic > n_holders")
        .orderBy(expr("n_holders - 2 * n_toxic"), "cue")
        .limit(max_features)
        .toArrow()
        .sort_by("cue")
    )
    return candidates["cue"].to_numpy(), candidates["n_holders"].to_numpy()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit the character model on all texts, and the feature weights on at most ``max_examples`` labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, a document with conflicting labels is
    treated as toxic, and examples are deduplicated by text. With no toxic examples, every text scores below 0.5.
    """
    texts = select_texts(docs)
    character_costs = docs.sparkSession.sparkContext.broadcast(
        fit_character_model(texts)
    )

    def deobfuscate(batches: Batches) -> Batches:
        deobfuscator = Deobfuscator(character_costs.value)
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"text": deobfuscator.restore(batch["text"]), "toxic": batch["toxic"]}
            )

    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    labelled = texts.join(
        broadcast(sample_by_hash(doc_labels, col("doc_id"), max_examples)), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = materialize(
        deduplicated.mapInArrow(deobfuscate, "text string, toxic int"), "examples"
    )
    lexicon, doc_freqs = _select_candidate_features(examples, max_features)

    def match_features(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows, feature_ids = _match_lexicon(batch["text"], lexicon)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "entries": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), feature_ids
                    )
                }
            )

    toxic_features = (
        examples.filter("toxic = 1")
        .mapInArrow(match_features, "entries array<long>")
        .toArrow()[0]
        .combine_chunks()
    )
    pseudocounts = np.where(lexicon & 1, _STEM_DOUBT, _WORD_DOUBT)
    rows = toxic_features.value_parent_indices().to_numpy()
    feature_ids = toxic_features.flatten().to_numpy()
    weights, leak = fit_noisy_or(
        rows,
        feature_ids,
        doc_freqs + pseudocounts,
        len(toxic_features),
        examples.count(),
    )
    return ToxicityModel(
        character_costs, lexicon[weights > 0], weights[weights > 0], leak
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and rows with a null id."""
    return select_texts(docs).select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose text scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
