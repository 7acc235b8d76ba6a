"""Document quality classifier trained with positive-unlabelled (PU) learning, so no negative labels are needed.

The corpus is a mixture of positive (good) documents, with class prior ``prior``, and negative ones. The negative risk
is therefore the corpus risk minus ``prior`` times the risk on the trusted positives. Training minimises this unbiased
estimate with a non-negativity correction (Kiryo et al., 2017). The prior is estimated from the top-scoring
documents, nearly all of which are positive (Garg et al., 2021).
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, exp, expr, lit, struct, zip_with

from cotejo.functions.literals import typed_literal
from cotejo.llm.arrays import is_run_start, lengths_to_segment_ids, sigmoid, true_runs
from cotejo.llm.batches import map_slices, to_list_array
from cotejo.llm.corpus import sample_by_hash, select_texts
from cotejo.llm.words import (
    hash_spans,
    rolling_hashes,
    split_words,
    to_terminated_bytes,
)
from cotejo.storage import materialize

_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    *string.punctuation,
]
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES] + [byte >= 0x80]
        for byte in range(256)
    ],
    np.float64,
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.05
_REGULARIZATION_STRENGTH = 0.5
_PRIOR_REFINEMENTS = 2
_PRIOR_RANGE = (0.01, 0.99)
_STANDARD_ERRORS = 3
_PRIOR_MARGIN = 2
_TOP_FRACTIONS = np.linspace(0.3, 0.98, 35)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class frequencies, length statistics and repetition ratios."""
    data, offsets = to_terminated_bytes(texts)
    histograms = np.array(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )
    words = split_words(texts)
    row_ids = lengths_to_segment_ids(words.counts)
    hashes = words.hashes()
    line_starts, line_ends = true_runs(data != ord("\n"))

    def mean_per_text(values: np.ndarray, row_ids: np.ndarray = row_ids) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts)) / np.bincount(
            row_ids, minlength=len(texts)
        ).clip(min=1)

    def duplicate_ratio(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        return mean_per_text(
            ~is_run_start(np.sort(row_ids.astype(np.uint64) << 44 | hashes >> 20)),
            row_ids,
        )

    in_same_text = row_ids[2:] == row_ids[:-2]
    ratio_features = [
        histograms @ _BYTE_CLASSES / np.diff(offsets)[:, None],
        mean_per_text(words.lengths <= _SHORT_WORD_BYTES),
        mean_per_text(words.lengths >= _LONG_WORD_BYTES),
        mean_per_text(~is_run_start(hashes) & ~is_run_start(row_ids)),
        duplicate_ratio(hashes, row_ids),
        duplicate_ratio(
            rolling_hashes(hashes, 3)[in_same_text], row_ids[2:][in_same_text]
        ),
        duplicate_ratio(
            hash_spans(data, line_starts, line_ends - line_starts),
            np.searchsorted(offsets, line_ends) - 1,
        ),
    ]
    length_features = [
        words.counts,
        mean_per_text(words.lengths),
        words.counts / histograms[:, ord("\n")],
    ]
    brevity = 1 / np.sqrt(1 + words.counts)
    return np.column_stack(
        [*ratio_features, *map(np.log1p, length_features), brevity]
    ).astype(np.float32)


class QualityModel(NamedTuple):
    """A linear model over :func:`extract_text_features`, with the estimated positive class prior."""

    weights: np.ndarray
    bias: float
    prior: float

    def logit(self, features_col: str) -> Column:
        terms = zip_with(
            features_col,
            typed_literal(self.weights.tolist(), "array<double>"),
            lambda x, weight: x * weight,
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under the logistic loss.

    If the estimated negative risk is below zero, which only overfitting can cause, the step increases it instead.
    """
    positive_logits = positives @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    pos_as_neg_gradient = sigmoid(positive_logits) @ positives / len(positives)
    negative_gradient = (
        sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
        - prior * pos_as_neg_gradient
    )
    if negative_risk < 0:
        return -negative_gradient
    return prior * (pos_as_neg_gradient - positives.mean(axis=0)) + negative_gradient


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Fit the linear model for a given prior, using Adam on standardised features."""
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0) + 1e-3
    standardised = [
        np.c_[(rows - mean) / std, np.ones(len(rows))]
        for rows in (positives, unlabelled)
    ]
    weights, first_moment, second_moment = np.zeros((3, len(mean) + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = risk_gradient(weights, *standardised, prior)
        gradient[:-1] += (
            _REGULARIZATION_STRENGTH / np.sqrt(len(positives)) * weights[:-1]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        weights -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    rescaled_weights = weights[:-1] / std
    return QualityModel(
        rescaled_weights, float(weights[-1] - mean @ rescaled_weights), prior
    )


def _estimate_prior(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    features: DataFrame,
    assumed_prior: float,
) -> float:
    """Estimate the prior as the fraction of all documents above a threshold divided by that of the positives.

    Up to sampling error this ratio is never below the prior, so the threshold with the lowest upper confidence bound
    is used. A model overrates its training positives, so they are scored out of fold, using two folds.
    """
    folds = positives[0::2], positives[1::2]
    logit_cols = {}
    fraction_exprs = []
    positive_fractions = []
    for name, train, held_out in zip(("first", "second"), folds, reversed(folds)):
        model = minimise_risk(train, unlabelled, assumed_prior)
        logit_cols[name], held_out_logits = (
            model.logit("features"),
            held_out @ model.weights + model.bias,
        )
        thresholds = np.quantile(held_out_logits, 1 - _TOP_FRACTIONS) - 1e-9
        fraction_exprs += [
            expr(f"avg(int({name} >= {threshold!r}D))")
            for threshold in thresholds.tolist()
        ]
        positive_fractions.append((held_out_logits[:, None] >= thresholds).mean(axis=0))
    corpus_fractions = np.reshape(
        features.withColumns(logit_cols).agg(*fraction_exprs).first(), (2, -1)
    ).mean(axis=0)
    positive_fractions = np.mean(positive_fractions, axis=0)
    ratios = corpus_fractions / positive_fractions
    rel_error = np.sqrt(
        (1 - positive_fractions) / (positive_fractions * len(positives))
    )
    return float(
        np.clip(
            ratios[np.argmin(ratios * (1 + _STANDARD_ERRORS * rel_error))],
            *_PRIOR_RANGE,
        )
    )


def build_feature_table(docs: DataFrame) -> DataFrame:
    """Materialize a table of ``doc_id`` and the ``features`` extracted from the full text."""

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "features": to_list_array(extract_text_features(batch["text"])),
        }

    return materialize(
        map_slices(
            select_texts(docs), featurize_batch, "doc_id long, features array<float>"
        ),
        "features",
    )


def _sample_features(features: DataFrame, max_rows: int) -> np.ndarray:
    rows = (
        sample_by_hash(features, struct("doc_id", "features"), max_rows)
        .toArrow()["features"]
        .combine_chunks()
    )
    return (
        rows.flatten()
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
        .astype(np.float64)
    )


def fit_quality(
    features: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel | None:
    """Fit on at most ``max_examples`` trusted and as many unlabelled rows; the prior is estimated on all rows.

    Starts from a prior of 0.5, then alternates between fitting the model and re-estimating the prior. Overestimating
    the prior causes false positives, whereas underestimating it only lowers positive scores, so every fit shrinks
    the estimate by its sampling error. Returns None if no ``doc_id`` of ``trusted`` appears in ``features``.
    """
    positives = _sample_features(
        features.join(trusted.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    if not len(positives):
        return None
    unlabelled = _sample_features(features, max_examples)
    prior = 0.5
    shrinkage = 1 / (1 + _PRIOR_MARGIN / np.sqrt(len(positives)))
    for _ in range(_PRIOR_REFINEMENTS if len(positives) > 1 else 0):
        prior = _estimate_prior(positives, unlabelled, features, shrinkage * prior)
    return minimise_risk(positives, unlabelled, shrinkage * prior)._replace(prior=prior)


def score_quality(
    docs: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id``, 0-1 ``score`` of similarity to the ``trusted`` documents and estimated ``prior``.

    Null text is scored as empty. Duplicate rows and rows with a null id are scored like any other, and null or
    duplicate trusted ids have no effect. If no document is trusted, every score and the prior are 0.5.
    """
    features = build_feature_table(docs)
    model = fit_quality(features, trusted, max_examples)
    score, prior = (
        (1 / (1 + exp(-model.logit("features"))), model.prior)
        if model
        else (lit(0.5), 0.5)
    )
    return features.select("doc_id", score.alias("score"), lit(prior).alias("prior"))
