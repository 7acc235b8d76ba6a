"""Detect and redact personal data (PII) with candidate generators and gradient-boosted trees.

Fixed rules match well-formed email addresses, IPv4 addresses, card numbers and international phone numbers.
High-recall generators add overlapping candidate spans: obfuscated addresses, IPv6, short card numbers, national phone
numbers, ID numbers and credentials. Boosted trees score each on format and context, and a calibrated threshold per kind
filters them. The trees are compiled to SQL, so no text ever leaves the JVM or its partition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, expr, struct

from cotejo.llm import boosting
from cotejo.llm.arrays import sigmoid
from cotejo.llm.corpus import sample_by_hash, select_texts
from cotejo.llm.planting import generate_synthetic_examples
from cotejo.llm.span_patterns import (
    FEATURES,
    KINDS,
    candidates,
    rule_matches_sql,
    let_sql,
    prefix_scan_sql,
)
from cotejo.storage import materialize

_CALIBRATION_FOLDS = 3
_KIND_NAMES = f"array({', '.join(map(repr, KINDS))})"


class Detector(NamedTuple):
    """Boosted trees, their Platt scaling coefficients, and the probability threshold a candidate must exceed per kind."""

    trees: list[boosting.Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def spans(self) -> Column:
        """Return the PII spans in the ``text`` column, sorted by start. Uncertain spans nested in another are dropped."""

        def span_sql(certain: str, score: str) -> str:
            return f"""named_struct('start', m.start, 'shortness', -m.end, 'uncertain', NOT {certain},
                'doubt', 1D - {score}, 'kind', m.kind, 'end', m.end)"""

        margin = boosting.margin_sql(self.trees, "m.features")
        probability = (
            f"1D / (1D + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"
        )
        thresholds = (
            f"array({', '.join(f'{threshold!r}D' for threshold in self.thresholds)})"
        )
        scored = f"transform({candidates()}, m -> {span_sql('false', probability)})"
        accepted = f"filter({scored}, s -> 1D - s.doubt > {thresholds}[s.kind])"
        ordered = f"sort_array(concat(transform({rule_matches_sql()}, m -> {span_sql('true', '1D')}), {accepted}))"
        pruned = "filter(ordered, (s, n) -> NOT s.uncertain OR s.end > coalesce(get(reach, n - 1), 0))"
        return expr(
            let_sql(
                "ordered",
                ordered,
                let_sql(
                    "reach",
                    prefix_scan_sql("ordered.end", "greatest(own, earlier)"),
                    pruned,
                ),
            )
        )


def fit_detector(
    examples: DataFrame,
    max_candidates: int = 50_000,
    n_trees: int = 40,
    depth: int = 5,
    recall_weight: float = 2.0,
) -> Detector:
    """Train a detector on texts whose PII is annotated as ``spans``, structs of ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches an annotation. Up to ``max_candidates`` are sampled, and two thirds
    train the trees. The rest are held out to calibrate them and tune each kind's threshold for the best F-score, with
    recall weighted ``recall_weight`` times as much as precision. A kind without annotations uses only its fixed rule.
    """
    is_exact_match = (
        f"s.kind = {_KIND_NAMES}[c.kind] AND s.start = c.start AND s.end = c.end"
    )
    labelled = examples.select(
        "text", "spans", explode_outer(expr(candidates())).alias("c")
    ).selectExpr(
        "xxhash64(text) AS example",
        "c",
        f"coalesce(exists(spans, s -> {is_exact_match}), false) AS label",
    )
    labelled_candidates = materialize(labelled.filter("c IS NOT NULL"), "candidates")
    rows = sample_by_hash(
        labelled_candidates, struct("example", "c"), max_candidates
    ).collect()
    features = np.array([row.c.features for row in rows], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([row.label for row in rows], bool)
    held_out = np.array([row.example % _CALIBRATION_FOLDS == 0 for row in rows], bool)
    trees = boosting.fit_trees(features[~held_out], labels[~held_out], n_trees, depth)

    margins, labels = (
        boosting.predict_margins(trees, features[held_out]),
        labels[held_out],
    )
    slope, intercept = boosting.platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    kinds = np.array([row.c.kind for row in rows])[held_out]
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    thresholds = [
        boosting.best_threshold(probabilities[mask], labels[mask], recall_weight)
        for mask in kind_masks
    ]
    return Detector(trees, slope, intercept, thresholds)


def fit_on_synthetic_examples(docs: DataFrame, n_examples: int = 8000) -> Detector:
    """Train a detector for an unannotated corpus using :func:`cotejo.llm.planting.generate_synthetic_examples`."""
    return fit_detector(
        materialize(generate_synthetic_examples(docs, n_examples), "examples")
    )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind in ``KINDS`` order and then by start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``score``, and a ``certain`` flag for
    fixed-rule matches. Those are always reported, even when they overlap. A null or empty text has no spans.
    Duplicate rows and rows without an id are processed like any other row.
    """
    sorted_by_kind = "sort_array(transform(spans, s -> struct(s.kind, s.start, s.end, s.doubt, s.uncertain)))"
    span_struct = f"""named_struct(
        'kind', {_KIND_NAMES}[s.kind], 'start', s.start, 'end', s.end,
        'score', 1D - s.doubt, 'certain', NOT s.uncertain)"""
    detections = select_texts(docs).select("doc_id", detector.spans().alias("spans"))
    return detections.selectExpr(
        "doc_id", f"transform({sorted_by_kind}, s -> {span_struct}) AS spans"
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``. Keeps all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so slicing needs no scan. Prepending a byte order mark preserves any in the text itself.
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    prefix_and_placeholder = f"concat({substring_sql('done', 's.start')}, '<', upper({_KIND_NAMES}[s.kind]), '>')"
    segment = let_sql(
        "done",
        "coalesce(get(reach, n - 1), 0)",
        f"if(s.start < done, '', {prefix_and_placeholder})",
    )
    suffix = substring_sql("element_at(reach, -1)", "length(text)")
    redacted = (
        f"concat(array_join(transform(spans, (s, n) -> {segment}), ''), {suffix})"
    )
    redacted = let_sql(
        "reach", prefix_scan_sql("spans.end", "greatest(own, earlier)"), redacted
    )
    redacted = let_sql("wide", "encode(text, 'UTF-32')", redacted)
    detections = docs.select(struct("*").alias("doc"), "text").withColumn(
        "spans", detector.spans()
    )
    redacted_doc = col("doc").withField(
        "text", expr(f"if(size(spans) > 0, {redacted}, text)")
    )
    return detections.select(redacted_doc.alias("doc")).select("doc.*")
