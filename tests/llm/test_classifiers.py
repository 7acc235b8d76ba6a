"""Tests for toxicity detection in obfuscated text and positive-unlabelled (PU) quality scoring."""

from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from cotejo.llm.deobfuscation import Deobfuscator, candidate_decodings
from cotejo.llm.quality import risk_gradient, score_quality
from cotejo.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.samples import make_corpus_df, generate_words, table, text
from tests.support import collect_sorted_tuples

# The toxic texts are synthetic test data.
INSULTS = ["idiot", "moron", "worthless", "pathetic"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "M0R0N!": "moron!",
    "w0rthl3$$": "worthless",
    "p a t h e t i c": "pathetic",
    "i.d.1.o.t": "idiot",
    "mooooooron": "moron",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "p@th*tic": "pathetic",
}


def make_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{text(n, 40)} {INSULTS[n % 4] if n < 80 else ''} {text(-n, 9)}")
        for n in range(400)
    ]
    labels = [(n, int(n < 80)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        make_corpus_df(spark, [*rows, *rows[:3], (400, None)]),
        make_labels_df(spark, labels),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model):
    plain_texts = ["", "in 2024, 3 + 4 = 7!", "kabo-dema é 😀"]
    restored = Deobfuscator(model.character_costs.value).restore(
        pa.array([*OBFUSCATED_INSULTS, *plain_texts])
    )
    assert restored.to_pylist() == [*OBFUSCATED_INSULTS.values(), *plain_texts]


@pytest.mark.parametrize("stretch", ["1d10t", "b4.k00", "d*m1!", "k a 5 o"])
def test_decode_finds_minimum_cost_path(model, stretch):
    deobfuscator = Deobfuscator(model.character_costs.value)
    runs = [(character, len(list(run))) for character, run in groupby(stretch)]
    paths = product(
        *(
            candidate_decodings(*run, 0 < i < len(runs) - 1)
            for i, run in enumerate(runs)
        )
    )
    scored_paths = [
        ("".join(part for part, _ in path), sum(cost for _, cost in path))
        for path in paths
    ]
    assert (
        deobfuscator.decode(stretch)
        == min(
            scored_paths,
            key=lambda path: path[1] + deobfuscator.advance(0, path[0] + " ")[1],
        )[0]
    )


def test_drop_toxic_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    toxic_texts = [f"{text(word, 30)} {word} kabo" for word in OBFUSCATED_INSULTS] + [
        f"{'kabo dema ' * 200_000}1d10t"
    ]
    clean_rows = [(None, text("clean", 50)), (-1, None), (-2, ""), (-2, "")]
    docs_df = make_corpus_df(spark, [*enumerate(toxic_texts), *clean_rows])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_tuples(filtered_df.select("doc_id", "text")), key=str
    ) == sorted(clean_rows, key=str)


def test_toxicity_score_is_below_threshold_without_labels(spark):
    docs_df = make_corpus_df(spark, [(1, "idiot")])
    assert (
        0
        < score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, [])))
        .first()
        .score
        < 0.5
    )


def test_detects_low_quality_text_and_estimates_prior_from_positive_labels_only(spark):
    corruptions = [
        " | ".join,
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(sorted(words[:9] * 9)),
    ]
    texts = [
        (corruptions[n % 3] if n % 4 == 0 else " ".join)(generate_words(n, 40 + n % 90))
        for n in range(1200)
    ]
    edge_cases = [
        (None, text("odd", 60)),
        (-1, None),
        (-2, ""),
        (-3, text("long", 100_000)),
        (1, texts[1]),
    ]
    trusted_df = table(
        spark, [(n,) for n in range(600) if n % 4] + [(None,), (1,)], doc_id=pa.int64()
    )
    rows = score_quality(
        make_corpus_df(spark, [*enumerate(texts), *edge_cases]), trusted_df
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) + len(edge_cases) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[-1] == scores[-2]
    assert rows[0].prior == pytest.approx(0.75, abs=0.05)
    assert np.mean([(scores[n] >= 0.5) == bool(n % 4) for n in range(600, 1200)]) > 0.98


def test_quality_score_is_neutral_without_trusted_documents(spark):
    assert collect_sorted_tuples(
        score_quality(make_corpus_df(spark, [(1, "a")]), make_corpus_df(spark, []))
    ) == [(1, 0.5, 0.5)]


def test_risk_gradient_corrects_negative_risk_estimate():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    assert risk_gradient(np.array([0.0]), positives, unlabelled, 0.5) < 0
    assert risk_gradient(np.array([5.0]), positives, unlabelled, 0.5) > 0
