"""Tests for PII detection against reference regexes. All addresses, numbers and keys are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cotejo.llm import boosting, span_patterns
from cotejo.llm.personal_data import (
    find_personal_data,
    fit_on_synthetic_examples,
    redact,
)
from tests.llm.samples import make_corpus_df, table, text
from tests.support import get_executed_plan, collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"


def is_valid_card_number(digits: str) -> bool:
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: is_valid_card_number(re.sub(r"\D", "", value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(re.sub(r"\D", "", value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_on_synthetic_examples(
        make_corpus_df(spark, [(n, text(n, 60)) for n in range(50)] + [(None, None)])
    )


def test_spans_marked_certain_match_reference_regexes(spark, detector):
    fragments = [
        "a@b.c",
        "@x.y",
        "1.2.3.4",
        "0.00255",
        ".256",
        CARD_NUMBER,
        "+1 (555) 010",
        "-9999",
        *"+._ \n😀é7",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    spans_df = find_personal_data(make_corpus_df(spark, enumerate(texts)), detector)
    for doc_id, spans in spans_df.collect():
        assert [span[:3] for span in spans if span.certain] == [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
            for match in re.finditer(pattern, texts[doc_id])
            if is_valid(match[0])
        ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(spans_df))


def test_redacts_based_on_format_and_context(spark, detector):
    redactions = {
        "﻿😀 ann@mail.example, then 10.0.0.1\n": "﻿😀 <EMAIL>, then <IP>\n",
        "write to ann [at] example [dot] org today": "write to <EMAIL> today",
        "ring (415) 555-0134 now": "ring <PHONE> now",
        "Phone: 4155550134": "Phone: <PHONE>",
        "from 2001:db8::8a2e:370 on": "from <IP> on",
        "paid with 378282246310005 today": "paid with <CARD> today",
        f"{CARD_NUMBER} 12 times": "<CARD> 12 times",
        "as 219-09-9999 says": "as <NATIONAL_ID> says",
        f'token = "{"0f3a9c1b" * 5}"': 'token = "<SECRET>"',
        "+1 10.20.30.40 x": "<PHONE> x",
    }
    non_pii = [
        "Order: 4155550134",
        f"commit {'0f3a9c1b' * 5}",
        "on 1999-04-12 at 12:30:31",
        "Version 2.0.",
        "",
        None,
    ]
    docs_df = make_corpus_df(spark, enumerate([*redactions, *non_pii]))
    result_df = redact(docs_df, detector)
    assert result_df.columns == docs_df.columns
    assert [row[1] for row in collect_sorted_tuples(result_df)] == [
        *redactions.values(),
        *non_pii,
    ]


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(
    spark, detector
):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " @"),
        (3, "a@" + "b." * 100_000 + "c"),
        (4, "é a@b.c " * 10_000),
    ]
    result_df = redact(
        make_corpus_df(spark, [*rows, (None, "a@b.c"), (None, "a@b.c")]), detector
    )
    assert [row[1] for row in collect_sorted_tuples(result_df)] == [
        *["<EMAIL>"] * 2,
        rows[0][1],
        rows[1][1],
        "<EMAIL>",
        "é <EMAIL> " * 10_000,
    ]


def test_compiled_sql_margins_match_fitted_trees(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 3))
    labels = (features[:, 0] > 4) != (features[:, 2] > 6)
    trees = boosting.fit_trees(features[:400], labels[:400], n_trees=10, depth=3)
    features_df = table(spark, zip(features.tolist()), features=pa.list_(pa.int32()))
    margins = np.array(
        [
            row[0]
            for row in features_df.selectExpr(
                boosting.margin_sql(trees, "features")
            ).collect()
        ]
    )
    assert np.allclose(margins, boosting.predict_margins(trees, features))
    assert ((margins > 0) == labels)[400:].all()


def test_prefilters_keep_all_email_variants(spark, monkeypatch):
    # The email addresses are synthetic test data.
    ats = ["@", " @ ", " at ", " At ", " aT ", " AT ", "[at]", " (AT) ", "(at]"]
    dots = [".", " dot ", " Dot ", " DOT ", "[dot]", " (Dot) "]
    docs_df = make_corpus_df(
        spark,
        enumerate(f"email: maria{at}example{dot}com" for at in ats for dot in dots),
    )
    texts_df = docs_df.select("doc_id", "text").orderBy("doc_id")
    prefiltered_rows = texts_df.selectExpr(span_patterns.candidates()).collect()
    unfiltered_generators = [
        (kind, "true", pattern) for kind, _, pattern in span_patterns.GENERATORS
    ]
    monkeypatch.setattr(span_patterns, "GENERATORS", unfiltered_generators)
    assert prefiltered_rows == texts_df.selectExpr(span_patterns.candidates()).collect()
    assert all(
        any(span_patterns.KINDS[match.kind] == "email" for match in row[0])
        for row in prefiltered_rows
    )


def test_redacts_obfuscated_email_after_context_keyword(spark, detector):
    # The email address is synthetic test data.
    assert (
        redact(make_corpus_df(spark, [(1, "email: maria at example.com")]), detector)
        .first()
        .text
        == "email: <EMAIL>"
    )
