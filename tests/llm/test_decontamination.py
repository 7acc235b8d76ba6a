"""Tests for detecting quoted and paraphrased benchmark items."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cotejo.llm.decontamination import (
    ContaminationCriteria,
    common_subsequence_length,
    drop_contaminated,
    flag_contaminated,
)
from cotejo.llm.latent_space import Passages, fit_latent_space
from tests.llm.samples import make_corpus_df, generate_words, table, text
from tests.support import collect_sorted_tuples


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), answer=pa.string())


@examples(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(item_terms, doc_terms):
    row = [0] * (len(item_terms) + 1)
    for doc_term in doc_terms:
        prev_row, row = row, [0]
        for i, item_term in enumerate(item_terms):
            row.append(
                prev_row[i] + 1
                if doc_term == item_term
                else max(row[-1], prev_row[i + 1])
            )
    assert common_subsequence_length(item_terms, doc_terms) == row[-1]


def test_randomised_svd_matches_exact_svd(spark):
    texts = [text(topic, 20) for topic in range(6) for _ in range(2**topic)]
    space = fit_latent_space([make_corpus_df(spark, enumerate(texts))], rank=3)
    passages = Passages(pa.array(texts))
    rows, buckets, counts = passages.frequencies()
    tfidf = np.zeros((len(texts), len(set(buckets))))
    tfidf[rows, np.unique(buckets, return_inverse=True)[1]] = (
        counts * space.idf[buckets]
    )
    left_vectors, singular_values, _ = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), full_matrices=False
    )
    assert np.allclose(
        np.abs(space.coordinates(passages)),
        np.abs(left_vectors * singular_values)[:, :3],
        atol=0.01,
    )


def test_detects_paraphrases_in_generated_documents(spark, data_root):
    folder = data_root / "sf0.1"
    rng = random.Random(0)
    items = pq.read_table(folder / "benchmark.parquet").to_pylist()
    documents = pq.read_table(folder / "documents.parquet")["text"].to_pylist()[:1500]
    documents = [
        document
        for document in documents
        if not any(item["text"] in document for item in items)
    ]
    for doc_id, item in enumerate(items):
        item_words = item["text"].upper().split()
        doc_words = documents[doc_id].split(" ")
        for position in rng.sample(range(len(item_words)), len(item_words) // 4):
            item_words[position] = text(f"{doc_id} {position}", rng.randint(0, 2))
        documents[doc_id] = " ".join(
            [
                *doc_words[: len(doc_words) // 2],
                *item_words,
                *doc_words[len(doc_words) // 2 :],
            ]
        )
    flags_df = flag_contaminated(
        make_corpus_df(spark, enumerate(documents)),
        spark.read.parquet(str(folder / "benchmark.parquet")),
    )
    matches = set(
        collect_sorted_tuples(
            flags_df.filter("contaminated").select("doc_id", "item_id")
        )
    )
    assert matches <= {(doc_id, item["item_id"]) for doc_id, item in enumerate(items)}
    assert len(matches) >= 0.95 * len(items)


def test_flags_low_overlap_documents_with_answer_or_quotation_match(spark):
    question = generate_words("question", 30)
    essay = generate_words("essay", 60)
    paraphrase = " ".join(
        f"other{n}" if n % 5 < 2 else word for n, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty two"),
        (3, " ".join(essay), None),
        (2, " ".join(essay), None),
    ]
    items += [items[0], (4, None, None), (None, "", ""), (5, "kabo", None)]
    rows = [
        (1, f"{paraphrase} forty-two"),
        (2, paraphrase),
        (3, " ".join(essay[:20])),
        (4, " ".join(sorted(question))),
    ]
    rows += [
        (5, None),
        (6, "kabo"),
        (7, f"{text('long', 80_000)} {items[0][1]}"),
        (None, items[0][1]),
        rows[0],
    ]
    flags_df = flag_contaminated(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items), block_bytes=500
    )
    assert collect_sorted_tuples(
        flags_df.select("doc_id", "n_items", "item_id", "answer_found")
    ) == [
        (None, 1, 1, False),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 0, None, False),
        (3, 2, 2, False),
        (4, 0, None, False),
        (5, 0, None, False),
        (6, 0, None, False),
        (7, 1, 1, False),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_corpus_df(spark, [(1, text(1, 50)), (None, None)])
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, make_benchmark_df(spark, []))
    ) == collect_sorted_tuples(docs_df)


def test_detects_all_quotations_in_normal_and_repetitive_documents(spark):
    # The benchmark items, documents and injected quotations are synthetic test data.
    rng, rows, expected = random.Random(0), [], []
    items = [
        generate_words(f"item{item_id}", 40 if item_id % 4 else 8)
        for item_id in range(200)
    ]
    for item_id, item in enumerate(items):
        for n_words in (12, 13, 16, 20, 40):
            start = rng.randint(0, max(len(item) - n_words, 0))
            for doc_words in (
                generate_words(f"host{item_id}", 80),
                [f"spam{item_id}"] * 80,
            ):
                insert_at = rng.randint(0, len(doc_words))
                if n_words > 12 or len(item) <= n_words:
                    expected.append((len(rows), item_id))
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [
                                *doc_words[:insert_at],
                                "x",
                                *item[start : start + n_words],
                                "x",
                                *doc_words[insert_at:],
                            ]
                        ),
                    )
                )
    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    )
    flags_df = flag_contaminated(make_corpus_df(spark, rows), benchmark_df)
    assert (
        collect_sorted_tuples(
            flags_df.filter("contaminated").select("doc_id", "item_id")
        )
        == expected
    )


def test_quotation_match_ignores_cosine_threshold_and_does_not_span_documents(spark):
    item = generate_words("item", 40)
    docs_df = make_corpus_df(
        spark, enumerate(map(" ".join, [item[:7], item[7:14], item[:13], item[-13:]]))
    ).coalesce(1)
    flags_df = flag_contaminated(
        docs_df,
        make_benchmark_df(spark, [(1, " ".join(item), None)]),
        criteria=ContaminationCriteria(np.inf),
    )
    assert collect_sorted_tuples(flags_df.filter("contaminated").select("doc_id")) == [
        (2,),
        (3,),
    ]
