"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from cotejo.llm.arrays import mix64
from cotejo.llm.components import connected_components, contract
from cotejo.llm.minhash import CirculantMinHash
from cotejo.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.samples import make_corpus_df, generate_words, table, text, words_of
from tests.support import collect_sorted_tuples


def brute_force_near_duplicates(
    rows: list[tuple[int, str]], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, content in rows:
        words = words_of(content)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_pct * len(shingles[left] | shingles[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def generate_near_duplicate_rows() -> list[tuple[int, str]]:
    """Generate a tree of mutated copies, a near-duplicate cluster, exact duplicates and texts sharing boilerplate."""
    rng = random.Random(0)
    variants = [generate_words("drift", 150)]
    for i in range(120):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(150)] = f"new{i}"
        variants.append(words)
    texts = [" ".join(words) for words in variants] + [text("same", 30)] * 60
    texts += [f"{text('tight', 100)} end{i}" for i in range(60)]
    texts += [f"{text('boilerplate', 80)} {text(i // 2, 25)} end{i}" for i in range(60)]
    texts += [
        text("edge", 24),
        text("edge", 21),
        text("beyond", 24),
        text("beyond", 20),
    ]
    texts += [
        "Two words",
        "two\tWORDS\n",
        "two words two",
        "É",
        "é",
        "",
        " ",
        None,
        text("long", 50_000),
    ]
    texts.append(texts[-1] + " more")
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize("tile_size", [256, 8])
def test_groups_match_brute_force_regardless_of_tile_size(spark, tile_size):
    groups_df = near_duplicate_groups(
        make_corpus_df(spark, generate_near_duplicate_rows()),
        threshold=0.85,
        tile_size=tile_size,
    )
    assert collect_sorted_tuples(groups_df) == brute_force_near_duplicates(
        generate_near_duplicate_rows(), 85
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    duplicate = text("same", 40)
    docs_df = make_corpus_df(
        spark,
        [
            (2, duplicate),
            (2, duplicate),
            (3, duplicate + " x"),
            (3, duplicate),
            (4, None),
            (5, None),
            (None, duplicate),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, duplicate),
        (2, duplicate),
        (4, None),
        (5, None),
    ]


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    minhash = CirculantMinHash(200, 5)
    elements = mix64(np.arange(1000))
    signature = minhash.signature(elements)
    positions = minhash.scatter[elements % len(minhash.scatter)]
    for shift in (0, 1, 999):
        assert signature[shift] == np.roll(minhash.circle, -shift)[positions].min()
    assert np.mean(signature == minhash.signature(elements[:600])) == pytest.approx(
        0.6, abs=0.05
    )


def test_connected_components_of_shuffled_path_and_star_graphs_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 600))]
    components_df = connected_components(
        table(spark, edges, one=pa.int64(), other=pa.int64()).select("one", "other")
    )
    assert collect_sorted_tuples(components_df) == [
        (node, 0) for node in range(200)
    ] + [(node, 500) for node in [*range(500, 600), 999]]


def find_connected_components(edges: list[tuple[int, int]]) -> set[frozenset[int]]:
    components = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *components.get(src, ()), *components.get(dst, ())}
        )
        components.update(dict.fromkeys(merged, merged))
    return {component for component in components.values() if len(component) > 1}


@examples(deadline=None)
@given(
    st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=40),
    st.integers(1, 6),
)
def test_batched_contraction_preserves_connectivity_and_bounds_batch_size(
    edges, batch_size
):
    input_batches = (
        pa.record_batch({"node": [node], "parent": [parent]})
        for node, parent in sorted(edges)
    )
    output_batches = list(contract(input_batches, batch_size))
    assert find_connected_components(
        [tuple(edge.values()) for batch in output_batches for edge in batch.to_pylist()]
    ) == find_connected_components(edges)
    assert all(len(batch) <= batch_size + 1 for batch in output_batches)


def test_merges_components_when_node_edges_span_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    edges_df = table(
        spark, [(99, leaf) for leaf in range(10)], one=pa.int64(), other=pa.int64()
    )
    components_df = connected_components(
        edges_df.select("one", "other"), edges_at_once=4
    )
    assert collect_sorted_tuples(components_df) == [
        (node, 0) for node in [*range(10), 99]
    ]
