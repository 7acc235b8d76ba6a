"""Tests for exact inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from cotejo.llm.search import (
    SEGMENT_LENGTHS,
    quantize,
    segment_statistics,
    top_inner_products,
)
from tests.llm.samples import table
from tests.support import collect_sorted_tuples


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def test_inner_product_upper_bounds_tighten_with_finer_segments():
    vectors = np.random.default_rng(0).integers(-200, 200, (60, 64))
    levels = [
        *(segment_statistics(vectors, length) for length in SEGMENT_LENGTHS),
        vectors,
    ]
    products = np.array([level @ level.T for level in levels])
    assert (np.diff(products, axis=0) <= 1e-6).all()


def test_blocked_search_matches_brute_force_with_ties_and_skew(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (900, 40))
    matrix[::3], matrix[7] = matrix[0], 0
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 900, 7):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        collect_sorted_tuples(
            top_inner_products(
                vectors_df.filter("vec_id % 7 = 0"), vectors_df, block_components=8000
            )
        )
        == expected
    )


def test_ignores_invalid_and_duplicate_rows_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0]),
        (1, [0.5, 1.0]),
        (2, [-1.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [1.0]),
    ]
    vectors_df = quantize(
        table(
            spark,
            valid_rows + invalid_rows,
            vec_id=pa.int64(),
            embedding=pa.list_(pa.float32()),
        )
    )
    result_df = top_inner_products(vectors_df.filter("vec_id IN (0, 4, 5)"), vectors_df)
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 256 * 128 - 256),
        (0, 2, 3, 0),
        (0, 3, 2, -256 * 256),
    ]


def test_raises_on_int64_overflow(spark):
    vectors_df = make_vectors_df(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        top_inner_products(vectors_df, vectors_df).collect()
