"""Helpers for running NumPy over Arrow batches in tasks, with working memory independent of batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cotejo.llm.arrays import slice_by_size
from cotejo.scaling import task_count

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 19
_ROW_OVERHEAD_BYTES = 64
_STRIPE_CELLS = 1 << 14
_FAN_IN = 256
_MAX_AGGREGATION_TASKS = _FAN_IN**2

Batches = Iterator[pa.RecordBatch]


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    By default a batch has 10,000 rows and is held both in JVM off-heap memory and in the Python worker.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        target_bytes,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches into smaller ones with about ``target_bytes`` of text each."""
    for batch in batches:
        for rows in text_slices(batch[column], target_bytes):
            yield batch[rows]


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to small batches of rows. Requires a ``text`` column."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in split_batches(batches)
        ),
        schema,
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one sequence."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()),
        matrix.ravel(),
    )


def accumulate(
    df: DataFrame,
    update: Callable[[np.ndarray, Batches], None],
    shape: int | tuple[int, ...],
    dtype: type,
    merge: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate all rows into a fixed-size array.

    Each task calls ``update`` to add its batches to a zeroed array in place. The arrays are split into stripes and
    merged on the executors, in two stages if there are many, so the driver collects one array regardless of table size.
    """
    schema = "stripe int, branch int, cells binary"

    def to_batch(stripe: int, branch: int, cells: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "stripe": np.int32([stripe]),
                "branch": np.int32([branch]),
                "cells": [cells.tobytes()],
            }
        )

    def aggregate_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        update(total, batches)
        for start in range(0, total.size, _STRIPE_CELLS):
            if (cells := total.ravel()[start : start + _STRIPE_CELLS]).any():
                yield to_batch(
                    start // _STRIPE_CELLS,
                    TaskContext.get().partitionId() // _FAN_IN,
                    cells,
                )

    def merge_stripes(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, cells in zip(batch["stripe"].to_pylist(), batch["cells"]):
                totals[stripe] = merge(
                    totals.get(stripe, 0), np.frombuffer(cells.as_buffer(), dtype)
                )
        yield from (to_batch(stripe, 0, cells) for stripe, cells in totals.items())

    n_tasks = min(task_count(df), _MAX_AGGREGATION_TASKS)
    stripes = df.coalesce(n_tasks).mapInArrow(aggregate_partition, schema)
    if n_tasks > _FAN_IN:
        stripes = stripes.repartition("stripe", "branch").mapInArrow(
            merge_stripes, schema
        )
    result = np.zeros(shape, dtype)
    for stripe, _, cells in (
        stripes.repartition("stripe").mapInArrow(merge_stripes, schema).collect()
    ):
        result.ravel()[stripe * _STRIPE_CELLS : (stripe + 1) * _STRIPE_CELLS] = (
            np.frombuffer(cells, dtype)
        )
    return result
