"""Array helpers that operate within a row to avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

Expression = Callable[[Column], Column]


def let(value: Column, body: Expression) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often or where ``body`` references it.

    Implemented as an aggregate over an empty array, which unlike ``transform`` doesn't copy its result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def flat_map(items: Column, func: Expression) -> Column:
    """Apply ``func`` to each element and flatten the resulting arrays, skipping null arrays."""
    return flatten(array_compact(transform(items, func)))


def count_elements(items: Column) -> Column:
    """Return the array size as a bigint, or 0 for null."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def _runs(ordered: Column) -> Column:
    """Split an array of structs, sorted by a non-null ``key`` field, into runs of equal keys."""

    def run_start_index(entry: Column, index: Column) -> Column:
        return when(~entry["key"].eqNullSafe(get(ordered, index - 1)["key"]), index)

    def split_at(starts: Column) -> Column:
        def slice_run(start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(ordered))
            return F.slice(ordered, start + 1, end - start)

        return transform(starts, slice_run)

    return let(array_compact(transform(ordered, run_start_index)), split_at)


def group_by_key(items: Column, key: Expression) -> Column:
    """Group elements into one array per distinct key. Sorting the keys keeps the cost at O(n log n)."""

    def to_sort_entry(item: Column, index: Column) -> Column:
        return struct(struct(key(item)).alias("key"), index.alias("index"))

    def build_groups(elements: Column) -> Column:
        runs = let(sort_array(transform(elements, to_sort_entry)), _runs)
        return transform(
            runs, lambda run: transform(run, lambda entry: elements[entry["index"]])
        )

    return let(items, build_groups)
