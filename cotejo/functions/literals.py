"""Helpers that convert Python values to literal columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, from_json, lit


def typed_literal(value: object, spark_type: str) -> Column:
    """Convert nested lists and dicts to a single literal, without building a Column per element."""
    return from_json(lit(json.dumps(value)), spark_type)


def index_in(names: Sequence[str], column: Column | str) -> Column:
    """Return the zero-based index of the column's value in ``names``, or -1 if it isn't found."""
    text = col(column) if isinstance(column, str) else column
    return (array_position(typed_literal(list(names), "array<string>"), text) - 1).cast(
        "int"
    )


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in the tables' local time, independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
