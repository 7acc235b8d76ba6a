"""Exceptions that tell an operator why a job failed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """A job's input is unusable, so nothing was validated."""


class MissingTableError(InputError):
    """A table referenced by the layout doesn't exist."""


class IntegrityError(RuntimeError):
    """A job's output doesn't reconcile with its input."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``InputError`` listing all required columns missing from ``df``. Matching is case-insensitive."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise InputError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
