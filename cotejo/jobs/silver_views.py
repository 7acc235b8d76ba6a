"""Prepare silver tables for validation independently, so that one table's failure doesn't block the others."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, lit

from cotejo import vocabulary as words
from cotejo.functions.literals import typed_literal
from cotejo.operators import silver
from cotejo.operators.relational import union_all
from cotejo.plans import stages
from cotejo.scaling import run_concurrently
from cotejo.sources.lakehouse import SPARK_EXCEPTIONS, Lakehouse, Source
from cotejo.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverViews:
    """The flattened ``tables`` that are ready, and a ``status`` row for every requested table."""

    tables: dict[str, DataFrame]
    status: DataFrame


def prepare_views(
    lake: Lakehouse,
    requested_tables: DataFrame,
    get_requests: Callable[[str], DataFrame],
) -> SilverViews:
    """Filter each ``tabla`` in ``requested_tables`` to its requests, flatten it and register it as a temp view."""
    requested_tables = requested_tables.select("tabla").distinct()
    configured_names = [
        table.name for table in (*lake.layout.gold, *lake.layout.silver)
    ] + list(lake.added_silver)
    names = sorted(
        row.tabla
        for row in requested_tables.filter(
            col("tabla").isin(configured_names)
        ).collect()
    )
    results = run_concurrently(
        lake.spark, lambda name: _prepare_view(lake, name, get_requests(name)), names
    )
    statuses = {name: status for name, (status, _) in zip(names, results)}
    tables = {
        name: flattened
        for name, (_, flattened) in zip(names, results)
        if flattened is not None
    }

    key = array(*silver.DOWNLOAD_KEY).alias("key")
    table_keys = [
        flattened.select(lit(name).alias("tabla"), key)
        for name, flattened in tables.items()
    ]
    status = coalesce(
        typed_literal(statuses, "map<string, string>")[col("tabla")],
        lit(words.TABLE_UNKNOWN),
    )
    summary = (
        union_all(
            [
                requested_tables.withColumn("key", lit(None).cast("array<string>")),
                *table_keys,
            ]
        )
        .groupBy("tabla")
        .agg(
            status.alias("status"),
            count("key").alias("n_rows"),
            count_distinct("key").alias("n_keys"),
        )
    )
    return SilverViews(tables, summary)


def _prepare_view(
    lake: Lakehouse, name: str, requests: DataFrame
) -> tuple[str, DataFrame | None]:
    """Return a table's status and, if ready, its flattened rows, materialized so that read errors surface here."""
    failure_status = words.TABLE_UNREADABLE
    try:
        table = lake.find(name)
        if table is None:
            return words.TABLE_UNKNOWN, None
        if not (
            silver.has_keys(table)
            and (lake.layout.silver_table(name) or name in lake.added_silver)
        ):
            return words.TABLE_MISSING_KEYS, None
        flattened = materialize(
            stages.flatten_silver_table(lake, name, requests), name, dense=True
        )
        failure_status = words.VIEW_FAILED
        flattened.createOrReplaceTempView(silver.VIEW_PREFIX + name)
    except SPARK_EXCEPTIONS as error:
        log.warning(
            "table %s is left out (%s): %s",
            name,
            failure_status,
            str(error).partition("\n")[0],
        )
        return failure_status, None
    return words.TABLE_READY, flattened


def prepare_silver_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Register the temp view ``flat_<table>`` for each silver table whose nested columns the documents need.

    Each view contains only the downloads being validated. Returns each table's status and its row and key counts.
    """
    lake = Lakehouse(spark, source)
    requests = materialize(stages.silver_requests(lake).drop("json_col"), "requests")
    return prepare_views(
        lake, requests, lambda name: requests.filter(col("tabla") == name)
    ).status
