"""Queries over silver layer history: repeated downloads, amended returns and taxpayer skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.compare import values_match
from cotejo.functions.text import normalize_download_id, quoted
from cotejo.layout import LOAD_TIME
from cotejo.operators import gold, silver
from cotejo.operators.chains import find_roots
from cotejo.operators.ordering import preceding_values
from cotejo.operators.relational import union_all
from cotejo.plans import stages
from cotejo.scaling import flag_matching, join_summary
from cotejo.sources.lakehouse import Lakehouse, Source

_OPERATION_KEY = ["rfcdeclarante", "numerooperacion"]
_SKETCHES_PER_MERGE = 256
_CHANGE_SCHEMA = "struct<column_name: string, new_value: string, previous: struct<id: string, value: string>>"


def gold_lineage_check(
    spark: SparkSession,
    source: Source,
    gold_table: str = "gold_returns",
    silver_table: str = "silver_returns",
) -> DataFrame:
    """Check whether each gold row used the latest download available at load time, and whether a newer one exists.

    This is an as-of join. Gold load times are unioned into each operation's download timeline, which avoids
    a range join between gold and silver rows.
    """
    lake = Lakehouse(spark, source)
    operation_column = gold.key_column(words.OPERATION_KEY)
    passthrough_columns = (
        "rfc",
        "identificadordeclaracion",
        operation_column,
        LOAD_TIME,
    )
    gold_loads_df = lake.table(gold_table).select(
        *passthrough_columns,
        normalize_download_id("idejecucionnpsi").alias("id_norm"),
        col("rfc").alias("rfcdeclarante"),
        col(operation_column).alias("numerooperacion"),
    )
    downloads_df = (
        lake.table(silver_table)
        .select(
            *_OPERATION_KEY,
            LOAD_TIME,
            normalize_download_id("id_ejecucion").alias("id_norm"),
        )
        .dropna()
    )

    event_key = [*_OPERATION_KEY, LOAD_TIME]
    events_df = union_all([downloads_df, gold_loads_df.select(*event_key).dropna()])
    timeline_df = events_df.groupBy(*event_key).agg(F.max("id_norm").alias("arrived"))
    expected_df = preceding_values(
        timeline_df, {"earlier": col("arrived")}, _OPERATION_KEY, LOAD_TIME
    ).select(*event_key, coalesce("arrived", "earlier").alias("expected_id"))
    latest_df = downloads_df.groupBy(*_OPERATION_KEY).agg(
        F.max(struct(LOAD_TIME, "id_norm"))["id_norm"].alias("latest_id")
    )

    lineage_df = join_summary(
        join_summary(gold_loads_df, expected_df, event_key), latest_df, _OPERATION_KEY
    )
    lineage_df = flag_matching(
        lineage_df, downloads_df.select(*silver.DOWNLOAD_KEY), "is_known"
    )
    status = (
        when(~col("is_known"), "NO_SOURCE")
        .when(~col("expected_id").eqNullSafe(col("id_norm")), "WRONG_DOWNLOAD")
        .when(col("latest_id") != col("id_norm"), "OUTDATED")
        .otherwise("CURRENT")
    )
    return lineage_df.select(
        *passthrough_columns,
        "id_norm",
        "expected_id",
        "latest_id",
        status.alias("status"),
    )


def silver_reload_changes(
    spark: SparkSession, source: Source, table: str = "silver_returns"
) -> DataFrame:
    """Find JSON values that changed between downloads of a filed return, ignoring format-only differences."""
    lake = Lakehouse(spark, source)
    flattened_df = stages.flatten_silver_table(lake, table)
    json_fields = [
        name
        for name in flattened_df.columns
        if name not in (*lake.table(table).columns, "id_norm")
    ]
    # JSON field names are arbitrary, so use safe aliases for the intermediate columns.
    aliases = {field: f"value_{index}" for index, field in enumerate(json_fields)}
    min_values = (F.min(quoted(field)).alias(alias) for field, alias in aliases.items())
    downloads_df = (
        flattened_df.dropna(subset=list(silver.DOWNLOAD_KEY))
        .groupBy(*silver.DOWNLOAD_KEY)
        .agg(F.max(LOAD_TIME).alias(LOAD_TIME), *min_values)
    )

    def tag_with_download_id(column: str) -> Column:
        return when(isnotnull(column), struct("id_norm", column))

    previous_columns = {
        f"previous_{alias}": tag_with_download_id(alias) for alias in aliases.values()
    }
    changes = (
        struct(lit(field), alias, f"previous_{alias}").cast(_CHANGE_SCHEMA)
        for field, alias in aliases.items()
    )
    return (
        preceding_values(
            downloads_df,
            previous_columns,
            _OPERATION_KEY,
            LOAD_TIME,
            then_by=["id_norm"],
        )
        .select(*silver.DOWNLOAD_KEY, inline(array(*changes)))
        .filter(
            (col("previous.value") != col("new_value"))
            & ~values_match("previous.value", "new_value")
        )
        .selectExpr(
            *silver.DOWNLOAD_KEY,
            "column_name",
            "previous.id AS previous_id",
            "previous.value AS old_value",
            "new_value",
        )
    )


def amendment_chains(
    spark: SparkSession, source: Source, table: str = "silver_returns"
) -> DataFrame:
    """Resolve each operation to the original return in its amendment chain, so findings can be grouped by filing."""
    edges_df = (
        Lakehouse(spark, source)
        .table(table)
        .dropna(subset=_OPERATION_KEY)
        .groupBy("rfcdeclarante", col("numerooperacion").alias("node"))
        .agg(
            F.max(struct(LOAD_TIME, "numerooperacionanterior"))[
                "numerooperacionanterior"
            ].alias("link")
        )
    )
    return find_roots(edges_df, scope=["rfcdeclarante"]).select(
        "rfcdeclarante",
        col("node").alias("numerooperacion"),
        col("root").alias("root_operation"),
        col("depth").cast("int"),
        when(isnull("root"), "CYCLE")
        .when(col("dangling"), "BROKEN")
        .otherwise("COMPLETE")
        .alias("status"),
    )


def approx_heavy_taxpayers(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Find taxpayers that account for at least ``min_share`` of a silver table's rows and would skew a run.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. The threshold is lowered
    by more than the sketch error, so no heavy hitter is missed.
    """
    threshold = 0.75 * min_share
    n_candidates = int(2 / min_share)
    tables = Lakehouse(spark, source).silver
    taxpayers_df = union_all(
        df.select(lit(name).alias("tabla"), "rfcdeclarante")
        for name, df in tables.items()
    )
    sketch = expr(f"approx_top_k_accumulate(rfcdeclarante, {10 * n_candidates})")
    frequent_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {n_candidates})"
    )
    return (
        taxpayers_df.filter(isnotnull("rfcdeclarante"))
        .withColumn("task_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("tabla", "task_group")
        .agg(sketch.alias("sketch"), count("*").alias("n_rows"))
        .groupBy("tabla")
        .agg(frequent_items.alias("frequent"), F.sum("n_rows").alias("n_rows"))
        .select(
            "tabla", inline("frequent").alias("rfcdeclarante", "approx_rows"), "n_rows"
        )
        .filter(col("approx_rows") >= threshold * col("n_rows"))
    )
