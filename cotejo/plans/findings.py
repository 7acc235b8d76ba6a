"""Summaries of validation results that help prioritize investigation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    rank,
    row_number,
    struct,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.compare import count_matching, classify_mismatch, verdict_counts
from cotejo.functions.text import REPORTED_AMOUNT_TYPE, as_amount
from cotejo.operators import manifest
from cotejo.operators.relational import sums, with_sequential_columns
from cotejo.operators.totals import lookup_counts, totals_by_layer
from cotejo.plans import stages
from cotejo.sources.lakehouse import Lakehouse, Source


def field_mismatch_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each concept's keys by mismatch rate against gold. A rate near 1 indicates an incorrect mapping."""
    return (
        stages.comparisons(Lakehouse(spark, source))
        .groupBy("concept", "clave")
        .agg(
            count("*").alias("n_compared"),
            *verdict_counts(),
            count_distinct(when(col("estado") == words.DIFFERENT, col("rfc"))).alias(
                "n_taxpayers"
            ),
        )
        .withColumn("rate", col("n_diferente") / col("n_compared"))
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy("concept").orderBy(desc("rate"), "clave")
            ),
        )
    )


def taxpayer_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each taxpayer's match rate against gold and the key with the most mismatches.

    To limit skew from large taxpayers, fields are pre-aggregated by file, declaration and mismatched key
    before the counts are rolled up to one row per taxpayer.
    """
    metrics = ("n_fields", "n_not_found", "n_diferente", "n_agreeing")
    failing_key = when(col("estado") == words.DIFFERENT, col("clave")).alias(
        "failing_key"
    )
    dimensions = ("archivo_json", "iddeclaracion", "failing_key")
    partial_counts_df = (
        stages.gold_lookups(Lakehouse(spark, source))
        .groupBy("rfc", "archivo_json", "iddeclaracion", failing_key)
        .agg(
            count("*").alias("n_fields"),
            count_matching("status", words.NOT_FOUND).alias("n_not_found"),
            count_matching("estado", words.DIFFERENT).alias("n_diferente"),
            count_matching("estado", words.EQUAL, words.FORMAT_ONLY).alias(
                "n_agreeing"
            ),
        )
        .groupingSets(
            [("rfc", dimension) for dimension in dimensions], "rfc", *dimensions
        )
        .agg(*sums(*metrics))
    )
    top_mismatch = F.min(
        when(isnotnull("failing_key"), struct(-col("n_diferente"), "failing_key"))
    )
    return (
        partial_counts_df.groupBy("rfc")
        .agg(
            count("archivo_json").alias("n_files"),
            count("iddeclaracion").alias("n_declarations"),
            *(
                F.sum(when(isnotnull("archivo_json"), col(name))).alias(name)
                for name in metrics
            ),
            top_mismatch["failing_key"].alias("worst_clave"),
        )
        .withColumn("n_agreeing", col("n_agreeing") / col("n_fields"))
        .withColumnRenamed("n_agreeing", "match_rate")
    )


def mismatch_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate comparisons by fiscal year, concept and gold table, with all subtotals and exact declaration counts."""
    dimensions = ("ejercicio", "concept", "tabla")
    metrics = ("n_compared", "n_formato", "n_diferente")
    return (
        stages.comparisons(Lakehouse(spark, source))
        .groupBy(
            "iddeclaracion",
            col("fiscal_year").alias("ejercicio"),
            "concept",
            lower("tabla_real").alias("tabla"),
        )
        .agg(count("*").alias("n_compared"), *verdict_counts())
        .groupingSets(
            [("iddeclaracion", *subset) for subset in _subsets(dimensions)],
            "iddeclaracion",
            *dimensions,
        )
        .agg(grouping_id().cast("int").alias("level"), *sums(*metrics))
        .groupBy("level", *dimensions)
        .agg(
            *sums(*metrics),
            count("*").alias("n_declarations"),
            count_if(col("n_diferente") > 0).alias("n_affected"),
        )
    )


def _subsets(columns: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def _differences_with_amounts(lake: Lakehouse) -> DataFrame:
    """Parse both values of each mismatch as amounts and add their ``difference``, which is null unless both parse."""
    amounts = {
        "amount_json": as_amount("valor_json"),
        "amount_oro": as_amount("valor_oro"),
    }
    return with_sequential_columns(stages.differences(lake), amounts).withColumn(
        "difference", expr("amount_json - amount_oro")
    )


def difference_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Count mismatches against gold by key and cause, such as missing value, sign, scale or case."""
    cause = classify_mismatch(
        "valor_json", "valor_oro", col("amount_json"), col("amount_oro")
    )
    return (
        _differences_with_amounts(Lakehouse(spark, source))
        .groupBy("clave", cause.alias("cause"))
        .agg(
            count("*").alias("n_fields"),
            count_distinct("iddeclaracion").alias("n_declarations"),
        )
    )


def largest_amount_differences(
    spark: SparkSession, source: Source, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` amount differences per key by absolute value. Ties share a rank and are all kept.

    Spark applies the rank limit in every task before the shuffle, so the window only processes candidate rows.
    """
    id_columns = ("clave", "rfc", "iddeclaracion", "valor_pivote")
    amounts = (
        col(name).cast(REPORTED_AMOUNT_TYPE)
        for name in ("amount_json", "amount_oro", "difference")
    )
    return (
        _differences_with_amounts(Lakehouse(spark, source))
        .filter(isnotnull("difference"))
        .select(*id_columns, *amounts)
        .distinct()
        .withColumn(
            "position",
            rank().over(
                Window.partitionBy("clave").orderBy(F.abs("difference").desc())
            ),
        )
        .filter(col("position") <= top_n)
    )


def approx_difference_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of the absolute amount differences per key."""
    abs_difference = F.abs("difference").cast("double")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        abs_difference, [percentile / 100 for percentile in percentiles]
    )
    return (
        _differences_with_amounts(Lakehouse(spark, source))
        .filter(isnotnull("difference"))
        .groupBy("clave")
        .agg(
            count("*").alias("n_gaps"),
            F.max(abs_difference).alias("max_gap"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def execution_quality_trend(
    spark: SparkSession, source: Source, lookback: int = 3, alert_factor: float = 1.5
) -> DataFrame:
    """Compute each execution's mismatch rate and flag rates above ``alert_factor`` times the rolling baseline.

    The final window is unpartitioned, but it only processes one row per execution.
    """
    lake = Lakehouse(spark, source)
    counts_by_file_df = (
        stages.comparisons(lake)
        .groupBy("archivo_json")
        .agg(
            count("*").alias("n_compared"),
            count_matching("estado", words.DIFFERENT).alias("n_diferente"),
        )
    )
    baseline_window = Window.orderBy("started_at", "id_ejecucion").rowsBetween(
        -lookback, -1
    )
    return (
        manifest.named_files(lake.manifest)
        .join(counts_by_file_df, "archivo_json")
        .groupBy("id_ejecucion")
        .agg(*sums("n_compared", "n_diferente"))
        .join(manifest.execution_starts(lake.manifest), "id_ejecucion")
        .select(
            "id_ejecucion",
            "started_at",
            "n_compared",
            "n_diferente",
            (col("n_diferente") / col("n_compared")).alias("rate"),
            (
                F.sum("n_diferente").over(baseline_window)
                / F.sum("n_compared").over(baseline_window)
            ).alias("baseline"),
        )
        .withColumn(
            "alert", coalesce(col("rate") > alert_factor * col("baseline"), lit(False))
        )
    )


def validation_run_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count lookups per execution and layer: total, found, not found and unable to run."""
    lake = Lakehouse(spark, source)
    counts_by_file_df = lookup_counts(
        stages.SilverLineage(lake).in_both_layers(), "archivo_json"
    )
    runs_df = manifest.fetchable_files(lake.manifest, lake.listing).join(
        counts_by_file_df, "archivo_json", "left"
    )
    return totals_by_layer(runs_df, "id_ejecucion")
