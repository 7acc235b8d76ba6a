"""Detect anomalous amounts, which cross-layer comparison misses when every layer has the same error.

Two unsupervised models are fitted, with no predefined formulas. The proportions between a row's amounts capture
sums and rates, so an amount that violates them is an outlier regardless of company size. Each column's
distribution catches sign and scale errors in values that aren't proportional to size, such as ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    asinh,
    coalesce,
    col,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    sinh,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from cotejo.functions.literals import typed_literal
from cotejo.functions.text import quoted
from cotejo.layout import GOLD_KEY, LOAD_TIME
from cotejo.learning.proportions import Proportions
from cotejo.operators import gold
from cotejo.sources.lakehouse import Lakehouse, Source

# Numeric columns of the gold returns that are codes rather than amounts: the payment status and bank code.
CODE_COLUMNS = ("idestatuspago", "sat_61006")
# Scores are roughly in standard deviations. Valid rows rarely approach this threshold.
ANOMALY_THRESHOLD = 10.0

_TRIMMING_PASSES = 4
# Floor on the standard deviation: even a near-constant column may vary by about 10%.
_MIN_DEVIATION = 0.1
_SCORE_SCHEMA = "struct<score: double, suspect: int, expected: double>"


def fit_proportions(amounts: DataFrame, n_features: int) -> Proportions:
    """Fit the model on a DataFrame with one array column. Each pass excludes the previous pass's outliers.

    Tasks return only partial sums, and only the aggregated moment matrix is collected to the driver.
    """
    model = Proportions.unknown(n_features)
    for _ in range(_TRIMMING_PASSES):
        partial_sums = amounts.mapInArrow(
            model.moments_of_usual_rows, "cell bigint, total double"
        )
        moments = np.zeros((n_features + 1, n_features + 1))
        for flat_index, total in partial_sums.groupBy("cell").sum("total").collect():
            moments.flat[flat_index] = total
        model = Proportions.from_moments(moments)
    return model


def _most_extreme_amount(df: DataFrame, amounts: Column, n_features: int) -> Column:
    """Return each row's highest-scoring amount by per-column robust z-score on an asinh scale. Zeros are ignored."""
    deciles = (
        df.select(posexplode(amounts).alias("index", "value"))
        .filter(col("value") != 0)
        .groupBy("index")
        .agg(percentile_approx(asinh("value"), [0.1, 0.5, 0.9], 1000))
    )
    column_stats = [None] * n_features
    for index, (p10, median, p90) in deciles.collect():
        # The 10th and 90th percentiles of a normal distribution are 2.56 standard deviations apart.
        column_stats[index] = {
            "median": median,
            "deviation": max((p90 - p10) / 2.56, _MIN_DEVIATION),
        }

    def score_value(value: Column, index: Column) -> Column:
        stats = typed_literal(
            column_stats, "array<struct<median: double, deviation: double>>"
        )[index]
        score = F.abs(asinh(value) - stats["median"]) / stats["deviation"]
        return when(
            value != 0, struct(score, index, sinh(stats["median"])).cast(_SCORE_SCHEMA)
        )

    return array_max(transform(amounts, score_value))


def score_amounts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly``, and the ``suspect_column`` with its actual and expected values."""
    values = [coalesce(col(quoted(name)).cast("double"), lit(0.0)) for name in columns]
    df = table.withColumn("_amounts", array(*values))
    amounts = col("_amounts")
    model = fit_proportions(df.select(amounts), len(columns))
    proportion_score = arrow_udf(model.assess, _SCORE_SCHEMA)(amounts)
    max_score = greatest(
        proportion_score, _most_extreme_amount(df, amounts, len(columns))
    )
    return df.withColumn("_worst", max_score).select(
        *map(quoted, table.columns),
        col("_worst.score").alias("anomaly_score"),
        (col("_worst.score") >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        get(lit(list(columns)), "_worst.suspect").alias("suspect_column"),
        get(amounts, "_worst.suspect").alias("suspect_value"),
        col("_worst.expected").alias("expected_value"),
    )


def amount_anomaly_scores(
    spark: SparkSession, source: Source, table: str = "gold_returns"
) -> DataFrame:
    """Return an anomaly score for each gold row, along with the amount most likely to be wrong."""
    returns = Lakehouse(spark, source).table(table)
    numeric = [
        name
        for name in gold.value_columns(returns)
        if isinstance(returns.schema[name].dataType, NumericType)
    ]
    amount_columns = [name for name in numeric if name not in CODE_COLUMNS]
    return score_amounts(
        returns.select(*GOLD_KEY, LOAD_TIME, *amount_columns), amount_columns
    ).drop(*amount_columns)
