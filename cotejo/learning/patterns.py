"""Cluster failing declarations by their sets of mismatched keys."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    sort_array,
    to_json,
)

from cotejo.operators.ordering import number_rows
from cotejo.plans import stages
from cotejo.scaling import run_concurrently, join_summary
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize

# K-means converges to a local optimum, so it is run with several seeds.
_RESTARTS = 4


def cluster_patterns(patterns: DataFrame, n_clusters: int) -> DataFrame:
    """Assign a ``cluster_id`` to each distinct ``keys`` array, weighted by its declaration count in ``weight``."""
    patterns = materialize(patterns, "patterns")
    if patterns.count() <= n_clusters:
        numbered = number_rows(
            patterns.withColumn("name", to_json("keys")), "name", "number"
        )
        return numbered.select(
            *patterns.columns, (col("number") - 1).cast("int").alias("cluster_id")
        )
    features = (
        CountVectorizer(inputCol="keys", outputCol="features", binary=True)
        .fit(patterns)
        .transform(patterns)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters, weightCol="weight", predictionCol="cluster_id", seed=seed
        ).fit(features)

    models = run_concurrently(patterns.sparkSession, fit_kmeans, range(_RESTARTS))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def cluster_failure_patterns(
    spark: SparkSession, source: Source, n_clusters: int = 8
) -> DataFrame:
    """Assign each declaration that differs from gold to a cluster of declarations that fail on similar keys.

    K-means runs on the distinct patterns, weighted by declaration count, as there are far fewer patterns.
    """
    differences = stages.differences(Lakehouse(spark, source))
    failing_keys = sort_array(collect_set("clave")).alias("keys")
    failures = materialize(
        differences.groupBy("iddeclaracion").agg(failing_keys), "failing"
    )
    clustered = cluster_patterns(
        failures.groupBy("keys").agg(count("*").alias("weight")), n_clusters
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.sum("weight").alias("cluster_size")
    )
    clustered = join_summary(
        clustered, cluster_sizes, ["cluster_id"], may_be_small=True
    )
    return join_summary(failures, clustered, ["keys"], may_be_small=True).select(
        "iddeclaracion",
        array_join("keys", ",").alias("claves"),
        "cluster_id",
        "cluster_size",
    )
