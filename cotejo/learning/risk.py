"""Predict which declarations differ from the gold layer, using only the documents and the manifest."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_union,
    avg,
    bool_or,
    col,
    collect_set,
    concat,
    lit,
    pmod,
    right,
    when,
    xxhash64,
)

from cotejo import vocabulary as words
from cotejo.functions.text import value_pattern
from cotejo.operators.relational import publish_metrics, union_all
from cotejo.plans import stages
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize

log = logging.getLogger(__name__)

# Field key that distinguishes an original return from an amendment.
FILING_KIND_KEY = "61001"
# Declaration IDs are random, so splitting on the last character gives an unbiased 25% holdout.
TEST_ENDINGS = ("0", "1", "2", "3")
_N_FEATURES = 1 << 13
# Positive rates of a split that is empty or contains only one class.
_SINGLE_CLASS_RATES = (None, 0.0, 1.0)


def _hash_feature(*cols: Column | str) -> Column:
    """Hash a feature into a fixed number of buckets, which bounds the size of a declaration's feature set."""
    return pmod(xxhash64(*cols), lit(_N_FEATURES))


def extract_declaration_features(lake: Lakehouse) -> DataFrame:
    """Return ``iddeclaracion`` and hashed features (``traits``): concept, filing kind, executions, value patterns."""
    value = col("valor_json")
    pattern = concat(
        value_pattern(value), when(value.startswith("-"), "-").otherwise("")
    )
    field_feature = _hash_feature(
        "clave", when(col("clave") == FILING_KIND_KEY, value).otherwise(pattern)
    )
    concept = _hash_feature(lit("concept"), "concept")
    execution = _hash_feature(lit("execution"), "id_ejecucion")
    fields = stages.plain_fields(lake).select(
        "iddeclaracion", field_feature.alias("own"), concept.alias("context")
    )
    runs = lake.manifest.select(
        col("identificadordeclaracion").alias("iddeclaracion"),
        execution.alias("context"),
    )
    features = array_union(collect_set("own"), collect_set("context"))
    return (
        union_all([fields, runs]).groupBy("iddeclaracion").agg(features.alias("traits"))
    )


def score_risk(examples: DataFrame) -> tuple[DataFrame, float | None]:
    """Add a ``risk`` score to rows of ``traits``, ``label`` and ``is_test``, fitting on the training rows only.

    Also returns the test ROC AUC, or None if either split has fewer than two classes.
    """
    label = col("label").cast("double")
    is_test = col("is_test")
    examples = materialize(examples, "examples")
    training_rate, test_rate = examples.agg(
        avg(when(~is_test, label)), avg(when(is_test, label))
    ).first()
    if training_rate in _SINGLE_CLASS_RATES:
        return (
            examples.withColumn(
                "risk", lit(0.5 if training_rate is None else training_rate)
            ),
            None,
        )

    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    encoded = encoder.transform(examples).withColumn("outcome", label)
    estimator = LogisticRegression(
        labelCol="outcome", regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(encoded.filter(~is_test))
    scored = model.transform(encoded).withColumn(
        "risk", vector_to_array("probability")[1]
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="outcome"
    )
    test_auc = (
        None
        if test_rate in _SINGLE_CLASS_RATES
        else evaluator.evaluate(scored.filter(is_test))
    )
    return scored.select(*examples.columns, "risk"), test_auc


def mismatch_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each validated declaration's probability of differing from gold, so the riskiest are checked first.

    Publishes the ROC AUC on the held-out declarations to the ``risk_model_quality`` view.
    """
    lake = Lakehouse(spark, source)
    labelled = (
        stages.comparisons(lake)
        .groupBy("iddeclaracion")
        .agg(bool_or(col("estado") == words.DIFFERENT).alias("label"))
        .withColumn("is_test", right("iddeclaracion", lit(1)).isin(*TEST_ENDINGS))
    )
    scored, test_auc = score_risk(
        labelled.join(extract_declaration_features(lake).hint("merge"), "iddeclaracion")
    )
    log.info("area under the ROC curve on the held-out declarations: %s", test_auc)
    publish_metrics(spark, "risk_model_quality", test_auc=lit(test_auc).cast("double"))
    return scored.drop("traits")
