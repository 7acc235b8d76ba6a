"""Queries that apply and validate the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.text import trimmed
from cotejo.operators import gold, mapping
from cotejo.operators.relational import unpivot_text
from cotejo.plans import stages
from cotejo.plans.documents import FIELD_COLUMNS
from cotejo.scaling import join_summary, keep_matching, repartition_if_small
from cotejo.sources.lakehouse import Lakehouse, Source


def map_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Map each field to its gold table, gold column and silver source using the data dictionary."""
    return stages.mapped_fields(Lakehouse(spark, source)).select(
        "archivo_json",
        "rfc",
        "ejercicio",
        "id_concepto",
        "iddeclaracion",
        "numerooperacion",
        "clave",
        "campo_sat",
        "valor_json",
        "origen_campo",
        "clave_pivote",
        "valor_pivote",
        "tipo_registro",
        "tabla_real",
        "campo_real",
        "tabla_completa",
        "tabla_origen",
        "campo_origen",
        "campo_anidado",
    )


def unmapped_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return published fields that have no gold table in the dictionary and are therefore not validated."""
    lake = Lakehouse(spark, source)
    unmapped_df = mapping.unmapped(stages.fields(lake), stages.targets(lake))
    return unmapped_df.join(stages.file_numbers(lake), "archivo_json").select(
        *FIELD_COLUMNS
    )


def dictionary_target_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the tables and columns referenced by each dictionary entry exist, reading only their schemas."""
    lake = Lakehouse(spark, source)
    entry_columns = (
        "id_diccionario",
        "nombre_columna",
        "nombre_tabla",
        "estado",
        "tabla_origen",
        "campo_origen",
    )
    ok = lit("OK")
    gold_status = coalesce(
        mapping.target_error("tabla_real", "campo_real", lake.gold), ok
    )
    silver_status = coalesce(
        mapping.target_error(
            "tabla_origen", "campo_origen", stages.flatten_silver_tables(lake)
        ),
        ok,
    )
    return mapping.with_gold_target(
        lake.dictionary.groupBy(*entry_columns).agg(count("*").alias("n_copies"))
    ).select(
        *entry_columns,
        "n_copies",
        when(isnull("nombre_tabla"), words.UNMAPPED)
        .otherwise(gold_status)
        .alias("gold_status"),
        when(mapping.has_origin(), silver_status)
        .otherwise(words.NO_ORIGIN)
        .alias("silver_status"),
    )


def dictionary_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each concept and key as published and mapped, published only, or in the dictionary only."""
    lake = Lakehouse(spark, source)
    keys = list(mapping.TARGET_KEY)
    published_df = (
        stages.fields(lake)
        .groupBy(*keys)
        .agg(count("*").alias("n_fields"), count_distinct("rfc").alias("n_taxpayers"))
    )
    mapped_df = (
        stages.targets(lake)
        .dropna(subset=[*keys, "tabla_real"])
        .groupBy(*keys)
        .agg(count("*").alias("n_entries"))
    )
    status = (
        when(isnull("n_entries"), "UNMAPPED")
        .when(isnull("n_fields"), "UNUSED")
        .otherwise("USED")
    )
    metrics = ["n_fields", "n_entries", "n_taxpayers"]
    return (
        published_df.join(mapped_df, keys, "full")
        .select(*keys, status.alias("status"), *metrics)
        .fillna(0, metrics)
    )


def most_queried_tables(
    spark: SparkSession, source: Source, top_n: int = 3, lookup_threshold: int = 5
) -> DataFrame:
    """Return the ``top_n`` tables per layer by lookup count, as candidates for tuning or caching."""
    lookups = array(
        struct(lit(words.GOLD_LAYER), lower("tabla_real")),
        struct(
            lit(words.SILVER_LAYER), when(mapping.has_origin(), lower("tabla_origen"))
        ),
    )
    layer_window = Window.partitionBy("layer")
    return (
        stages.mapped_fields(Lakehouse(spark, source))
        .select(inline(lookups).alias("layer", "tabla"))
        .filter(isnotnull("tabla"))
        .groupBy("layer", "tabla")
        .agg(count("*").alias("n_lookups"))
        .select(
            "layer",
            row_number()
            .over(layer_window.orderBy(desc("n_lookups"), "tabla"))
            .alias("position"),
            "tabla",
            "n_lookups",
            (col("n_lookups") / F.sum("n_lookups").over(layer_window)).alias("share"),
        )
        .filter((col("position") <= top_n) & (col("n_lookups") > lookup_threshold))
    )


def suggest_field_mappings(
    spark: SparkSession,
    source: Source,
    table: str = "gold_returns",
    min_confidence: float = 0.8,
) -> DataFrame:
    """For each unmapped key, suggest the column of ``table`` with matching values for the same declarations.

    Published and gold values are equi-joined on declaration and value, which avoids a cross join of keys
    and columns. Zeros and blanks are excluded because they match almost any column.
    """
    lake = Lakehouse(spark, source)
    gold_df = lake.table(table).withColumnRenamed(
        "identificadordeclaracion", "iddeclaracion"
    )
    is_informative = ~col("value").isin("", "0")
    unmapped_values_df = (
        mapping.unmapped(stages.fields(lake), stages.targets(lake))
        .select("clave", "iddeclaracion", trimmed("valor_json").alias("value"))
        .filter(is_informative)
        .distinct()
        .transform(keep_matching, gold_df.select("iddeclaracion"))
    )
    columns_by_value_df = (
        unpivot_text(
            repartition_if_small(gold_df),
            ["iddeclaracion"],
            gold.value_columns(gold_df),
            "gold_column",
        )
        .withColumn("value", trimmed("value"))
        .filter(is_informative)
        .groupBy("iddeclaracion", "value")
        .agg(collect_set("gold_column").alias("gold_columns"))
    )
    # Append a null sentinel to every row so that its count gives the total for the key.
    candidate_columns = array_append(
        coalesce("gold_columns", array()), lit(None).cast("string")
    )
    best = F.min(
        when(
            isnotnull("gold_column"),
            struct((-col("count")).alias("rank"), "gold_column", "count"),
        )
    )
    return (
        join_summary(
            unmapped_values_df, columns_by_value_df, ["iddeclaracion", "value"]
        )
        .select("clave", explode(candidate_columns).alias("gold_column"))
        .groupBy("clave", "gold_column")
        .count()
        .groupBy("clave")
        .agg(
            best["gold_column"].alias("gold_column"),
            F.max("count").alias("n_evidence"),
            best["count"].alias("n_agree"),
        )
        .withColumn("confidence", col("n_agree") / col("n_evidence"))
        .filter(col("confidence") >= min_confidence)
    )
