"""Cross-layer completeness checks for missing, extra or stale data that field-level lookups can't detect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    explode_outer,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    sort_array,
    transform,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.literals import index_in
from cotejo.functions.text import REPORTED_AMOUNT_TYPE, as_amount, column_text
from cotejo.layout import LOAD_TIME
from cotejo.operators import gold, manifest, melt
from cotejo.operators.relational import union_all
from cotejo.plans import stages
from cotejo.scaling import broadcast_if_small, join_summary
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize

# Total income, taxable profit and tax due.
CONTROL_KEYS = ("62004", "64001", "64006")


def unpublished_gold_values(
    spark: SparkSession, source: Source, table: str = "gold_returns"
) -> DataFrame:
    """Return gold values that the data dictionary expects in a published declaration but are missing from it."""
    lake = Lakehouse(spark, source)
    gold_df = lake.table(table)
    expected_keys = (
        lake.dictionary.filter(
            (lower("nombre_tabla") == table)
            & lower("nombre_columna").isin(gold_df.columns)
        )
        .groupBy(col("id_diccionario").alias("concept"))
        .agg(collect_set("nombre_columna").alias("expected"))
    )
    expected_keys = broadcast_if_small(expected_keys, lake.dictionary)
    published_keys = array_intersect(
        "expected", transform("entries.Clave", lambda key: melt.canonical_key(key))
    )
    missing_keys = (
        melt.extract_plain_records(stages.published(lake))
        .filter(exists("entries", melt.is_field))
        .join(expected_keys, "concept")
        .select(
            *gold.DECLARATION_KEY,
            "concept",
            explode_outer(published_keys).alias("campo_sat"),
        )
        .groupBy(*gold.DECLARATION_KEY, "concept")
        .agg(collect_set("campo_sat").alias("published"))
        .join(expected_keys, "concept")
        .withColumn("lacking", array_except("expected", "published"))
        .filter(F.size("lacking") > 0)
    )
    min_values = array(*(F.min(column_text(name)) for name in gold_df.columns))
    gold_values = gold_df.groupBy(*gold.declaration_key()).agg(
        min_values.alias("values")
    )
    return (
        join_summary(missing_keys, gold_values, gold.DECLARATION_KEY, "inner")
        .withColumn("campo_sat", explode("lacking"))
        .withColumn(
            "valor_oro", get("values", index_in(gold_df.columns, lower("campo_sat")))
        )
        .filter(isnotnull("valor_oro"))
        .select(
            "rfc",
            col("fiscal_year").alias("ejercicio"),
            "iddeclaracion",
            "concept",
            "campo_sat",
            "valor_oro",
        )
    )


def detail_rows_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return detail items, such as loss years and incentives, that exist only in the documents or only in gold.

    ``n_shared`` counts the sibling items present on both sides, to distinguish a missing item from a missing array.
    """
    lake = Lakehouse(spark, source)
    array_key = [*gold.DECLARATION_KEY, "clave_pivote"]
    detail_specs = [spec for spec in lake.layout.gold if spec.pivot_keys]
    published_items = (
        melt.extract_item_records(stages.published(lake), lake.pivot_keys)
        .filter(
            col("clave_pivote").isin(
                [key for spec in detail_specs for key in spec.pivot_keys]
            )
        )
        .select(*array_key, "valor_pivote", lit(True).alias("is_published"))
    )
    gold_items = [
        gold.unpivot_by_key(lake.table(spec.name), spec.pivot_keys).selectExpr(
            *gold.DECLARATION_KEY,
            "clave AS clave_pivote",
            "value AS valor_pivote",
            "false AS is_published",
        )
        for spec in detail_specs
    ]
    side = when(F.min("is_published"), "ONLY_JSON").when(
        ~F.max("is_published"), "ONLY_GOLD"
    )
    occurrences = union_all([published_items, *gold_items]).dropna()
    items = materialize(
        occurrences.groupBy(*array_key, "valor_pivote").agg(side.alias("side")), "items"
    )
    shared_counts = items.groupBy(*array_key).agg(
        count_if(isnull("side")).alias("n_shared")
    )
    return join_summary(
        items.filter(isnotnull("side")), shared_counts, array_key
    ).selectExpr(
        "rfc",
        "fiscal_year AS ejercicio",
        "iddeclaracion",
        "clave_pivote",
        "valor_pivote",
        "side",
        "n_shared",
    )


def control_totals(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str] = CONTROL_KEYS,
    table: str = "gold_returns",
) -> DataFrame:
    """Compare counts and exact sums of the main amounts per fiscal year between the documents and gold."""
    lake = Lakehouse(spark, source)
    amount_key = ("iddeclaracion", "fiscal_year", "clave")
    fields = stages.period_fields(lake).filter(col("clave").isin(*keys))
    published_amounts = fields.select(
        *amount_key, as_amount("valor_json").alias("json")
    )
    gold_values = gold.unpivot_by_key(lake.table(table), keys)
    gold_amounts = gold_values.select(*amount_key, as_amount("value").alias("oro"))

    def sum_or_zero(column: str) -> Column:
        return coalesce(F.sum(column), lit(0))

    return (
        union_all([published_amounts.dropna(), gold_amounts.dropna()])
        .groupBy(*amount_key)
        .agg(F.max("json").alias("json"), F.max("oro").alias("oro"))
        .groupBy(col("fiscal_year").alias("ejercicio"), "clave")
        .agg(
            count("json").alias("n_json"),
            count("oro").alias("n_oro"),
            sum_or_zero("json").cast(REPORTED_AMOUNT_TYPE).alias("sum_json"),
            sum_or_zero("oro").cast(REPORTED_AMOUNT_TYPE).alias("sum_oro"),
            (sum_or_zero("json") - sum_or_zero("oro"))
            .cast(REPORTED_AMOUNT_TYPE)
            .alias("difference"),
        )
    )


def declaration_presence(
    spark: SparkSession,
    source: Source,
    gold_table: str = "gold_returns",
    silver_table: str = "silver_returns",
) -> DataFrame:
    """Return declarations missing from at least one of silver, gold, the manifest and the documents."""
    lake = Lakehouse(spark, source)
    declaration_id = "identificadordeclaracion AS iddeclaracion"
    gold_operation = f"{gold.key_column(words.OPERATION_KEY)} AS numerooperacion"
    published_operation = (
        f"IF(clave = '{words.OPERATION_KEY}', valor_json, NULL) AS numerooperacion"
    )
    occurrences = union_all(
        [
            lake.table(gold_table).selectExpr(
                declaration_id, "rfc", gold_operation, "true AS in_gold"
            ),
            lake.manifest.selectExpr(declaration_id, "true AS in_manifest"),
            stages.period_fields(lake).selectExpr(
                "iddeclaracion", "rfc", published_operation, "true AS in_json"
            ),
        ]
    ).filter(isnotnull("iddeclaracion"))
    silver_keys = lake.table(silver_table).selectExpr(
        "rfcdeclarante AS rfc", "numerooperacion", "true AS in_silver"
    )
    flags = ("in_silver", "in_gold", "in_manifest", "in_json")
    return (
        join_summary(
            occurrences.distinct(), silver_keys.distinct(), ["rfc", "numerooperacion"]
        )
        .groupBy("iddeclaracion")
        .agg(*((count(flag) > 0).alias(flag) for flag in flags))
        .filter(~least(*flags))
    )


def manifest_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the published directory with the full manifest, flagging missing, unlisted, empty and small files."""
    lake = Lakehouse(spark, source)
    manifest_files = (
        manifest.naming_rows(lake.manifest)
        .groupBy("archivo_json")
        .agg(
            count_distinct("id_ejecucion").alias("n_executions"),
            count_distinct("identificadordeclaracion").alias("n_declarations"),
        )
    )
    size = col("size_bytes")
    status = (
        when(size.isNull(), words.FILE_MISSING)
        .when(isnull("n_executions"), "UNLISTED")
        .when(size == 0, words.FILE_EMPTY)
        .when(size < manifest.SMALL_FILE_BYTES, "SMALL")
        .otherwise(words.FILE_OK)
    )
    count_columns = ["n_executions", "n_declarations"]
    return (
        lake.listing.select("archivo_json", "size_bytes")
        .join(manifest_files, "archivo_json", "full")
        .select("archivo_json", status.alias("status"), "size_bytes", *count_columns)
        .fillna(0, count_columns)
    )


def stale_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return files that must be republished because gold was loaded after they were written."""
    return find_stale_files(Lakehouse(spark, source))


def find_stale_files(lake: Lakehouse) -> DataFrame:
    gold_loads = union_all(
        table.select(
            manifest.file_name().alias("archivo_json"),
            LOAD_TIME,
            lit(name).alias("tabla"),
        )
        for name, table in lake.gold.items()
    )
    return (
        join_summary(
            gold_loads.groupBy(*gold_loads.columns).count(),
            lake.file_times,
            ["archivo_json"],
            "inner",
        )
        .filter(col(LOAD_TIME) > col("modified_at"))
        .groupBy("archivo_json", "modified_at")
        .agg(
            F.max(LOAD_TIME).alias("gold_loaded_at"),
            (F.max(LOAD_TIME) - col("modified_at")).cast("bigint").alias("lag_seconds"),
            F.sum("count").alias("n_newer_rows"),
            array_join(sort_array(collect_set("tabla")), ",").alias("gold_tables"),
        )
    )
