"""Queries that extract and profile the published documents without comparing them to gold or silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    size,
    struct,
    when,
    xxhash64,
)

from cotejo import vocabulary as words
from cotejo.functions.arrays import count_elements
from cotejo.functions.compare import TOLERANCE
from cotejo.functions.text import (
    as_integer,
    as_numeral,
    cleaned,
    is_missing,
    trimmed,
    value_pattern,
)
from cotejo.operators import documents, melt
from cotejo.operators.gold import is_pivoted
from cotejo.plans import stages
from cotejo.scaling import join_summary, keep_matching
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize

MELTED_COLUMNS = (
    "archivo_json",
    "rfc",
    "ejercicio",
    "id_concepto",
    "iddeclaracion",
    "clave",
    "valor_json",
    "origen_campo",
)
FIELD_COLUMNS = (
    "numero_json",
    "archivo_json",
    "rfc",
    "ejercicio",
    "fechaactualizacion",
    "id_concepto",
    "descripcion",
    "iddeclaracion",
    "numerooperacion",
    "clave",
    "campo_sat",
    "valor_json",
)
UNPROCESSED_COLUMNS = (
    "numero_json",
    "archivo_json",
    "doc_index",
    "rfc",
    "estado",
    "razon",
    "mensaje",
)

# HyperLogLog sketches of 2^14 registers have a standard error below 1%.
_SKETCH_BITS = 14


def melt_period_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each declaration's listed fields, payment status and scalar attributes into key-value rows."""
    return stages.period_fields(Lakehouse(spark, source)).select(*MELTED_COLUMNS)


def melt_nested_arrays(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten nested array items into one row per field, with the pivot key and value that identify each item."""
    lake = Lakehouse(spark, source)
    items_df = melt.extract_item_records(stages.published(lake), lake.pivot_keys)
    return melt.to_fields(items_df).select(
        *MELTED_COLUMNS, "clave_pivote", "valor_pivote"
    )


def extract_document_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return all published fields in long format, with their dictionary key and operation number.

    Also registers the documents that have no fields as the temporary view ``unprocessed_documents``.
    """
    lake = Lakehouse(spark, source)
    file_numbers_df = stages.file_numbers(lake)
    _find_unprocessed_documents(lake, file_numbers_df).createOrReplaceTempView(
        "unprocessed_documents"
    )
    records_df = stages.records(lake).join(file_numbers_df, "archivo_json")
    return melt.to_fields(records_df).select(
        *FIELD_COLUMNS, "origen_campo", "clave_pivote", "valor_pivote"
    )


def unprocessed_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return documents with no fields to validate, including empty or unreadable files."""
    lake = Lakehouse(spark, source)
    return _find_unprocessed_documents(lake, stages.file_numbers(lake))


def _find_unprocessed_documents(
    lake: Lakehouse, file_numbers_df: DataFrame
) -> DataFrame:
    return (
        documents.find_documents_without_fields(stages.published(lake))
        .join(file_numbers_df, "archivo_json")
        .select(*UNPROCESSED_COLUMNS)
    )


def document_integrity_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count the structural violations in each file that make field lookups impossible or ambiguous."""
    return documents.count_structural_violations(
        stages.published(Lakehouse(spark, source))
    )


def discover_nested_arrays(spark: SparkSession, source: Source) -> DataFrame:
    """List the named arrays whose items contain fields, at any depth. Only arrays at depth 1 are validated."""
    items_df = documents.extract_item_paths(stages.published(Lakehouse(spark, source)))
    return (
        items_df.groupBy(array_join("names", ".").alias("path"), "archivo_json")
        .agg(F.min("names").alias("names"), count("*").alias("n_items"))
        .groupBy("path")
        .agg(
            element_at(F.min("names"), -1).alias("nombre_array"),
            size(F.min("names")).alias("depth"),
            F.sum("n_items").alias("n_items"),
            count("*").alias("n_files"),
        )
    )


def concept_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List the concepts found in the documents and their coverage in the dictionary and the pivot key table."""
    lake = Lakehouse(spark, source)
    concepts_df = (
        documents.split_concepts(
            stages.published(lake), documents.SKIPPED_PERIOD_SCHEMA
        )
        .groupBy(col("concept.Id").alias("id_concepto"))
        .agg(
            count_distinct("archivo_json").alias("n_files"),
            F.sum(count_elements(col("concept.Periodos"))).alias("n_periods"),
        )
        .withColumn("concept", as_integer("id_concepto"))
    )
    dictionary_df = lake.dictionary.selectExpr(
        "id_diccionario AS concept", "true AS in_dictionary"
    ).distinct()
    pivots_df = lake.pivot_keys.groupBy(as_integer("id_concepto").alias("concept")).agg(
        count("*").alias("n_pivots")
    )
    return (
        concepts_df.join(dictionary_df, "concept", "left")
        .join(pivots_df, "concept", "left")
        .fillna({"in_dictionary": False, "n_pivots": 0})
        .select(
            "id_concepto",
            "concept",
            "n_files",
            "n_periods",
            "in_dictionary",
            "n_pivots",
        )
    )


def field_value_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the value patterns of each published key to detect mixed formats."""
    fields_df = stages.plain_fields(Lakehouse(spark, source))
    return (
        fields_df.groupBy("clave", value_pattern("valor_json").alias("pattern"))
        .agg(
            count("*").alias("n_fields"),
            count_if(trimmed("valor_json") != col("valor_json")).alias("n_padded"),
        )
        .withColumn(
            "share",
            col("n_fields") / F.sum("n_fields").over(Window.partitionBy("clave")),
        )
    )


def approx_field_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values and taxpayers per key. Only fixed-size sketches are shuffled."""

    def approx_distinct_count(column: str) -> Column:
        # Hash first, because the sketch would otherwise skip empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))

    fields_df = stages.plain_fields(Lakehouse(spark, source))
    return fields_df.groupBy("clave").agg(
        count("*").alias("n_fields"),
        approx_distinct_count("valor_json").alias("approx_values"),
        approx_distinct_count("rfc").alias("approx_taxpayers"),
    )


def operation_number_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find declarations with multiple operation numbers, and operation numbers shared by multiple declarations.

    The former duplicate a declaration's silver lookups; the latter make them match another declaration's rows.
    """
    is_link = (
        (col("clave") == words.OPERATION_KEY)
        & isnotnull("iddeclaracion")
        & ~is_missing("valor_json")
    )
    fields_df = stages.period_fields(Lakehouse(spark, source)).filter(is_link)
    links_df = fields_df.select(
        "iddeclaracion", trimmed("valor_json").alias("numerooperacion")
    ).distinct()
    link_counts_df = links_df = materialize(links_df, "links")
    for join_key, count_column in (
        ("iddeclaracion", "n_operations"),
        ("numerooperacion", "n_declarations"),
    ):
        duplicates_df = (
            links_df.groupBy(join_key)
            .agg(count("*").alias(count_column))
            .filter(col(count_column) > 1)
        )
        link_counts_df = join_summary(link_counts_df, duplicates_df, [join_key])
    return (
        link_counts_df.dropna(how="all", subset=["n_operations", "n_declarations"])
        .fillna(1)
        .select("iddeclaracion", "numerooperacion", "n_operations", "n_declarations")
    )


def conflicting_published_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys published with conflicting values for the same declaration, within a file or across files.

    At most one value can match gold, so the publisher must fix these conflicts. Array items are compared only with
    items that have the same array name and pivot value; items without a pivot are skipped. Differences in padding,
    number formatting and missing-value placeholders are ignored.
    """
    lake = Lakehouse(spark, source)
    declaration_key = ["iddeclaracion", "rfc", "fiscal_year", "concept"]
    records_df = melt.extract_pivoted_records(
        stages.published(lake), lake.pivot_keys
    ).dropna(subset=declaration_key)
    comparable_df = records_df.filter(isnull("nombre_array") | is_pivoted())
    record_key = struct(*declaration_key, "nombre_array", "valor_pivote").alias(
        "record"
    )
    versions_df = materialize(
        comparable_df.select(record_key, "archivo_json", "entries"), "records"
    )
    # Nearly all records are published once and have no duplicate keys, so they do not need to be exploded.
    has_duplicate_keys = size(array_distinct("entries.Clave")) < size("entries")
    flags_df = versions_df.groupBy("record").agg(
        ((count("*") > 1) | bool_or(has_duplicate_keys)).alias("is_suspect")
    )
    is_numeric_match = (count("number") == count("*")) & (
        F.max("number") - F.min("number") < TOLERANCE
    )
    return (
        keep_matching(versions_df, flags_df.filter("is_suspect").select("record"))
        .select(
            "record.*", "archivo_json", inline("entries").alias("clave", "valor_json")
        )
        .filter(isnotnull("clave"))
        .withColumns(
            {"value": cleaned("valor_json"), "number": as_numeral("valor_json")}
        )
        .withColumnRenamed("fiscal_year", "ejercicio")
        .groupBy(
            "rfc",
            "ejercicio",
            "iddeclaracion",
            "concept",
            "nombre_array",
            "valor_pivote",
            "clave",
        )
        .agg(
            count("*").alias("n_fields"),
            count_distinct("archivo_json").alias("n_files"),
            F.min("value").alias("least_value"),
            F.max("value").alias("greatest_value"),
            is_numeric_match.alias("is_one_number"),
        )
        .filter("least_value != greatest_value AND NOT is_one_number")
        .drop("is_one_number")
    )
