"""Document-level parsing and structural validation of published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions import json
from cotejo.functions.arrays import count_elements, flat_map, group_by_key
from cotejo.functions.text import or_empty
from cotejo.operators import melt
from cotejo.operators.manifest import SMALL_FILE_BYTES, file_name
from cotejo.operators.relational import with_sequential_columns

# Placeholder schema for readers that only count periods, which avoids parsing their contents.
SKIPPED_PERIOD_SCHEMA = "boolean"

_FIRST_KEY_PATH = f".Conceptos[0].Periodos[0].{melt.FIELD_LIST}[0].Clave"
# Matches scalar key-value array entries followed by another entry. These make up nearly all of a document's
# values and can't contain an item, so they are stripped from the JSON text before searching for items.
_PLAIN_ENTRY_PATTERN = (
    r'\{"Clave":"\w*+","Valor":(?:"[^"\\]*+"|[\w.+-]++)\},(?=\{"Clave")'
)


def split_documents(
    files_df: DataFrame, period_schema: str = melt.GENERIC_PERIOD_SCHEMA
) -> DataFrame:
    """Return one row per ``document`` with a 1-based ``doc_index``. Files with none yield a null at index 0."""
    return (
        files_df.select(
            "*",
            posexplode_outer(array_compact(melt.documents(period_schema))).alias(
                "doc_index", "document"
            ),
        )
        .withColumn("doc_index", coalesce(col("doc_index") + 1, lit(0)))
        .drop("content")
    )


def describe_documents(files_df: DataFrame) -> DataFrame:
    """Return the file size, header fields, and concept and period counts per document or unreadable file."""
    concepts = col("document.Conceptos")
    return split_documents(files_df, SKIPPED_PERIOD_SCHEMA).select(
        "archivo_json",
        "doc_index",
        isnotnull("document").alias("readable"),
        "size_bytes",
        (col("size_bytes") < SMALL_FILE_BYTES).alias("sin_claves"),
        col("document.RFC").alias("rfc"),
        col("document.Ejercicio").alias("ejercicio"),
        col("document.FechaActualizacion").alias("fechaactualizacion"),
        count_elements(concepts).alias("n_conceptos"),
        count_elements(flat_map(concepts, lambda concept: concept["Periodos"])).alias(
            "n_periodos"
        ),
    )


def find_documents_without_fields(files_df: DataFrame) -> DataFrame:
    """Return unreadable files and documents with no fields to validate, with a message for the operator."""
    rfc = col("document.RFC")
    # Nearly every file is a single document that starts with a field, so it can skip the full parse.
    first_key_df = with_sequential_columns(
        files_df, {"_first_key": json.parse("content", "string", _FIRST_KEY_PATH)}
    )
    return (
        split_documents(first_key_df.filter(isnull("_first_key")).drop("_first_key"))
        .filter(~melt.publishes_fields(col("document")))
        .withColumns(
            {
                "rfc": rfc,
                "estado": lit(words.UNPROCESSED),
                "razon": lit(words.NO_KEY_FIELDS),
                "mensaje": format_string(
                    words.UNPROCESSED_MESSAGE,
                    "archivo_json",
                    coalesce(rfc, lit("None")),
                ),
            }
        )
        .drop("document")
    )


def split_concepts(files_df: DataFrame, period_schema: str) -> DataFrame:
    """Return one row with ``archivo_json`` and ``concept`` for each concept object in each document."""
    concepts = array_compact(
        flat_map(melt.documents(period_schema), lambda document: document["Conceptos"])
    )
    return files_df.select("archivo_json", explode(concepts).alias("concept"))


def count_structural_violations(files_df: DataFrame) -> DataFrame:
    """Count violations per file and failed ``rule``. Each file is validated within a single row."""
    documents = col("documents")
    concepts = col("concepts")
    periods = col("periods")

    def has_file_name_mismatch(document: Column) -> Column:
        return ~file_name(document["RFC"], document["Ejercicio"]).eqNullSafe(
            col("archivo_json")
        )

    def has_invalid_id(concept: Column) -> Column:
        return ~or_empty(concept["Id"]).rlike(r"^[0-9]{4}\z")

    def is_missing_operation(period: Column) -> Column:
        numbers = F.filter(
            period[melt.FIELD_LIST], lambda entry: entry["Clave"] == words.OPERATION_KEY
        )["Valor"]
        return count_elements(array_compact(numbers)) == 0

    def find_duplicate_keys(period: Column) -> Column:
        keys = period[melt.FIELD_LIST]["Clave"]
        duplicates = F.filter(
            group_by_key(array_compact(keys), lambda key: key),
            lambda group: size(group) > 1,
        )
        return when(size(array_distinct(keys)) < size(keys), duplicates)

    violations = {
        "UNREADABLE": (count_elements(documents) == 0).cast("bigint"),
        "NAME_MISMATCH": count_elements(F.filter(documents, has_file_name_mismatch)),
        "BAD_CONCEPT_ID": count_elements(F.filter(concepts, has_invalid_id)),
        "NO_DECLARATION_ID": count_elements(
            F.filter(periods, lambda period: or_empty(period["IdDeclaracion"]) == "")
        ),
        "NO_OPERATION": count_elements(F.filter(periods, is_missing_operation)),
        "REPEATED_KEY": count_elements(flat_map(periods, find_duplicate_keys)),
    }
    counts = array(
        *(
            struct(lit(rule).alias("rule"), n.alias("n_violations"))
            for rule, n in violations.items()
        )
    )
    return (
        files_df.select(
            "archivo_json",
            array_compact(melt.documents(melt.FIELD_LIST_PERIOD_SCHEMA)).alias(
                "documents"
            ),
        )
        .withColumn(
            "concepts",
            array_compact(flat_map(documents, lambda document: document["Conceptos"])),
        )
        .withColumn(
            "periods",
            array_compact(flat_map(concepts, lambda concept: concept["Periodos"])),
        )
        .select("archivo_json", inline(counts))
        .filter(col("n_violations") > 0)
    )


def extract_item_paths(files_df: DataFrame) -> DataFrame:
    """Return the file and path (``names``) of each array element with a field list, at any depth in a period."""
    pruned_json = when(
        json.is_valid("content"), regexp_replace("content", _PLAIN_ENTRY_PATTERN, "")
    )
    concepts_df = split_concepts(
        files_df.withColumn("content", coalesce(pruned_json, "content")), "variant"
    )
    periods_df = concepts_df.select(
        "archivo_json", explode("concept.Periodos").alias("period")
    )

    def is_item(node: Column) -> Column:
        is_array_element = try_element_at(node["steps"], lit(-1)) == "[]"
        field_list = try_variant_get(node["value"], f"$.{melt.FIELD_LIST}", "variant")
        return is_array_element & field_list.isNotNull() & ~is_variant_null(field_list)

    def get_member_names(node: Column) -> Column:
        member_steps = F.filter(node["steps"], lambda step: step != "[]")
        return transform(member_steps, lambda step: substr(step, lit(2)))

    items = F.filter(json.walk_object(col("period")), is_item)
    return periods_df.select(
        "archivo_json", explode(transform(items, get_member_names)).alias("names")
    )
