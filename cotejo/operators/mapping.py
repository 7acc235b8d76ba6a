"""Map fields to their gold targets and silver sources using the data dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    split,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions.literals import typed_literal, index_in
from cotejo.functions.text import text_array
from cotejo.operators.relational import Tables
from cotejo.scaling import broadcast_if_small

TARGET_KEY = ("concept", "campo_sat")


def is_additional(type_column: str = "tipo_registro") -> Column:
    """Return true for additional entries, which reference ``table.column`` and don't require execution IDs."""
    return col(type_column).eqNullSafe(words.ADDITIONAL)


def is_populated(column_name: str) -> Column:
    """Return whether a dictionary value is neither null nor the null marker. Never null."""
    return coalesce(col(column_name) != words.NULL_MARKER, lit(False))


def has_origin() -> Column:
    return is_populated("tabla_origen") & is_populated("campo_origen")


def with_gold_target(dictionary_df: DataFrame) -> DataFrame:
    """Add ``tabla_real`` and ``campo_real``, the gold table and column of each entry."""
    name_parts = split("nombre_tabla", r"\.")
    is_additional_entry = is_additional("estado")
    return dictionary_df.withColumns(
        {
            "tabla_real": when(is_additional_entry, get(name_parts, 0)).otherwise(
                col("nombre_tabla")
            ),
            "campo_real": when(is_additional_entry, get(name_parts, 1)).otherwise(
                col("nombre_columna")
            ),
        }
    )


def dictionary_targets(dictionary_df: DataFrame, database: str) -> DataFrame:
    """Prepare the dictionary for joining to fields. ``tabla_real`` is null for entries without a target."""
    return with_gold_target(dictionary_df).select(
        col("id_diccionario").alias("concept"),
        col("nombre_columna").alias("campo_sat"),
        col("estado").alias("tipo_registro"),
        "tabla_real",
        "campo_real",
        concat(lit(f"{database}."), "tabla_real").alias("tabla_completa"),
        "tabla_origen",
        "campo_origen",
        "campo_anidado",
    )


def with_targets(fields_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Left join fields to their dictionary entries, one row per match. Unmatched fields get null targets."""
    return fields_df.join(
        broadcast_if_small(targets_df, targets_df), list(TARGET_KEY), "left"
    )


def select_mapped_fields(fields_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    return with_targets(fields_df, targets_df).filter(isnotnull("tabla_real"))


def unmapped(fields_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    return with_targets(fields_df, targets_df).filter(isnull("tabla_real"))


def lookup_table_columns(table: Column | str, tables: Tables) -> Column:
    """Return the column names of the table a row references (case-insensitive), or null if not in ``tables``."""
    catalog = {name: df.columns for name, df in tables.items()}
    return typed_literal(catalog, "map<string, array<string>>")[lower(table)]


def lookup_column_type(table: str, column: str, tables: Tables) -> Column:
    """Return the Spark type of the column a row references. Table and column names must be lowercase."""
    catalog = {name: dict(df.dtypes) for name, df in tables.items()}
    return typed_literal(catalog, "map<string, map<string, string>>")[col(table)][
        col(column)
    ]


def lookup_column_value(column: Column, df: DataFrame) -> Column:
    """Return the value of the ``df`` column a row references as a string, or null if the column doesn't exist."""
    return get(text_array(df.columns), index_in(df.columns, column))


def target_error(table: str, column: str, tables: Tables) -> Column:
    """Return an error status if the table or column a row references is missing, or null if both exist."""
    columns = lookup_table_columns(table, tables)
    has_column = coalesce(array_contains(columns, lower(column)), lit(False))
    return when(columns.isNull(), words.TABLE_NOT_FOUND).when(
        ~has_column, words.COLUMN_NOT_FOUND
    )
