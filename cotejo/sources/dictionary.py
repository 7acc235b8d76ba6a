"""Read and write the data dictionary, a manually maintained CSV that maps published fields to table columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType, StructField, StructType

from cotejo.errors import require_columns
from cotejo.functions.text import as_integer, column_text

DATABASE_COLUMN = "nombre_base_de_datos"
DATABASE_HEADER = "Nombre base de datos"
USED_COLUMNS = (
    "id",
    "nombre_tabla",
    "nombre_campo",
    DATABASE_COLUMN,
    "tabla_origen",
    "campo_origen",
    "estado",
    "campo_anidado",
)

# RFC 4180 CSV, as exported by spreadsheets: doubled quotes, multiline cells and preserved whitespace.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the dictionary CSV with every column as a string, in header order."""
    reader = spark.read.options(header=True, **CSV_DIALECT)
    schema = StructType(
        [StructField(name, StringType()) for name in reader.csv(path).columns]
    )
    return (
        reader.schema(schema)
        .csv(path)
        .withColumnRenamed(DATABASE_HEADER, DATABASE_COLUMN)
    )


def write_dictionary_csv(df: DataFrame, path: str) -> None:
    """Export a dictionary table in the CSV format used for manual editing."""
    df.withColumnRenamed(DATABASE_COLUMN, DATABASE_HEADER).write.options(
        header=True, **CSV_DIALECT
    ).csv(path)


def dictionary_entries(raw_df: DataFrame, database: str) -> DataFrame:
    """Return the entries for one database, casting the concept ID to an integer and empty strings to null."""
    require_columns(raw_df, USED_COLUMNS, "the dictionary")
    cleaned_df = raw_df.select(
        *(nullif(column_text(name), lit("")).alias(name) for name in USED_COLUMNS)
    )
    return cleaned_df.filter(col(DATABASE_COLUMN) == database).select(
        as_integer("id").alias("id_diccionario"),
        "nombre_tabla",
        col("nombre_campo").alias("nombre_columna"),
        "tabla_origen",
        "campo_origen",
        "estado",
        "campo_anidado",
    )
