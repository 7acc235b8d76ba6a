"""Join keys, download filtering and flattening for silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from cotejo.errors import require_columns
from cotejo.functions.text import normalize_download_id, quoted
from cotejo.layout import SILVER_KEY, SilverTable
from cotejo.operators.flatten import flatten
from cotejo.operators.members import Member, flatten_members
from cotejo.scaling import should_prefilter, keep_matching, sift_matching

FORM_TYPE = "tipoformulario"
VIEW_PREFIX = "flat_"
# Key columns identifying one download of an operation, in silver and in the documents respectively.
DOWNLOAD_KEY = ("rfcdeclarante", "numerooperacion", "id_norm")
REQUEST_KEY = ("rfc", "numerooperacion", "id_norm")


def has_keys(df: DataFrame) -> bool:
    return set(SILVER_KEY) <= set(df.columns)


def declared_json_schemas(spec: SilverTable) -> dict[str, DataType]:
    """Return the schema of each JSON column that declares one."""
    return {
        name: DataType.fromDDL(ddl) for name, ddl in spec.json_columns.items() if ddl
    }


def flatten_table(
    df: DataFrame, spec: SilverTable, inferred: Mapping[Member, bool] | None = None
) -> DataFrame:
    """Flatten a silver table into scalar columns and add ``id_norm`` after the download ID.

    ``inferred`` holds the members of JSON columns with no declared schema. They are named last, so an inferred member
    never takes the name of a declared one.
    """
    columns: list[Column | str] = [
        quoted(name) for name in df.columns if name not in spec.opaque_columns
    ]
    columns.insert(
        columns.index(quoted("id_ejecucion")) + 1,
        normalize_download_id("id_ejecucion").alias("id_norm"),
    )
    flat_df = flatten(df.select(*columns), declared_json_schemas(spec))
    return (
        flatten_members(
            flat_df, inferred, sorted({member.column for member in inferred})
        ).rows
        if inferred
        else flat_df
    )


def filter_by_downloads(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to the rows of the requested downloads. Apply before flattening to avoid parsing the other rows."""
    requested_keys = requests.select(*REQUEST_KEY).toDF(*DOWNLOAD_KEY)
    filter_fn = sift_matching if should_prefilter(df) else keep_matching
    return filter_fn(
        df.withColumn("id_norm", normalize_download_id("id_ejecucion")), requested_keys
    ).drop("id_norm")


def nested_requests(fields: DataFrame) -> DataFrame:
    """Return ``tabla``, ``json_col`` and the download key for fields sourced from a nested silver column."""
    require_columns(
        fields, ("tabla_origen", "campo_anidado", *REQUEST_KEY), "the mapped fields"
    )
    return fields.selectExpr(
        "lower(tabla_origen) AS tabla", "lower(campo_anidado) AS json_col", *REQUEST_KEY
    ).dropna()
