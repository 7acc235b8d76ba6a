"""Read a folder of published ``.json`` files as one row per file.

Spark's built-in file source holds the whole listing in one process and skips empty files and names that start with
an underscore. This module puts the file names in a DataFrame instead, so each task stats and reads the files in its
partition. The folder is listed only when the names aren't known in advance.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    try_url_decode,
)

from cotejo.errors import InputError
from cotejo.scaling import ROW_GROUP_BYTES, default_parallelism
from cotejo.sinks import tasks
from cotejo.storage import Folder, materialize

_JSON_SUFFIX = ".json"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 32 << 10


def list_document_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = _JSON_SUFFIX,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return ``archivo_json``, ``modified_at``, ``size_bytes`` and ``uri`` for each file ending in ``suffix``.

    If ``names`` is given, only the files in its ``archivo_json`` column are looked up.
    """
    directory = Folder(spark, folder)
    if not directory.has(""):
        raise InputError(f"{folder} does not exist")
    is_escaped = directory.has(tasks.ESCAPED_NAMES_MARKER)
    seed_df = spark.range(1, numPartitions=1)
    if names is not None:
        requested_df = (
            names.select(col("archivo_json").alias("name"))
            .dropna()
            .distinct()
            .repartition(default_parallelism(names), "name")
        )
        input_df = (
            requested_df.mapInArrow(tasks.escape_names, "name string")
            if is_escaped
            else requested_df
        )
        map_func = tasks.describe_files
    elif directory.uri.startswith("file:"):
        listed_df = seed_df.mapInArrow(
            partial(tasks.list_names, directory.uri), "name string"
        )
        input_df = listed_df.repartition(default_parallelism(listed_df), "name")
        map_func = tasks.describe_files
    else:
        input_df, map_func = seed_df, tasks.list_files
    schema = "archivo_json string, modified_at timestamp, size_bytes bigint, uri string"
    listing_df = input_df.mapInArrow(
        partial(map_func, directory.uri, suffix, is_escaped), schema
    )
    return materialize(
        listing_df.withColumn("modified_at", col("modified_at").cast("timestamp_ntz")),
        "listing",
    )


def read_listed_files(listing_df: DataFrame) -> DataFrame:
    """Read the files listed by :func:`list_document_folder`, replacing ``uri`` with the raw ``content``."""
    cost_bytes = (
        listing_df.agg(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    metadata_columns = ["archivo_json", "modified_at", "size_bytes"]
    partitioned_df = listing_df.select(*metadata_columns, "uri").repartition(
        max(default_parallelism(listing_df), cost_bytes // ROW_GROUP_BYTES), "uri"
    )
    schema = listing_df.select(*metadata_columns).schema.add("content", "binary")
    return partitioned_df.mapInArrow(tasks.read_files, schema).withColumn(
        "content", col("content").cast("string")
    )


def read_document_folder(
    spark: SparkSession,
    folder: str,
    suffix: str = _JSON_SUFFIX,
    names: DataFrame | None = None,
) -> DataFrame:
    """Return ``archivo_json``, ``modified_at``, ``size_bytes`` and the raw ``content`` of each matching file."""
    return read_listed_files(list_document_folder(spark, folder, suffix, names))


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def stream_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each ``.json`` file visible to Spark's file source once, with the same columns as the batch reader."""
    file_name = _percent_decode(substring_index("_metadata.file_path", "/", -1))
    is_escaped = Folder(spark, folder).has(tasks.ESCAPED_NAMES_MARKER)
    return spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=f"*{_JSON_SUFFIX}"
    ).select(
        (_percent_decode(file_name) if is_escaped else file_name).alias("archivo_json"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("content"),
    )
