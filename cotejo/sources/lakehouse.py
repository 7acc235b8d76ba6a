"""Load reconciliation input tables by name from a Parquet folder or the catalog."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from copy import copy
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial
from os import PathLike

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    inline,
    isnull,
    lit,
    lower,
    struct,
)

from cotejo.errors import MissingTableError, require_columns
from cotejo.functions.literals import timestamp
from cotejo.functions.text import column_text
from cotejo.layout import (
    GOLD_EXECUTION_IDS,
    GOLD_KEY,
    LOAD_TIME,
    SILVER_KEY,
    Layout,
    SilverTable,
)
from cotejo.operators.mapping import with_gold_target
from cotejo.operators.members import Member, find_members
from cotejo.scaling import run_concurrently, keep_matching
from cotejo.sources.dictionary import dictionary_entries, read_dictionary_csv
from cotejo.sources.documents import list_document_folder, read_listed_files
from cotejo.storage import Folder

log = logging.getLogger(__name__)

# Every query accepts either a layout or the path to a folder of Parquet tables in the default layout.
Source = Layout | str | PathLike

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
_EPOCH = datetime(1970, 1, 1)
_ID_COLUMNS = (
    "rfc",
    "identificadordeclaracion",
    *GOLD_EXECUTION_IDS,
    *SILVER_KEY,
    "tipoformulario",
)


def _with_canonical_names(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    renames = {
        alias: canonical
        for canonical, alias in aliases.items()
        if canonical not in df.columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def _normalize_columns(df: DataFrame, key_aliases: Mapping[str, str]) -> DataFrame:
    """Apply lowercase canonical column names and cast ID columns to strings to match the documents."""
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*map(str.lower, df.columns))
    df = _with_canonical_names(df, key_aliases)
    ids_to_cast = [
        name
        for name, spark_type in df.dtypes
        if name in _ID_COLUMNS and spark_type != "string"
    ]
    return (
        df.withColumns({name: column_text(name) for name in ids_to_cast})
        if ids_to_cast
        else df
    )


class Lakehouse:
    """Provides the inputs defined by a layout. Each is loaded on first access and then reused."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.layout = (
            source if isinstance(source, Layout) else Layout(folder=str(source))
        )
        self._opened: dict[str, DataFrame] = {}
        self._members: dict[str, dict[Member, bool]] = {}

    def table(self, name: str, is_silver: bool = False) -> DataFrame:
        """Return a table by name. ``is_silver`` is only needed for tables that aren't listed in the layout."""
        if name not in self._opened:
            is_silver = is_silver or self.layout.silver_table(name) is not None
            try:
                self._opened[name] = self._open(name, is_silver)
            except AnalysisException as error:
                if error.getCondition() in _NOT_FOUND_ERRORS:
                    raise MissingTableError(f"table {name} does not exist") from error
                raise
        return self._opened[name]

    def _path(self, name: str) -> str | None:
        return self.layout.table_paths.get(
            name, self.layout.folder and f"{self.layout.folder}/{name}.parquet"
        )

    def _catalog_name(self, name: str, is_silver: bool) -> str:
        return f"{(self.layout.silver_database if is_silver else None) or self.layout.database}.{name}"

    def _open(self, name: str, is_silver: bool) -> DataFrame:
        path = self._path(name)
        df = (
            self.spark.read.parquet(path)
            if path
            else self.spark.table(self._catalog_name(name, is_silver))
        )
        return _normalize_columns(df, self.layout.silver_key_names if is_silver else {})

    def _exists(self, name: str, is_silver: bool) -> bool:
        path = self._path(name)
        if path:
            return Folder(self.spark, path).has("")
        return self.spark.catalog.tableExists(self._catalog_name(name, is_silver))

    def find(self, name: str) -> DataFrame | None:
        """Return the table, or None if it doesn't exist. Other errors propagate."""
        try:
            return self.table(name)
        except MissingTableError as error:
            log.warning("%s", error)
            return None

    @cached_property
    def files(self) -> DataFrame:
        """The published files: ``archivo_json``, ``modified_at``, ``size_bytes`` and ``content``."""
        if self.layout.documents_folder is not None:
            return read_listed_files(self.listing)
        df = self.table(self.layout.files_table)
        size_expr = (
            "size_bytes" if "size_bytes" in df.columns else "octet_length(content)"
        )
        return df.selectExpr(
            "file_name AS archivo_json",
            "modified_at",
            f"bigint({size_expr}) AS size_bytes",
            "content",
        )

    @cached_property
    def listing(self) -> DataFrame:
        """The names, modification times and sizes of :attr:`files`. Listing a folder doesn't open its files."""
        if self.layout.documents_folder is not None:
            return list_document_folder(self.spark, self.layout.documents_folder)
        return self.files.drop("content")

    def files_named(self, names: DataFrame) -> DataFrame:
        """Return the :attr:`files` matching on ``archivo_json``, without listing the folder or opening other files."""
        if self.layout.documents_folder is None:
            return keep_matching(self.files, names.select("archivo_json"))
        # A cached listing may have been filtered, so it takes precedence over the folder contents.
        if "listing" in vars(self):
            return read_listed_files(
                keep_matching(self.listing, names.select("archivo_json"))
            )
        return read_listed_files(
            list_document_folder(self.spark, self.layout.documents_folder, names=names)
        )

    @property
    def contents(self) -> DataFrame:
        return self.files.select("archivo_json", "content")

    @property
    def file_times(self) -> DataFrame:
        return self.listing.select("archivo_json", "modified_at")

    @cached_property
    def manifest(self) -> DataFrame:
        manifest_df = self.table(self.layout.manifest_table)
        require_columns(
            manifest_df, ("id_ejecucion", "rfc", "ejercicio"), "the manifest"
        )
        return manifest_df

    @cached_property
    def dictionary(self) -> DataFrame:
        """The data dictionary entries for the gold database."""
        if self.layout.dictionary_csv is not None:
            raw_df = read_dictionary_csv(self.spark, self.layout.dictionary_csv)
        else:
            raw_df = self.table(self.layout.dictionary_table)
        return dictionary_entries(
            _with_canonical_names(raw_df, self.layout.dictionary_headers),
            self.layout.database,
        )

    @property
    def pivot_keys(self) -> DataFrame:
        return self.table(self.layout.pivot_table)

    @cached_property
    def _named_tables(self) -> dict[tuple[str, bool], list[str]]:
        """Existing tables referenced by the dictionary, as ``(name, as_origin)`` -> referenced nested columns."""
        target = struct(lower("tabla_real"), lit(False), lit(None).cast("string"))
        origin = struct(lower("tabla_origen"), lit(True), lower("campo_anidado"))
        ref = inline(array(target, origin)).alias("name", "as_origin", "nested")
        try:
            refs_df = with_gold_target(self.dictionary).select(ref)
        except MissingTableError:
            return {}
        tables_df = (
            refs_df.filter(col("name").rlike(r"^\w+\z"))
            .groupBy("name", "as_origin")
            .agg(collect_set("nested"))
        )
        return {
            ref[:2]: sorted(ref[2])
            for ref in sorted(tables_df.collect())
            if self._exists(*ref[:2])
        }

    @property
    def nested_columns(self) -> dict[str, list[str]]:
        """The nested columns referenced by the dictionary for each existing table."""
        return {
            name: columns
            for (name, _), columns in self._named_tables.items()
            if columns
        }

    def _added(self, is_silver: bool, keys: Iterable[str]) -> dict[str, DataFrame]:
        """Return a layer's tables that are in the dictionary but not the layout and have all ``keys`` columns."""
        configured = {
            table.name for table in (*self.layout.gold, *self.layout.silver)
        } | {self.layout.manifest_table}
        names = [
            name
            for name, as_origin in self._named_tables
            if as_origin == is_silver and name not in configured
        ]
        return {
            name: df
            for name in names
            if set(keys) <= set((df := self.table(name, is_silver)).columns)
        }

    @cached_property
    def _listed_gold(self) -> dict[str, DataFrame]:
        return self._existing(table.name for table in self.layout.gold)

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        """Existing gold tables by name. Dictionary-only tables with no load time column default to the epoch."""
        extra_tables = self._added(is_silver=False, keys=GOLD_KEY)
        without_load_time = {
            name: df for name, df in extra_tables.items() if LOAD_TIME not in df.columns
        }
        with_load_time = {
            name: df.withColumn(LOAD_TIME, timestamp(_EPOCH))
            for name, df in without_load_time.items()
        }
        return self._listed_gold | extra_tables | with_load_time

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        """Existing silver tables by name."""
        return (
            self._existing(table.name for table in self.layout.silver)
            | self.added_silver
        )

    @cached_property
    def added_silver(self) -> dict[str, DataFrame]:
        return self._added(is_silver=True, keys=SILVER_KEY)

    def silver_spec(self, name: str) -> SilverTable:
        """Return the layout's flattening spec for a silver table, adding dictionary-only JSON string columns."""
        spec = self.layout.silver_table(name) or SilverTable(name)
        dtypes = dict(self.table(name, is_silver=True).dtypes)
        string_columns = [
            column
            for column in self.nested_columns.get(name, ())
            if dtypes.get(column) == "string"
        ]
        extra_columns = {
            column: ""
            for column in string_columns
            if column not in spec.json_text_columns
        }
        return replace(spec, json_columns={**spec.json_columns, **extra_columns})

    def undeclared_members(self, name: str) -> dict[Member, bool]:
        """Scan all rows of a silver table to discover the members of JSON columns with no declared schema."""
        if name not in self._members:
            undeclared_columns = self.silver_spec(name).undeclared_columns
            self._members[name] = find_members(self.table(name), undeclared_columns)
        return self._members[name]

    def open_lookup_inputs(self) -> None:
        """Load all gold lookup inputs concurrently, since each table requires a round trip to storage."""
        run_concurrently(
            self.spark,
            partial(getattr, self),
            ("listing", "pivot_keys", "_named_tables", "_listed_gold"),
        )

    def as_of(self, cutoff: datetime) -> Lakehouse:
        """Return a copy that excludes files modified and gold rows loaded after ``cutoff``."""
        snapshot = copy(self)
        within_cutoff = isnull("modified_at") | (
            col("modified_at") <= timestamp(cutoff)
        )
        snapshot.files, snapshot.listing = self.files.filter(
            within_cutoff
        ), self.listing.filter(within_cutoff)
        snapshot.gold = {
            name: df.filter(col(LOAD_TIME) <= timestamp(cutoff))
            for name, df in self.gold.items()
        }
        return snapshot

    def with_files(self, files_df: DataFrame) -> Lakehouse:
        """Return a copy that uses ``files_df`` as its published files. The columns must match :attr:`files`."""
        lake = copy(self)
        lake.layout = replace(self.layout, documents_folder=None)
        lake.files, lake.listing = files_df, files_df.drop("content")
        return lake

    def _existing(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(names)
        tables = run_concurrently(self.spark, self.find, names)
        if all(df is None for df in tables):
            raise MissingTableError(f"none of these tables exists: {', '.join(names)}")
        return {name: df for name, df in zip(names, tables) if df is not None}
