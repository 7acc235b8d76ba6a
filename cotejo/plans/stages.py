"""Validation stages over the tables of a lakehouse, used as building blocks for queries and jobs.

``files`` defaults to all published files. Any extra columns on it are propagated to every field.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, isnotnull, lit, when

from cotejo import vocabulary as words
from cotejo.functions.compare import compare_texts
from cotejo.functions.text import Text, normalize_download_id
from cotejo.layout import LOAD_TIME
from cotejo.operators import documents, gold, mapping, melt, silver, tracing
from cotejo.operators.ordering import number_rows
from cotejo.operators.relational import Tables, with_sequential_columns
from cotejo.scaling import (
    is_skewed,
    should_prefilter,
    join_summary,
    repartition_if_small,
)
from cotejo.sources.lakehouse import Lakehouse
from cotejo.storage import materialize

# Column listing the runs that reference a file.
RUNS = "_runs"


def published(lake: Lakehouse, files: DataFrame | None = None) -> DataFrame:
    """Return the files partitioned for parallel parsing. Those with ``RUNS`` were repartitioned when it was added."""
    files = lake.contents if files is None else files
    return files if RUNS in files.columns else repartition_if_small(files)


def file_numbers(lake: Lakehouse) -> DataFrame:
    """Return each ``archivo_json`` with ``numero_json``, its rank by name among all published files."""
    return number_rows(
        lake.listing.select("archivo_json"), "archivo_json", "numero_json"
    )


def records(lake: Lakehouse, files: DataFrame | None = None) -> DataFrame:
    return melt.extract_lookup_records(published(lake, files), lake.pivot_keys)


def fields(lake: Lakehouse) -> DataFrame:
    return melt.to_fields(records(lake))


def plain_fields(lake: Lakehouse) -> DataFrame:
    """Return one row per field, without the pivot or operation number."""
    return melt.to_fields(melt.extract_plain_records(published(lake)))


def period_fields(lake: Lakehouse) -> DataFrame:
    """Return declaration-level fields, excluding item-level fields."""
    return melt.to_fields(melt.extract_period_records(published(lake)))


def targets(lake: Lakehouse) -> DataFrame:
    return mapping.dictionary_targets(lake.dictionary, lake.layout.database)


def mapped_fields(lake: Lakehouse) -> DataFrame:
    return mapping.select_mapped_fields(fields(lake), targets(lake))


def gold_lookup(
    lake: Lakehouse, with_ids: bool = False, tables: Tables | None = None
) -> gold.GoldLookup:
    lake.open_lookup_inputs()
    return gold.GoldLookup(
        targets(lake), lake.pivot_keys, tables or lake.gold, with_ids
    )


def validate_fields(
    lake: Lakehouse,
    files: DataFrame | None = None,
    with_ids: bool = False,
    selective: bool = False,
) -> DataFrame:
    """Look up every field in gold and add the verdict ``estado`` where a value was found.

    Set ``selective`` when passing a subset of the files. They are then parsed a second time, so that only the gold
    rows for their declarations are indexed.
    """
    tables = None
    if selective:
        concepts_df = documents.split_concepts(
            published(lake, files), "struct<IdDeclaracion: string>"
        )
        declarations_df = concepts_df.select(
            explode("concept.Periodos.IdDeclaracion").alias("iddeclaracion")
        )
        tables = gold.filter_by_declarations(lake.gold, declarations_df)
    lookup = gold_lookup(lake, with_ids, tables)
    return validate_records(records(lake, files), lookup)


def validate_records(requests: DataFrame, lookup: gold.GoldLookup) -> DataFrame:
    verdict = when(
        col("status") == words.FOUND, compare_texts("valor_json", "valor_oro")
    )
    return with_sequential_columns(lookup.answer(requests), {"estado": verdict})


def gold_lookups(lake: Lakehouse, with_ids: bool = False) -> DataFrame:
    return validate_fields(lake, with_ids=with_ids).filter(isnotnull("tabla_real"))


def comparisons(lake: Lakehouse) -> DataFrame:
    return validate_fields(lake).filter(col("status") == words.FOUND)


def differences(lake: Lakehouse) -> DataFrame:
    return validate_fields(lake).filter(col("estado") == words.DIFFERENT)


def flatten_silver_table(
    lake: Lakehouse, name: str, requests: DataFrame | None = None
) -> DataFrame:
    """Flatten a silver table, optionally filtered to the downloads in ``requests``."""
    spec = lake.silver_spec(name)
    table = lake.table(name)
    df = table if requests is None else silver.filter_by_downloads(table, requests)
    is_shuffled = requests is not None and should_prefilter(table)
    df = repartition_if_small(df) if spec.json_columns and not is_shuffled else df
    return silver.flatten_table(df, spec, lake.undeclared_members(name))


def flatten_silver_tables(
    lake: Lakehouse, requests: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Flatten every silver table that has the lookup key columns."""
    return {
        name: flatten_silver_table(lake, name, requests)
        for name, table in lake.silver.items()
        if silver.has_keys(table)
    }


def tables_without_form_type(lake: Lakehouse, tables: Tables) -> list[str]:
    """Return the names of the silver tables whose rows apply to every concept."""
    return [
        name
        for name, table in tables.items()
        if not (
            lake.silver_spec(name).by_form_type and silver.FORM_TYPE in table.columns
        )
    ]


def declaration_downloads(
    lake: Lakehouse, mapped_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``id_norm``, the silver download that gold was built from, per ``scope`` and ``iddeclaracion``."""
    execution_ids_df = gold.resolve_execution_ids(mapped_df, lake.gold, scope)
    return execution_ids_df.select(
        *scope,
        "iddeclaracion",
        normalize_download_id("idejecucionnpsi").alias("id_norm"),
    )


def silver_requests(lake: Lakehouse) -> DataFrame:
    """Return the downloads and nested silver columns that the published fields are sourced from."""
    required_columns = (
        "iddeclaracion",
        "rfc",
        "numerooperacion",
        "tipo_registro",
        "tabla_real",
        "tabla_origen",
        "campo_anidado",
    )
    mapped_df = materialize(
        mapped_fields(lake).select(*required_columns).distinct(), "requests"
    )
    return silver.nested_requests(
        join_summary(
            mapped_df, declaration_downloads(lake, mapped_df), ["iddeclaracion"]
        )
    )


class SilverLineage:
    """Traces the lineage of the fields in ``files`` back to silver.

    A declaration's download and a pivot key's column depend on all fields, so they are resolved before any
    lookup. For this, the documents are parsed once and materialized as ``parsed``; ``records`` adds their downloads.

    ``per_run`` repeats rows for each ``id_ejecucion`` that references their file. If it is given, downloads and pivot
    columns are resolved per run, using only that run's files.
    """

    def __init__(
        self,
        lake: Lakehouse,
        files: DataFrame | None = None,
        per_run: Callable[[DataFrame], DataFrame] | None = None,
    ):
        lake.open_lookup_inputs()
        self._lake = lake
        self._scope = ["id_ejecucion"] if per_run else []
        self._targets = targets(lake).filter(isnotnull("tabla_real"))
        parsed_df = melt.pack_records(records(lake, files))
        self.parsed = materialize(
            per_run(parsed_df) if per_run else parsed_df, "records", dense=True
        )
        self._mapped = mapping.select_mapped_fields(
            melt.to_fields(self.parsed), self._targets
        )
        downloads_df = materialize(
            declaration_downloads(lake, self._mapped, self._scope), "downloads"
        )
        self.records = self.parsed.join(
            downloads_df, [*self._scope, "iddeclaracion"], "left"
        )

    @cached_property
    def requests(self) -> DataFrame:
        """The distinct downloads and concepts referenced by the records, materialized once for all silver tables."""
        return materialize(
            self.records.select(*silver.REQUEST_KEY, "id_concepto").distinct(),
            "requests",
        )

    def _has_hot(self, *keys: str) -> bool:
        return is_skewed(self.parsed, keys, melt.estimate_packed_bytes())

    def _attach(
        self,
        df: DataFrame,
        requests: DataFrame,
        flat_tables: Tables,
        column: Text = "campo_origen",
        may_be_hot: bool = True,
    ) -> tuple[tracing.SilverLookup, DataFrame]:
        form_agnostic_tables = tables_without_form_type(self._lake, flat_tables)
        tables = {
            name: tracing.with_concepts(flat_df, requests, name in form_agnostic_tables)
            for name, flat_df in flat_tables.items()
        }
        lookup = tracing.SilverLookup(
            tables, self._targets, self._lake.pivot_keys, column
        )
        translations_df = tracing.pivot_translations(
            self._mapped, flat_tables, self._scope
        )
        return lookup, lookup.attach(df, translations_df, self._scope, may_be_hot)

    def _attach_to_records(
        self, flat_tables: Tables | None
    ) -> tuple[tracing.SilverLookup, DataFrame]:
        flat_tables = (
            flatten_silver_tables(self._lake, self.requests)
            if flat_tables is None
            else flat_tables
        )
        has_skew = self._has_hot("rfc", "numerooperacion", "id_concepto")
        return self._attach(
            self.records, self.requests, flat_tables, may_be_hot=has_skew
        )

    def in_silver(self, flat_tables: Tables | None = None) -> DataFrame:
        """Look up the mapped fields in silver."""
        lookup, joined_df = self._attach_to_records(flat_tables)
        return lookup.read(
            mapping.select_mapped_fields(
                melt.to_fields(joined_df), lookup.resolve(self._targets)
            )
        )

    def in_both_layers(
        self,
        flat_tables: Tables | None = None,
        with_ids: bool = False,
        selective: bool = False,
    ) -> DataFrame:
        """Look up the mapped fields in silver and gold. See :func:`validate_fields` for ``selective``."""
        lake = self._lake
        silver_layer_lookup, joined_df = self._attach_to_records(flat_tables)
        tables = (
            gold.filter_by_declarations(lake.gold, self.records)
            if selective
            else lake.gold
        )
        gold_layer_lookup = gold.GoldLookup(
            silver_layer_lookup.resolve(self._targets),
            lake.pivot_keys,
            tables,
            with_ids,
        )
        with_gold_df = gold_layer_lookup.answer(
            joined_df, may_be_hot=self._has_hot(*gold.DECLARATION_KEY)
        )
        return silver_layer_lookup.read(with_gold_df.filter(isnotnull("tabla_real")))

    def newest_values(self, fields_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the value from the latest silver row for each group of mapped fields, across all downloads."""
        lake, any_download = self._lake, lit("")
        fields_df = fields_df.withColumn("id_norm", any_download)
        tables = {}
        for name, table in lake.silver.items():
            if silver.has_keys(table) and LOAD_TIME in table.columns:
                filtered_df = silver.filter_by_downloads(
                    table.withColumn("id_ejecucion", any_download), fields_df
                )
                flat_df = silver.flatten_table(
                    filtered_df, lake.silver_spec(name), lake.undeclared_members(name)
                )
                tables[name] = tracing.offer_newest_values(flat_df)
        lookup, joined_df = self._attach(
            fields_df,
            fields_df,
            tables,
            concat(lit(tracing.NEWEST_PREFIX), "campo_origen"),
        )
        return tracing.read_newest_value(lookup.read(lookup.resolve(joined_df)), by)

    def first_values(self) -> DataFrame:
        """Return the matching row's first populated column for the few fields whose silver column doesn't exist."""
        lake = self._lake
        error = mapping.target_error(
            "tabla_origen", "campo_origen", flatten_silver_tables(lake)
        )
        invalid_targets_df = self._targets.filter(
            mapping.has_origin() & (error == words.COLUMN_NOT_FOUND)
        )
        fields_df = materialize(
            mapping.select_mapped_fields(
                melt.to_fields(self.records), invalid_targets_df
            ),
            "fallbacks",
        )
        tables = {
            name: tracing.offer_first_value(df)
            for name, df in flatten_silver_tables(lake, fields_df).items()
        }
        lookup, joined_df = self._attach(
            fields_df, fields_df, tables, lit(tracing.FIRST_VALUE)
        )
        return tracing.read_first_value(lookup.read(lookup.resolve(joined_df)))
