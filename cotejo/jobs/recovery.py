"""Jobs that recover data a validation found missing: backfill gold from silver and rebuild documents from gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_format,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    lower,
    map_from_entries,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions import json
from cotejo.functions.text import (
    as_integer,
    lossless_cast_text,
    is_missing,
    quoted,
    trimmed,
)
from cotejo.layout import GOLD_KEY, LOAD_TIME
from cotejo.operators import documents, gold, manifest, mapping, melt
from cotejo.operators.relational import union_all, unpivot_text, with_sequential_columns
from cotejo.plans import stages
from cotejo.plans.completeness import find_stale_files
from cotejo.scaling import broadcast_if_small, run_concurrently, join_summary
from cotejo.sinks.files import write_documents
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import materialize, scratch_folder, write_table

_ROW_KEY = ("rfc", "ejercicio", "iddeclaracion", "clave_pivote", "valor_pivote")
_FILE = ("archivo_json", "rfc", "ejercicio")
_PERIOD = (*_FILE, "id_concepto", "iddeclaracion")
_FILLED, _REJECTED = "FILLED", "REJECTED"


def backfill_gold_from_silver(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Recover values for declarations and items missing from gold, using the latest silver download.

    A value is ``FILLED`` only if it casts to its gold column's type without rounding; otherwise its status is
    ``REJECTED``, ``EMPTY`` or ``NO_SOURCE``. Filled values are written to ``<folder>/staging/<gold table>`` with that
    table's schema, and rejected values to ``<folder>/quarantine``. The gold tables are not modified.
    """
    lake, folder = Lakehouse(spark, source), folder or scratch_folder(spark, "backfill")
    lineage = stages.SilverLineage(lake)
    misses = stages.validate_records(lineage.records, stages.gold_lookup(lake)).filter(
        col("status") == words.NOT_FOUND
    )
    # A declaration stored in gold under another taxpayer or year has a corrupt key; skip it to avoid a duplicate load.
    missing = gold.with_miss_cause(
        misses.dropna(subset=list(gold.DECLARATION_KEY)), lake.gold
    ).filter("cause != 'KEY'")
    targets = {
        "tabla": lower("tabla_real"),
        "gold_column": lower("campo_real"),
        "ejercicio": col("fiscal_year"),
    }
    keys = ["tabla", "gold_column", *_ROW_KEY]
    latest = lineage.newest_values(
        materialize(missing.withColumns(targets), "absent"), by=keys
    )

    value = col("value")
    dtypes = sorted(
        {dtype for table in lake.gold.values() for _, dtype in table.dtypes}
    )
    gold_value = coalesce(
        *(
            when(col("gold_type") == name, lossless_cast_text(value, name))
            for name in dtypes
        )
    )
    status = (
        when(~col("has_source"), "NO_SOURCE")
        .when(value.isNull(), "EMPTY")
        .when(isnull("valor_oro"), _REJECTED)
        .otherwise(_FILLED)
    )
    exprs = {
        "gold_type": mapping.lookup_column_type("tabla", "gold_column", lake.gold),
        "value": when(~is_missing("valor_silver"), trimmed("valor_silver")),
        "valor_oro": gold_value,
    }
    results = with_sequential_columns(latest, exprs).select(
        *keys, "valor_silver", "valor_oro", status.alias("status")
    )
    values = write_table(results, f"{folder}/values")

    filled = values.filter(col("status") == _FILLED)
    outputs = {
        f"staging/{name}": _to_gold_rows(
            lake.gold[name], filled.filter(col("tabla") == name)
        )
        for name in lake.gold
    }
    outputs["quarantine"] = values.filter(col("status") == _REJECTED)
    run_concurrently(
        spark, lambda name: write_table(outputs[name], f"{folder}/{name}"), outputs
    )
    return values


def _to_gold_rows(table: DataFrame, values: DataFrame) -> DataFrame:
    """Pivot values on ``gold_column`` into one gold row per declaration or item, with the load time set to now."""
    pivot_column = lower(melt.canonical_key(col("clave_pivote")))
    overrides = {**dict(zip(GOLD_KEY, map(col, _ROW_KEY))), LOAD_TIME: localtimestamp()}

    def build_column(name: str) -> Column:
        return overrides.get(
            name,
            coalesce(
                when(pivot_column == name, col("valor_pivote")), col("cells")[name]
            ),
        )

    value_map = map_from_entries(collect_list(struct("gold_column", "valor_oro")))
    rows = values.groupBy(*_ROW_KEY).agg(value_map.alias("cells"))
    return rows.select(
        *(
            build_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in table.schema
        )
    )


def _find_files_to_rebuild(lake: Lakehouse) -> DataFrame:
    """Return the files in the manifest that are missing, contain no document or are older than their gold rows."""
    readable = stages.published(lake).filter(
        exists(melt.documents(documents.SKIPPED_PERIOD_SCHEMA), isnotnull)
    )
    valid_files = readable.select("archivo_json").join(
        find_stale_files(lake), "archivo_json", "left_anti"
    )
    return (
        manifest.naming_rows(lake.manifest)
        .select(*_FILE)
        .distinct()
        .join(valid_files, "archivo_json", "left_anti")
    )


def _gold_values(lake: Lakehouse, table_name: str, periods: DataFrame) -> DataFrame:
    """Unpivot a gold table's rows for each period, adding the array name and pivot value for item-level tables."""
    table = lake.gold[table_name]
    keyed = table.select(
        struct(*map(quoted, GOLD_KEY))
        .cast(periods.schema["key"].dataType)
        .alias("_key"),
        "*",
    )
    periods_by_key = periods.groupBy(col("key").alias("_key")).agg(
        collect_list(struct("*")).alias("_periods")
    )
    rows = join_summary(keyed, periods_by_key, ["_key"], "inner", may_be_small=True)
    rows = rows.withColumn("_period", explode("_periods"))
    pivot_keys = next(
        (spec.pivot_keys for spec in lake.layout.gold if spec.name == table_name), ()
    )
    item = struct(lit(None), lit(None))
    if pivot_keys:
        arrays = lake.pivot_keys.select(
            as_integer("id_concepto"), "nombre_array", "clave_pivote"
        ).distinct()
        arrays = broadcast_if_small(
            arrays.toDF("_concept", "_array", "_pivot"), lake.pivot_keys
        )
        pivot_value = mapping.lookup_column_value(
            lower(melt.canonical_key(col("_pivot"))), table
        )
        rows = rows.join(arrays, col("_period.concept") == col("_concept")).filter(
            pivot_value.isNotNull()
        )
        item = struct("_array", pivot_value)
    item = item.cast("struct<nombre_array: string, valor_pivote: string>").alias("item")
    unpivoted = unpivot_text(
        rows,
        ["_period.*", item, LOAD_TIME, lit(table_name).alias("tabla")],
        table.columns,
    )
    return unpivoted.filter(isnotnull("value"))


def _fields_from_gold(lake: Lakehouse, periods: DataFrame) -> DataFrame:
    """Return the latest non-null value of each period's fields, breaking ties by the smallest value."""
    field_name = col("campo_sat")
    is_payment_status = field_name == words.PAYMENT_STATUS_KEY
    entries = (
        stages.targets(lake)
        .filter(is_payment_status | field_name.startswith(words.KEY_PREFIX))
        .select(
            "concept",
            lower("tabla_real").alias("tabla"),
            lower("campo_real").alias("column_name"),
            regexp_replace(field_name, f"^{words.KEY_PREFIX}", "").alias("clave"),
            when(is_payment_status, words.FROM_PAYMENT_STATUS)
            .otherwise(words.FROM_FIELD_LIST)
            .alias("own_origin"),
        )
    )
    negated_load_time = lit("1970-01-01").cast("timestamp_ntz") - col(LOAD_TIME)
    return (
        union_all(_gold_values(lake, table_name, periods) for table_name in lake.gold)
        .join(
            broadcast_if_small(entries.distinct(), lake.dictionary),
            ["concept", "tabla", "column_name"],
        )
        .withColumn("origen_campo", coalesce("item.nombre_array", "own_origin"))
        .groupBy(*_PERIOD, "origen_campo", "item.valor_pivote", "clave")
        .agg(F.min(struct(negated_load_time, "value"))["value"].alias("valor_json"))
    )


def _assemble_documents(
    files: DataFrame, periods: DataFrame, fields: DataFrame
) -> DataFrame:
    """Build each file's JSON ``content`` level by level, so each group aggregates only one element's children."""

    def collect_json_array(text: Column) -> Column:
        return json.array_text(sort_array(collect_list(text)))

    origin = col("origen_campo")
    entry = to_json(expr("struct(clave AS Clave, valor_json AS Valor)"))
    field_groups = fields.groupBy(*_PERIOD, origin, "valor_pivote").agg(
        collect_json_array(entry).alias("entries"), F.min("valor_json").alias("scalar")
    )
    field_list = json.member_text(lit(melt.FIELD_LIST), col("entries"))
    member = (
        when(origin == words.FROM_FIELD_LIST, F.min(field_list))
        .when(
            origin == words.FROM_PAYMENT_STATUS,
            json.string_member(words.PAYMENT_STATUS_KEY, F.min("scalar")),
        )
        .otherwise(
            json.member_text(origin, collect_json_array(json.object_text(field_list)))
        )
    )
    members = union_all(
        [
            periods.select(*_PERIOD),
            field_groups.groupBy(*_PERIOD, origin).agg(member.alias("member")),
        ]
    )
    declaration = json.string_member("IdDeclaracion", "iddeclaracion")
    period_json = json.object_text(declaration, sort_array(collect_list("member")))
    year = json.string_member("Ejercicio", col("ejercicio").cast("string"))
    concept_json = json.object_text(
        json.string_member("Id", "id_concepto"),
        year,
        json.member_text(lit("Periodos"), collect_json_array(col("period"))),
    )
    serialized_periods = members.groupBy(*_PERIOD).agg(period_json.alias("period"))
    serialized_concepts = serialized_periods.groupBy(*_FILE, "id_concepto").agg(
        concept_json.alias("form")
    )
    document_json = json.object_text(
        json.string_member("RFC", "rfc"),
        year,
        json.string_member(
            "FechaActualizacion", date_format(localtimestamp(), "yyyy-MM-dd'T'HH:mm:ss")
        ),
        json.member_text(lit("Conceptos"), collect_json_array(col("form"))),
    )
    return (
        union_all([files, serialized_concepts])
        .groupBy(*_FILE)
        .agg(document_json.alias("content"))
    )


def rebuild_documents_from_gold(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Rebuild missing, unreadable and stale files from gold, and return the fields written.

    Each file gets one period per declaration listed for it in the manifest. The rebuilt files are written to a new
    ``folder``; the published files are not modified.
    """
    lake = Lakehouse(spark, source)
    files = materialize(_find_files_to_rebuild(lake), "damaged")
    manifest_entries = lake.manifest.dropna(subset=["concepto", *GOLD_KEY]).select(
        manifest.file_name().alias("archivo_json"),
        col("concepto").alias("id_concepto"),
        col("identificadordeclaracion").alias("iddeclaracion"),
        as_integer("concepto").alias("concept"),
        struct(*GOLD_KEY).alias("key"),
    )
    periods = materialize(
        manifest_entries.join(files, "archivo_json").distinct(), "periods"
    )
    fields = materialize(_fields_from_gold(lake, periods), "fields")
    write_documents(
        _assemble_documents(files, periods, fields),
        folder or scratch_folder(spark, "rebuilt-files"),
    )
    key_columns = (
        "archivo_json",
        "id_concepto",
        "iddeclaracion",
        "origen_campo",
        "valor_pivote",
        "clave",
    )
    return fields.select(
        *key_columns, "rfc", col("ejercicio").cast("string"), "valor_json"
    )
