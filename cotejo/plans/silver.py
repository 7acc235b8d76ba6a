"""Queries that flatten silver tables and trace the lineage of published fields back to them."""

from __future__ import annotations

import logging
from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    lower,
    sort_array,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions import json
from cotejo.functions.compare import values_match
from cotejo.functions.literals import index_in
from cotejo.functions.text import (
    as_integer,
    cleaned,
    column_text,
    normalize_download_id,
    quoted,
    text_array,
)
from cotejo.operators import gold, members, reports, silver, tracing
from cotejo.operators.agreement import count_verdicts
from cotejo.operators.relational import (
    create_small_table,
    union_all,
    unpivot_text,
    with_sequential_columns,
)
from cotejo.operators.totals import field_and_declaration_counts
from cotejo.plans import stages
from cotejo.scaling import broadcast_if_small, run_concurrently, repartition_if_small
from cotejo.sources.lakehouse import Lakehouse, Source
from cotejo.storage import scratch_folder, write_table

log = logging.getLogger(__name__)


def flatten_silver_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the tax returns to one row each, with a string column per declared member of their two JSON columns.

    The forms gain members over time, so all rows are scanned for schema drift. The view ``wide_silver_returns`` gets an
    extra column for each new member, and for each array as a JSON string. These never affect the returned schema.
    """
    lake = Lakehouse(spark, source)
    table = lake.table("silver_returns")
    spec = lake.layout.silver_table("silver_returns")
    schemas = silver.declared_json_schemas(spec)
    declared = {
        leaf
        for name in schemas
        for leaf, _ in members.iter_leaves(members.Member(name, ()), schemas[name])
    }
    discovered = members.find_members(table, spec.json_columns, numbered=False)
    arrays = {
        member._replace(path=member.path[:-1])
        for member in discovered
        if member.path[-1:] == (members.ELEMENT,)
    }
    populated = arrays.union(
        member for member, is_scalar in discovered.items() if is_scalar
    )
    undeclared = [
        member for member in populated - declared if members.ELEMENT not in member.path
    ]

    repartitioned_df = repartition_if_small(table)
    flat_df = silver.flatten_table(repartitioned_df, spec).drop(
        *spec.json_columns.keys() - schemas.keys()
    )
    aliases = members.assign_column_names(
        undeclared,
        list(spec.json_columns),
        [*table.columns, *flat_df.columns],
        named=declared,
    )
    wide_df = flat_df
    if aliases:
        log.warning(
            "%s has members that the layout lacks: %s",
            spec.name,
            ", ".join(aliases.values()),
        )
        extra_columns = (
            json.cast_variant(members.value_at(member), "string").alias(name)
            for member, name in aliases.items()
        )
        ordered_columns = map(quoted, [*flat_df.columns, *aliases.values()])
        wide_df = silver.flatten_table(
            repartitioned_df.select("*", *extra_columns), spec
        ).select(*ordered_columns)
    wide_df.createOrReplaceTempView(f"wide_{spec.name}")
    return wide_df.drop(
        *(name for member, name in aliases.items() if member.column in schemas)
    )


def _flatten_by_layout(lake: Lakehouse, name: str) -> DataFrame:
    """Flatten a full silver table using only the layout, so that dictionary edits can't change its schema."""
    table = lake.table(name)
    spec = lake.layout.silver_table(name)
    discovered = members.find_members(table, spec.undeclared_columns)
    return silver.flatten_table(
        repartition_if_small(table) if spec.json_columns else table, spec, discovered
    )


def flatten_silver_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the loss carryforwards to one row per numbered member, ``fila1`` to ``filaN``."""
    return _flatten_by_layout(Lakehouse(spark, source), "silver_losses")


def flatten_silver_incentives(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the annexes to one row per combination of incentive, application and foreign payment."""
    return _flatten_by_layout(Lakehouse(spark, source), "silver_incentives")


def flatten_silver_taxpayers(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the taxpayers to one row per tax regime and obligation, with the address expanded into columns."""
    return _flatten_by_layout(Lakehouse(spark, source), "silver_taxpayers")


def flatten_unknown_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten all silver tables, inferring which columns hold JSON and what their schemas are.

    No value is lost: a string that is not a JSON object or array is kept in ``<column>_text``. The tables are tagged
    with ``source_table`` and unioned, and columns with conflicting types are cast to string.
    """
    tables = Lakehouse(spark, source).silver

    def tag_and_flatten(name: str) -> DataFrame:
        return members.flatten_all_columns(
            tables[name].select(lit(name).alias("source_table"), "*")
        )

    flat_tables = run_concurrently(spark, tag_and_flatten, tables)
    column_types = {column for flat_df in flat_tables for column in flat_df.dtypes}
    type_conflicts = {
        name
        for name, n_types in Counter(name for name, _ in column_types).items()
        if n_types > 1
    }
    return union_all(
        df.withColumns(
            {name: column_text(name) for name in type_conflicts & set(df.columns)}
        )
        for df in flat_tables
    )


def flatten_dictionary_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten the nested columns listed in the dictionary, and return row, non-null and distinct counts per new column.

    Members are discovered by scanning all rows. Each table is registered, along with its other columns, as the view
    ``unnested_<table>``. A string that is not a JSON object is treated as null. Missing tables and columns are skipped.
    """
    lake = Lakehouse(spark, source)
    path_schema = "tabla string, campo_anidado string, path string, column_name string"

    def flatten_and_profile(name: str) -> list[DataFrame]:
        table = lake.table(name, is_silver=True)
        columns = [
            column for column in lake.nested_columns[name] if column in table.columns
        ]
        if not columns:
            return []
        flat_df, aliases = members.flatten_members(
            repartition_if_small(table), members.find_members(table, columns), columns
        )
        flat_df.createOrReplaceTempView(f"unnested_{name}")
        stats_df = (
            unpivot_text(flat_df, [], list(aliases.values()))
            .groupBy("column_name", "value")
            .count()
            .groupBy("column_name")
            .agg(
                F.sum("count").alias("n_rows"),
                expr("sum(if(value IS NULL, 0, count)) AS n_filled"),
                count("value").alias("n_distinct"),
            )
        )
        paths = [
            (name, member.column, member.spelling, column)
            for member, column in aliases.items()
        ]
        return [
            create_small_table(spark, paths, path_schema).join(stats_df, "column_name")
        ]

    empty_df = create_small_table(
        spark, [], f"{path_schema}, n_rows bigint, n_filled bigint, n_distinct bigint"
    )
    return union_all(
        chain(
            [empty_df],
            *run_concurrently(spark, flatten_and_profile, lake.nested_columns),
        )
    )


def translate_pivot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Map each pivot key in the documents to its silver column, if that column exists."""
    lake = Lakehouse(spark, source)
    return tracing.pivot_translations(
        stages.mapped_fields(lake), stages.flatten_silver_tables(lake)
    )


def silver_work_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize what validation needs per silver table: nested columns and download, taxpayer and operation counts."""
    return (
        stages.silver_requests(Lakehouse(spark, source))
        .groupBy("tabla", *silver.REQUEST_KEY)
        .agg(sort_array(collect_set("json_col")).alias("json_cols"))
        .groupBy("tabla")
        .agg(
            array_join(
                sort_array(array_distinct(flatten(collect_set("json_cols")))), ","
            ).alias("json_cols"),
            count_distinct("id_norm").alias("n_ids"),
            count_distinct("rfc").alias("n_rfcs"),
            count_distinct("numerooperacion").alias("n_operations"),
            count("*").alias("n_keys"),
        )
    )


def silver_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the silver value of every mapped field by operation, download, form type and pivot."""
    lineage_df = stages.SilverLineage(Lakehouse(spark, source)).in_silver()
    return lineage_df.select(
        "archivo_json",
        "rfc",
        "ejercicio",
        "id_concepto",
        "iddeclaracion",
        "numerooperacion",
        "id_norm",
        "clave",
        "clave_pivote",
        "valor_pivote",
        "tabla_origen",
        "campo_origen",
        "valor_json",
        "valor_silver",
        col("silver_status").alias("status"),
    )


def not_found_in_silver(spark: SparkSession, source: Source) -> DataFrame:
    """Return the declarations and items missing from a silver table, with the affected field count and the cause.

    The cause indicates who has to act: ``INCOMPLETE_KEY`` if the document or gold lacks part of the lookup key,
    otherwise the first of ``OPERATION``, ``DOWNLOAD``, ``FORM_TYPE`` and ``PIVOT`` with no matching row in the table.
    """
    lake = Lakehouse(spark, source)
    request_columns = (
        "archivo_json",
        "iddeclaracion",
        *silver.REQUEST_KEY,
        "id_concepto",
        "valor_pivote",
    )
    unmatched_df = (
        stages.SilverLineage(lake)
        .in_silver()
        .filter(col("silver_status") == words.NOT_FOUND)
        .groupBy(*request_columns, lower("tabla_origen").alias("tabla_origen"))
        .agg(count("*").alias("n_fields"))
    )
    tables = {
        name: table for name, table in lake.silver.items() if silver.has_keys(table)
    }
    return tracing.with_miss_cause(
        unmatched_df, tables, stages.tables_without_form_type(lake, tables)
    )


def silver_audit_statements(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Generate SQL for an auditor to reproduce each silver lookup that failed or doesn't match the document.

    The statements select from ``flat_<table>``. Those tables cover the downloads of all published files, and are
    written to ``folder`` under the same names and registered as views.
    """
    lake, folder = Lakehouse(spark, source), folder or scratch_folder(spark, "flat")
    lineage = stages.SilverLineage(lake)
    flat_tables = stages.flatten_silver_tables(lake, lineage.requests)

    def write_and_register(name: str) -> DataFrame:
        stored_df = write_table(
            flat_tables[name], f"{folder}/{silver.VIEW_PREFIX}{name}"
        )
        stored_df.createOrReplaceTempView(silver.VIEW_PREFIX + name)
        return stored_df

    stored_tables = dict(
        zip(flat_tables, run_concurrently(spark, write_and_register, flat_tables))
    )
    status = col("silver_status")
    statement = tracing.audit_statement(
        stages.tables_without_form_type(lake, lake.silver)
    )
    lineage_df = lineage.in_silver(stored_tables).filter(status != words.NO_ORIGIN)
    return (
        with_sequential_columns(
            lineage_df,
            {"upstream": cleaned("valor_silver"), "published": cleaned("valor_json")},
        )
        .filter((status != words.FOUND) | ~values_match("upstream", "published"))
        .groupBy(statement.alias("statement"), status.alias("status"))
        .agg(count("*").alias("n_fields"))
    )


def silver_first_value_fallback(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching row's first populated column for fields mapped to a nonexistent silver column."""
    fallback_df = stages.SilverLineage(Lakehouse(spark, source)).first_values()
    return fallback_df.select(
        "archivo_json",
        "iddeclaracion",
        "clave",
        "valor_pivote",
        "tabla_origen",
        "campo_origen",
        "fallback_column",
        "valor",
    )


def three_way_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each mapped field's silver, gold and published values side by side."""
    return reports.three_way_values(
        stages.SilverLineage(Lakehouse(spark, source)).in_both_layers(with_ids=True)
    )


def verdicts_by_path(spark: SparkSession, source: Source) -> DataFrame:
    """Count fields and declarations per mapping and verdict pair. Useful for testing a dictionary edit."""
    comparison_df = reports.three_way(
        stages.SilverLineage(Lakehouse(spark, source)).in_both_layers(with_ids=True)
    )
    path_columns = ("ruta_json_precarga", "ruta_oro_precarga", "ruta_silver_descarga")
    return field_and_declaration_counts(
        comparison_df, [*path_columns, "estado_oro", "estado_json"]
    )


def fault_layer_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields whose values differ across layers, with the layer that disagrees with the other two."""
    lineage_df = stages.SilverLineage(Lakehouse(spark, source)).in_both_layers()
    id_columns = (
        "archivo_json",
        "rfc",
        "iddeclaracion",
        "id_concepto",
        "clave",
        "valor_pivote",
    )
    layer_columns = {
        words.SILVER_LAYER: "valor_silver",
        words.GOLD_LAYER: "valor_oro",
        words.JSON_LAYER: "valor_json",
    }
    mismatched_df = lineage_df.filter(
        (col("status") == words.FOUND) & (col("silver_status") == words.FOUND)
    ).filter("NOT (valor_silver <=> valor_oro AND valor_oro <=> valor_json)")
    cleaned_df = with_sequential_columns(
        mismatched_df,
        {layer: cleaned(column) for layer, column in layer_columns.items()},
    )
    # A layer is a candidate outlier if the other two match. Three candidates means that all layers match.
    candidate_layers = concat_ws(
        " ",
        *(
            when(
                values_match(*(other for other in layer_columns if other != layer)),
                layer,
            )
            for layer in layer_columns
        ),
    )
    return (
        with_sequential_columns(cleaned_df, {"suspects": candidate_layers})
        .filter(col("suspects") != " ".join(layer_columns))
        .select(
            *id_columns,
            *(col(layer).alias(column) for layer, column in layer_columns.items()),
            when(col("suspects").isin(*layer_columns), col("suspects"))
            .otherwise("UNCLEAR")
            .alias("odd_layer"),
        )
    )


def silver_vs_gold_direct(
    spark: SparkSession,
    source: Source,
    gold_table: str = "gold_returns",
    silver_table: str = "silver_returns",
) -> DataFrame:
    """Reconcile gold against the silver download it was built from, per concept and pair of mapped columns.

    No documents are required, so this can run before anything is published.
    """
    lake = Lakehouse(spark, source)
    operation = column_text(gold.key_column(words.OPERATION_KEY))
    gold_df = lake.table(gold_table)
    keyed_gold_df = gold_df.withColumns(
        {
            "numerooperacion": operation,
            "id_norm": normalize_download_id("idejecucionnpsi"),
        }
    )
    silver_df = stages.flatten_silver_table(lake, silver_table, requests=keyed_gold_df)
    keyed_silver_df = silver_df.withColumns(
        {"rfc": col("rfcdeclarante"), "concept": as_integer(silver.FORM_TYPE)}
    )

    rules_df = (
        lake.dictionary.filter(
            (lower("nombre_tabla") == gold_table)
            & (lower("tabla_origen") == silver_table)
        )
        .select("id_diccionario", lower("nombre_columna"), lower("campo_origen"))
        .toDF("concept", "gold_column", "silver_column")
        .filter(
            col("gold_column").isin(gold_df.columns)
            & col("silver_column").isin(silver_df.columns)
        )
    )
    gold_columns, silver_columns = rules_df.agg(
        collect_set("gold_column"), collect_set("silver_column")
    ).first()
    rules_df = rules_df.distinct().withColumns(
        {
            "left_at": index_in(gold_columns, "gold_column"),
            "right_at": index_in(silver_columns, "silver_column"),
        }
    )
    return count_verdicts(
        keyed_gold_df.select(
            *silver.REQUEST_KEY, text_array(gold_columns).alias("left_values")
        ),
        keyed_silver_df.select(
            *silver.REQUEST_KEY,
            "concept",
            text_array(silver_columns).alias("right_values"),
        ),
        silver.REQUEST_KEY,
        broadcast_if_small(rules_df, lake.dictionary),
        rule_key="concept",
    ).drop("left_at", "right_at")
