"""Melt nested documents into one row per published field.

A document contains concepts, a concept contains periods, and a period is one declaration. Documents are
first exploded into *records*: the ``entries`` that correspond to one table row, taken either from the
declaration itself or from one item of its named arrays. Joins run on records, which are ten times fewer
than fields, and :func:`to_fields` is applied last.

Period members are parsed as a map, so undeclared arrays and attributes are melted too, without a schema
inference pass. Nothing in this module shuffles the documents. Records retain every column of ``files``
except ``content``.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    octet_length,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from cotejo import vocabulary as words
from cotejo.functions import json
from cotejo.functions.arrays import Expression, flat_map, group_by_key
from cotejo.functions.packing import (
    ITEM_SEPARATOR,
    PART_SEPARATOR,
    decode_part,
    encode_part,
)
from cotejo.functions.text import as_integer, trimmed
from cotejo.scaling import broadcast_if_small

FIELD_LIST = "Campos"
ENTRIES_SCHEMA = "array<struct<Clave: string, Valor: string>>"
GENERIC_PERIOD_SCHEMA = "map<string, variant>"
FIELD_LIST_PERIOD_SCHEMA = (
    f"struct<IdDeclaracion: string, {FIELD_LIST}: {ENTRIES_SCHEMA}>"
)
# Position of a field-list entry in its file: the document, concept, period and entry indexes.
POSITION_COLUMNS = ("document_at", "concept_at", "period_at", "entry_at")

_ITEMS_SCHEMA = (
    f"array<struct<Clave: string, Valor: string, {FIELD_LIST}: {ENTRIES_SCHEMA}>>"
)
# Period attributes whose names match this pattern are filing metadata and aren't validated.
_FILING_ATTRIBUTE_PATTERN = "(?i)pago|declaracion"
_DECLARATION_COLUMNS = ("rfc", "ejercicio", "iddeclaracion")
_PACKED_COLUMN = "_packed_entries"
_HEADER_BYTES = 200


@cache
def documents(period: str = GENERIC_PERIOD_SCHEMA) -> Column:
    """Parse the top-level values of ``content`` as documents, using ``period`` as the period schema.

    Non-object values become null elements, and invalid JSON returns null. Valid JSON that exceeds the parser's limits
    fails the job, because treating the file as unreadable would wrongly report its fields as missing.
    """
    concept_schema = (
        f"struct<Id: string, Descripcion: string, Periodos: array<{period}>>"
    )
    schema = f"struct<RFC: string, Ejercicio: string, FechaActualizacion: string, Conceptos: array<{concept_schema}>>"
    limit_check = json.refuse_beyond_limits("content", name="archivo_json")
    return json.parse_objects(json.numbers_as_written("content"), schema, limit_check)


@cache
def _periods() -> Column:
    """Return a file's periods as structs of an identifying ``header`` and the raw ``members``."""

    def build_period(document: Column, concept: Column, members: Column) -> Column:
        header = struct(
            document["RFC"].alias("rfc"),
            document["Ejercicio"].alias("ejercicio"),
            document["FechaActualizacion"].alias("fechaactualizacion"),
            concept["Id"].alias("id_concepto"),
            concept["Descripcion"].alias("descripcion"),
            json.cast_variant(members["IdDeclaracion"], "string").alias(
                "iddeclaracion"
            ),
        )
        return struct(header.alias("header"), members.alias("members"))

    return flat_map(
        documents(),
        lambda document: flat_map(
            document["Conceptos"],
            lambda concept: transform(
                concept["Periodos"],
                lambda members: build_period(document, concept, members),
            ),
        ),
    )


def _section(array_name: Column, items: Column, attributes: Column) -> Column:
    """Build a section, which yields one record per item, from a named array or the period-level fields."""
    return struct(
        array_name.alias("nombre_array"),
        items.alias("items"),
        attributes.alias("attributes"),
    )


def _own_section(members: Column) -> Column:
    def is_attribute(member: Column) -> Column:
        name, value = member["key"], member["value"]
        is_validated = (name == words.PAYMENT_STATUS_KEY) | ~name.rlike(
            _FILING_ATTRIBUTE_PATTERN
        )
        return is_validated & json.is_scalar(value) & ~is_variant_null(value)

    attributes = F.filter(map_entries(members), is_attribute).cast(ENTRIES_SCHEMA)
    single_item = array(
        struct(
            lit(None), lit(None), json.cast_variant(members[FIELD_LIST], ENTRIES_SCHEMA)
        )
    ).cast(_ITEMS_SCHEMA)
    return array(_section(lit(None).cast("string"), single_item, attributes))


def _array_sections(members: Column) -> Column:
    empty_attributes = array().cast(ENTRIES_SCHEMA)
    return transform(
        F.filter(
            map_entries(members),
            lambda member: (member["key"] != FIELD_LIST)
            & json.is_array(member["value"]),
        ),
        lambda member: _section(
            member["key"],
            json.cast_variant(member["value"], _ITEMS_SCHEMA),
            empty_attributes,
        ),
    )


def _all_sections(members: Column) -> Column:
    return concat(_own_section(members), _array_sections(members))


def _entries(item: Column, attributes: Column) -> Column:
    """Return a record's entries, attributes first. An item without a field list is treated as a single entry."""
    single_entry = array(
        struct(item["Clave"].alias("Clave"), item["Valor"].alias("Valor"))
    )
    return concat(attributes, coalesce(item[FIELD_LIST], single_entry))


def _find_entries(sections: Column, predicate: Expression) -> Column:
    """Return the entries across all ``sections`` that satisfy ``predicate``."""

    def filter_section(section: Column) -> Column:
        return flat_map(
            section["items"],
            lambda item: F.filter(_entries(item, section["attributes"]), predicate),
        )

    return flat_map(sections, filter_section)


def _to_records(periods: DataFrame) -> DataFrame:
    """Explode period rows with ``header`` and ``sections`` columns into records."""
    item = col("item")
    return (
        periods.select("*", "header.*", inline("sections"))
        .select("*", explode("items").alias("item"))
        .select(
            "*",
            _entries(item, col("attributes")).alias("entries"),
            size("attributes").alias("n_attributes"),
            item[FIELD_LIST].isNotNull().alias("has_field_list"),
            as_integer("id_concepto").alias("concept"),
            as_integer("ejercicio").alias("fiscal_year"),
        )
        .drop("header", "sections", "items", "item", "attributes")
    )


def _melt(files: DataFrame, build_sections: Expression) -> DataFrame:
    periods = files.select("*", inline(_periods())).withColumn(
        "sections", build_sections(col("members"))
    )
    return _to_records(periods.drop("content", "members"))


def extract_period_records(files: DataFrame) -> DataFrame:
    """Return one record per period, with its field list, payment status and scalar attributes."""
    return _melt(files, _own_section)


def extract_item_records(files: DataFrame, pivot_keys: DataFrame) -> DataFrame:
    """Return one record per item of a period's named arrays, with the pivot that identifies it."""
    return _with_pivots(_melt(files, _array_sections), pivot_keys)


def extract_pivoted_records(files: DataFrame, pivot_keys: DataFrame) -> DataFrame:
    """Return each period and item record once, with its pivot."""
    return _with_pivots(extract_plain_records(files), pivot_keys)


def extract_plain_records(files: DataFrame) -> DataFrame:
    """Return period and item records without pivots or operation numbers, which only lookups need."""
    return _melt(files, _all_sections)


@cache
def _declaration_expressions() -> dict[str, Column]:
    """Return the expressions that, applied in order, extract a file's periods and their operation numbers."""
    declarations = group_by_key(
        _periods(),
        lambda period: struct(
            *(period["header"][name] for name in _DECLARATION_COLUMNS)
        ),
    )
    parsed_periods = transform(
        "declaration",
        lambda period: struct(
            period["header"].alias("header"),
            _all_sections(period["members"]).alias("sections"),
        ),
    )
    sections = flatten(array_compact("periods.sections"))
    operation_numbers = _find_entries(
        sections, lambda entry: entry["Clave"] == words.OPERATION_KEY
    )["Valor"]
    has_complete_key = concat(
        *(col("periods")[0]["header"][name] for name in _DECLARATION_COLUMNS)
    ).isNotNull()
    return {
        "declaration": explode(declarations),
        "periods": parsed_periods,
        "numerooperacion": explode_outer(
            when(has_complete_key, array_distinct(operation_numbers))
        ),
    }


def extract_lookup_records(files: DataFrame, pivot_keys: DataFrame) -> DataFrame:
    """Return period and item records with their pivots, once per operation number of their declaration.

    A declaration may span several periods of its file. These are grouped within the file's row to
    avoid shuffling all documents.
    """
    for name, expression in _declaration_expressions().items():
        files = files.withColumn(name, expression)
    periods = files.select("*", inline_outer("periods")).drop(
        "content", "declaration", "periods"
    )
    return _with_pivots(_to_records(periods), pivot_keys)


def _with_pivots(records: DataFrame, pivot_keys: DataFrame) -> DataFrame:
    pivot_lookup = pivot_keys.groupBy(
        as_integer("id_concepto").alias("concept"), "nombre_array"
    ).agg(F.min("clave_pivote").alias("clave_pivote"))
    pivot_entries = F.filter(
        "entries", lambda entry: trimmed(entry["Clave"]) == col("clave_pivote")
    )
    can_have_pivot = isnotnull("clave_pivote") & col("has_field_list")
    return records.join(
        broadcast_if_small(pivot_lookup, pivot_keys),
        ["concept", "nombre_array"],
        "left",
    ).withColumn("valor_pivote", when(can_have_pivot, get(pivot_entries, 0)["Valor"]))


def extract_records_with_positions(files: DataFrame) -> DataFrame:
    """Return one record per period with only its field list. Fields get ``POSITION_COLUMNS`` so they can be edited."""
    null_string = lit(None).cast("string")
    return (
        files.select(
            "archivo_json",
            posexplode(documents(FIELD_LIST_PERIOD_SCHEMA)).alias(
                "document_at", "document"
            ),
        )
        .withColumns(
            {
                "rfc": col("document.RFC"),
                "fiscal_year": as_integer("document.Ejercicio"),
            }
        )
        .select("*", posexplode("document.Conceptos").alias("concept_at", "form"))
        .withColumn("concept", as_integer("form.Id"))
        .select("*", posexplode("form.Periodos").alias("period_at", "period"))
        .selectExpr(
            "*",
            "period.IdDeclaracion AS iddeclaracion",
            f"period.{FIELD_LIST} AS entries",
        )
        .withColumn("n_attributes", lit(0))
        .withColumns(
            dict.fromkeys(("nombre_array", "clave_pivote", "valor_pivote"), null_string)
        )
        .drop("document", "form", "period")
    )


def value_path() -> Column:
    """Return the JSON path from a file's array of documents to the value of the field at ``POSITION_COLUMNS``."""
    document, concept, period, entry = (
        col(name).cast("string") for name in POSITION_COLUMNS
    )
    return array(
        document,
        lit("Conceptos"),
        concept,
        lit("Periodos"),
        period,
        lit(FIELD_LIST),
        entry,
        lit("Valor"),
    )


def is_field(entry: Column) -> Column:
    return entry["Clave"].isNotNull()


def publishes_fields(document: Column) -> Column:
    """Return whether melting the document yields at least one field. The result is never null."""

    def has_fields(members: Column) -> Column:
        return size(_find_entries(_all_sections(members), is_field)) > 0

    has_any_field = exists(
        document["Conceptos"], lambda concept: exists(concept["Periodos"], has_fields)
    )
    return coalesce(has_any_field, lit(False))


def canonical_key(key: Column) -> Column:
    """Return a key's name as it appears in the data dictionary."""
    return when(key == words.PAYMENT_STATUS_KEY, key).otherwise(
        concat(lit(words.KEY_PREFIX), key)
    )


def pack_records(records: DataFrame) -> DataFrame:
    """Serialize each record's entries into one string to reduce shuffle cost. Only :func:`to_fields` decodes it."""
    if _PACKED_COLUMN in records.columns:
        return records
    entry_sql = f"concat({encode_part('entry.Clave')}, {PART_SEPARATOR}, {encode_part('entry.Valor')})"
    packed_entries = expr(
        f"concat_ws({ITEM_SEPARATOR}, transform(entries, entry -> {entry_sql}))"
    )
    return records.withColumn(_PACKED_COLUMN, packed_entries).drop("entries")


def estimate_packed_bytes() -> Column:
    """Estimate the size in bytes of a record from :func:`pack_records`, including its key columns."""
    return octet_length(_PACKED_COLUMN) + _HEADER_BYTES


def _explode_entries(records: DataFrame) -> DataFrame:
    """Return one row per ``entry`` that is a field, with its index in ``entry_at``."""
    if _PACKED_COLUMN not in records.columns:
        return records.select(
            "*", posexplode("entries").alias("entry_at", "entry")
        ).filter(is_field(col("entry")))
    return (
        records.selectExpr(
            "*",
            f"posexplode(split({_PACKED_COLUMN}, {ITEM_SEPARATOR})) AS (entry_at, entry)",
        )
        .withColumn(
            "entry",
            expr(
                f"struct({decode_part('entry', 0)} AS Clave, {decode_part('entry', 1)} AS Valor)"
            ),
        )
        .filter(is_field(col("entry")))
        .drop(_PACKED_COLUMN)
    )


def to_fields(records: DataFrame) -> DataFrame:
    """Return one row per field: ``clave``, ``campo_sat``, ``valor_json``, ``origen_campo`` and its record's columns."""
    entry, key = col("entry"), col("entry.Clave")
    period_field_origin = (
        when(col("entry_at") >= col("n_attributes"), words.FROM_FIELD_LIST)
        .when(key == words.PAYMENT_STATUS_KEY, words.FROM_PAYMENT_STATUS)
        .otherwise(words.FROM_ATTRIBUTE)
    )
    return (
        _explode_entries(records)
        .withColumns(
            {
                "clave": key,
                "campo_sat": canonical_key(key),
                "valor_json": entry["Valor"],
                "origen_campo": coalesce("nombre_array", period_field_origin),
            }
        )
        .drop("entries", "entry", "n_attributes", "nombre_array", "has_field_list")
    )
