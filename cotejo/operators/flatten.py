"""Flatten structs, arrays and JSON columns with a declared schema into scalar columns and rows.

Each row is expanded independently, so there is no shuffle and no fan-out between rows that share a
key. Objects become columns and arrays are exploded into rows. Sibling arrays produce a Cartesian product,
and a null or empty array counts as one null element, so no row is dropped. Members named ``fila1`` to
``filaN`` are treated as array elements and become rows numbered by ``fila``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    map_entries,
    regexp_extract,
    to_json,
    to_variant_object,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from cotejo.functions import json
from cotejo.functions.text import quoted
from cotejo.operators.shapes import is_nested, merge_shapes

MAX_PASSES = 50
ROW_NUMBER = "fila"
NUMBERED_MEMBER = f"(?i){ROW_NUMBER}([0-9]+)"


@dataclass(frozen=True)
class _Member:
    """A source column or nested field being flattened."""

    name: str
    shape: DataType
    # The source column's 1-based index among those being flattened, then the member's rank at each nesting level.
    position: tuple[int, ...]
    depth: int = 0

    @property
    def column(self) -> str:
        return "_member_" + "_".join(map(str, self.position))

    @property
    def final_value(self) -> Column:
        return to_json(self.column) if is_nested(self.shape) else col(self.column)


def flatten(
    df: DataFrame, json_schemas: Mapping[str, DataType], max_passes: int = MAX_PASSES
) -> DataFrame:
    """Flatten struct columns, array columns and the JSON string columns in ``json_schemas`` into scalars.

    Each pass flattens one level; anything still nested after ``max_passes`` is serialized as JSON. New columns
    follow the unchanged ones and use their lowercase member names, made unique by :func:`_assign_column_names`.
    Malformed JSON yields nulls. Valid JSON that exceeds the parser's limits fails the job to avoid data loss.
    """
    nested_fields = [
        field
        for field in df.schema
        if field.name in json_schemas or is_nested(field.dataType)
    ]
    passthrough = [field.name for field in df.schema if field not in nested_fields]
    members = [
        _Member(field.name, field.dataType, (index,))
        for index, field in enumerate(nested_fields, 1)
    ]
    flat_df = df.select(
        *map(quoted, passthrough),
        *(
            _parse_root_column(root, json_schemas).alias(root.column)
            for root in members
        ),
    )
    members = [
        replace(root, shape=flat_df.schema[root.column].dataType) for root in members
    ]

    for depth in range(1, max_passes + 1):
        if any(is_nested(member.shape) for member in members):
            flat_df, members = _flatten_level(flat_df, members, depth)

    names = _assign_column_names(members, taken=passthrough)
    sorted_members = sorted(members, key=lambda member: member.position)
    return flat_df.select(
        *map(quoted, passthrough),
        *(
            member.final_value.alias(names[member.position])
            for member in sorted_members
        ),
    )


def _parse_root_column(root: _Member, json_schemas: Mapping[str, DataType]) -> Column:
    """Return a source column as a struct or array, parsing JSON if needed."""
    source = col(quoted(root.name))
    is_json_string = not is_nested(root.shape)
    schema = json_schemas[root.name] if is_json_string else root.shape
    row_schema = _numbered_row_schema(schema)
    if row_schema is None:
        return json.parse_column(root.name, schema.json()) if is_json_string else source
    # Parse as a map to also capture row numbers and key spellings that the schema doesn't list.
    map_schema = MapType(StringType(), row_schema).json()
    if is_json_string:
        return extract_numbered_rows(json.parse_column(root.name, map_schema))
    return extract_numbered_rows(
        json.cast_variant(to_variant_object(source), map_schema)
    )


def _numbered_row_schema(schema: DataType) -> DataType | None:
    """Return the merged schema of an object's numbered struct members, or None if there are none."""
    members = schema.fields if isinstance(schema, StructType) else []
    numbered_types = [
        member.dataType
        for member in members
        if re.fullmatch(NUMBERED_MEMBER, member.name)
    ]
    row_schemas = [
        data_type for data_type in numbered_types if isinstance(data_type, StructType)
    ]
    return reduce(merge_shapes, row_schemas) if row_schemas else None


def extract_numbered_rows(map_column: Column) -> Column:
    """Return a map's non-null numbered entries as an array of (``fila``, ``row``) structs."""
    pattern = rf"^{NUMBERED_MEMBER}\z"

    def is_numbered_row(entry: Column) -> Column:
        return entry["value"].isNotNull() & entry["key"].rlike(pattern)

    def to_numbered_row(entry: Column) -> Column:
        row_number = regexp_extract(entry["key"], pattern, 1).try_cast("int")
        return F.struct(row_number.alias(ROW_NUMBER), entry["value"].alias("row"))

    return transform(
        F.filter(map_entries(map_column), is_numbered_row), to_numbered_row
    )


def _flatten_level(
    df: DataFrame, members: list[_Member], depth: int
) -> tuple[DataFrame, list[_Member]]:
    """Flatten one nesting level by exploding each array and expanding each struct."""
    next_members = []
    child_columns = {}
    parent_columns = []
    for member in members:
        if isinstance(member.shape, ArrayType):
            df = df.withColumn(member.column, explode_outer(member.column))
            next_members.append(replace(member, shape=member.shape.elementType))
        elif isinstance(member.shape, StructType):
            parent_columns.append(member.column)
            scalars_first = sorted(
                _struct_values(member), key=lambda pair: is_nested(pair[0].dataType)
            )
            for rank, (field, value) in enumerate(scalars_first):
                child = _Member(
                    field.name, field.dataType, (*member.position, rank), depth
                )
                next_members.append(child)
                child_columns[child.column] = value
        else:
            next_members.append(member)
    return (
        df.withColumns(child_columns).drop(*parent_columns) if parent_columns else df
    ), next_members


def _struct_values(struct: _Member) -> list[tuple[StructField, Column]]:
    value, names = col(struct.column), struct.shape.names
    if len({name.lower() for name in names}) < len(names):
        # Names that differ only by case are ambiguous in Spark, so cast to rename the fields by position.
        names = [f"member{index}" for index in range(len(names))]
        value = value.cast(
            StructType(
                [
                    StructField(name, field.dataType)
                    for name, field in zip(names, struct.shape)
                ]
            )
        )
    return [(field, value[name]) for field, name in zip(struct.shape, names)]


def _assign_column_names(
    members: list[_Member], taken: Iterable[str]
) -> dict[tuple[int, ...], str]:
    """Return unique lowercase column names, keyed by member position.

    A collision with a shallower member of the same source column adds the suffix ``_<depth>``. A collision with
    the table or an earlier source column adds ``_<source_index>_<n>``, using the smallest available ``n``.
    """
    used_in_table = {name.lower() for name in taken}
    names = {}
    sorted_members = sorted(
        members, key=lambda member: (member.position[0], member.depth, member.position)
    )
    for source_index, source_members in groupby(
        sorted_members, key=lambda member: member.position[0]
    ):
        used_in_source = set()
        for member in source_members:
            name = member.name.lower()
            while name in used_in_source:
                name = f"{name}_{member.depth}"
            used_in_source.add(name)
            candidates = chain([name], (f"{name}_{source_index}_{n}" for n in count(1)))
            names[member.position] = next(
                candidate for candidate in candidates if candidate not in used_in_table
            )
            used_in_table.add(names[member.position])
    return names
