"""Flatten nested columns of unknown schema by discovering their members across all rows.

Objects become columns and arrays become rows, as in :mod:`cotejo.operators.flatten`, but no schema is assumed: a member
may be a scalar in one row and an object or an array in the next, and every scalar still ends up in a column.

A *path* is a tuple of steps from a column's root: ``.name`` for an object field, ``[]`` for an array element, or
``NUMBERED`` for the top-level objects ``fila1`` to ``filaN``, which are exploded into rows that retain their siblings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    coalesce,
    col,
    explode_outer,
    get,
    inline,
    inline_outer,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cotejo.errors import InputError
from cotejo.functions import json
from cotejo.functions.text import quoted
from cotejo.operators.flatten import (
    MAX_PASSES,
    NUMBERED_MEMBER,
    ROW_NUMBER,
    extract_numbered_rows,
)
from cotejo.operators.shapes import is_nested, with_string_leaves
from cotejo.scaling import default_parallelism, repartition_if_small

MAX_PATHS = 10_000
ELEMENT, NUMBERED = "[]", "#"
_MEMBERS_SCHEMA = "map<string, variant>"

Path = tuple[str, ...]


class Member(NamedTuple):
    """A node in a nested column, identified by column name and path."""

    column: str
    path: Path

    @property
    def spelling(self) -> str:
        return "$" + "".join(
            f".{ROW_NUMBER}N" if step == NUMBERED else step for step in self.path
        )

    @property
    def depth(self) -> int:
        return sum(step != ELEMENT for step in self.path)

    @property
    def name(self) -> str:
        return next(
            (step[1:] for step in reversed(self.path) if step.startswith(".")),
            self.column,
        ).lower()

    def child(self, step: str) -> Member:
        return Member(self.column, (*self.path, step))


def iter_leaves(member: Member, shape: DataType) -> Iterator[tuple[Member, DataType]]:
    """Yield each scalar member of a Spark type with its data type."""
    if isinstance(shape, StructType):
        for field in shape:
            yield from iter_leaves(member.child(f".{field.name}"), field.dataType)
    elif isinstance(shape, ArrayType):
        yield from iter_leaves(member.child(ELEMENT), shape.elementType)
    else:
        yield member, shape


def _json_text(table: DataFrame, column: str, objects_only: bool) -> Column:
    """Return a column as JSON text. Strings that can't be an object (or array, unless ``objects_only``) become null."""
    source = col(quoted(column))
    data_type = table.schema[column].dataType
    if is_nested(data_type):
        return to_json(source.cast(with_string_leaves(data_type)))
    text = source.cast("string")
    return when(
        json.starts_with_bracket(text, "{")
        | (json.starts_with_bracket(text, "[") & (not objects_only)),
        text,
    )


def find_members(
    table: DataFrame,
    columns: Iterable[str],
    objects_only: bool = True,
    numbered: bool = True,
) -> dict[Member, bool]:
    """Map every member found in ``columns``, including roots, to whether it is a non-null scalar in any row.

    If ``numbered`` is false, ``fila1`` is treated as a regular member. Rows with the same structure are traversed once.
    Raises ``InputError`` above ``MAX_PATHS`` members, which indicates that objects use data values as keys.
    """
    json_columns = [
        struct(lit(column), _json_text(table, column, objects_only))
        for column in columns
    ]
    if not json_columns:
        return {}
    steps, value = col("steps"), col("value")
    in_object = coalesce(get(steps, 1).startswith("."), json.is_object(value))
    is_numbered = get(steps, 0).rlike(rf"^\.{NUMBERED_MEMBER}\z") & in_object & numbered
    path = when(
        is_numbered, array_prepend(F.slice(steps, 2, size(steps)), NUMBERED)
    ).otherwise(steps)
    member_rows = (
        repartition_if_small(table)
        .select(inline(array(*json_columns)).alias("column", "text"))
        .filter(isnotnull("text"))
        .select("column", json.skeleton("text").alias("skeleton"))
        .distinct()
        .repartition(default_parallelism(table))
        .select("column", inline(json.walk(json.parse("skeleton"))))
        .filter(isnotnull("value"))
        .groupBy("column", path.alias("path"))
        .agg(bool_or(json.is_scalar(value) & ~is_variant_null(value)))
        .take(MAX_PATHS + 1)
    )
    if len(member_rows) > MAX_PATHS:
        affected_columns = ", ".join(sorted({row.column for row in member_rows}))
        raise InputError(
            f"more than {MAX_PATHS} different members in {affected_columns}; is an object keyed by data?"
        )
    return {
        Member(column, tuple(path)): is_scalar
        for column, path, is_scalar in sorted(member_rows)
    }


def assign_column_names(
    members: Iterable[Member],
    columns: list[str],
    taken: Iterable[str],
    named: Iterable[Member] = (),
) -> dict[Member, str]:
    """Assign unique lowercase column names to members, ordered by position in ``columns``, then depth, then path.

    A member whose name collides with an earlier member of its column, including those already ``named``, gets the
    suffix ``_<depth>``. If the result is ``taken``, ``_<column position>_<lowest unused number>`` is also appended.
    """
    taken, seen, names = (
        {name.lower() for name in taken},
        {(member.column, member.name) for member in named},
        {},
    )
    for member in sorted(
        members,
        key=lambda member: (
            columns.index(member.column),
            member.depth,
            member.spelling,
        ),
    ):
        name = (
            f"{member.name}_{member.depth}"
            if (member.column, member.name) in seen
            else member.name
        )
        candidates = chain(
            [name], (f"{name}_{columns.index(member.column) + 1}_{n}" for n in count(1))
        )
        names[member] = next(
            candidate for candidate in candidates if candidate not in taken
        )
        seen.add((member.column, member.name))
        taken.add(names[member])
    return names


def scalar_text(value: Column) -> Column:
    """Cast a scalar variant to a string; return null for non-scalars."""
    return when(json.is_scalar(value), json.cast_variant(value, "string"))


def value_at(member: Member) -> Column:
    """Extract a member from a JSON string column as a variant. Its path must contain only object fields."""
    value = json.parse(json.numbers_as_written(col(quoted(member.column))))
    for step in member.path:
        value = json.cast_variant(value, _MEMBERS_SCHEMA)[step[1:]]
    return value


class FlatTable(NamedTuple):
    """Flattened ``rows`` and the output column name of each scalar member."""

    rows: DataFrame
    names: dict[Member, str]


def flatten_members(
    table: DataFrame,
    members: Mapping[Member, bool],
    columns: list[str],
    max_passes: int = MAX_PASSES,
) -> FlatTable:
    """Replace ``columns`` with one column per scalar member reported by :func:`find_members`.

    Each pass flattens one level; values still nested after ``max_passes`` remain JSON strings. Members of JSON string
    columns become strings, while members of struct and array columns keep their types.
    """
    passthrough = [name for name in table.columns if name not in columns]
    children = defaultdict(list)
    for member in members:
        if 0 < len(member.path) <= max_passes:
            children[Member(member.column, member.path[:-1])].append(member)
    aliases = {
        member: f"_member_{index}"
        for index, member in enumerate(members)
        if len(member.path) <= max_passes
    }
    level = [member for member in members if not member.path]
    roots = {
        root: json.parse(json.numbers_as_written(_json_text(table, root.column, False)))
        for root in level
    }
    flat_df = table.select(
        *map(quoted, passthrough),
        *(value.alias(aliases[root]) for root, value in roots.items()),
    )
    while level := [parent for parent in level if children[parent]]:
        flat_df = _flatten_level(
            flat_df, {aliases[parent]: children[parent] for parent in level}, aliases
        )
        level = [child for parent in level for child in children[parent]]

    numbered = {
        Member(member.column, (f".{ROW_NUMBER}",)): member
        for member in aliases
        if member.path == (NUMBERED,)
    }
    row_number_names = assign_column_names(numbered, columns, passthrough)
    values = {
        member: scalar_text(col(alias))
        for member, alias in aliases.items()
        if members[member]
    }
    max_depth_members = (member for member in aliases if len(member.path) == max_passes)
    values |= {
        member: json.cast_variant(col(aliases[member]), "string")
        for member in max_depth_members
    }
    names = assign_column_names(
        values, columns, [*passthrough, *row_number_names.values()]
    )
    types = dict(
        leaf
        for column in columns
        for leaf in iter_leaves(Member(column, ()), table.schema[column].dataType)
    )
    result_df = flat_df.select(
        *map(quoted, passthrough),
        *(
            col(f"{aliases[numbered[member]]}_number").alias(name)
            for member, name in row_number_names.items()
        ),
        *(
            values[member].try_cast(types.get(member, StringType())).alias(name)
            for member, name in names.items()
        ),
    )
    return FlatTable(result_df, names)


def _flatten_level(
    df: DataFrame, children: Mapping[str, list[Member]], aliases: Mapping[Member, str]
) -> DataFrame:
    """Extract each child of the parent columns into its own column, exploding array elements and numbered objects."""
    df = df.withColumns(
        {
            f"{parent}_map": json.cast_variant(col(parent), _MEMBERS_SCHEMA)
            for parent in children
        }
    )
    field_columns = {}
    for parent, child_members in children.items():
        for child in child_members:
            step = child.path[-1]
            alias = aliases[child]
            parent_map = col(f"{parent}_map")
            if step == ELEMENT:
                df = df.withColumn(
                    alias,
                    explode_outer(json.cast_variant(col(parent), "array<variant>")),
                )
            elif step == NUMBERED:
                objects = map_filter(
                    parent_map, lambda _name, value: json.is_object(value)
                )
                df = df.select(
                    "*",
                    inline_outer(extract_numbered_rows(objects)).alias(
                        f"{alias}_number", alias
                    ),
                )
            else:
                field_columns[alias] = parent_map[step[1:]]
    return df.withColumns(field_columns) if field_columns else df


def flatten_all_columns(table: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Flatten all struct and array columns, and all strings holding a JSON object or array, without losing values.

    Any other strings in a flattened column are preserved in ``<column>_text``.
    """
    candidates = [
        field.name
        for field in table.schema
        if is_nested(field.dataType) or field.dataType == StringType()
    ]
    members = find_members(table, candidates, objects_only=False)
    columns = [
        name
        for name in candidates
        if Member(name, ()) in members or is_nested(table.schema[name].dataType)
    ]
    string_columns = [
        name for name in columns if table.schema[name].dataType == StringType()
    ]
    names = assign_column_names(
        (Member(name, (f".{name}_text",)) for name in string_columns),
        columns,
        table.columns,
    )
    unparsed_columns = [
        when(
            ~json.is_valid(_json_text(table, member.column, False)),
            col(quoted(member.column)),
        ).alias(name)
        for member, name in names.items()
    ]
    return flatten_members(
        repartition_if_small(table).select("*", *unparsed_columns),
        members,
        columns,
        max_passes,
    ).rows
