"""Strict, lossless JSON parsing.

All parsing uses Spark's variant type rather than ``from_json``: member names stay
case-sensitive, and an element of an unexpected type becomes null without nulling out its
siblings.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    format_string,
    greatest,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    lower,
    map_entries,
    octet_length,
    raise_error,
    regexp_replace,
    rlike,
    schema_of_variant,
    size,
    split,
    startswith,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from cotejo.functions.arrays import Expression, flat_map, let
from cotejo.functions.text import Text, quoted, trimmed

# ``aggregate`` can't exit early, so trees are traversed by two nested aggregates of this many iterations. Together they
# cover the 1,000 levels that Spark's JSON reader accepts, while wasting few iterations on a shallow tree.
_LOOP_ITERATIONS = 32

# Parser limits: nesting depth below this value, member names of up to 50,000 characters and strings of up to
# 20 million. The parsed variant must fit in 128 MiB.
MAX_DEPTH = 1000
_LONG_STRING = r'\A(?:[^"]++|"(?:[^"\\]|\\.){0,50000}+")*+"(?:[^"\\]|\\.){50001}+'
_MAX_SAFE_BYTES = 20_000_000

_END_SENTINEL = "end of the JSON text"
# Casts that succeed for any object and for any array, regardless of its contents.
_ANY_OBJECT = "struct<_: boolean>"
_ANY_ARRAY = "array<boolean>"
_NODES = "array<struct<steps: array<string>, value: variant>>"

# The two rewrites below anchor each match to the previous one with ``\G`` and consume whole string literals. They never
# mistake digits inside a string for a number, and they leave the remainder of malformed input unchanged.
_STRING_AFTER_QUOTE = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_MEMBER_NAME = rf'"{_STRING_AFTER_QUOTE}\s*+:'
_NEXT_SCALAR = rf'\G(?<kept>(?:[^"0-9]++|0(?=[0-9])|{_MEMBER_NAME})*+)(?:(?<quote>"){_STRING_AFTER_QUOTE}|[0-9]++)'
_NEXT_STRING = rf'\G([^"]*+)"{_STRING_AFTER_QUOTE}'

# Spark preserves number formatting only for integers of up to 38 digits, excluding -0.
_SAFE_INTEGER = r"(?:-[1-9]|[0-9])[0-9]{0,37}+(?![0-9.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,\]}])"
_NEXT_UNSAFE_NUMBER = (
    rf'\G((?:[^"0-9-]++|"{_STRING_AFTER_QUOTE}|{_SAFE_INTEGER})*+)({_NUMBER})'
)
_MAY_CONTAIN_UNSAFE_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]{1,38}+[0-9.eE])"


def skeleton(text: Text) -> Column:
    """Replace every string value and digit sequence in the JSON text with ``1``.

    Validity, member names and value types are preserved, so rows with the same structure become equal.
    """
    return regexp_replace(text, _NEXT_SCALAR, "${kept}${quote}1${quote}")


def numbers_as_written(text: Text) -> Column:
    """Quote numbers whose formatting would be lost in parsing, so ``1.50`` isn't read as ``1.5``."""
    rewritten = regexp_replace(text, _NEXT_UNSAFE_NUMBER, '$1"$2"')
    return coalesce(when(rlike(text, lit(_MAY_CONTAIN_UNSAFE_NUMBER)), rewritten), text)


def _exceeds_limits(text: Text) -> Column:
    """Check whether text that failed to parse was rejected for its size or depth rather than its syntax."""
    structure = regexp_replace(text, _NEXT_STRING, '$1""')

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(acc[1], depth))

    brackets = split(regexp_replace(structure, r"[^\[\]{}]++", ""), "")
    too_deep = aggregate(
        brackets,
        lit([0, 0]),
        track_depth,
        lambda acc: (acc[0] == 0) & (acc[1] >= MAX_DEPTH),
    )
    too_long = (
        _may_exceed_size_limits(text)
        & json_array_length(concat(lit("["), structure, lit("]"))).isNotNull()
    )
    return (octet_length(text) >= 2 * MAX_DEPTH) & (too_long | too_deep)


def _may_exceed_size_limits(text: Text) -> Column:
    return (octet_length(text) > _MAX_SAFE_BYTES) | rlike(text, lit(_LONG_STRING))


@cache
def refuse_beyond_limits(text: str, name: str | None = None) -> Column:
    """Handle a parse failure: raise an error if the JSON exceeds the parser's limits, or return null if it's malformed.

    The error message includes the value of the column ``name`` if given, or else the text's column name and size.
    """
    subject = name or format_string(
        "a text of %d bytes in column %s", octet_length(text), lit(text)
    )
    message = concat_ws(
        " ", subject, lit("is JSON, but too large or too deeply nested for the parser")
    )
    return when(_exceeds_limits(text), raise_error(message))


def _parse_strict(
    text: Text, extract: Expression, on_error: Column | None = None
) -> Column:
    """Apply ``extract`` to a variant that holds the parsed value at ``$[0]``. Return null for invalid JSON.

    Spark stops parsing after the first value and ignores trailing content. The end sentinel is the
    second element only if the text is exactly one value.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    if on_error is not None:
        wrapped = coalesce(wrapped, on_error.cast("variant"))
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == _END_SENTINEL, extract(pair)
        ),
    )


def parse(text: Text, schema: str = "variant", path: str = "") -> Column:
    """Parse JSON, or its value at a ``path`` like ``.a[0]``, as ``schema``. Return null if any of it is invalid."""
    return _parse_strict(
        text, lambda pair: try_variant_get(pair, f"$[0]{path}", schema)
    )


def parse_column(name: str, schema: str = "variant") -> Column:
    """Parse a JSON column as ``schema``, preserving number formatting.

    JSON that exceeds the parser's limits raises an error instead of returning null.
    """
    text = quoted(name)
    return _parse_strict(
        numbers_as_written(text),
        lambda pair: try_variant_get(pair, "$[0]", schema),
        refuse_beyond_limits(text),
    )


def parse_objects(text: Text, schema: str, on_error: Column | None = None) -> Column:
    """Parse an object or an array of objects into an array of ``schema``. Other values become null elements."""
    return _parse_strict(
        text,
        lambda pair: coalesce(
            try_variant_get(pair, "$[0]", f"array<{schema}>"),
            array(try_variant_get(pair, "$[0]", schema)),
        ),
        on_error,
    )


def starts_with_bracket(text: Text, bracket: str) -> Column:
    """Check the opening bracket as a cheap indicator of the JSON type, without parsing."""
    return startswith(trimmed(text), lit(bracket))


def is_valid(text: Text) -> Column:
    return _parse_strict(text, lambda _pair: lit(True)).isNotNull()


def is_object_text(text: Text) -> Column:
    """Return true if the text is a valid JSON object. Never null."""
    return parse(text, _ANY_OBJECT).isNotNull()


def any_invalid_object(texts: Iterable[Text]) -> Column:
    """Return true if any of the texts is neither null nor a valid JSON object. Never null."""
    return reduce(
        operator.or_,
        (isnotnull(text) & ~is_object_text(text) for text in texts),
        lit(False),
    )


def invalid_object_reason(text: Text) -> Column:
    """Return a reason code if the text can't be parsed as a JSON object, or null for a valid object or null input."""
    object_check = _parse_strict(
        text, lambda pair: try_variant_get(pair, "$[0]", _ANY_OBJECT).isNotNull()
    )
    return let(
        object_check,
        lambda is_json_object: when(isnull(text) | is_json_object, None)
        .when(~is_json_object, "NOT_OBJECT")
        .when(trimmed(text) == "", "EMPTY")
        .when(_exceeds_limits(text), "BEYOND_LIMITS")
        .otherwise("MALFORMED"),
    )


def member_text(name: Column, value: Column) -> Column:
    """Build a JSON object member from its name and serialized value."""
    return concat(_string_text(name), lit(":"), value)


def string_member(name: str, value: Text) -> Column:
    return member_text(lit(name), _string_text(value))


def _string_text(value: Text) -> Column:
    return btrim(to_json(array(value)), lit("[]"))


def object_text(*members: Column) -> Column:
    """Build a JSON object from serialized members or arrays of them."""
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def array_text(elements: Column) -> Column:
    """Build a JSON array from an array of serialized elements."""
    return concat(lit("["), array_join(elements, ","), lit("]"))


def cast_variant(value: Column, schema: str) -> Column:
    """Cast a variant to ``schema``. Values that can't be cast become null."""
    return try_variant_get(value, "$", schema)


def is_object(value: Column) -> Column:
    return cast_variant(value, _ANY_OBJECT).isNotNull()


def is_array(value: Column) -> Column:
    return cast_variant(value, _ANY_ARRAY).isNotNull()


def is_scalar(value: Column) -> Column:
    """Return true if the variant is a string, number, boolean or JSON null."""
    return ~(is_array(value) | is_object(value))


def kind_of(value: Column) -> Column:
    """Return the JSON type of a variant in a :func:`skeleton`: object, array, string, boolean, long, double or null."""

    def to_scalar_type(spark_type: Column) -> Column:
        return (
            when(spark_type.isin("STRING", "BOOLEAN"), lower(spark_type))
            .when(spark_type == "VOID", "null")
            .when(spark_type == "BIGINT", "long")
            .otherwise("double")
        )

    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(let(schema_of_variant(value), to_scalar_type))
    )


def walk(root: Column, indexed: bool = False) -> Column:
    """Flatten a variant and all its descendants into an array of ``struct<steps, value>``.

    A path step is ``.name`` for an object member and ``[]`` for an array element, or ``[3]`` if ``indexed``. The
    tree is traversed breadth-first within its row, so any depth takes one pass and no shuffle.
    """

    def get_children(node: Column) -> Column:
        def make_child(step: Column, value: Column) -> Column:
            return struct(
                concat(node["steps"], array(step)).alias("steps"), value.alias("value")
            )

        def element_step(index: Column) -> Column:
            return (
                concat(lit("["), index.cast("string"), lit("]"))
                if indexed
                else lit("[]")
            )

        members = map_entries(cast_variant(node["value"], "map<string, variant>"))
        elements = cast_variant(node["value"], "array<variant>")
        return coalesce(
            transform(
                members,
                lambda member: make_child(
                    concat(lit("."), member["key"]), member["value"]
                ),
            ),
            transform(
                elements,
                lambda element, index: make_child(element_step(index), element),
            ),
        )

    def append_next_level(levels: Column) -> Column:
        return concat(levels, array(flat_map(element_at(levels, -1), get_children)))

    def repeat_until_empty(step: Expression) -> Expression:
        def step_if_nonempty(levels: Column, _iteration: Column) -> Column:
            return when(size(element_at(levels, -1)) > 0, step(levels)).otherwise(
                levels
            )

        return lambda levels: aggregate(
            array_repeat(lit(0), _LOOP_ITERATIONS), levels, step_if_nonempty
        )

    initial_levels = array(
        array(struct(array().alias("steps"), root.alias("value")))
    ).cast(f"array<{_NODES}>")
    return flatten(
        repeat_until_empty(repeat_until_empty(append_next_level))(initial_levels)
    )


def walk_object(value: Column, indexed: bool = False) -> Column:
    """Apply :func:`walk` if the variant is an object; otherwise return null."""
    return let(value, lambda root: when(is_object(root), walk(root, indexed)))
