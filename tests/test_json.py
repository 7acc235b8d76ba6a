"""Reading JSON text. The damaged texts are made up for the tests."""

import json as plain_json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    from_json,
    lit,
    right,
    struct,
    substring,
    transform,
)

from cotejo.functions import json
from cotejo.functions.arrays import group_by_key
from tests.support import evaluate

JSON_DEFECT_CASES = {
    None: None,
    "{}": None,
    ' \n{"a": [1, {"b": null}]} ': None,
    "": "EMPTY",
    " \t\N{NO-BREAK SPACE}": "EMPTY",
    **dict.fromkeys(["[]", "[{}]", "7", '"{}"', "null"], "NOT_OBJECT"),
    **dict.fromkeys(
        ['{"a": 1', '{"a": 1} x', '{"a": 1}]', "{}{}", "{},{}", '{"a": 1,}', "words"],
        "MALFORMED",
    ),
    **dict.fromkeys(
        [
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1.}',
            '{"a": "\t"}',
            r'{"a": "\x"}',
        ],
        "MALFORMED",
    ),
}


def test_invalid_object_reason_accepts_only_well_formed_objects(spark):
    assert (
        dict(
            zip(
                JSON_DEFECT_CASES,
                evaluate(
                    spark,
                    json.invalid_object_reason("text"),
                    text=list(JSON_DEFECT_CASES),
                ),
            )
        )
        == JSON_DEFECT_CASES
    )


def test_rewrites_preserve_validation_result(spark):
    for rewrite in (json.skeleton, json.numbers_as_written):
        assert evaluate(
            spark,
            json.invalid_object_reason(rewrite("text")),
            text=list(JSON_DEFECT_CASES),
        ) == list(JSON_DEFECT_CASES.values())


def test_preserves_number_formatting(spark):
    numbers = [
        "1.50",
        "-0",
        "-0.0",
        "1e3",
        "2.5E-07",
        "0",
        "-12",
        "9" * 30,
        "9" * 45,
        "0." + "1" * 45,
    ]
    text = f'[{", ".join(numbers)}, "a \\" 1.50, ", true]'
    (values,) = evaluate(
        spark, json.parse(json.numbers_as_written("text"), "array<string>"), text=[text]
    )
    assert values == [*numbers, 'a " 1.50, ', "true"]


def test_large_documents_are_not_truncated(spark):
    text = plain_json.dumps({"filler": ["x\\y", 1] * 200_000})[:-1] + ', "last": 1.50}'
    parsed = json.parse(json.numbers_as_written("text"), "struct<last: string>")
    assert evaluate(spark, parsed["last"], text=[text]) == ["1.50"]
    assert evaluate(spark, right(json.skeleton("text"), lit(12)), text=[text]) == [
        '"last": 1.1}'
    ]


def get_expected_leaves(value, path="") -> list[tuple]:
    if isinstance(value, dict):
        return [
            leaf
            for name, member in value.items()
            for leaf in get_expected_leaves(member, f"{path}.{name}")
        ]
    if isinstance(value, list):
        return [
            leaf
            for index, element in enumerate(value)
            for leaf in get_expected_leaves(element, f"{path}[{index}]")
        ]
    return [
        (
            path,
            (
                value
                if value is None or isinstance(value, str)
                else plain_json.dumps(value)
            ),
        )
    ]


def extract_leaves_with_spark(spark, trees: list[dict]) -> list[set]:
    nodes = json.walk_object(json.parse(json.numbers_as_written("text")), indexed=True)
    leaves = transform(
        F.filter(nodes, lambda node: json.is_scalar(node["value"])),
        lambda node: struct(
            concat_ws("", node["steps"]), json.cast_variant(node["value"], "string")
        ),
    )
    return [
        set(map(tuple, row))
        for row in evaluate(
            spark, leaves, text=[plain_json.dumps(tree) for tree in trees]
        )
    ]


JSON_KEYS = st.text('aAñ1:.,"\\[{ ', max_size=4)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_KEYS
)
JSON_TREES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
    max_leaves=8,
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.dictionaries(JSON_KEYS, JSON_TREES, max_size=3), min_size=10, max_size=15
    )
)
def test_walk_object_matches_python_reference(spark, trees):
    assert extract_leaves_with_spark(spark, trees) == [
        set(get_expected_leaves(tree)) for tree in trees
    ]


def test_walk_object_handles_deep_nesting(spark):
    tree = {"end": 1}
    for _ in range(150):
        tree = {"in": [tree]}
    assert extract_leaves_with_spark(spark, [tree]) == [set(get_expected_leaves(tree))]


def test_kind_of_infers_type_from_literal_format(spark):
    expected_kinds = {
        "1": "long",
        "9" * 45: "long",
        "1.0": "double",
        "1e2": "double",
        '"1"': "string",
        "null": "null",
        "[]": "array",
    }
    assert evaluate(
        spark,
        json.kind_of(json.parse(json.skeleton("text"))),
        text=list(expected_kinds),
    ) == list(expected_kinds.values())


def test_group_by_key_groups_array_elements(spark):
    words = from_json("text", "array<string>")
    groups = group_by_key(words, lambda word: substring(word, 1, 1))
    assert evaluate(
        spark, groups, text=['["b1", null, "a1", "b2", null]', "[]", None]
    ) == [
        [[None, None], ["a1"], ["b1", "b2"]],
        [],
        None,
    ]


def test_distinguishes_parser_limits_from_syntax_errors(spark):
    texts = [f'{{"{"x" * 60_000}": 1}}', f'{{"a": {"[" * 1500}{"]" * 1500}}}']
    reasons = evaluate(
        spark,
        json.invalid_object_reason("text"),
        text=[*texts, *(text[:-1] for text in texts)],
    )
    assert reasons == ["BEYOND_LIMITS", "BEYOND_LIMITS", "MALFORMED", "MALFORMED"]
