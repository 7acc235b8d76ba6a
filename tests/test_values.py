"""Tests for parsing and comparing scalar values."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from cotejo.functions.compare import compare_nullable, compare_texts, classify_mismatch
from cotejo.functions.text import as_amount, as_integer, cleaned, value_pattern
from cotejo.vocabulary import DIFFERENT, EQUAL, FORMAT_ONLY
from tests.support import evaluate

# Each case is (left, right, expected status in reports, expected status for the raw nullable values).
COMPARISON_CASES = [
    (None, None, EQUAL, EQUAL),
    (None, "0", DIFFERENT, FORMAT_ONLY),
    (None, "0.00", DIFFERENT, FORMAT_ONLY),
    (None, "", EQUAL, DIFFERENT),
    (None, "7", DIFFERENT, DIFFERENT),
    (" 7\t", "\N{NO-BREAK SPACE}7\n", EQUAL, EQUAL),
    ("7", "7.0", FORMAT_ONLY, FORMAT_ONLY),
    ("7", "007", FORMAT_ONLY, FORMAT_ONLY),
    ("1e3", "+1000.", FORMAT_ONLY, FORMAT_ONLY),
    (".5", "0.50000000001", FORMAT_ONLY, FORMAT_ONLY),
    ("9007199254740993", "9007199254740992", FORMAT_ONLY, FORMAT_ONLY),
    (".5", "0.500000001", DIFFERENT, DIFFERENT),
    ("7", "8", DIFFERENT, DIFFERENT),
    ("2025-01-31", "2025-01-31T00:00:00", DIFFERENT, DIFFERENT),
    ("true", "True", DIFFERENT, DIFFERENT),
    ("true", "1", DIFFERENT, DIFFERENT),
    ("abc", "ABC", DIFFERENT, DIFFERENT),
    ("NULL", "0", DIFFERENT, DIFFERENT),
    ("1,000", "1000", DIFFERENT, DIFFERENT),
    ("1_000", "1000", DIFFERENT, DIFFERENT),
    ("1d", "1", DIFFERENT, DIFFERENT),
    ("nan", "5", DIFFERENT, DIFFERENT),
    ("inf", "Infinity", DIFFERENT, DIFFERENT),
    ("1e999", "2e999", DIFFERENT, DIFFERENT),
    ("\N{ARABIC-INDIC DIGIT SEVEN}", "7", DIFFERENT, DIFFERENT),
]


def assert_function_outputs(spark, column_func, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate(spark, column_func("text"), text=list(expected))))
        == expected
    )


def test_comparisons_return_expected_status_in_both_argument_orders(spark):
    left, right, expected_text, expected_nullable = map(list, zip(*COMPARISON_CASES))
    for columns in (("a", "b"), ("b", "a")):
        assert (
            evaluate(spark, compare_texts(*columns), a=left, b=right) == expected_text
        )
        assert (
            evaluate(
                spark,
                compare_nullable(*columns, compare_texts(*columns)),
                a=left,
                b=right,
            )
            == expected_nullable
        )


def reference_compare_values(left: str, right: str) -> str:
    left, right = left.strip(), right.strip()
    if left == right:
        return EQUAL
    try:
        is_close = (
            not re.search("[_nf]", left + right)
            and abs(float(left) - float(right)) < 1e-10
        )
    except ValueError:
        is_close = False
    return FORMAT_ONLY if is_close else DIFFERENT


NUMERIC_STRINGS = st.from_regex(r" ?[+-]?0{0,2}[01]\.?0?(e-?[01])?", fullmatch=True)
NUMERIC_LIKE_STRINGS = NUMERIC_STRINGS | st.text("01.e-+ \t_dnf", max_size=5)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(NUMERIC_LIKE_STRINGS, NUMERIC_LIKE_STRINGS), min_size=40, max_size=60
    )
)
def test_compare_texts_matches_python_reference(spark, pairs):
    left, right = zip(*pairs)
    assert evaluate(spark, compare_texts("a", "b"), a=left, b=right) == [
        reference_compare_values(*pair) for pair in pairs
    ]


def test_as_integer_accepts_only_unsigned_digits_in_int_range(spark):
    valid_cases = {"0101": 101, " 7 ": 7, "000": 0, "000000000002147483647": 2147483647}
    assert_function_outputs(
        spark,
        as_integer,
        valid_cases
        | dict.fromkeys([None, "", "-1", "+1", "7.0", "7\n", "\t7", "2147483648"]),
    )


def test_as_amount_parses_decimals_without_precision_loss(spark):
    max_amount = "9" * 20 + ".999999"
    valid_cases = {" -7.5\t": Decimal("-7.5"), max_amount: Decimal(max_amount)}
    assert_function_outputs(
        spark,
        as_amount,
        valid_cases
        | dict.fromkeys([None, "+7", "7.", ".5", "1e3", "1" * 21, "0.1234567"]),
    )


def test_null_like_values_are_normalized_to_null_sentinel(spark):
    assert_function_outputs(
        spark,
        cleaned,
        dict.fromkeys([None, "", " \t", "None", " NaN ", "nUll"], "NULL")
        | {" nulo ": "nulo"},
    )


def test_value_patterns(spark):
    patterns = {
        None: "MISSING",
        "on 2025-01-31": "DATE",
        " TRUE": "BOOLEAN",
        "-07": "INTEGER",
        "7e0": "NUMBER",
        "7,0": "TEXT",
    }
    assert_function_outputs(spark, value_pattern, patterns)


def test_classify_mismatch_returns_expected_cause(spark):
    cases = [
        ("NaN", None, "MISSING_JSON"),
        ("0", None, "MISSING_GOLD"),
        ("-7.5", "7.50", "SIGN"),
        ("9" * 17 + ".999", "9" * 20, "SCALE"),
        ("7", "8", "ROUNDING"),
        ("7", "8.000001", "AMOUNT"),
        (" 2025-01-31", "2025-01-31T10:00", "TIME_OF_DAY"),
        ("Peña", "PEÑA", "CASE"),
        ("7,000", "7000", "OTHER"),
    ]
    left, right, expected = map(list, zip(*cases))
    assert (
        evaluate(
            spark,
            classify_mismatch("a", "b", as_amount("a"), as_amount("b")),
            a=left,
            b=right,
        )
        == expected
    )
