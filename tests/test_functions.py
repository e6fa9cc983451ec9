from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from portledger.functions.dates import (
    retention_cutoff,
    seconds_between,
    timestamp_ntz_literal,
)
from portledger.functions.numbers import bandwidth_kbps, exact_product, lenient_number
from portledger.functions.text import (
    composite_key,
    identifier,
    is_integer_text,
    exceeds_byte_length,
    matches_pattern,
    plain_spelling,
    remove_substring,
    text_in,
)
from portledger.operators.keys import length_prefixed_key
from tests.support import assert_rows_equal, frame, january

CASES = {
    "integer": (
        is_integer_text,
        {
            "12": True,
            "-5": True,
            "007": True,
            "": False,
            "-": False,
            "+1": False,
            " 1": False,
            "1.0": False,
        }
        | {"12\r": False, "12\n": False, "７": False},
    ),
    "text_in": (
        lambda text: text_in(text, ["Active", "É"]),
        {"ACTIVE": True, "é": True, "e": False, "active ": False},
    ),
    "pattern": (
        lambda text: matches_pattern(text, "^[NE]"),
        {"n1": True, "E": True, "UN": False, "": False, "\nN": False},
    ),
    "bytes": (
        lambda text: exceeds_byte_length(text, 12),
        {"a" * 12: False, "a" * 13: True, "é" * 7: True},
    ),
    "strip": (
        lambda text: remove_substring(text, "\r"),
        {"\r1\r.2\r": "1.2", "\r": "", "\n": "\n"},
    ),
    "plain": (
        plain_spelling,
        {" 07\r": "7", "７": "7", "000": "0", "0a": "0a", "10": "10", "a 01": "a 01"},
    ),
    "identifier": (identifier, {"ÉPE ": "épe ", "": None}),
    "number": (
        lenient_number,
        {
            "31a": 31.0,
            " \t+7": 7.0,
            "4e1": 40.0,
            "4e": 4.0,
            ".5": 0.5,
            "3.e1": 3.0,
            "3/1": 3.0,
            "-2E-1": -0.2,
        }
        | {"x31": 0.0, "": 0.0, "７": 0.0, "1e999": float("inf")},
    ),
    "bandwidth": (
        bandwidth_kbps,
        {
            "512K": 512,
            "1.5m": 1500,
            "100 Mbps": 100_000,
            "999999.999G": 999_999_999_000,
            "0.001k": Decimal("0.001"),
        }
        | dict.fromkeys(["", "10", "1234567M", "1.2345M", "1  M", "2M\n", "fast"]),
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_text_functions_return_expected_values_and_propagate_null(spark, case):
    function, expected = CASES[case]
    expected = expected | {None: None}
    df = frame(spark, "text", [(text,) for text in expected])
    assert dict(df.select("text", function("text")).collect()) == expected


def test_composite_key_keeps_delimiters_around_null_fields(spark):
    df = frame(
        spark,
        "a, b, day date",
        [("x", "y", january(5)), (None, "", None), ("x_y", None, None)],
    )
    assert_rows_equal(
        df.select(composite_key("{a}_{b}/{day}")),
        [("x_y/2024-01-05",), ("_/",), ("x_y_/",)],
    )


def test_length_prefixed_keys_are_case_insensitive_and_collision_free(spark):
    df = frame(
        spark,
        "a, b",
        [("x", "1:y"), ("X", "1:Y"), ("x1:", "y"), ("", "x1:y"), ("x", None)],
    )
    keys = [key for (key,) in df.select(length_prefixed_key(["a", "b"])).collect()]
    assert keys[0] == keys[1] and len(set(keys[:4])) == 3 and keys[4] is None


def test_timestamps_ignore_session_dst_transition(spark):
    before_dst = timestamp_ntz_literal(datetime(2024, 3, 9, 2, 30, 0, 250_000))
    in_dst_gap = timestamp_ntz_literal(datetime(2024, 3, 10, 2, 30))
    df = spark.range(1).select(
        in_dst_gap,
        seconds_between(before_dst, in_dst_gap),
        retention_cutoff(lit(january(31)), 60),
    )
    assert_rows_equal(
        df, [(datetime(2024, 3, 10, 2, 30), 86_399.75, datetime(2023, 12, 2))]
    )


def test_exact_product_does_not_overflow(spark):
    assert (
        spark.range(1).select(exact_product(lit(10**15 + 1), lit(10**15))).first()[0]
        == 10**30 + 10**15
    )
