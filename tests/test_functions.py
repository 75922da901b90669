"""Tests for string, numeric and timestamp column expressions."""

from datetime import UTC, date, datetime

from logloom.functions import clock, numbers, text
from tests.support import evaluate_column_function


def test_space_tokens_keeps_leading_and_inner_empty_tokens(spark):
    expected = {
        "a b": ("a", "b"),
        "a  b": ("a", "", "b"),
        " a": ("", "a"),
        "a  ": ("a",),
        "": ("",),
        "   ": (),
        "a\tb\f ": ("a\tb\f",),
        "A a,": ("A", "a,"),
        None: None,
    }
    assert evaluate_column_function(spark, text.space_tokens, expected) == expected


def test_whitespace_tokens_splits_on_five_delimiters_only(spark):
    expected = {
        " a  b\t\r\nc\fd ": ("a", "b", "c", "d"),
        "a\x0bb\xa0c": ("a\x0bb\xa0c",),
        "": (),
        "   ": (),
        None: None,
    }
    assert evaluate_column_function(spark, text.whitespace_tokens, expected) == expected


def test_strip_controls_trims_spaces_and_c0_control_characters(spark):
    expected = {
        "\x00\t a b\r\n": "a b",
        "\xa0a\x7f": "\xa0a\x7f",
        " \x1f": "",
        "": "",
        None: None,
    }
    assert evaluate_column_function(spark, text.strip_controls, expected) == expected


def test_percent_decode_preserves_plus_signs_and_unescaped_percent_signs(spark):
    expected = {"a%2Fb+c": "a/b+c", "%C3%A9": "é", "100%": "100%"}
    assert evaluate_column_function(spark, text.percent_decode, expected) == expected


def test_lower_case_function_is_null_safe_and_callable_from_sql(spark):
    text.register_lower_case(spark, "quiet")
    row = spark.sql("SELECT quiet(NULL), quiet(''), quiet(' ÉA\n1 ')").first()
    assert tuple(row) == (None, "", " éa\n1 ")


def test_parse_integer_accepts_only_ascii_digits_and_allowed_sign(spark):
    expected = {"-007": -7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["1" * 19, "+1", " 1", "1\n", "1e3", "1.0", "٣", "-", "", None]
    )
    assert (
        evaluate_column_function(
            spark, lambda col: numbers.parse_integer(col, "-"), expected
        )
        == expected
    )


def test_ipv4_addresses_parse_strictly_and_format_without_leading_zeros(spark):
    expected = {
        "0.0.0.0": "0.0.0.0",
        "255.255.255.255": "255.255.255.255",
        "010.1.002.3": "10.1.2.3",
    }
    expected |= dict.fromkeys(
        ["1.2.3.256", "1.2.3", "1.2.3.4.5", "1.2.3.0004", "::1", "", None]
    )
    formatted = evaluate_column_function(
        spark, lambda col: numbers.format_address(numbers.parse_address(col)), expected
    )
    assert formatted == expected


def test_integer_divide_is_exact_beyond_double_precision(spark):
    dividend = 2**62 + 5
    assert evaluate_column_function(
        spark, lambda col: numbers.integer_divide(col, 3), [dividend], "bigint"
    ) == {dividend: dividend // 3}


def test_timestamp_formatting_uses_utc_and_truncates_fractional_seconds(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 5, 999999, tzinfo=UTC)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)

    def evaluate(func):
        results = evaluate_column_function(
            spark, func, [dst_gap_ts, pre_epoch_ts, None], "timestamp"
        )
        return results[dst_gap_ts], results[pre_epoch_ts], results[None]

    assert evaluate(clock.log_key) == (
        "[2024-03-10 02:30:05]",
        "[1969-12-31 23:59:59]",
        None,
    )
    assert evaluate(clock.utc_day) == (date(2024, 3, 10), date(1969, 12, 31), None)
    assert evaluate(clock.calendar_text) == (
        "Sun Mar 10 02:30:05 UTC 2024",
        "Wed Dec 31 23:59:59 UTC 1969",
        None,
    )


def test_key_time_requires_exact_format_and_valid_timestamp(spark):
    expected = {"[2024-02-29 23:59:59]": datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)}
    expected |= dict.fromkeys(
        [
            "[2023-02-29 00:00:00]",
            "[2024-01-01 24:00:00]",
            "[2024-01-01 00:00:60]",
            "[2024-01-01T00:00:00]",
            "[2024-01-01 00:00:00]\n",
            " [2024-01-01 00:00:00]",
            "",
            None,
        ]
    )
    assert evaluate_column_function(spark, clock.key_time, expected) == expected
