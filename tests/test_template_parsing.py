"""Round-trip tests for formatting and parsing log lines with arbitrary templates."""

from datetime import UTC, timedelta

from pyspark.sql import functions as F

from logloom.functions.log_fields import (
    COMBINED_FORMAT,
    DIRECTIVES,
    FIELD_FORMATS,
    FULL_FORMAT,
)
from logloom.jobs.log_load import load_by_template
from logloom.operators.log_printing import format_by_template
from logloom.operators.template_parsing import FIELD_TYPES, parse_by_template
from logloom.scratch import checkpoint
from logloom.sources.tables import read_table, create_literal_df
from tests import expected
from tests.support import assert_same_rows
from tests.test_log_printing import render_line

TEMPLATE_SCHEMA = "template_id int, log_format string"
LOG_FORMATS = [
    COMBINED_FORMAT,
    FULL_FORMAT,
    r'"\[%{sec}t\] \|%a\| %<s \^\]%{a.b$}C %b %{(}T \*\*%m\*\* %e" marks',
    r'"%t %-u \\%h %{ms}T %{}t %C %Z" mixed',
]


def assert_round_trip(parsed_row: dict, record: dict, log_format: str | None) -> None:
    """Assert that an unambiguous line parses to exactly the fields rendered in it.

    Any other line must either be quarantined or render back to the same text.
    """
    line = render_line(log_format, record)
    expected_fields = dict.fromkeys(FIELD_TYPES)
    is_unambiguous = True
    tokens = [
        token for token in expected.tokenize_template(log_format) if "%-" not in token
    ]
    ts_precision = timedelta(seconds=1)
    for token in tokens:
        directive, modifier, wrapper, argument = expected.parse_token(token)
        if directive not in DIRECTIVES:
            continue
        field = (
            "status"
            if (modifier, directive) == (">", "s")
            else FIELD_FORMATS[directive].field
        )
        value = record[field]
        if render_line(log_format, record | {field: None}) != line:
            expected_fields[field] = value
        if directive == "t" and "{" in token and argument != "sec":
            ts_precision = timedelta(milliseconds=1)
        if isinstance(value, str):
            is_unambiguous &= (
                set(wrapper).isdisjoint(value) if wrapper else min(value or " ") > " "
            )
    if expected_fields["ts"]:
        expected_fields["ts"] -= (expected_fields["ts"] - expected.START) % ts_precision

    parsed_fields = {field: parsed_row[field] for field in FIELD_TYPES}
    if line and is_unambiguous:
        assert (parsed_row["outcome"], parsed_fields) == ("ok", expected_fields), line
    elif line and parsed_row["outcome"] == "ok":
        utc_override = {
            "ts": parsed_fields["ts"] and parsed_fields["ts"].astimezone(UTC)
        }
        assert render_line(log_format, parsed_fields | utc_override) == line
    else:
        assert (parsed_row["outcome"], parsed_fields) == (
            "quarantined",
            dict.fromkeys(FIELD_TYPES),
        )


def test_formatted_records_round_trip(spark, data_dir, either_scale):
    templates_df = create_literal_df(spark, enumerate(LOG_FORMATS), TEMPLATE_SCHEMA)
    records_df = read_table(spark, data_dir, "access_records").withColumn(
        "template_id", F.pmod("record_id", F.lit(len(LOG_FORMATS)))
    )
    lines_df = format_by_template(records_df, templates_df).select(
        "record_id", "template_id", "log_value"
    )
    parsed_rows = (
        parse_by_template(checkpoint(lines_df), templates_df).toArrow().to_pylist()
    )
    records_by_id = {
        record["record_id"]: record for record in records_df.toArrow().to_pylist()
    }
    for row in parsed_rows:
        assert_round_trip(
            row, records_by_id[row["record_id"]], LOG_FORMATS[row["template_id"]]
        )
    assert {row["template_id"] for row in parsed_rows if row["outcome"] == "ok"} == {
        0,
        1,
        2,
        3,
    }


def test_unparseable_lines_are_quarantined_with_text_template_and_reason(
    spark, tmp_path
):
    formats = {1: '"%h %>s %{ms}T"', 2: '"%h  %u"', 3: '"%t %{sec}t"'}
    # Synthetic lines, deliberately malformed for this test.
    cases = [
        (1, "a 200 1000ms", None),
        (1, "a b 200 1000ms", "the line does not fit the template"),
        (1, "a 99999999999 1000ms", "the fields would print as another line"),
        (1, "a 200 1001ms", "the fields would print as another line"),
        (3, "Mon Feb 31 00:00:00 UTC 2024 -", "the fields would print as another line"),
        (3, f"- {'9' * 19}", "the line does not fit the template"),
        (1, None, "the line is empty"),
        (2, "a b", "the template's token 1 is empty"),
        (None, "a", "the template is unknown"),
    ]
    lines_df = create_literal_df(
        spark, [case[:2] for case in cases], "template_id int, log_value string"
    )
    load_by_template(
        lines_df,
        create_literal_df(spark, formats.items(), TEMPLATE_SCHEMA),
        str(tmp_path / "log"),
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "log/outcome=quarantined"))
    assert_same_rows(
        quarantine_df.select("log_format", "log_value", "reason"),
        [
            (formats.get(template_id), line, reason)
            for template_id, line, reason in cases[1:]
        ],
    )
