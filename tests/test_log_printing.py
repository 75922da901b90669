"""Tests for parsing and validating log templates, and using them to format and parse records."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logloom.functions.log_fields import (
    COMBINED_FORMAT,
    DIRECTIVES,
    FIELD_FORMATS,
    FULL_FORMAT,
)
from logloom.functions.templates import template_slots
from logloom.jobs.log_load import LogTable
from logloom.operators.log_printing import (
    validate_templates,
    parse_line_layout,
    find_malformed_templates,
    format_by_template,
    format_records,
)
from logloom.plans.printing import render_by_template
from logloom.plans.runs import run_template_check
from logloom.sources.tables import read_table, create_literal_df
from tests import expected
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    evaluate_column_function,
    table_rows,
)

UNITS = {
    "B": "Bytes",
    "b": "Bytes",
    "I": "Bytes",
    "O": "Bytes",
    "D": "ms",
    "k": "(alives)",
}


def render_token(token: str, record: dict) -> str | None:
    directive, modifier, wrapper, argument = expected.parse_token(token)
    if "%-" in token:
        return "-"
    if directive not in DIRECTIVES:
        return None
    value = record[
        (
            "status"
            if (modifier, directive) == (">", "s")
            else FIELD_FORMATS[directive].field
        )
    ]
    if value is None or (directive, value) == ("b", 0):
        text = "null" if directive == "e" else "-"
    elif directive == "C":
        text = f"{argument}={value}"
    elif directive == "T":
        text = f"{value * {'ms': 1000, 'us': 1000000}.get(argument, 1)}{argument}"
    elif directive == "t" and "{" in token:
        millis = (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)
        text = {"sec": millis // 1000, "usec": millis * 1000}.get(argument, millis)
    elif directive == "t":
        text = f"{value:%a %b %d %H:%M:%S UTC %Y}"
    else:
        text = f"{value}{UNITS.get(directive, '')}"
    return f"{wrapper}{text}{wrapper}"


def is_malformed(token: str) -> bool:
    directive, _, wrapper, _ = expected.parse_token(token)
    has_unclosed_brace = "{" in token and "}" not in token.partition("{")[2]
    has_unclosed_argument = has_unclosed_brace and directive in (
        "ti",
        "to",
        *"CeinopPtT",
    )
    return has_unclosed_argument or token[2 * len(wrapper) :] in ("", "\\")


def render_line(log_format: str | None, record: dict) -> str | None:
    tokens = expected.tokenize_template(log_format)
    if any(is_malformed(token) for token in tokens if "%-" not in token):
        return None
    fields = (render_token(token, record) for token in tokens)
    return expected.trimmed(" ".join(field for field in fields if field is not None))


def expected_token_rows(source_id: int, log_format: str | None) -> list[tuple]:
    rows = []
    for token_no, token in enumerate(expected.tokenize_template(log_format)):
        directive, modifier, wrapper, argument = expected.parse_token(token)
        if modifier == "-":
            status = "suppressed"
        elif is_malformed(token):
            status = "malformed"
        elif directive in ("ti", "to", *"aABbCDefhHiklmnopPqrRstTuUvVXIO"):
            status = "field"
        else:
            status = "ignored"
        nickname = expected.trimmed(log_format.rpartition('"')[2])
        rows.append(
            (
                source_id,
                token_no,
                directive,
                modifier,
                wrapper,
                argument,
                nickname,
                status,
            )
        )
    return rows


@pytest.fixture
def jumbled_templates() -> list[str]:
    """Return synthetic templates built from random syntax fragments for fuzz testing."""
    fragments = [
        *'%%%%-><{}\\"[ttTsCbeé1^\t',
        "{sec}",
        "{us}",
        "{}",
        '\\"',
        "ti",
        " ",
        " ",
    ]
    rng = random.Random(3)
    return ['"' + "".join(rng.choices(fragments, k=8)) + '" x' for _ in range(1500)]


def test_builtin_formats_have_expected_slot_counts(spark):
    assert len(DIRECTIVES) == 33
    assert len(parse_line_layout(spark, COMBINED_FORMAT)) == 9
    assert len(parse_line_layout(spark, COMBINED_FORMAT.removesuffix("combined"))) == 9
    assert len(parse_line_layout(spark, FULL_FORMAT)) == 36


@pytest.mark.parametrize(
    ("log_format", "line"),
    [
        ('"%t"', "Mon Jan 01 00:00:00 UTC 2024"),
        (
            '"%{sec}t %{msec}t %{usec}t" times',
            "1704067200 1704067200000 1704067200000000",
        ),
        (r'"\"%{sec}t\" %Z \"%-h\""', '"1704067200" -'),
        (r'"\[%{sec}t\]"', "[1704067200["),
        (r'  "%{id}C \"%b\" %e %h:%T %{ms}T "  ', 'id= "-" null 2 2000ms'),
        ("%t", ""),
        ('""', ""),
        ("", ""),
        (None, ""),
    ],
)
def test_fixed_template_renders_expected_line(spark, log_format, line):
    schema = "ts timestamp, cookie string, response_bytes bigint, env_value string, serve_time int"
    record_df = create_literal_df(spark, [(expected.START, "", 0, None, 2)], schema)
    assert record_df.select(format_records(spark, log_format)).first()[0] == line


@pytest.mark.parametrize("log_format", ['"%a  %b"', '"%{id_C"', r'"%a \""'])
def test_format_records_rejects_malformed_template(spark, log_format):
    with pytest.raises(ValueError, match="Malformed log template"):
        format_records(spark, log_format)


def test_format_records_prunes_unused_columns(spark, data_dir):
    lines_df = read_table(spark, data_dir, "access_records").select(
        format_records(spark, '"%h %>s"')
    )
    assert "ReadSchema: struct<remote_host:string,status:int>" in get_physical_plan(
        lines_df
    )


def test_each_record_is_rendered_with_its_own_template(
    spark, data_dir, tmp_path, caplog
):
    formats = {
        row["template_id"]: row["log_format"]
        for row in table_rows(data_dir, "log_templates")
    }
    lines_df = render_by_template(spark, data_dir, str(tmp_path / "report"))
    assert "malformed templates" in caplog.text
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")).select("template_id", "problem"),
        [(11, "token 1 is empty"), (12, "token 1 has an unclosed brace")],
    )
    assert_same_rows(
        lines_df,
        [
            (
                record["record_id"],
                render_line(formats.get(record["template_id"], '"{C"'), record),
            )
            for record in table_rows(data_dir, "access_records")
        ],
    )


def test_fuzzed_templates_match_reference_renderer(
    spark, data_dir, jumbled_templates, either_scale
):
    templates_df = create_literal_df(
        spark, enumerate(jumbled_templates), "template_id bigint, log_format string"
    )
    record = next(row for row in table_rows(data_dir, "access_records") if row["ts"])
    replicated_df = (
        read_table(spark, data_dir, "access_records")
        .filter(F.col("record_id") == record["record_id"])
        .limit(1)
        .withColumn(
            "template_id",
            F.explode(F.sequence(F.lit(0), F.lit(len(jumbled_templates) - 1))),
        )
    )
    expected_rows = [
        (template_id, render_line(text, record))
        for template_id, text in enumerate(jumbled_templates)
    ]
    assert_same_rows(
        format_by_template(replicated_df, templates_df).select(
            "template_id", "log_value"
        ),
        expected_rows,
    )
    assert_same_rows(
        find_malformed_templates(templates_df).select("template_id"),
        [(template_id,) for template_id, line in expected_rows if line is None],
    )


def test_valid_templates_parse_into_slots(spark, jumbled_templates):
    templates = [*jumbled_templates, '"%{h %u"', '"%-{xi %u"']
    valid_templates = [
        text
        for text in templates
        if all(row[-1] != "malformed" for row in expected_token_rows(0, text))
    ]
    assert valid_templates[-2:] == templates[-2:]
    assert (
        None
        not in evaluate_column_function(spark, template_slots, valid_templates).values()
    )


def test_validate_templates_classifies_fuzzed_tokens(spark, jumbled_templates):
    templates_df = create_literal_df(
        spark, enumerate(jumbled_templates), "id int, log_format string"
    )
    assert_same_rows(
        validate_templates(templates_df, "log_format"),
        [
            row
            for template_row in enumerate(jumbled_templates)
            for row in expected_token_rows(*template_row)
        ],
    )


def test_template_check_covers_all_runs(spark, data_dir):
    expected_rows = []
    for run in table_rows(data_dir, "run_settings"):
        log_format = (expected.parse_properties(run["config_xml"]) or {}).get(
            "logFormat"
        )
        expected_rows += expected_token_rows(run["run_id"], log_format)
    assert_same_rows(run_template_check(spark, data_dir), expected_rows)


def test_log_load_is_idempotent_and_preserves_other_loads(spark, tmp_path):
    valid_line = 'h "-" "" "two\nlines" 200 - 007ms s\t'
    key = expected.format_log_key(0)
    schema = "shard_id bigint, seq bigint, log_key string, log_value string"
    first_batch = [
        (1, 0, key, valid_line),
        (1, 0, key, valid_line),
        (1, 1, key, valid_line + " "),
        (1, 2, None, None),
    ]
    log_table = LogTable(spark, str(tmp_path / "log"))
    for batch in (
        first_batch,
        [(2, 0, key, valid_line.replace("200 -", "404 12Bytes"))],
        first_batch[::-1],
    ):
        log_table.load(create_literal_df(spark, batch, schema))

    common_fields = (expected.START, "h", None, "", "two\nlines")
    assert_same_rows(
        log_table.table().drop("load_id", "day"),
        [(1, 0, *common_fields, 200, 0, 7, "s\t")] * 2
        + [(2, 0, *common_fields, 404, 12, 7, "s\t")],
    )
    assert_same_rows(
        log_table.quarantine().drop("load_id"),
        [(1, 1, "bad_value", key, valid_line + " "), (1, 2, "bad_key", None, None)],
    )
    assert (tmp_path / "log/destination=table/day=2024-01-01").is_dir()
