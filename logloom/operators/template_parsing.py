"""Parse log lines into typed fields using their log templates.

Each template is compiled to a regular expression with one capture group per slot. Parsing is
validated by a round trip: formatting the parsed fields must reproduce the original line exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.domains import IntegerRange
from logloom.functions.evaluation import limit_codegen_method_size
from logloom.functions.log_fields import FIELD_DOMAINS, FIELD_FORMATS
from logloom.functions.numbers import integer_divide
from logloom.functions.templates import template_error, template_slots
from logloom.operators.joins import LookupTable
from logloom.operators.log_printing import with_formatted_line
from logloom.scratch import checkpoint

# Separates the captured slot values. Unicode reserves these noncharacters for internal use.
_SLOT_DELIMITER = "\ufdd0\ufdef\ufdd1"


def _get_field_type(field: str) -> str:
    if field == "ts":
        return "timestamp"
    domain = FIELD_DOMAINS[field]
    return domain.data_type if isinstance(domain, IntegerRange) else "string"


FIELD_TYPES = {
    field: _get_field_type(field)
    for field in ("ts", *(f.field for f in FIELD_FORMATS.values()))
}


class _FormParser(NamedTuple):
    """A field format's regex (None for free text) and the function that parses its value."""

    pattern: str | None
    convert: Callable[[Column], Column]


def _parse_number(text: Column) -> Column:
    return text.try_cast("bigint")


def _parse_calendar_time(text: Column) -> Column:
    return F.try_to_timestamp(F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss z yyyy"))


# The digit limits prevent epoch values from overflowing the timestamp type.
_FORM_PARSERS = {
    "e": _FormParser(None, lambda text: F.nullif(text, F.lit("null"))),
    "t": _FormParser(
        r"\w{3} \w{3} \d\d \d\d:\d\d:\d\d UTC \d{4}", _parse_calendar_time
    ),
    "{sec}t": _FormParser(
        r"-?\d{1,12}", lambda text: F.timestamp_seconds(_parse_number(text))
    ),
    "{}t": _FormParser(
        r"-?\d{1,15}", lambda text: F.timestamp_millis(_parse_number(text))
    ),
    "{usec}t": _FormParser(
        r"-?\d{1,18}", lambda text: F.timestamp_micros(_parse_number(text))
    ),
    "{ms}T": _FormParser(
        r"-?\d+", lambda text: integer_divide(_parse_number(text), 1000)
    ),
    "{us}T": _FormParser(
        r"-?\d+", lambda text: integer_divide(_parse_number(text), 1000000)
    ),
}


def _get_form_parser(format_name: str) -> _FormParser:
    is_text = FIELD_TYPES[FIELD_FORMATS[format_name].field] == "string"
    return _FORM_PARSERS.get(
        format_name, _FormParser(None if is_text else r"-?\d+", lambda text: text)
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"[\p{Punct}\s]", r"\\$0")


def _build_slot_pattern(slot: Column) -> Column:
    """Build a slot's regex. Free text stops at any wrapper character, or a space if unwrapped."""
    wrapper = _escape_regex(slot["wrapper"])
    free_text = F.when(wrapper == "", "[^ ]++").otherwise(
        F.format_string("[^%s]*+", wrapper)
    )
    format_specs = [
        (_get_form_parser(name).pattern, re.escape(fmt.unit))
        for name, fmt in FIELD_FORMATS.items()
    ]
    regex = F.get(
        F.lit([pattern and pattern + unit for pattern, unit in format_specs]),
        slot.form_no - 1,
    )
    value = F.concat(
        _escape_regex(slot.prefix),
        F.coalesce(regex, free_text),
        _escape_regex(slot.suffix),
    )
    return F.format_string("%1$s(%2$s|-)%1$s", wrapper, value)


def _build_template_layouts(log_templates: DataFrame) -> DataFrame:
    """Build each template's slots, plus the regex and replacement that delimit their values."""
    log_format = F.col("log_format")
    group_refs = F.transform(
        "_slots", lambda _, i: F.format_string(f"$%d{_SLOT_DELIMITER}", i + 1)
    )
    pattern = F.array_join(F.transform("_slots", _build_slot_pattern), " ")
    return log_templates.select(
        "template_id",
        log_format,
        template_error(log_format).alias("_problem"),
        template_slots(log_format).alias("_slots"),
    ).withColumns(
        {
            "_pattern": F.format_string(r"\A%s\z", pattern),
            "_groups": F.array_join(group_refs, ""),
        }
    )


def _extract_value_text(slot: Column, text: Column) -> Column:
    """Strip a slot's prefix and suffix. A dash means null, except in ``%e``, which uses "null"."""
    start = F.length(slot["prefix"])
    stripped = F.substr(
        text, start + 1, F.length(text) - start - F.length(slot["suffix"])
    )
    return F.when((text != "-") | (slot["form"] == "e"), stripped)


def _parse_field(field: str) -> Column:
    """Parse a field. Formats only round down or omit values, so the greatest is most precise."""
    candidates = []
    for name, fmt in FIELD_FORMATS.items():
        if fmt.field == field:
            text = F.get("_texts", F.array_position("_forms", name) - 1)
            stripped = F.replace(text, F.lit(fmt.unit)) if fmt.unit else text
            candidates.append(
                _get_form_parser(name).convert(stripped).try_cast(FIELD_TYPES[field])
            )
    return F.greatest(*candidates) if len(candidates) > 1 else candidates[0]


def parse_by_template(lines: DataFrame, log_templates: DataFrame) -> DataFrame:
    """Parse each ``log_value`` using the template identified by its ``template_id``.

    Adds ``log_format``, a failure ``reason``, an ``outcome`` of ``ok`` or ``quarantined``, and the
    ``FIELD_TYPES`` columns. A field is null unless it appears in a successfully parsed line.
    Parsing is strict: a line is quarantined if an unwrapped value contains a space or a wrapped
    value contains one of its wrapper characters.
    """
    line = F.col("log_value")
    layouts = LookupTable(
        checkpoint(_build_template_layouts(log_templates)), ["template_id"]
    )
    splittable_line = F.when(~line.contains(_SLOT_DELIMITER), line)
    delimited_line = F.regexp_replace(
        splittable_line, F.col("_pattern"), F.col("_groups")
    )
    matches_template = F.equal_null(F.size("_pieces"), F.size("_slots") + 1)
    slot_values = F.when(
        matches_template, F.zip_with("_slots", "_pieces", _extract_value_text)
    )
    parsed = (
        layouts.attach(lines)
        .withColumn("_pieces", F.split(delimited_line, _SLOT_DELIMITER))
        .withColumns({"_texts": slot_values, "_forms": F.col("_slots.form")})
        .withColumns(
            dict(
                zip(
                    FIELD_TYPES,
                    limit_codegen_method_size(list(map(_parse_field, FIELD_TYPES))),
                )
            )
        )
    )
    reason = (
        F.when(F.isnotnull("_problem"), F.concat(F.lit("the template's "), "_problem"))
        .when(F.isnull("_slots"), "the template is unknown")
        .when(line.isNull() | (line == ""), "the line is empty")
        .when(~matches_template, "the line does not fit the template")
        .when(F.col("_printed") != line, "the fields would print as another line")
    )
    is_valid = F.isnull("reason")
    return (
        with_formatted_line(parsed, "_printed", "_slots")
        .withColumn("reason", reason)
        .select(
            *lines.columns,
            "log_format",
            "reason",
            F.when(is_valid, "ok").otherwise("quarantined").alias("outcome"),
            *(F.when(is_valid, F.col(field)).alias(field) for field in FIELD_TYPES),
        )
    )
