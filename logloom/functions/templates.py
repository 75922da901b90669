r"""Parse a column of Apache-style log templates, such as ``"%h \"%r\" %>s %{ms}T" nickname``.

A token's directive is its last run of letters. Leading escaped characters wrap the value on
both sides, braces enclose an argument, and ``%-`` suppresses the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.log_fields import (
    DIRECTIVES,
    DIRECTIVES_WITH_ARGUMENT,
    FIELD_FORMATS,
)
from logloom.functions.text import is_full_match, space_tokens, strip_controls


def template_tokens(log_format: Column) -> Column:
    """Tokenize the text between the first character and last quote; empty if there is none."""
    body = F.regexp_extract(strip_controls(log_format), r'(?s)\A.(.*)"', 1)
    return F.when(body != "", space_tokens(body)).otherwise(F.array())


def template_nickname(log_format: Column) -> Column:
    """Extract the nickname after the last quote. It has no effect on rendered lines."""
    return strip_controls(F.substring_index(log_format, '"', -1))


def token_directive(token: Column) -> Column:
    """Return the token's last run of letters, or an empty string if there is none."""
    return F.regexp_extract(token, r"(?<!\p{L})(\p{L}++)\P{L}*+\z", 1)


def token_modifier(token: Column) -> Column:
    """Return the first ``-``, ``>`` or ``<`` that directly follows a percent sign, or null."""
    return F.get(F.regexp_extract_all(token, F.lit("%([-><])"), 1), 0)


def token_wrapper(token: Column) -> Column:
    """Extract and unescape the token's leading escaped characters."""
    return F.regexp_replace(
        F.regexp_extract(token, r"(?s)\A(?:\\.)*+", 0), r"(?s)\\(.)", "$1"
    )


def token_argument(token: Column) -> Column:
    """Return the text between the first ``{`` and the next ``}``, or an empty string."""
    return F.regexp_extract(token, r"\{([^}]*)\}", 1)


def has_unclosed_brace(token: Column) -> Column:
    """Check whether the token's first opening brace is never closed."""
    return is_full_match(token, r"[^{]*\{[^}]*")


def _token_error(token: Column) -> Column:
    """Return the token's validation error, or null if valid. Callers exempt suppressed tokens."""
    takes_argument = token_directive(token).isin(*DIRECTIVES_WITH_ARGUMENT)
    return (
        F.when(token == "", "is empty")
        .when(is_full_match(token, r"(?s)(?:\\.)*+\\?"), "has nothing but escapes")
        .when(has_unclosed_brace(token) & takes_argument, "has an unclosed brace")
    )


def classify_token(token: Column) -> Column:
    """Return ``suppressed``, ``malformed``, ``field`` or ``ignored``, whichever applies first."""
    return (
        F.when(token_modifier(token) == "-", "suppressed")
        .when(_token_error(token).isNotNull(), "malformed")
        .when(token_directive(token).isin(*DIRECTIVES), "field")
        .otherwise("ignored")
    )


def template_error(log_format: Column) -> Column:
    """Return the template's first error, such as ``token 2 is empty``, or null if it is valid."""

    def format_error(token: Column, token_index: Column) -> Column:
        error = F.when(~token.contains("%-"), _token_error(token))
        return F.concat(F.format_string("token %d ", token_index), error)

    return F.get(
        F.array_compact(F.transform(template_tokens(log_format), format_error)), 0
    )


def _token_to_slot(token: Column) -> Column:
    """Parse a token into a slot struct, or return null if it produces no output."""
    directive = token_directive(token)
    argument = token_argument(token)
    has_brace = token.contains("{")
    candidate_keys = F.array(
        F.when(has_brace, F.concat(F.lit("{"), argument, F.lit("}"), directive)),
        F.when(has_brace, F.concat(F.lit("{}"), directive)),
        F.concat(token_modifier(token), directive),
        directive,
    )
    format_key = F.get(
        F.array_intersect(candidate_keys, F.split(F.lit(" ".join(FIELD_FORMATS)), " ")),
        0,
    )
    field_slot = F.struct(
        format_key.alias("form"),
        F.find_in_set(format_key, F.lit(",".join(FIELD_FORMATS))).alias("form_no"),
        argument.alias("argument"),
        token_wrapper(token).alias("wrapper"),
        F.when(directive == "C", F.concat(argument, F.lit("=")))
        .otherwise("")
        .alias("prefix"),
        F.when(directive == "T", argument).otherwise("").alias("suffix"),
    )
    suppressed_slot = F.expr(
        "struct(NULL AS form, NULL AS form_no, "
        "'' AS argument, '' AS wrapper, '' AS prefix, '' AS suffix)"
    )
    return F.when(token.contains("%-"), suppressed_slot).when(
        format_key.isNotNull(), field_slot
    )


def template_slots(log_format: Column) -> Column:
    """Parse a template into ``array<struct<form, form_no, argument, wrapper, prefix, suffix>>``.

    ``form`` is a key of ``FIELD_FORMATS`` and ``form_no`` is its 1-based position; both are null
    in a suppressed slot. Unknown tokens are skipped. The result is null if ``template_error``
    reports an error.
    """
    slots = F.filter(
        F.transform(template_tokens(log_format), _token_to_slot),
        lambda slot: slot.isNotNull(),
    )
    return F.when(template_error(log_format).isNull(), slots)
