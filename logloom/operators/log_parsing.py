"""Parse formatted log records into typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.clock import key_time
from logloom.functions.text import is_full_match

# The supported line format, as a log template and as a regex.
SITE_FORMAT = r'"%h \"%u\" \"%m\" \"%r\" %>s %b %D %v" site'
_SITE_LINE_PATTERN = r'[^ "]++ "[^"]*+" "[^"]*+" "[^"]*+" [0-9]{3} (?:[0-9]{1,18}Bytes|-) [0-9]{1,18}ms [^ "]++'

PARSED_SCHEMA = (
    "ts timestamp, remote_host string, remote_user string, request_method string, "
    "request_line string, status int, response_bytes bigint, duration_ms bigint, server_name string"
)


def parse_records(records: DataFrame) -> DataFrame:
    """Add an ``outcome`` of ``bad_key``, ``bad_value`` or ``ok``, and parse the valid records.

    ``log_value`` is validated with a single regex match, then split on quotes and spaces.
    Extracting capture groups instead would run the regex once per field.
    """
    log_value = F.col("log_value")
    quote_parts = F.col("_quoted")
    tail_parts = F.col("_tail")
    outcome = (
        F.when(F.isnull("ts"), "bad_key")
        .when(is_full_match(log_value, _SITE_LINE_PATTERN), "ok")
        .otherwise("bad_value")
    )
    is_valid = F.col("outcome") == "ok"
    byte_count = F.translate(F.get(tail_parts, 2), "-Bytes", "0")
    fields = {
        "ts": F.when(is_valid, F.col("ts")),
        "remote_host": F.rtrim(F.get(quote_parts, 0)),
        "remote_user": F.nullif(F.get(quote_parts, 1), F.lit("-")),
        "request_method": F.get(quote_parts, 3),
        "request_line": F.get(quote_parts, 5),
        "status": F.get(tail_parts, 1).cast("int"),
        "response_bytes": byte_count.cast("bigint"),
        "duration_ms": F.substring_index(F.get(tail_parts, 3), "ms", 1).cast("bigint"),
        "server_name": F.get(tail_parts, 4),
    }
    return (
        records.withColumn("ts", key_time(F.col("log_key")))
        .withColumn("outcome", outcome)
        .withColumn("_quoted", F.split(F.when(is_valid, log_value), '"'))
        .withColumn("_tail", F.split(F.get(quote_parts, 6), " "))
        .withColumns(fields)
        .drop("_quoted", "_tail")
    )
