"""Log timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.text import is_full_match

DEFAULT_START = datetime(2024, 1, 1, tzinfo=UTC)
MINUTE, HOUR, DAY = 60, 3600, 86400

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_KEY_PATTERN = rf"\[{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\]"
_VALID_TIME_KEY_PATTERN = (
    rf"\[{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\]"
)


def _to_utc_wall_clock(ts: Column) -> Column:
    """Return the UTC wall-clock time as a ``TIMESTAMP_NTZ``, truncated to seconds."""
    return F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def wall_clock_as_utc(wall_clock: Column) -> Column:
    """Interpret a string or ``TIMESTAMP_NTZ`` as a UTC timestamp."""
    return F.concat(wall_clock.cast("string"), F.lit("Z")).try_cast("timestamp")


def tick_time(start: Column | datetime, offset_seconds: Column) -> Column:
    """Truncate ``start`` to seconds and add ``offset_seconds``."""
    return F.timestamp_seconds(F.unix_seconds(F.lit(start)) + offset_seconds)


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def period_start(ts: Column, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its minute, hour or other fixed period."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, period_seconds))


def log_key(ts: Column) -> Column:
    """The key of a log record: ``[2024-01-01 00:00:00]``."""
    return F.concat(F.lit("["), _to_utc_wall_clock(ts).cast("string"), F.lit("]"))


def key_time(key: Column) -> Column:
    """Parse a log key into a timestamp, or return null if its format, date or time is invalid."""
    return F.when(
        is_full_match(key, _VALID_TIME_KEY_PATTERN),
        wall_clock_as_utc(key.substr(2, 19)),
    )


def extract_key_date(key: Column) -> Column:
    """Extract the date string from a log key. Only the format is validated, not the date."""
    return F.when(is_full_match(key, _KEY_PATTERN), key.substr(2, 10))


def calendar_text(ts: Column) -> Column:
    """An instant in words: ``Mon Jan 01 00:00:00 UTC 2024``."""
    day, space = utc_day(ts), F.lit(" ")
    ts_string = _to_utc_wall_clock(ts).cast("string")
    day_and_time = F.substring_index(ts_string, "-", -1)
    year = F.substring_index(ts_string, "-", 1)
    return F.concat(
        F.dayname(day),
        space,
        F.monthname(day),
        space,
        day_and_time,
        F.lit(" UTC "),
        year,
    )
