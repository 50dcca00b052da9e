"""Timestamp parsing and bucketing.

Timestamps in log lines are in the site's local time. They are parsed as UTC to preserve the logged value,
so a hit always belongs to the date shown in the log. Nothing here depends on the session time zone.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Default offset of the site's local time, in seconds ahead of UTC.
SITE_UTC_OFFSET = 8 * HOUR

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Supported formats: d/MMM/yyyy:HH:mm:ss, yyyy-MM-dd HH:mm:ss and yyyy-MM-dd.
_YEAR = r"(?!0000)\d\d\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
LOG_TIME_PATTERN = rf"^\d\d?/\w\w\w/{_YEAR}:{_TIME_OF_DAY}\z"
EVENT_TIME_PATTERN = rf"^{_YEAR}-\d\d-\d\d {_TIME_OF_DAY}\z"
DATE_PATTERN = rf"^{_YEAR}-\d\d-\d\d\z"


def parse_log_time(text: Column) -> Column:
    """Parse a timestamp such as `5/Mar/2024:10:45:14`. Invalid dates such as 31 September return null."""
    # Everything after the day has a fixed width, and slicing bytes is faster than parsing with a format pattern.
    raw_bytes = text.cast("binary")

    def extract_field(offset_from_end: int, width: int) -> Column:
        return F.substring(raw_bytes, -offset_from_end, width).cast("string")

    month = F.find_in_set(F.lower(extract_field(17, 3)), F.lit(",".join(MONTHS)))
    day = F.concat_ws(
        "-", extract_field(13, 4), month.cast("string"), F.substring_index(text, "/", 1)
    ).try_cast("date")
    hours, minutes, seconds = (
        extract_field(offset_from_end, 2).try_cast("int")
        for offset_from_end in (8, 5, 2)
    )
    epoch_seconds = F.unix_date(day).cast("long") * DAY + (
        hours * HOUR + minutes * MINUTE + seconds
    )
    return F.when(text.rlike(LOG_TIME_PATTERN), F.timestamp_seconds(epoch_seconds))


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format."""
    return F.when(
        text.rlike(EVENT_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def parse_day(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC rather than system local time."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def interval_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of width `seconds` that contains the timestamp."""
    if seconds <= 0:
        raise ValueError(f"An interval must be at least a second wide, not {seconds}.")
    return F.floor(F.unix_seconds(timestamp) / seconds)


def interval_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned interval of width `seconds` that contains the timestamp."""
    return F.timestamp_seconds(interval_index(timestamp, seconds) * seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. For a timestamp parsed from a log line, this is the logged date."""
    return F.date_from_unix_date(interval_index(timestamp, DAY).cast("int"))


def is_on_days(date_col: str, days: Sequence[date | str]) -> Column:
    """Build a predicate for `date_col` in `days` that supports Parquet predicate pushdown.

    Pushed-down filters are converted through Java's legacy hybrid calendar, which skips ten days in 1582.
    Dates before 1970 are therefore compared as integers, which Spark evaluates without pushdown.
    """
    date_literals = [F.lit(str(value)).cast("date") for value in days]
    if all(str(value) >= "1970" for value in days):
        return F.col(date_col).isin(date_literals)
    return F.unix_date(date_col).isin([F.unix_date(value) for value in date_literals])


def is_between_micros(
    timestamp_col: str, start_micros: int | None, end_micros: int | None
) -> Column:
    """Build an inclusive range predicate on epoch microseconds. See `is_on_days` for the pushdown caveat."""
    if start_micros is None or start_micros < 0:
        return F.unix_micros(timestamp_col).between(start_micros, end_micros)
    return F.col(timestamp_col).between(
        F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    )


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(interval_index(timestamp, HOUR), F.lit(24))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp, dropping any fractional seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)
