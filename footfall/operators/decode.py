"""Decode raw messages into typed rows. Malformed lines get a `reject_reason` and never fail the job."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import (
    to_utc_date,
    parse_event_time,
    parse_log_time,
    add_seconds,
)
from footfall.functions.text import number
from footfall.functions.web import request_path

# Field order of tab-separated access lines and comma-separated forum lines.
ACCESS_FIELDS = (
    "ip",
    "ts",
    "request",
    "status",
    "bytes_sent",
    "referer",
    "browser",
    "agent_ip",
)
FORUM_FIELDS = ("ts", "epoch_ms", "user_id", "page_id", "channel", "action")

# Placeholder that the log shipper sends for a line it could not parse.
NO_MATCH = "No match!!!"

# Forum action types, and the sentinel user ID shared by all anonymous events.
VIEW = "View"
REGISTER = "Register"
ANONYMOUS_USER_ID = -1

MESSAGE_ID = ("topic", "shard_no", "log_offset")
EVENT_ORDER = ("ts", *MESSAGE_ID)


def decode_access(messages: DataFrame) -> DataFrame:
    """Add `ACCESS_FIELDS`, `day` and `reject_reason` to messages. Decoded fields are null for rejected rows.

    `ip` is the connecting peer, usually a front-end server. `agent_ip` identifies the visitor.
    """
    df, fields = _split(messages, "\t", ACCESS_FIELDS)
    df = df.withColumn("_clock", F.substring_index(fields["ts"], " ", 1))
    df = _with_column_no_pushdown(df, "_ts", parse_log_time(F.col("_clock"))).drop(
        "_clock"
    )
    reason = (
        F.when(_is_blank(fields["ip"]), "empty_ip")
        .when(fields["ip"] == NO_MATCH, "no_match")
        .when(_is_blank(fields["agent_ip"]), "short_line")
        .when(F.isnull("_ts"), "bad_time")
    )
    typed_fields = {
        "status": F.when(
            fields["status"].rlike(r"^\d{3}\z"), fields["status"].try_cast("int")
        ),
        "bytes_sent": number(fields["bytes_sent"]),
    }
    return _with_decoded_fields(df, fields | typed_fields, reason)


def decode_forum(messages: DataFrame) -> DataFrame:
    """Add `FORUM_FIELDS`, `day` and `reject_reason` to messages. Decoded fields are null for rejected rows."""
    df, fields = _split(messages, ",", FORUM_FIELDS)
    df = _with_column_no_pushdown(df, "_ts", parse_event_time(fields["ts"]))
    reason = F.when(_is_blank(fields["action"]), "short_line").when(
        F.isnull("_ts"), "bad_time"
    )
    typed_fields = {
        name: number(fields[name]) for name in ("epoch_ms", "user_id", "page_id")
    }
    return _with_decoded_fields(df, fields | typed_fields, reason)


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union several batch or streaming feeds, tagging each row with its feed name in `feed`."""
    tagged_feeds = [df.withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_feeds,
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the rows without a `reject_reason`."""
    return df.filter(F.isnull("reject_reason")).drop("reject_reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Keep the rows with a `reject_reason`."""
    return df.filter(F.isnotnull("reject_reason"))


def access_lines(messages: DataFrame, day: date | None = None) -> DataFrame:
    """Return the valid access lines, optionally filtered to one event day regardless of arrival time."""
    if day is None:
        return filter_valid(decode_access(messages))
    # Pre-filter on the day of the month with a cheap substring check to avoid decoding most lines.
    candidates = messages.filter(
        F.substring_index("line", "\t", 2).contains(f"{day.day}/")
    )
    return access_lines(candidates).filter(F.col("day") == day)


def repair_access_lines(rejects: DataFrame, utc_offset: int) -> DataFrame:
    """Return the rejected access messages that can be repaired, with their `day` and `agent_ip`.

    A missing visitor falls back to the message key. An unparseable timestamp falls back to the arrival
    time in the site's time zone, which is `utc_offset` seconds ahead of UTC.
    """
    df, fields = _split(
        rejects.filter(F.col("reject_reason").isin("short_line", "bad_time")),
        "\t",
        ACCESS_FIELDS,
    )
    ts = F.coalesce(
        parse_log_time(F.substring_index(fields["ts"], " ", 1)),
        add_seconds("received_at", utc_offset),
    )
    visitor = F.when(_is_blank(fields["agent_ip"]), F.col("msg_key")).otherwise(
        fields["agent_ip"]
    )
    return df.select(
        *rejects.columns, to_utc_date(ts).alias("day"), visitor.alias("agent_ip")
    ).filter("agent_ip != ''")


def forum_events(messages: DataFrame) -> DataFrame:
    """Decode forum messages and return the valid events."""
    return filter_valid(decode_forum(messages))


def filter_page_requests(lines: DataFrame) -> DataFrame:
    """Keep the lines whose request contains a path, and add it as `path`."""
    return _with_column_no_pushdown(
        lines, "path", request_path(F.col("request"))
    ).filter(F.col("path") != "")


def is_view() -> Column:
    return F.col("action") == VIEW


def is_registration() -> Column:
    return F.col("action") == REGISTER


def viewer() -> Column:
    """Return the event's user ID, or `ANONYMOUS_USER_ID` if it is null."""
    return F.coalesce("user_id", F.lit(ANONYMOUS_USER_ID)).alias("viewer")


def identified(events: DataFrame) -> DataFrame:
    """Filter out events from anonymous users."""
    return events.filter(F.isnotnull("user_id"))


def filter_page_views(events: DataFrame) -> DataFrame:
    """Keep the view events with a non-null `user_id` and `page_id`."""
    return identified(events).filter(is_view() & F.isnotnull("page_id"))


def _with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which would split
    each line once per predicate. Filters on a generator's output are not pushed down, and exploding a
    one-element array is a generator that preserves every row and supports whole-stage code generation.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def _split(
    messages: DataFrame, separator: str, names: tuple[str, ...]
) -> tuple[DataFrame, dict[str, Column]]:
    df = _with_column_no_pushdown(
        messages, "_fields", F.split("line", separator, len(names) + 1)
    )
    return df, {name: F.get("_fields", position) for position, name in enumerate(names)}


def _is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def _with_decoded_fields(
    df: DataFrame, fields: dict[str, Column], reason: Column
) -> DataFrame:
    is_valid = F.isnull("reject_reason")
    fields = fields | {"ts": F.col("_ts"), "day": to_utc_date("_ts")}
    return (
        df.withColumn("reject_reason", reason)
        .withColumns({name: F.when(is_valid, value) for name, value in fields.items()})
        .drop("_fields", "_ts")
    )
