"""Sessionization: group each visitor's activity into sessions, split by inactivity longer than the gap.

Activity is pre-aggregated into time buckets as wide as the gap, since events in one bucket always share
a session. Only buckets are sorted per visitor, so even the busiest IP contributes at most 48 rows a day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    MINUTE,
    to_utc_date,
    interval_index,
    start_of_day,
    add_seconds,
    seconds_between,
)
from footfall.operators.decode import (
    EVENT_ORDER,
    MESSAGE_ID,
    identified,
    is_registration,
    filter_page_requests,
)
from footfall.scratch import materialize

SESSION_GAP = 30 * MINUTE


def build_partial_sessions(
    df: DataFrame, key_col: str, gap_seconds: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate activity into partial sessions, each with `session_start` and `session_end`."""
    return (
        df.groupBy(key_col, interval_index("ts", gap_seconds).alias("slot"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *agg_exprs
        )
        .drop("slot")
    )


def number_sessions(partial_df: DataFrame, key_col: str, gap_seconds: int) -> DataFrame:
    """Assign a 1-based `session_no` per key to partial sessions, which may overlap."""
    window_spec = Window.partitionBy(key_col).orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = F.when(
        seconds_between(max_prev_end, "session_start") <= gap_seconds, 0
    ).otherwise(1)
    return (
        partial_df.withColumn("_opens", start_flag)
        .withColumn("session_no", F.sum("_opens").over(window_spec))
        .drop("_opens")
    )


def visitor_sessions(access_df: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Sessionize each visitor's requests, returning one row per session."""
    partial_df = build_partial_sessions(
        access_df,
        "agent_ip",
        gap_seconds,
        F.count("*").alias("hits"),
        F.sum("bytes_sent").alias("bytes"),
    )
    return (
        number_sessions(partial_df, "agent_ip", gap_seconds)
        .groupBy("agent_ip", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("hits").alias("hits"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"),
        )
    )


def build_partial_forum_sessions(
    events_df: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Aggregate the events of identified users into partial sessions for `merge_forum_sessions`."""
    return build_partial_sessions(
        identified(events_df),
        "user_id",
        gap_seconds,
        F.count("*").alias("event_count"),
        F.collect_set("channel").alias("channel_names"),
        F.bool_or(is_registration()).alias("registered"),
    )


def merge_forum_sessions(
    partial_df: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Merge partial sessions, preserving the schema so the result can be merged again with later ones."""
    return (
        number_sessions(partial_df, "user_id", gap_seconds)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            F.array_distinct(F.flatten(F.collect_list("channel_names"))).alias(
                "channel_names"
            ),
            F.bool_or("registered").alias("registered"),
        )
        .drop("session_no")
    )


def peak_concurrency(sessions_df: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent sessions and the first second it was reached.

    Start and end deltas are summed per second, so a day's running total has at most 86,400 rows.
    """
    start_ts = F.greatest("session_start", start_of_day("day"))
    end_ts = add_seconds("session_end", 1)
    deltas = F.array(
        F.struct(start_ts.alias("second"), F.lit(1).alias("change")),
        F.struct(end_ts.alias("second"), F.lit(-1).alias("change")),
    )
    return (
        sessions_df.withColumn(
            "day",
            F.explode(
                F.sequence(to_utc_date("session_start"), to_utc_date("session_end"))
            ),
        )
        .select("day", F.inline(deltas))
        .filter(to_utc_date("second") == F.col("day"))
        .groupBy("day", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "open", F.sum("change").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.max("open").alias("peak_sessions"),
            F.min_by("second", F.struct(-F.col("open"), "second")).alias("peak_at"),
        )
    )


def landing_exit_pages(
    access_df: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Compute page views, entrances, exits, bounces and bounce rate for each path."""
    # A single scan aggregates at two grains: by visitor and time bucket, and by path (null `slot`).
    page_view = F.struct(*EVENT_ORDER, "path").alias("step")
    by_visitor = F.struct(
        F.col("agent_ip").alias("key"),
        interval_index("ts", gap_seconds).alias("slot"),
        page_view,
    )
    by_path = F.struct(
        F.col("path").alias("key"), F.lit(None).alias("slot"), F.lit(None).alias("step")
    )
    counts_df = materialize(
        filter_page_requests(access_df)
        .select(F.inline(F.array(by_visitor, by_path)))
        # Spark uses a sort-based aggregate here, and a leading hash short-circuits most comparisons.
        .groupBy(F.xxhash64("key", "slot").alias("hash"), "key", "slot")
        .agg(
            F.count("*").alias("hits"),
            F.min("step").alias("first"),
            F.max("step").alias("last"),
        )
        .select(
            "key",
            "slot",
            "hits",
            *[
                F.col(name).dropFields(*MESSAGE_ID).alias(name)
                for name in ("first", "last")
            ]
        )
    )
    window_spec = Window.partitionBy("key").orderBy("slot")
    starts_session = F.coalesce(
        seconds_between(F.lag("last.ts").over(window_spec), "first.ts") > gap_seconds,
        F.lit(True),
    )
    ends_session = F.coalesce(
        seconds_between("last.ts", F.lead("first.ts").over(window_spec)) > gap_seconds,
        F.lit(True),
    )
    boundary_pages_df = (
        counts_df.filter(F.isnotnull("slot"))
        .withColumns({"enters": starts_session, "leaves": ends_session})
        .select(
            F.posexplode(F.array("first.path", "last.path")).alias("end", "path"),
            "enters",
            "leaves",
            "hits",
        )
    )
    views_df = counts_df.filter(F.isnull("slot")).select(
        F.col("key").alias("path"), F.col("hits").alias("pv")
    )
    is_entrance = (F.col("end") == 0) & F.col("enters")
    return (
        views_df.unionByName(boundary_pages_df, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.sum("pv").alias("pv"),
            F.count_if(is_entrance).alias("entrances"),
            F.count_if((F.col("end") == 1) & F.col("leaves")).alias("exits"),
            F.count_if(is_entrance & F.col("leaves") & (F.col("hits") == 1)).alias(
                "bounces"
            ),
        )
        .withColumn("bounce_rate", F.try_divide("bounces", "entrances"))
    )
