"""Page views (`pv`) and exact unique visitors (`uv`) from the access log.

Metrics are aggregated per visitor first. That step uses map-side partial aggregation, so a gateway IP
with a third of the traffic shuffles only one row per group and task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_utc_date,
    interval_start,
    start_of_day,
    add_seconds,
    seconds_between,
)
from footfall.functions.web import referrer_host
from footfall.operators.decode import filter_page_requests
from footfall.operators.skew import top_n_per_key


def visitor_hits(access_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count hits per visitor in each group."""
    return access_df.groupBy(*group_cols, "agent_ip").agg(F.count("*").alias("hits"))


def roll_up_pv_uv(hits_df: DataFrame) -> DataFrame:
    """Aggregate the output of `visitor_hits` to `pv` and `uv` per group."""
    group_cols = [name for name in hits_df.columns if name not in ("agent_ip", "hits")]
    return hits_df.groupBy(*group_cols).agg(
        F.sum("hits").alias("pv"), F.count("*").alias("uv")
    )


def pv_uv(access_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count page views and exact unique visitors by any grouping."""
    return roll_up_pv_uv(visitor_hits(access_df, *group_cols))


def daily_pv_uv(access_df: DataFrame) -> DataFrame:
    """Count page views and visitors by the date recorded in the log."""
    return pv_uv(access_df, "day")


def interval_pv_uv(access_df: DataFrame, interval_seconds: int = 5) -> DataFrame:
    """Count page views and visitors per event-time interval, so late records count in their original interval."""
    return pv_uv(
        access_df, interval_start("ts", interval_seconds).alias("interval_start")
    )


def messages_per_interval(
    messages_df: DataFrame, interval_seconds: int = 5
) -> DataFrame:
    """Count all messages, including malformed ones, per arrival-time interval."""
    start = interval_start("received_at", interval_seconds).alias("interval_start")
    return messages_df.groupBy(start).agg(F.count("*").alias("pv"))


def messages_per_peer(messages_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count messages by their first field, the connecting peer, without validating it."""
    peer = F.substring_index("line", "\t", 1).alias("peer")
    return (
        messages_df.filter(F.isnotnull("line"))
        .groupBy(*group_cols, peer)
        .agg(F.count("*").alias("messages"))
    )


def period_rollup(access_df: DataFrame) -> DataFrame:
    """Count page views and visitors by hour, day, week (from Monday), month and overall in one scan.

    A visitor counts towards a period's `uv` in their first active hour of that period. That needs only the
    visitor's previous active hour, so the five grains share one pass over the visitor-hours.
    """
    day = to_utc_date("hour")
    period_starts = {
        "hour": F.col("hour"),
        "day": start_of_day(day),
        "week": start_of_day(F.trunc(day, "week")),
        "month": start_of_day(F.trunc(day, "month")),
        "all": F.lit(None).cast("timestamp"),
    }
    visitor_hours_df = (
        access_df.groupBy("agent_ip", interval_start("ts", HOUR).alias("hour"))
        .agg(F.count("*").alias("hits"), F.min("ts").alias("first_ts"))
        .withColumn(
            "previous",
            F.lag("hour").over(Window.partitionBy("agent_ip").orderBy("hour")),
        )
    )
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("start"))
        for grain, start in period_starts.items()
    ]
    is_first_visit = F.isnull("previous") | (F.col("previous") < F.col("start"))
    return (
        visitor_hours_df.select(
            "hits", "first_ts", "previous", F.inline(F.array(*periods))
        )
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("first_ts")).alias("period_start"),
            F.sum("hits").alias("pv"),
            F.count_if(is_first_visit).alias("uv"),
        )
        .drop("start")
    )


def top_pages_daily(access_df: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each day's most requested paths, breaking ties by path in ascending order."""
    pages_df = pv_uv(filter_page_requests(access_df), "day", "path")
    return top_n_per_key(pages_df, ["day"], [F.desc("pv"), "path"], limit).select(
        "day", "rank_no", "path", "pv", "uv"
    )


def referrer_traffic(access_df: DataFrame) -> DataFrame:
    """Break each day's traffic down by referring host, with each host's share of the page views."""
    hosts_df = pv_uv(
        access_df, "day", referrer_host(F.col("referer")).alias("referrer_host")
    )
    # One row per date. Both sides of the join reuse the same shuffle, so the log is scanned once.
    daily_totals_df = hosts_df.groupBy("day").agg(F.sum("pv").alias("day_pv"))
    joined_df = hosts_df.join(F.broadcast(daily_totals_df), "day")
    return joined_df.select(
        *hosts_df.columns, (F.col("pv") / F.col("day_pv")).alias("pv_share")
    )


def hourly_status_bandwidth(access_df: DataFrame) -> DataFrame:
    """Return requests, errors and bytes for all 24 hours of each day with traffic, zero-filling idle hours."""
    status = F.col("status")
    agg_exprs = {
        "hits": F.count("*"),
        "client_errors": F.count_if(status.between(400, 499)),
        "server_errors": F.count_if(status.between(500, 599)),
        "unknown_status": F.count_if(status.isNull()),
        "bytes_sent": F.sum("bytes_sent"),
    }
    metrics = F.struct(*[expr.alias(name) for name, expr in agg_exprs.items()]).alias(
        "figures"
    )
    hours_of_day = F.transform(
        F.sequence(F.lit(0), F.lit(23)), lambda n: add_seconds("midnight", n * HOUR)
    )
    return (
        access_df.groupBy(interval_start("ts", HOUR).alias("hour"))
        .agg(metrics)
        .groupBy(interval_start("hour", DAY).alias("midnight"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "figures"))).alias(
                "busy_hours"
            )
        )
        .withColumn("hour_start", F.explode(hours_of_day))
        .withColumn("figures", F.try_element_at("busy_hours", F.col("hour_start")))
        .select(
            "hour_start",
            *[
                F.coalesce(f"figures.{name}", F.lit(0)).alias(name)
                for name in agg_exprs
            ],
        )
        .withColumn(
            "error_rate",
            F.try_divide(F.col("client_errors") + F.col("server_errors"), "hits"),
        )
    )


def spike_alerts(
    access_df: DataFrame, min_views: int = 5, factor: float = 3
) -> DataFrame:
    """Find minutes with at least `min_views` views and over `factor` times the mean of the preceding hour."""
    minutes_df = pv_uv(access_df, interval_start("ts", MINUTE).alias("minute_start"))
    # Partition by day for parallelism, replicating the previous day's last hour to cover the lookback.
    event_day = to_utc_date("minute_start")
    partition_days = F.array_distinct(
        F.array(event_day, to_utc_date(add_seconds("minute_start", HOUR)))
    )
    lookback_window = (
        Window.partitionBy("day")
        .orderBy(F.unix_seconds("minute_start"))
        .rangeBetween(-HOUR, -1)
    )
    views = F.col("pv")
    lookback_views = F.col("earlier")
    return (
        minutes_df.withColumn("day", F.explode(partition_days))
        .withColumn("earlier", F.coalesce(F.sum("pv").over(lookback_window), F.lit(0)))
        .filter(
            (F.col("day") == event_day)
            & (views >= min_views)
            & (views * 60 > lookback_views * factor)
        )
        .select("minute_start", "pv", "uv", (lookback_views / 60).alias("baseline"))
    )


def rate_alerts(
    access_df: DataFrame,
    window_seconds: int = 60,
    slide_seconds: int = 10,
    min_hits: int = 30,
) -> DataFrame:
    """Find the sliding windows in which a visitor has at least `min_hits`, for batch or streaming input.

    Windows that start in the same `window_seconds` bucket share a row, so a request updates at most two rows.
    """
    bucket_start = interval_start("ts", window_seconds)
    event_offset = seconds_between("slot", "ts")
    is_error = F.col("status").between(400, 599)

    def aggregate_window(start_offset: int) -> Column:
        in_window = event_offset.between(
            start_offset, start_offset + window_seconds - 1
        )
        return F.struct(
            add_seconds("slot", start_offset).alias("window_start"),
            F.count_if(in_window).alias("hits"),
            F.count_if(in_window & is_error).alias("errors"),
        )

    return (
        access_df.withColumn(
            "slot",
            F.explode(
                F.array(bucket_start, add_seconds(bucket_start, -window_seconds))
            ),
        )
        .groupBy("agent_ip", "slot")
        .agg(
            F.array(
                *map(aggregate_window, range(0, window_seconds, slide_seconds))
            ).alias("windows")
        )
        .select("agent_ip", F.inline("windows"))
        .filter(F.col("hits") >= max(min_hits, 1))
    )
