"""Backfills that run each streaming job from scratch over a site's full input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.repairs import replay_quarantine
from footfall.operators.cells import CELL_KEY
from footfall.operators.decode import access_lines, forum_events, union_feeds
from footfall.operators.forum import page_pv_uv
from footfall.operators.tokens import token_counts
from footfall.operators.traffic import daily_pv_uv
from footfall.plans.inputs import backfill, run_available_now, stream_feeds
from footfall.scratch import new_scratch_dir
from footfall.sinks.published import CellPublisher
from footfall.sources.streams import read_table_stream
from footfall.sources.tables import read_table
from footfall.streaming import (
    current,
    daily,
    forum,
    ingest,
    keyed,
    pages,
    stalls,
    tokens,
    windows,
)
from footfall.streaming.preview import SourcePreview


def daily_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page views and exact unique visitors using a visitor-day detail table."""
    return backfill(
        daily.DailyTraffic, read_table_stream(spark, data_dir, "access_messages")
    )


def quarantine_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily page views and visitors after replaying the repairable quarantined lines."""
    scratch_dir = new_scratch_dir(spark, "quarantine-replay")
    daily.DailyTraffic(spark, scratch_dir).catch_up(
        read_table_stream(spark, data_dir, "access_messages"), f"{scratch_dir}/progress"
    )
    return replay_quarantine(
        spark,
        f"{scratch_dir}/quarantine",
        f"{scratch_dir}/detail",
        f"{scratch_dir}/summary",
    )


def shared_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily traffic and channel view cells, and read them back as a downstream consumer would."""
    writer = CellPublisher(new_scratch_dir(spark, "published"))
    run_available_now(
        daily.DailyTraffic,
        read_table_stream(spark, data_dir, "access_messages"),
        writer,
    )
    run_available_now(
        forum.ChannelViews, read_table_stream(spark, data_dir, "forum_messages"), writer
    )
    published_df = union_feeds(
        {name: writer.read(spark, name) for name in ("detail", "summary", "channel")}
    )
    return published_df.select(
        F.col("feed").alias("table_name"), *CELL_KEY, "cell_value"
    )


def visitor_day_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all new hits into the existing visitor-day cell table."""
    existing_df = read_table(spark, data_dir, "detail_cells")
    return backfill(
        daily.VisitorDayDetail,
        read_table_stream(spark, data_dir, "access_messages"),
        opening=existing_df,
    )


def new_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and cumulative visitors per day."""
    return backfill(
        daily.NewVisitors, read_table_stream(spark, data_dir, "access_messages")
    )


def current_pv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access messages per five-second window. The latest window gives the current page views."""
    return backfill(
        current.CurrentPageViews, read_table_stream(spark, data_dir, "access_messages")
    )


def current_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors per five-second window. The latest window gives the current visitors."""
    return backfill(
        current.CurrentVisitors, read_table_stream(spark, data_dir, "access_messages")
    )


def first_field_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide row that holds each peer's latest five-second count."""
    return backfill(
        current.PeerCounter, read_table_stream(spark, data_dir, "access_messages")
    )


def latest_message_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell that holds the latest forum message."""
    return backfill(
        current.LatestMessage, read_table_stream(spark, data_dir, "forum_messages")
    )


def closed_window_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report final page views and visitors per ten-minute window, along with late-arriving lines."""
    return backfill(
        windows.ClosedWindowTraffic,
        read_table_stream(spark, data_dir, "access_messages"),
    )


def arrival_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per minute of arrival time, flagging open windows."""
    return backfill(
        windows.ArrivalTraffic, read_table_stream(spark, data_dir, "access_messages")
    )


def visitor_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect visitors with 30 or more requests in a one-minute sliding window."""
    return backfill(
        windows.VisitorRateAlerts, read_table_stream(spark, data_dir, "access_messages")
    )


def page_uv_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running page views and approximate unique visitors per path."""
    return backfill(
        pages.PathVisitors, read_table_stream(spark, data_dir, "access_messages")
    )


def channel_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forum views per second and channel."""
    return backfill(
        forum.ChannelViews, read_table_stream(spark, data_dir, "forum_messages")
    )


def online_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of users viewing the forum in each second."""
    return backfill(
        forum.OnlineUsers, read_table_stream(spark, data_dir, "forum_messages")
    )


def forum_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, users, registrations and bounce rate per day and channel."""
    return backfill(
        forum.ForumDashboard, read_table_stream(spark, data_dir, "forum_messages")
    )


def forum_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the events of identified forum users."""
    return backfill(
        forum.ForumSessions, read_table_stream(spark, data_dir, "forum_messages")
    )


def user_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each identified forum user."""
    return backfill(
        forum.UserStates, read_table_stream(spark, data_dir, "forum_messages")
    )


def registration_attribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each registration to the view that led to it."""
    return backfill(
        forum.RegistrationAttribution,
        read_table_stream(spark, data_dir, "forum_messages"),
    )


def token_counter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of the comma-separated tokens in forum messages."""
    return backfill(
        tokens.TokenCounters, read_table_stream(spark, data_dir, "forum_messages")
    )


def token_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in ten-second windows, flagging each token's latest window."""
    return backfill(
        tokens.TokenWindows, read_table_stream(spark, data_dir, "token_lines")
    )


def token_window_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmerged token counts for the five-second panes of each ten-second window."""
    return run_available_now(
        tokens.TokenWindows, read_table_stream(spark, data_dir, "token_lines")
    ).panes()


def token_sliding_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in three-second windows that slide every second."""
    return backfill(
        tokens.SlidingTokenWindows, read_table_stream(spark, data_dir, "token_lines")
    )


def trending_tokens_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fastest-rising tokens per hour."""
    return backfill(
        tokens.TrendingTokens, read_table_stream(spark, data_dir, "token_lines")
    )


def cell_upserts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of puts and return the resulting cell table."""
    return backfill(keyed.CellUpserts, read_table_stream(spark, data_dir, "cell_puts"))


def counter_increment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each increment to the existing counters exactly once."""
    existing_df = read_table(spark, data_dir, "stored_counters")
    return backfill(
        keyed.CounterIncrements,
        read_table_stream(spark, data_dir, "counter_deltas"),
        opening=existing_df,
    )


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message from both feeds exactly once."""
    return backfill(ingest.RawTopicIngest, stream_feeds(spark, data_dir))


def shard_stall_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shard stalls longer than ten minutes in either feed, including ongoing stalls."""
    return backfill(stalls.ShardStallAlerts, stream_feeds(spark, data_dir))


def live_source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each feed's top ten days, forum pages or tokens per micro-batch."""

    def rank_days(batch_df: DataFrame) -> DataFrame:
        return daily_pv_uv(access_lines(batch_df)).orderBy(F.desc("pv"), "day")

    def rank_pages(batch_df: DataFrame) -> DataFrame:
        return page_pv_uv(forum_events(batch_df)).orderBy(F.desc("pv"), "page_id")

    def rank_tokens(batch_df: DataFrame) -> DataFrame:
        return token_counts(batch_df).orderBy(F.desc("total"), "token")

    operators = {
        "access_messages": rank_days,
        "forum_messages": rank_pages,
        "token_lines": rank_tokens,
    }
    return union_feeds(
        {
            feed: backfill(
                SourcePreview,
                read_table_stream(spark, data_dir, feed).select("line"),
                operator=operator,
            )
            for feed, operator in operators.items()
        }
    )
