"""Reports on the access log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import logs
from footfall.operators import links, sessions, sketches, traffic, visitors
from footfall.operators.decode import access_lines
from footfall.plans.inputs import read_lines
from footfall.scratch import new_scratch_dir
from footfall.sources.tables import read_table

SITE_URL = "https://portal.example"


def daily_pv_uv(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count page views and exact unique visitors per day, optionally filtered to one day."""
    return traffic.daily_pv_uv(
        access_lines(read_table(spark, data_dir, "access_messages"), day)
    )


def visitor_day_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per visitor and day, the grain from which daily metrics are aggregated."""
    return traffic.visitor_hits(read_lines(spark, data_dir), "day")


def interval_pv_uv(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Count page views and exact unique visitors in short event-time intervals."""
    return traffic.interval_pv_uv(read_lines(spark, data_dir), seconds)


def peer_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per connecting peer to show the load distribution across frontend servers."""
    return traffic.messages_per_peer(read_table(spark, data_dir, "access_messages"))


def browser_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per day and browser."""
    return traffic.pv_uv(read_lines(spark, data_dir), "day", "browser")


def traffic_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page views and exact unique visitors at every grain from hourly to all time."""
    return traffic.period_rollup(read_lines(spark, data_dir))


def top_pages_daily(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most requested paths per day."""
    return traffic.top_pages_daily(read_lines(spark, data_dir), limit)


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by referrer host."""
    return traffic.referrer_traffic(read_lines(spark, data_dir))


def hourly_status_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and bytes per hour, zero-filling hours with no traffic."""
    return traffic.hourly_status_bandwidth(read_lines(spark, data_dir))


def traffic_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes whose page views exceed three times the baseline from the preceding hour."""
    return traffic.spike_alerts(read_lines(spark, data_dir))


def response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile response sizes per day."""
    return sketches.response_size_quantiles(read_lines(spark, data_dir))


def uv_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors per day, week and month from daily sketches small enough to retain for years."""
    return logs.sketch_visitors(
        read_table(spark, data_dir, "access_messages"),
        new_scratch_dir(spark, "sketches"),
    )


def human_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views and visitors separately for humans and known bots."""
    return visitors.human_traffic_daily(
        read_lines(spark, data_dir), read_table(spark, data_dir, "visitor_labels")
    )


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact unique visitors over trailing 1-, 7- and 28-day windows for each day."""
    return visitors.rolling_active_visitors(read_lines(spark, data_dir))


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first visit date."""
    return visitors.retention_cohorts(read_lines(spark, data_dir))


def visitor_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each visitor's activity, longest daily streak and most used browser."""
    return visitors.loyalty(read_lines(spark, data_dir))


def visitor_sample(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Return all daily hits for a deterministic sample of visitors."""
    return logs.sample_visitors(
        read_table(spark, data_dir, "access_messages"),
        new_scratch_dir(spark, "sample"),
        share,
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.visitor_sessions(read_lines(spark, data_dir))


def landing_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session landings, exits and bounces per path."""
    return sessions.landing_exit_pages(read_lines(spark, data_dir))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions and when it occurred."""
    return sessions.peak_concurrency(
        sessions.visitor_sessions(read_lines(spark, data_dir))
    )


def page_rank(spark: SparkSession, data_dir: str, site: str = SITE_URL) -> DataFrame:
    """Compute the PageRank of each path over the graph of links that visitors followed."""
    return links.page_rank(read_lines(spark, data_dir), site)


def page_click_depth(
    spark: SparkSession, data_dir: str, site: str = SITE_URL
) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each path."""
    return links.click_depth(read_lines(spark, data_dir), site)
