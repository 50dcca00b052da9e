"""Forum activity reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import forum, journeys
from footfall.plans.inputs import read_events


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations and registering users per day."""
    return forum.daily_registrations(read_events(spark, data_dir))


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's identified viewers who view a single page."""
    return forum.daily_bounce_rate(read_events(spark, data_dir))


def page_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and exact unique users per forum page."""
    return forum.page_pv_uv(read_events(spark, data_dir))


def sliding_channel_views(
    spark: SparkSession, data_dir: str, window_seconds: int = 3, slide_seconds: int = 1
) -> DataFrame:
    """Count views per channel in sliding windows."""
    return forum.sliding_channel_views(
        read_events(spark, data_dir), window_seconds, slide_seconds
    )


def registration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's first-time viewers register within a week, and then return."""
    return forum.registration_funnel(read_events(spark, data_dir))


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user overlap for each pair of channels."""
    return forum.channel_audience_overlap(read_events(spark, data_dir))


def similar_pages(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of pages with similar sets of readers."""
    return forum.similar_pages(read_events(spark, data_dir), threshold)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute users' page-to-page transitions."""
    return journeys.page_transitions(read_events(spark, data_dir))


def page_reading_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages that are frequently read in sequence."""
    return journeys.reading_clusters(read_events(spark, data_dir))


def page_registration_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a session leads from each page to a registration."""
    return journeys.registration_chance(read_events(spark, data_dir))
