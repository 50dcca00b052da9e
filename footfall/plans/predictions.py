"""Machine learning jobs, each trained on a site's earlier data and evaluated on the rest."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.models.forecast import forecast_views
from footfall.models.recommend import recommend_pages
from footfall.models.returning import predict_returns
from footfall.models.robots import score_robots
from footfall.models.segments import segment_users
from footfall.scratch import new_scratch_dir
from footfall.sources.tables import read_table

FIRST_DAY = date(2024, 2, 12)
TRAFFIC_CUTOFF = date(2024, 3, 4)
LABEL_CUTOFF = datetime(2024, 3, 18, tzinfo=UTC)


def bot_visitor_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = LABEL_CUTOFF
) -> DataFrame:
    """Predict each visitor's bot probability with a classifier trained on labelled visitors."""
    messages_df = read_table(spark, data_dir, "access_messages")
    labels_df = read_table(spark, data_dir, "visitor_labels")
    return score_robots(
        messages_df, labels_df, cutoff, new_scratch_dir(spark, "robots")
    )


def visitor_return_prediction(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    cutoff: date = TRAFFIC_CUTOFF,
) -> DataFrame:
    """Predict the probability that each visitor from the week before the cutoff returns the next week."""
    messages_df = read_table(spark, data_dir, "access_messages")
    return predict_returns(
        messages_df, start_date, cutoff, new_scratch_dir(spark, "returns")
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    cutoff: date = TRAFFIC_CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly views per forum channel for the week after the cutoff."""
    messages_df = read_table(spark, data_dir, "forum_messages")
    return forecast_views(
        messages_df, start_date, cutoff, new_scratch_dir(spark, "forecast")
    )


def user_interest_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster forum users into segments by reading behaviour."""
    return segment_users(
        read_table(spark, data_dir, "forum_messages"),
        new_scratch_dir(spark, "segments"),
        num_segments,
    )


def page_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAFFIC_CUTOFF
) -> DataFrame:
    """Recommend ten unread forum pages for each user."""
    return recommend_pages(
        read_table(spark, data_dir, "forum_messages"),
        cutoff,
        new_scratch_dir(spark, "suggestions"),
    )
