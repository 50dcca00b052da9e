"""Decoding and completeness audits for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import logs
from footfall.operators import audit
from footfall.operators.decode import decode_access, decode_forum, union_feeds
from footfall.plans.inputs import read_lines
from footfall.scratch import new_scratch_dir
from footfall.sources.tables import read_table


def access_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each access message into typed columns or a rejection reason."""
    return logs.decode_access_log(
        read_table(spark, data_dir, "access_messages"),
        new_scratch_dir(spark, "access-log"),
    )


def forum_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each forum message into typed columns or a rejection reason."""
    return logs.decode_forum_events(
        read_table(spark, data_dir, "forum_messages"),
        new_scratch_dir(spark, "forum-events"),
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected messages by topic, arrival date and reason."""
    access_df = decode_access(read_table(spark, data_dir, "access_messages"))
    forum_df = decode_forum(read_table(spark, data_dir, "forum_messages"))
    return audit.reject_report(union_feeds({"access": access_df, "forum": forum_df}))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages per shard."""
    feeds = {
        feed: read_table(spark, data_dir, f"{feed}_messages")
        for feed in ("access", "forum")
    }
    return audit.count_offset_gaps(union_feeds(feeds))


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's metrics as of midnight with the final values, which include late arrivals."""
    return audit.late_arrival_restatement(read_lines(spark, data_dir))


def overwrite_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the page views a detail table loses if batches overwrite counts instead of incrementing them."""
    return audit.overwrite_loss(read_lines(spark, data_dir))
