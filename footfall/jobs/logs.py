"""Batch jobs on raw messages: typed tables, visitor samples and visitor sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import decode, sketches, traffic, visitors
from footfall.sinks.releases import new_release


def decode_access_log(messages: DataFrame, output: str) -> DataFrame:
    """Decode access messages into a typed table partitioned by day. Return both valid and quarantined rows."""
    return _write_decoded(decode.decode_access(messages), decode.ACCESS_FIELDS, output)


def decode_forum_events(messages: DataFrame, output: str) -> DataFrame:
    """Decode forum messages into a typed table partitioned by day. Return both valid and quarantined rows."""
    return _write_decoded(decode.decode_forum(messages), decode.FORUM_FIELDS, output)


def _write_decoded(
    decoded_df: DataFrame, fields: Sequence[str], output: str
) -> DataFrame:
    """Write `decoded/outcome=valid/day=...` and, with the raw lines, `decoded/outcome=quarantined`.

    Both come from one pass without a shuffle. Logs arrive roughly in order of time, so a task writes
    to few days.
    """
    is_rejected = F.isnotnull("reject_reason")
    columns = [*decode.MESSAGE_ID, *fields, "reject_reason"]
    output_df = decoded_df.select(
        *columns,
        F.when(is_rejected, F.col("line")).alias("line"),
        F.when(is_rejected, "quarantined").otherwise("valid").alias("outcome"),
        "day",
    )
    with new_release(decoded_df.sparkSession, output) as release:
        return release.write(
            "decoded", output_df, partition_by=["outcome", "day"]
        ).select(*columns)


def sample_visitors(
    messages: DataFrame, output: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all valid `lines` for a deterministic sample of visitors, and return their hits per day."""
    sampled_df = visitors.sample_visitors(decode.access_lines(messages), share, seed)
    with new_release(messages.sparkSession, output) as release:
        lines_df = release.write(
            "lines",
            sampled_df.select(
                *decode.MESSAGE_ID, "received_at", *decode.ACCESS_FIELDS, "day"
            ),
        )
    return traffic.visitor_hits(lines_df, "day").select("agent_ip", "day", "hits")


def sketch_visitors(
    messages: DataFrame, output: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Write one visitor sketch per day to `sketches`, and estimate daily, weekly and monthly unique visitors.

    For an incremental run, pass the previous run's sketches as `earlier` and only the new `messages`.
    """
    daily_sketches_df = sketches.daily_visitor_sketches(decode.access_lines(messages))
    if earlier is not None:
        daily_sketches_df = sketches.merge_sketches(
            daily_sketches_df.unionByName(earlier), "day"
        )
    with new_release(messages.sparkSession, output) as release:
        return sketches.roll_up_sketches(release.write("sketches", daily_sketches_df))
