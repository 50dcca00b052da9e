"""Input readers and streaming job helpers for the predefined queries."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.decode import access_lines, forum_events, union_feeds
from footfall.scratch import new_scratch_dir
from footfall.sources.streams import read_table_stream
from footfall.sources.tables import read_table
from footfall.streaming.job import BatchWriter, StreamJob

Job = TypeVar("Job", bound=StreamJob)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a site's valid access log lines."""
    return access_lines(read_table(spark, data_dir, "access_messages"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a site's valid forum events."""
    return forum_events(read_table(spark, data_dir, "forum_messages"))


def stream_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a site's access and forum messages as a single stream."""
    return union_feeds(
        {
            feed: read_table_stream(spark, data_dir, f"{feed}_messages")
            for feed in ("access", "forum")
        }
    )


def run_available_now(
    kind: type[Job], source: DataFrame, writer: BatchWriter | None = None, **job_kwargs
) -> Job:
    """Run a streaming job from a fresh checkpoint over all data available in `source`."""
    scratch_dir = new_scratch_dir(source.sparkSession, kind.__name__)
    job = kind(source.sparkSession, f"{scratch_dir}/output", **job_kwargs)
    return job.catch_up(source, f"{scratch_dir}/progress", writer=writer)


def backfill(kind: type[StreamJob], source: DataFrame, **job_kwargs) -> DataFrame:
    """Run a streaming job with `run_available_now` and return its result."""
    return run_available_now(kind, source, **job_kwargs).result()
