"""Compaction of the raw message landing table written by `RawTopicIngest`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.scratch import materialize
from footfall.sinks.logs import TARGET_FILE_BYTES
from footfall.streaming.ingest import RawMessageTable


def compact_landing(
    spark: SparkSession, messages: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the completed days of the table at path `messages`. Stop its stream first.

    Returns the message count, total line bytes, and file counts before and after for each feed and day.
    """
    table = RawMessageTable(spark, messages)
    files_before_df = materialize(
        table.days().select(
            *table.layout, "is_finished", F.col("files").alias("files_before")
        )
    )
    table.compact(file_bytes)
    files_after_df = table.days().select(
        *table.layout, F.col("files").alias("files_after")
    )
    return (
        table.read()
        .groupBy(*table.layout)
        .agg(
            F.count("*").alias("messages"),
            F.zeroifnull(F.sum(F.octet_length("line"))).alias("line_bytes"),
        )
        .join(files_before_df, table.layout)
        .join(files_after_df, table.layout)
        .select(
            *table.layout,
            "is_finished",
            "messages",
            "line_bytes",
            "files_before",
            "files_after"
        )
    )
