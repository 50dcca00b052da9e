"""Data quality audits for rejected, missing, redelivered, late-arriving and overwritten records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    DAY,
    SITE_UTC_OFFSET,
    to_utc_date,
    interval_index,
    start_of_day,
    add_seconds,
)

SHARD_KEY = ("feed", "topic", "shard_no")

# Offset spans are merged in two stages: within ranges of 2**OFFSET_RANGE_BITS offsets, then across each shard.
OFFSET_RANGE_BITS = 24


def reject_report(decoded_feeds: DataFrame) -> DataFrame:
    """Count messages by outcome (valid or the reject reason) per topic and arrival day."""
    outcome = F.coalesce("reject_reason", F.lit("valid")).alias("outcome")
    daily_total = F.sum("messages").over(
        Window.partitionBy("feed", "topic", "arrival_day")
    )
    return (
        decoded_feeds.groupBy(
            "feed", "topic", to_utc_date("received_at").alias("arrival_day"), outcome
        )
        .agg(F.count("*").alias("messages"))
        .withColumn("day_share", F.col("messages") / daily_total)
    )


def count_offset_gaps(feeds: DataFrame) -> DataFrame:
    """Count redelivered offsets, missing offsets and gaps (runs of missing offsets) in each shard.

    Offsets are packed into 64-bit bitmaps, so the shuffle is a small fraction of the input and no task
    ever sorts a whole shard.
    """
    bitmaps = feeds.groupBy(
        *SHARD_KEY, F.col("log_offset").bitwiseAND(-64).alias("base")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, int(log_offset & 63))")).alias("word"),
        F.count("*").alias("deliveries"),
    )
    # `bin` puts the highest offset first and omits leading zeros.
    trimmed_bits = F.rtrim(F.bin("word"), F.lit("0"))
    gap_lengths = F.transform(
        F.regexp_extract_all(trimmed_bits, F.lit("0+"), 0), lambda run: F.length(run)
    )
    last_offset = F.col("base") + (F.length(F.bin("word")) - 1)
    spans = bitmaps.select(
        *SHARD_KEY,
        (last_offset - (F.length(trimmed_bits) - 1)).alias("first_offset"),
        last_offset.alias("last_offset"),
        F.bit_count("word").alias("messages"),
        (F.col("deliveries") - F.bit_count("word")).alias("redelivered"),
        (F.length(trimmed_bits) - F.bit_count("word")).alias("missing"),
        F.size(gap_lengths).alias("gaps"),
        F.array_max(gap_lengths).alias("longest_gap"),
    )
    offset_ranges = _merge_offset_spans(
        spans.withColumn("stretch", F.shiftright("first_offset", OFFSET_RANGE_BITS)),
        "stretch",
    )
    return _merge_offset_spans(offset_ranges)


def _merge_offset_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge offset spans per shard and `extra_keys`, counting the missing ranges between them as gaps."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*SHARD_KEY, *extra_keys).orderBy("first_offset")
    )
    gap_length = F.col("hole")
    return (
        spans.withColumn(
            "hole", F.coalesce(F.col("first_offset") - previous_end - 1, F.lit(0))
        )
        .groupBy(*SHARD_KEY, *extra_keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("messages").alias("messages"),
            F.sum("redelivered").alias("redelivered"),
            F.sum(F.col("missing") + gap_length).alias("missing"),
            (F.sum("gaps") + F.count_if(gap_length > 0)).alias("gaps"),
            F.max(F.greatest("longest_gap", gap_length)).alias("longest_gap"),
        )
    )


def late_arrival_restatement(
    lines: DataFrame, utc_offset: int = SITE_UTC_OFFSET
) -> DataFrame:
    """Compare each day's PV and UV at day close (site-local midnight) with the totals including late arrivals."""
    day_close = add_seconds(start_of_day("day"), DAY - utc_offset)
    visitors = lines.groupBy("day", "agent_ip").agg(
        F.count("*").alias("hits"),
        F.count_if(F.col("received_at") < day_close).alias("on_time"),
        F.max("received_at").alias("last_received"),
    )
    return visitors.groupBy("day").agg(
        F.sum("on_time").alias("pv_at_close"),
        F.count_if(F.col("on_time") > 0).alias("uv_at_close"),
        F.sum("hits").alias("pv"),
        F.count("*").alias("uv"),
        F.max("last_received").alias("last_received"),
    )


def overwrite_loss(lines: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Measure a detail table's undercount if each batch overwrote a visitor's count instead of incrementing it."""
    visitors = (
        lines.groupBy(
            "day",
            "agent_ip",
            interval_index("received_at", batch_seconds).alias("batch"),
        )
        .count()
        .groupBy("day", "agent_ip")
        .agg(F.sum("count").alias("hits"), F.max_by("count", "batch").alias("kept"))
    )
    return visitors.groupBy("day").agg(
        F.count("*").alias("uv"),
        F.sum("hits").alias("pv"),
        F.sum("kept").alias("pv_overwritten"),
        F.count_if(F.col("kept") < F.col("hits")).alias("undercounted"),
    )
