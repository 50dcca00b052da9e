"""Alerts for inactive broker shards, so that a stalled feed is not mistaken for low traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, interval_index
from footfall.scratch import cached
from footfall.sinks.tables import UpsertTable
from footfall.streaming.job import StreamJob

SHARD_KEY_COLUMNS = ("feed", "topic", "shard_no")
MICROS_PER_SECOND = 1_000_000


class ShardStallAlerts(StreamJob):
    """Maintain an alert for each gap in shard activity longer than `max_gap_seconds`, including ongoing gaps.

    The source is the `union_feeds` of the feed streams, and its latest message defines the current time. Only
    the activity intervals between stalls are stored, so table size does not grow with traffic volume. A late
    message can extend or merge intervals, which shortens, splits or retracts an alert.
    """

    def __init__(
        self, spark: SparkSession, output: str, max_gap_seconds: int = 10 * MINUTE
    ):
        self.allowed_seconds = max_gap_seconds
        key_schema = (
            "feed string, topic string, shard_no bigint, silent_since timestamp"
        )
        self.spells = UpsertTable(
            spark, f"{output}/spells", key_schema, "active_since timestamp"
        )
        self.alerts = UpsertTable(
            spark,
            f"{output}/alerts",
            key_schema,
            "resumed_at timestamp, silent_seconds bigint",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select(*SHARD_KEY_COLUMNS, "received_at").fillna({"shard_no": 0})

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        max_gap = self.allowed_seconds * MICROS_PER_SECOND
        # Pre-aggregate into time buckets as long as the threshold, since a gap within one cannot be a stall.
        buckets_df = batch.groupBy(
            *SHARD_KEY_COLUMNS, interval_index("received_at", self.allowed_seconds)
        ).agg(
            F.max("received_at").alias("silent_since"),
            F.min("received_at").alias("active_since"),
        )
        shard_window = Window.partitionBy(*SHARD_KEY_COLUMNS).orderBy("active_since")
        previous_end = F.max("silent_since").over(
            shard_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals_df = (
            self.spells.read(without=tag)
            .unionByName(buckets_df.select(*self.spells.columns))
            .withColumn(
                "resumes",
                F.unix_micros("active_since") - F.unix_micros(previous_end) > max_gap,
            )
            .withColumn("spell_no", F.count_if("resumes").over(shard_window))
            .groupBy(*SHARD_KEY_COLUMNS, "spell_no")
            .agg(
                F.max("silent_since").alias("silent_since"),
                F.min("active_since").alias("active_since"),
            )
        )
        _write_changes(self.spells, intervals_df, tag)

        now = self.spells.read().select(F.unix_micros(F.max("silent_since"))).first()[0]
        gap = F.coalesce(F.unix_micros("resumed_at"), F.lit(now)) - F.unix_micros(
            "silent_since"
        )
        gaps_df = self.spells.read().withColumn(
            "resumed_at", F.lead("active_since").over(shard_window)
        )
        gap_seconds = F.call_function("div", gap, F.lit(MICROS_PER_SECOND))
        return _write_changes(
            self.alerts,
            gaps_df.filter(gap > max_gap).withColumn("silent_seconds", gap_seconds),
            tag,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _write_changes(table: UpsertTable, df: DataFrame, tag: str) -> DataFrame:
    """Sync a table with `df`, writing only the rows that differ."""
    existing_df = table.read(without=tag)
    with cached(df.select(*table.columns)) as updated_df:
        return table.replace(
            existing_df.subtract(updated_df), updated_df.subtract(existing_df), tag
        )
