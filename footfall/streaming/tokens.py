"""Streaming token counts. The vocabulary is unbounded, so counts are stored on disk rather than in memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import (
    to_utc_date,
    interval_index,
    interval_start,
    add_seconds,
)
from footfall.operators import tokens
from footfall.operators.cells import COUNTER_ROW
from footfall.sinks.cells import LatestCounts
from footfall.sinks.tables import AggregateTable, UpsertTable
from footfall.streaming.job import StatefulJob, StreamJob, state_output

WINDOW_KEY_SCHEMA = "window_start timestamp, token string, day date"


class TokenCounters(StreamJob):
    """Add each batch's token counts to running totals."""

    trigger_interval = "2 seconds"

    def __init__(self, spark: SparkSession, output: str):
        self.counters = AggregateTable(
            spark, f"{output}/counters", "row_key string, token string", "total bigint"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("line")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        return self.counters.write(
            tokens.token_counts(batch).withColumn("row_key", F.lit(COUNTER_ROW)), tag
        )

    def result(self) -> DataFrame:
        return self.counters.read()


class TimedTokenJob(StreamJob):
    """Base class for jobs that only need each line and its arrival time."""

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("line", "received_at")


class TokenWindows(TimedTokenJob):
    """Count tokens in tumbling windows and track each token's count in the latest window containing it.

    Each window stores per-pane counts, so `panes` can return the breakdown.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 10,
        pane_seconds: int = 5,
    ):
        if window_seconds % pane_seconds:
            raise ValueError("The window must be a whole number of panes long.")
        self.window_seconds = window_seconds
        self.pane_seconds = pane_seconds
        self.pane_columns = [
            f"pane_{index}" for index in range(window_seconds // pane_seconds)
        ]
        counts_schema = ", ".join(
            f"{name} bigint" for name in ("total", *self.pane_columns)
        )
        self.windows = AggregateTable(
            spark, f"{output}/windows", WINDOW_KEY_SCHEMA, counts_schema, day="day"
        )
        self.latest = LatestCounts(spark, f"{output}/latest", "token string")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        pane_index = F.pmod(
            interval_index("received_at", self.pane_seconds),
            F.lit(len(self.pane_columns)),
        )
        pane_counts = [
            F.count_if(pane_index == index).alias(name)
            for index, name in enumerate(self.pane_columns)
        ]
        counts_df = (
            tokens.explode_tokens(batch)
            .groupBy(
                interval_start("received_at", self.window_seconds).alias(
                    "window_start"
                ),
                "token",
            )
            .agg(F.count("*").alias("total"), *pane_counts)
        )
        written_df = self.windows.write(
            counts_df.withColumn("day", to_utc_date("window_start")), tag
        )
        self.latest.add(
            written_df.withColumnRenamed("window_start", "interval_start"), tag
        )
        return written_df

    def result(self) -> DataFrame:
        latest_df = self.latest.read().select(
            F.col("interval_start").alias("window_start"), "token", "latest"
        )
        joined_df = self.windows.read().join(
            latest_df, ["window_start", "token"], "left"
        )
        return joined_df.select(
            "window_start", "token", "total", F.isnotnull("latest").alias("is_latest")
        )

    def panes(self) -> DataFrame:
        """Return one row per window, pane and token with a nonzero count."""
        counts_df = self.windows.read().select(
            "window_start",
            "token",
            F.posexplode(F.array(*self.pane_columns)).alias("pane", "total"),
        )
        pane_start = add_seconds(
            "window_start", F.col("pane") * self.pane_seconds
        ).alias("pane_start")
        return counts_df.filter(F.col("total") > 0).select(
            "window_start", pane_start, "token", "total"
        )


class SlidingTokenWindows(TimedTokenJob):
    """Count tokens in sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 3,
        slide_seconds: int = 1,
    ):
        self.length = window_seconds
        self.slide = slide_seconds
        self.windows = AggregateTable(
            spark, f"{output}/windows", WINDOW_KEY_SCHEMA, "total bigint", day="day"
        )

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        counts_df = tokens.windowed_token_counts(batch, self.length, self.slide)
        return self.windows.write(
            counts_df.withColumn("day", to_utc_date("window_start")), tag
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")


class TrendingTokens(StatefulJob):
    """Maintain the top `limit` tokens per hour, ranked by hour-over-hour gain.

    Each batch ranks only its updated tokens against the stored top tokens. A full hour is reread only
    when a top token's gain decreases because of late data for the previous hour.
    """

    def __init__(self, spark: SparkSession, output: str, limit: int = 5):
        self.limit = limit
        counts_schema = "total bigint, previous_total bigint"
        key_schema = "hour_start timestamp, token string, day date"
        self.hours = UpsertTable(
            spark, f"{output}/hours", key_schema, counts_schema, day="day"
        )
        self.table = UpsertTable(
            spark,
            f"{output}/ranking",
            "hour_start timestamp, rank_no int",
            f"token string, {counts_schema}",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return tokens.hourly_token_counts(source).filter(F.col("total") > 0)

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        join_keys = ["hour_start", "token"]
        with state_output(batch) as cached_df:
            updated_df = self.hours.write(
                cached_df.withColumn("day", to_utc_date("hour_start")).hint(
                    "rebalance"
                ),
                tag,
            )
        top_df = self.table.lookup(
            updated_df.select("hour_start").distinct(), ["hour_start"], without=tag
        )
        candidates_df = updated_df.unionByName(
            top_df.join(updated_df, join_keys, "left_anti"), allowMissingColumns=True
        )

        joined_df = updated_df.join(
            top_df.select(*join_keys, tokens.gain().alias("former_gain")), join_keys
        )
        stale_hours_df = (
            joined_df.filter(tokens.gain() < F.col("former_gain"))
            .select("hour_start", "day")
            .distinct()
        )
        if not stale_hours_df.isEmpty():
            reloaded_df = self.hours.lookup(stale_hours_df, ["hour_start"])
            unaffected_df = candidates_df.join(
                stale_hours_df, "hour_start", "left_anti"
            )
            candidates_df = unaffected_df.unionByName(
                reloaded_df, allowMissingColumns=True
            )
        return self.table.replace(
            top_df, tokens.rising_tokens(candidates_df, self.limit), tag
        )
