"""Windowed access log metrics: finalized counts with bounded memory, and request rate alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOUR,
    MINUTE,
    SITE_UTC_OFFSET,
    interval_start,
    add_seconds,
)
from footfall.operators import traffic
from footfall.operators.decode import MESSAGE_ID, decode_access
from footfall.sinks.tables import AggregateTable, Table, UpsertTable
from footfall.streaming.job import AccessJob, RunningTotalsJob


class ClosedWindowTraffic(AccessJob):
    """Publish page views and unique visitors once per event-time window, routing late lines to the `late` table.

    A window closes when broker time is `grace_seconds` past its end. Spark's watermark is unsuitable
    because it would track event time, so a single line with a future timestamp would close every window.
    Broker time follows the slowest shard, but never trails the fastest shard by more than
    `max_lag_seconds`; a line that misses its window because of this cap is treated as late.
    `catch_up` only advances broker time after reading the whole backlog, so the backlog can be in any order.
    Call it before `start` if the source directory already contains files, as the CLI does.
    """

    columns = ("window_start", "agent_ip", "received_at", "line", *MESSAGE_ID)
    window_time = "ts"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 10 * MINUTE,
        grace_seconds: int = 30 * MINUTE,
        max_lag_seconds: int = HOUR,
        utc_offset: int = SITE_UTC_OFFSET,
    ):
        super().__init__(spark, output)
        self.window_seconds = window_seconds
        self.max_lag_seconds = max_lag_seconds
        self.clock_shift = utc_offset - grace_seconds
        aggregations = {"received_at": F.max("received_at")}
        self.shards = AggregateTable(
            spark,
            f"{output}/shards",
            "shard string",
            "received_at timestamp",
            aggregations,
        )
        self.clock = Table(spark, f"{output}/clock", "first_open bigint")
        self.open = AggregateTable(
            spark,
            f"{output}/open",
            "window_start timestamp, agent_ip string",
            "hits bigint",
        )
        self.published = Table(
            spark, f"{output}/published", "window_start timestamp, pv bigint, uv bigint"
        )
        self.late = Table(
            spark,
            f"{output}/late",
            "window_start timestamp, topic string, shard_no bigint, log_offset bigint, line string, "
            "received_at timestamp",
        )

    def check(self, source: DataFrame) -> DataFrame:
        return decode_access(source).withColumn(
            "window_start", interval_start(self.window_time, self.window_seconds)
        )

    def add(self, lines_df: DataFrame, tag: str) -> DataFrame:
        is_late = (
            F.col("window_start") < self._first_open_at("received_at")
        ) | _starts_before(self._first_open())
        self.late.write(lines_df.filter(is_late), tag)
        # Text file sources are unsharded and are treated as a single shard.
        by_shard = lines_df.groupBy(
            F.concat("topic", F.lit("/"), "shard_no").alias("shard")
        )
        self.shards.write(by_shard.agg(F.max("received_at").alias("received_at")), tag)
        return self.open.write(
            traffic.visitor_hits(lines_df.filter(~is_late), "window_start"), tag
        )

    def advance(self, tag: str) -> None:
        broker_time = F.greatest(
            F.min("received_at"),
            add_seconds(F.max("received_at"), -self.max_lag_seconds),
        )
        cutoff_df = self.shards.read().select(
            F.unix_seconds(self._first_open_at(broker_time)).alias("first_open")
        )
        previous_cutoff = self._first_open()
        new_cutoff = cutoff_df.first().first_open
        if new_cutoff is not None and (
            previous_cutoff is None or new_cutoff > previous_cutoff
        ):
            self.clock.overwrite(cutoff_df, tag)
            self.finish_advance()

    def result(self) -> DataFrame:
        """Return final counts for published windows, partial counts for open ones, and late line counts for both."""
        open_df = self.open.read().join(
            self.published.read(), "window_start", "left_anti"
        )
        return (
            self.published.read()
            .unionByName(traffic.roll_up_pv_uv(open_df))
            .unionByName(
                self.late.read().select("window_start"), allowMissingColumns=True
            )
            .groupBy("window_start")
            .agg(
                F.coalesce(F.sum("pv"), F.lit(0)).alias("pv"),
                F.coalesce(F.sum("uv"), F.lit(0)).alias("uv"),
                F.count_if(F.isnull("pv")).alias("late_lines"),
            )
        )

    def finish_advance(self) -> None:
        """Publish closed windows and evict their state, unless this has already completed."""
        tag = self.clock.last_tag
        if tag is not None and not tag.endswith("-done"):
            is_closed = _starts_before(self._first_open())
            self.published.write(
                traffic.roll_up_pv_uv(self.open.read().filter(is_closed)), tag
            )
            self.open.overwrite(self.open.read().filter(~is_closed), f"{tag}-done")
            self.clock.overwrite(self.clock.read(), f"{tag}-done")

    def _first_open_at(self, received_at: Column | str) -> Column:
        """Return the start of the earliest window still open at the given broker time."""
        return interval_start(
            add_seconds(received_at, self.clock_shift), self.window_seconds
        )

    def _first_open(self) -> int | None:
        return self.clock.read().select(F.max("first_open")).first()[0]


def _starts_before(epoch_second: int | None) -> Column:
    return (
        F.lit(False)
        if epoch_second is None
        else F.unix_seconds("window_start") < epoch_second
    )


class ArrivalTraffic(ClosedWindowTraffic):
    """Publish page views and exact unique visitors per arrival-time window, `delay_seconds` after it ends.

    The result accounts for every valid line: it flags windows that are still open and counts the
    lines delivered after their window closed.
    """

    window_time = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = MINUTE,
        delay_seconds: int = 10 * MINUTE,
        max_lag_seconds: int = HOUR,
    ):
        super().__init__(
            spark, output, window_seconds, delay_seconds, max_lag_seconds, utc_offset=0
        )

    def result(self) -> DataFrame:
        return (
            super().result().withColumn("is_open", ~_starts_before(self._first_open()))
        )


class VisitorRateAlerts(AccessJob, RunningTotalsJob):
    """Flag visitors with at least `min_hits` requests in a sliding window. Late data is always counted."""

    columns = ("agent_ip", "ts", "status")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_seconds: int = 60,
        slide_seconds: int = 10,
        min_hits: int = 30,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("The window must be a whole number of slides long.")
        super().__init__(spark, output)
        self.length = window_seconds
        self.slide = slide_seconds
        self.min_hits = min_hits
        self.alerts = UpsertTable(
            spark,
            f"{output}/alerts",
            "agent_ip string, window_start timestamp",
            "hits bigint, errors bigint",
        )

    def tally(self, lines_df: DataFrame) -> DataFrame:
        return traffic.rate_alerts(lines_df, self.length, self.slide, self.min_hits)

    def update(self, totals_df: DataFrame, deltas_df: DataFrame, tag: str) -> DataFrame:
        return self.alerts.write(totals_df.hint("rebalance"), tag)

    def result(self) -> DataFrame:
        return self.alerts.read()
