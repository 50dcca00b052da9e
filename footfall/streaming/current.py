"""Real-time site activity metrics.

Messages are assigned to intervals by broker receive time, not by micro-batch, so replays and slow
batches produce the same results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date, interval_start
from footfall.operators import cells, traffic
from footfall.operators.decode import MESSAGE_ID
from footfall.sinks.cells import CELL_KEY_SCHEMA, LatestCounts, VersionedCells
from footfall.sinks.tables import AggregateTable, Table
from footfall.streaming.job import AccessJob, StreamJob


class IntervalGauge:
    """Per-interval counts, with the latest interval's count also stored in a cell such as `(PV, f, PV)`."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self.name, self.column = name, name.lower()
        value_schema = f"{self.column} bigint"
        self.intervals = AggregateTable(
            spark, f"{output}/intervals", "interval_start timestamp", value_schema
        )
        self.current = VersionedCells(spark, f"{output}/current")

    def add(self, counts: DataFrame, tag: str) -> DataFrame:
        changes_df = self.intervals.write_and_compare(counts, tag)
        total = F.col(self.column) + F.coalesce(f"before.{self.column}", F.lit(0))
        # An interval's count increases monotonically, so it also orders the writes for that interval.
        puts_df = changes_df.select(
            *cells.cell(
                F.lit(self.name), cells.DEFAULT_FAMILY, F.lit(self.name), total
            ),
            F.col("interval_start").alias("written_at"),
            total.alias("put_id"),
        )
        self.current.write(puts_df.orderBy(F.desc("written_at")).limit(1), tag)
        return changes_df.select("interval_start", total.alias(self.column))

    def tables(self) -> dict[str, Table]:
        return {"intervals": self.intervals, "current": self.current}

    def history(self) -> DataFrame:
        latest_start = self.current.read().select(F.max("written_at")).scalar()
        return self.intervals.read().withColumn(
            "is_current", F.col("interval_start") == latest_start
        )


class CurrentPageViews(StreamJob):
    """Count all incoming access messages per interval, and store the latest count as the current page views."""

    def __init__(self, spark: SparkSession, output: str, interval_seconds: int = 5):
        self.interval_seconds = interval_seconds
        self.gauge = IntervalGauge(spark, output, "PV")

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("received_at")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        return self.gauge.add(
            traffic.messages_per_interval(batch, self.interval_seconds), tag
        )

    def tables(self) -> dict[str, Table]:
        return self.gauge.tables()

    def result(self) -> DataFrame:
        return self.gauge.history()


class CurrentVisitors(AccessJob):
    """Compute exact distinct visitor counts per interval, and store the latest as the current visitors."""

    columns = ("received_at", "agent_ip")

    def __init__(self, spark: SparkSession, output: str, interval_seconds: int = 5):
        super().__init__(spark, output)
        self.interval_seconds = interval_seconds
        key_schema = "interval_start timestamp, day date, agent_ip string"
        self.visitors = AggregateTable(
            spark, f"{output}/visitors", key_schema, "hits bigint", day="day"
        )
        self.gauge = IntervalGauge(spark, output, "UV")

    def add(self, lines: DataFrame, tag: str) -> DataFrame:
        start_col = interval_start("received_at", self.interval_seconds).alias(
            "interval_start"
        )
        visitors = traffic.visitor_hits(lines, start_col).withColumn(
            "day", to_utc_date("interval_start")
        )
        new_visitors = self.visitors.write_and_compare(visitors, tag).filter(
            F.isnull("before")
        )
        return self.gauge.add(
            new_visitors.groupBy("interval_start").agg(F.count("*").alias("uv")), tag
        )

    def tables(self) -> dict[str, Table]:
        return super().tables() | self.gauge.tables()

    def result(self) -> DataFrame:
        return self.gauge.history()


class PeerCounter(StreamJob):
    """Maintain a wide row with one column per peer address: the message count of its latest active interval."""

    def __init__(self, spark: SparkSession, output: str, interval_seconds: int = 5):
        self.interval_seconds = interval_seconds
        self.row = LatestCounts(spark, f"{output}/row", CELL_KEY_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select("line", "received_at")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        start_col = interval_start("received_at", self.interval_seconds).alias(
            "interval_start"
        )
        counts = traffic.messages_per_peer(batch, start_col).select(
            F.lit(cells.COUNTER_ROW).alias("row_key"),
            F.lit(cells.PEER_FAMILY).alias("col_family"),
            F.col("peer").alias("qualifier"),
            "interval_start",
            F.col("messages").alias("total"),
        )
        return self.row.add(counts, tag)

    def result(self) -> DataFrame:
        cell_value = F.col("latest").cast("string").alias("cell_value")
        return self.row.read().select(
            *cells.CELL_KEY, cell_value, "interval_start", "total"
        )


class LatestMessage(StreamJob):
    """Store the latest raw message in a single cell. A late-arriving older message never overwrites it."""

    ORDER = ("received_at", *MESSAGE_ID)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        row_key: str = "test",
        qualifier: str = "cid",
    ):
        self.row_key, self.qualifier = row_key, qualifier
        fields = (*self.ORDER, "cell_value")
        latest_message = F.max(F.struct(*fields))
        value_schema = "cell_value string, topic string, shard_no bigint, log_offset bigint, received_at timestamp"
        self.cell = AggregateTable(
            spark,
            f"{output}/cell",
            CELL_KEY_SCHEMA,
            value_schema,
            {name: latest_message[name] for name in fields},
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source.select(*self.ORDER, "line")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        latest_df = batch.orderBy(*self.ORDER, ascending=False).limit(1)
        cell_value = F.coalesce("line", F.lit("null"))
        cell_cols = cells.cell(
            F.lit(self.row_key), cells.DEFAULT_FAMILY, F.lit(self.qualifier), cell_value
        )
        self.cell.write(latest_df.select(*cell_cols, *self.ORDER), tag)
        return batch

    def result(self) -> DataFrame:
        return self.cell.read()
