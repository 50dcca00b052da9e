"""Ingestion jobs that load raw broker messages and log files into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date
from footfall.operators.decode import ACCESS_FIELDS, decode_access
from footfall.scratch import cached
from footfall.sinks.logs import LogTable
from footfall.sinks.tables import AggregateTable
from footfall.streaming.job import AccessJob, StreamJob


class RawMessageTable(LogTable):
    """Raw messages partitioned by feed and arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "feed string, topic string, shard_no bigint, log_offset bigint, line string, "
            "received_at timestamp, arrival_day date"
        )
        super().__init__(spark, path, schema, ["feed", "arrival_day"])


class RawTopicIngest(StreamJob):
    """Ingest raw messages from multiple feeds exactly once, partitioned by feed and arrival date.

    The source is the feeds' streams combined with `union_feeds`. Deduplication never rereads stored
    messages: `offsets` is a bitmap with one bit per message, which detects redeliveries however late.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.messages = RawMessageTable(spark, f"{output}/messages")
        key_schema = "word_no bigint, shard_no bigint, topic string, feed string, arrival_day date"
        aggs = {"bits": F.bit_or("bits")}
        self.offsets = AggregateTable(
            spark,
            f"{output}/offsets",
            key_schema,
            "bits bigint",
            aggs,
            day="arrival_day",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        offset = F.coalesce(
            "log_offset",
            F.raise_error("Without an offset, a message looks like its redelivery."),
        )
        messages = source.withColumns(
            {"log_offset": offset, "arrival_day": to_utc_date("received_at")}
        )
        bit_cols = [
            F.shiftright("log_offset", 6).alias("word_no"),
            F.expr("shiftleft(1L, int(log_offset & 63)) AS bit"),
        ]
        return messages.select(*self.messages.columns, *bit_cols)

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        keys = self.offsets.key
        with cached(batch):
            bitmaps = batch.groupBy(*keys).agg(F.bit_or("bit").alias("bits"))
            duplicate_bits = (
                F.col("bits").bitwiseAND(F.col("before.bits")).alias("again")
            )
            redelivered = (
                self.offsets.write_and_compare(bitmaps, tag)
                .select(*keys, duplicate_bits)
                .filter("again != 0")
            )
            new_messages = batch.join(redelivered, keys, "left").filter(
                "coalesce(again & bit, 0) = 0"
            )
            return self.messages.write(
                new_messages.select(*self.messages.columns).distinct(), tag
            )

    def result(self) -> DataFrame:
        return self.messages.read()


class AccessLogIngest(AccessJob):
    """Load access log files from `read_text_stream` into a typed table partitioned by day."""

    columns = (*ACCESS_FIELDS, "day")
    quarantined_schema = "file_name string, line string"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "ip string, ts timestamp, request string, status int, bytes_sent bigint, referer string, "
            "browser string, agent_ip string, day date"
        )
        self.lines = LogTable(spark, f"{output}/lines", schema, ["day"])

    def check(self, source: DataFrame) -> DataFrame:
        return decode_access(source.withColumnRenamed("topic", "file_name"))

    def add(self, lines: DataFrame, tag: str) -> DataFrame:
        return self.lines.write(lines, tag)

    def result(self) -> DataFrame:
        """Return the line count, bytes sent and timestamp range of the ingested logs for each day."""
        return (
            self.lines.read()
            .groupBy("day")
            .agg(
                F.count("*").alias("line_count"),
                F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_sent"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
