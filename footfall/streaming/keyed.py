"""Streaming jobs that apply upserts and increments to keyed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date
from footfall.operators import cells, counters
from footfall.sinks.cells import VersionedCells
from footfall.sinks.tables import AggregateTable, Table
from footfall.sources.tables import CELL_PUT_SCHEMA, COUNTER_DELTA_SCHEMA
from footfall.streaming.job import ValidatedJob


class CellUpserts(ValidatedJob):
    """Upsert the latest version of each cell, tolerating out-of-order and duplicate puts."""

    source_schema = CELL_PUT_SCHEMA
    columns = (*cells.CELL_COLUMNS, "put_id")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.cells = VersionedCells(spark, f"{output}/cells")

    def check(self, source: DataFrame) -> DataFrame:
        return cells.validate_puts(source)

    def add(self, puts_df: DataFrame, tag: str) -> DataFrame:
        return self.cells.write(cells.get_latest_puts(puts_df), tag)

    def result(self) -> DataFrame:
        return self.cells.read()


class CounterIncrements(ValidatedJob):
    """Apply each increment to its counter exactly once, starting from optional `opening` balances.

    Applied increments are logged and partitioned by send date. A retry is identical to the original,
    so deduplication only scans that date's partition and works no matter how late the retry arrives.
    """

    source_schema = COUNTER_DELTA_SCHEMA
    columns = counters.DELTA_COLUMNS

    def __init__(
        self, spark: SparkSession, output: str, opening: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.applied = Table(
            spark, f"{output}/applied", f"{COUNTER_DELTA_SCHEMA}, day date", day="day"
        )
        self.counters = AggregateTable(
            spark,
            f"{output}/counters",
            "row_key string, counter_name string",
            "total bigint, increments bigint",
        )
        if opening is not None:
            self.counters.open_with(opening.withColumn("increments", F.lit(0)))

    def check(self, source: DataFrame) -> DataFrame:
        return counters.validate_deltas(source)

    def add(self, deltas_df: DataFrame, tag: str) -> DataFrame:
        new_df = self.applied.write_unseen(
            deltas_df.withColumn("day", to_utc_date("sent_at")), ["delta_id"], tag
        )
        batch_totals_df = new_df.groupBy(*counters.COUNTER_KEY).agg(
            F.sum("delta").alias("total"), F.count("*").alias("increments")
        )
        return self.counters.write(batch_totals_df, tag)

    def result(self) -> DataFrame:
        return self.counters.read()
