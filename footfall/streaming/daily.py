"""Daily metrics from the access log.

Each visitor-day is kept in Spark's state store, with no watermark. A line is therefore counted on its
event date however late it arrives, and each batch still updates only its own keys.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.clock import is_on_days
from footfall.operators import cells
from footfall.operators.traffic import visitor_hits
from footfall.scratch import cached
from footfall.sinks.cells import DailySummary, DetailCells
from footfall.sinks.tables import AggregateTable, UpsertTable
from footfall.streaming.job import AccessJob, RunningTotalsJob


class VisitorDayDetail(AccessJob, RunningTotalsJob):
    """Add new hits to a visitor-day cell table, optionally initialized from an earlier deployment's snapshot.

    A non-numeric stored value is treated as 0 when its cell is updated; other cells are left unchanged.
    The state store covers only this stream's lines. Days with data from any other writer (the snapshot, a
    recount or another stream) are therefore read back from the table when a batch updates them.
    """

    columns = ("day", "agent_ip")
    shares_output = True

    def __init__(
        self, spark: SparkSession, output: str, opening: DataFrame | None = None
    ):
        super().__init__(spark, output)
        self.detail = DetailCells(spark, f"{output}/detail")
        if opening is not None:
            self.detail.open_with(opening)

    def tally(self, lines: DataFrame) -> DataFrame:
        return visitor_hits(lines, "day")

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        return self._write_detail(
            totals, deltas, self.detail.claim_days(totals, tag).shared, tag
        )

    def result(self) -> DataFrame:
        return self.detail.cells()

    def _write_detail(
        self, totals: DataFrame, deltas: DataFrame, shared_days: list[str], tag: str
    ) -> DataFrame:
        if shared_days:
            is_shared = is_on_days("day", shared_days)
            totals = totals.filter(~is_shared).unionByName(
                self.detail.plus_stored(deltas.filter(is_shared), tag)
            )
        return self.detail.write(cells.detail_cells(totals).hint("rebalance"), tag)


class DailyTraffic(VisitorDayDetail):
    """Maintain hits per visitor and day, and derive daily page views and exact unique visitor counts."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.summary = DailySummary(spark, f"{output}/summary")

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        days = self.detail.claim_days(totals, tag)
        # After a crash between the two writes, the summary may have been rebuilt and already include this batch.
        recompute_days = days.touched if self.detail.has(tag) else days.shared
        self._write_detail(totals, deltas, days.shared, tag)

        # A visitor is new for a day if all their hits on that day come from this batch.
        visitors = deltas.join(
            totals.withColumnRenamed("hits", "total"), ["day", "agent_ip"]
        )
        metrics = (
            visitors.select(
                "day", F.col("hits").alias("pv"), F.expr("bigint(hits = total) AS uv")
            )
            .unionByName(self.summary.figures(without=tag))
            .groupBy("day")
            .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
        )
        if recompute_days:
            metrics = metrics.filter(~is_on_days("day", recompute_days)).unionByName(
                self.detail.figures(recompute_days)
            )
        return self.summary.upsert(metrics, tag)

    def result(self) -> DataFrame:
        return self.summary.figures()


class NewVisitors(AccessJob, RunningTotalsJob):
    """Track each visitor's first-seen date and the daily counts of new, returning and cumulative visitors.

    Late data can move a first-seen date earlier, which reclassifies the visitor as returning on the old date.
    """

    columns = ("day", "agent_ip")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.first_days = UpsertTable(
            spark, f"{output}/first_days", "agent_ip string", "first_day date"
        )
        self.days = AggregateTable(
            spark, f"{output}/days", "day date", "visitors bigint, new_visitors bigint"
        )

    def tally(self, lines: DataFrame) -> DataFrame:
        """Count each visitor's `hits` per day, and collect all their `days` in a rollup row with a null day."""
        exploded = lines.withColumn("seen", F.col("day")).withColumn(
            "day", F.explode(F.array("seen", F.lit(None)))
        )
        days = F.collect_set(F.when(F.isnull("day"), F.col("seen"))).alias("days")
        return exploded.groupBy("agent_ip", "day").agg(F.count("*").alias("hits"), days)

    def update(self, totals: DataFrame, deltas: DataFrame, tag: str) -> DataFrame:
        new_days = (
            totals.join(deltas, ["agent_ip", "day", "hits"], "left_semi")
            .groupBy("agent_ip")
            .agg(F.collect_list("day").alias("new_days"))
        )
        visitors = new_days.join(totals.filter(F.isnull("day")), "agent_ip").select(
            "agent_ip",
            "new_days",
            F.array_min("days").alias("first_day"),
            F.array_min(F.array_except("days", "new_days")).alias("former_first_day"),
        )
        with cached(visitors):
            first_day_updates = visitors.filter(
                ~F.col("first_day").eqNullSafe(F.col("former_first_day"))
            )
            self.first_days.write(first_day_updates, tag)
            daily_deltas = (
                visitors.select(
                    F.explode("new_days").alias("day"),
                    F.lit(1).alias("seen"),
                    F.lit(0).alias("new"),
                )
                .union(first_day_updates.select("first_day", F.lit(0), F.lit(1)))
                .union(
                    first_day_updates.select(
                        "former_first_day", F.lit(0), F.lit(-1)
                    ).dropna()
                )
                .groupBy("day")
                .agg(
                    F.sum("seen").alias("visitors"), F.sum("new").alias("new_visitors")
                )
            )
            self.days.write(daily_deltas, tag)
        return self.result()

    def result(self) -> DataFrame:
        # The unpartitioned window for the running total processes only one row per date.
        return self.days.read().select(
            "day",
            "new_visitors",
            (F.col("visitors") - F.col("new_visitors")).alias("returning_visitors"),
            F.sum("new_visitors").over(Window.orderBy("day")).alias("total_visitors"),
        )
