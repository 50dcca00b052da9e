"""Cell tables shared by multiple jobs."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.text import composite_key, number
from footfall.operators import cells
from footfall.sinks.parts import INITIAL
from footfall.sinks.tables import AggregateTable, UpsertTable, get_writer_id

CELL_KEY_SCHEMA = "row_key string, col_family string, qualifier string"


class VersionedCells(AggregateTable):
    """Keeps the latest version of each cell by `written_at`, then `put_id`, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        latest_version = cells.latest_version()
        aggregations = {
            name: latest_version[name]
            for name in ("cell_value", "written_at", "put_id")
        }
        value_schema = "cell_value string, written_at timestamp, put_id bigint"
        super().__init__(spark, path, CELL_KEY_SCHEMA, value_schema, aggregations)


class ClaimedDays(NamedTuple):
    """The days affected by a write (`touched`), and the subset also claimed by other writers (`shared`)."""

    touched: list[str]
    shared: list[str]


class DetailCells(UpsertTable):
    """The visitor-day cell table, partitioned by the day in its row keys. `hits` is the numeric cell value."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{CELL_KEY_SCHEMA}, day date",
            "cell_value string, hits bigint",
            day="day",
        )
        self._writers = AggregateTable(
            spark, f"{path}/_writers", "day string, writer string", "claims bigint"
        )

    def open_with(self, df: DataFrame) -> None:
        """Initialize the table from a snapshot of cells. No-op if the table has already been written to."""
        if self.last_tag is None:
            parsed_df = df.withColumns(
                {"day": cells.parse_detail_day(), "hits": number(F.col("cell_value"))}
            )
            self.claim_days(parsed_df, INITIAL)
            super().open_with(parsed_df)

    def claim_days(self, df: DataFrame, tag: str) -> ClaimedDays:
        """Register the writer of `tag` for each day in `df`. Must be called before every write."""
        writer_id = get_writer_id(tag)
        days_df = df.select(F.col("day").cast("string")).dropna().distinct()
        claims = (
            days_df.join(self._writers.read(), "day", "left")
            .select("day", "writer")
            .collect()
        )
        affected_days = {day for day, _ in claims}
        if unclaimed_days := sorted(
            affected_days - {day for day, claimant in claims if claimant == writer_id}
        ):
            new_claims_df = self.spark.range(1, numPartitions=1).select(
                F.explode(F.lit(unclaimed_days)), F.lit(writer_id), F.lit(1)
            )
            self._writers.write(new_claims_df.toDF(*self._writers.columns), tag)
        return ClaimedDays(
            sorted(affected_days),
            sorted(
                {day for day, claimant in claims if claimant not in (None, writer_id)}
            ),
        )

    def plus_stored(self, visitor_days_df: DataFrame, tag: str) -> DataFrame:
        """Add the hits stored before the write `tag` to each `(day, agent_ip, hits)` row."""
        keyed_df = visitor_days_df.withColumn(
            "row_key", composite_key(F.col("day"), F.col("agent_ip"))
        )
        existing_df = self.lookup(
            cells.detail_cells(visitor_days_df), cells.CELL_KEY, without=tag
        )
        joined_df = keyed_df.join(
            existing_df.select("row_key", F.col("hits").alias("before")),
            "row_key",
            "left",
        )
        return joined_df.select(
            "day", "agent_ip", (F.col("hits") + F.zeroifnull("before")).alias("hits")
        )

    def figures(self, days: Sequence[date | str] | None = None) -> DataFrame:
        """Aggregate the cells into `(day, pv, uv)`, optionally filtered to `days`."""
        return cells.roll_up_detail(self.read(days)).select("day", "pv", "uv")

    def cells(self) -> DataFrame:
        return self.read().select(*cells.CELL_KEY, "cell_value")


class DailySummary(UpsertTable):
    """One row per day, with page views and unique visitors stored as strings in `info:PV` and `info:UV`."""

    QUALIFIERS = ("PV", "UV")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, CELL_KEY_SCHEMA, "cell_value string, written_at timestamp"
        )

    def upsert(
        self, daily_df: DataFrame, tag: str, outdated: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `(day, pv, uv)` metrics, and delete any cells in `outdated` that are not among them.

        Cells whose value is unchanged keep their existing version.
        """
        metrics = F.create_map(
            *[
                expr
                for name in self.QUALIFIERS
                for expr in (F.lit(name), F.col(name.lower()))
            ]
        )
        puts_df = daily_df.select(
            "day", F.explode(metrics).alias("name", "figure")
        ).select(
            *cells.cell(
                F.col("day").cast("string"),
                cells.SUMMARY_FAMILY,
                F.col("name"),
                F.col("figure"),
            )
        )
        changed_df = puts_df.join(self.read(without=tag), puts_df.columns, "left_anti")
        changed_df = changed_df.withColumn("written_at", F.current_timestamp())
        if outdated is None:
            return self.write(changed_df, tag)
        return self.replace(
            outdated.join(puts_df, self.key, "left_anti"), changed_df, tag
        )

    def figures(self, without: str | None = None) -> DataFrame:
        """Read the table as `(day, pv, uv)`."""
        pivoted_df = cells.pivot_numeric_columns(
            self.read(without=without), cells.SUMMARY_FAMILY, self.QUALIFIERS
        )
        return pivoted_df.select(F.col("row_key").cast("date").alias("day"), "pv", "uv")


class LatestCounts(AggregateTable):
    """Tracks each key's `latest` interval count, the start of that interval, and a running `total`.

    A newer interval overwrites the count, and rows for the same interval increment it. Late rows for an
    older interval update only the total, so the result is independent of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(
            spark, path, key, "interval_start timestamp, latest bigint, total bigint"
        )

    def add(self, counts_df: DataFrame, tag: str) -> DataFrame:
        """Write a batch's `total` per key and `interval_start`."""
        return self.write(
            self._keep_latest(counts_df.withColumn("latest", F.col("total"))), tag
        )

    def _combine(self, df: DataFrame, from_start: bool) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("latest", "total")]
        return self._keep_latest(
            df.groupBy(*self.key, "interval_start").agg(*sum_exprs)
        )

    def _keep_latest(self, intervals_df: DataFrame) -> DataFrame:
        return intervals_df.groupBy(*self.key).agg(
            F.max("interval_start").alias("interval_start"),
            F.max_by("latest", "interval_start").alias("latest"),
            F.sum("total").alias("total"),
        )
