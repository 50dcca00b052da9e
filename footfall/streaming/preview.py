"""Preview a streaming source using any batch operator."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sinks.tables import Table
from footfall.streaming.job import PREVIEW_ROWS, StreamJob

JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false"}


class SourcePreview(StreamJob):
    """Apply an operator to each micro-batch independently, show the first rows and store them as JSON.

    The operator receives a static DataFrame, so it can use operations that streaming does not support:
    sorting, distinct counts or chained aggregations. Without an operator, the raw messages are shown.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        operator: Callable[[DataFrame], DataFrame] | None = None,
        limit: int = PREVIEW_ROWS,
    ):
        self.operator, self.limit = operator, limit
        self.shown = Table(spark, f"{output}/shown", "batch_no bigint, row_json string")

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        df = (self.operator(batch) if self.operator else batch).limit(self.limit)
        batch_no = F.lit(int(tag.rpartition("-")[2])).alias("batch_no")
        json_df = self.shown.write(
            df.select(
                batch_no, F.to_json(F.struct("*"), JSON_OPTIONS).alias("row_json")
            ),
            tag,
        )
        return json_df.select(
            F.from_json("row_json", df.schema, JSON_OPTIONS).alias("row")
        ).select("row.*")

    def result(self) -> DataFrame:
        return self.shown.read()
