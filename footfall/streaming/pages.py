"""Running metrics per request path."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.decode import access_lines
from footfall.sinks.tables import UpsertTable
from footfall.streaming.job import StatefulJob


class PathVisitors(StatefulJob):
    """Track page views and approximate unique visitors, using at most 2^`precision` bytes of state per path."""

    def __init__(
        self, spark: SparkSession, output: str, precision: int = sketches.PATH_PRECISION
    ):
        self.precision = precision
        self.table = UpsertTable(
            spark, f"{output}/paths", "path string", "pv bigint, uv_estimate bigint"
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return sketches.path_visitor_estimates(access_lines(source), self.precision)
