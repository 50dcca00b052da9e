"""A micro-batch writer that publishes a streaming job's cells as plain Parquet for downstream consumers.

`<folder>/<table>/version=<n>/` holds the cells changed by write n, as full values rather than deltas.
A cell's current value comes from its highest version. For example, in DuckDB:

    SELECT row_key, col_family, qualifier, arg_max(cell_value, version) AS cell_value
    FROM '<folder>/summary/*/*.parquet' GROUP BY ALL
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.cells import CELL_KEY
from footfall.sinks.folder import CommitDirectory
from footfall.sources.tables import CELL_SCHEMA


@dataclass(frozen=True)
class CellPublisher:
    """Publishes changes to cell tables and ignores all other tables."""

    folder: str

    def __call__(self, table: str, rows: DataFrame) -> None:
        version_row = (
            rows.select("version").first()
            if {*CELL_KEY, "cell_value"} <= set(rows.columns)
            else None
        )
        if version_row is None:
            return
        path = f"{self.folder}/{table}/version={version_row.version}"
        # Appending on retry is safe: a failed attempt can only have left duplicates of these cells.
        if not CommitDirectory(rows.sparkSession, path).glob("_SUCCESS"):
            cells_df = rows.select(
                *CELL_KEY, "cell_value", F.current_timestamp().alias("written_at")
            )
            cells_df.write.mode("append").parquet(path)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_published(spark, f"{self.folder}/{table}")


def is_published(spark: SparkSession, path: str) -> bool:
    return bool(CommitDirectory(spark, path).glob("version=*"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of each cell in a published table, in the schema that cell table jobs expect."""
    if not is_published(spark, path):
        return spark.createDataFrame([], CELL_SCHEMA)
    latest_version = F.max(F.struct("version", "cell_value", "written_at")).alias(
        "newest"
    )
    versions_df = spark.read.schema(f"{CELL_SCHEMA}, version bigint").parquet(path)
    return (
        versions_df.groupBy(*CELL_KEY)
        .agg(latest_version)
        .select(*CELL_KEY, "newest.cell_value", "newest.written_at")
    )
