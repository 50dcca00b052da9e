"""Batch job output, published as a release: a set of tables committed atomically.

Each run writes `<output>/release-<number>-<attempt>/<table>` and commits on completion. If a run is
interrupted, the previous release remains current. Runs never modify their input or earlier releases.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.sinks.folder import CommitDirectory

log = logging.getLogger(__name__)


@dataclass
class Release:
    """The directory that holds a single run's output tables."""

    spark: SparkSession
    path: str
    _schemas: dict[str, StructType] = field(default_factory=dict)

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        rows.write.partitionBy(*partition_by).parquet(self.location(name))
        self._schemas[name] = rows.schema
        return self.read(name)

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Write and log a single row of run metrics."""
        written_df = self.write(name, metrics_df)
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, written_df.first().asDict())

    def read(self, name: str) -> DataFrame:
        schema = self._schemas.get(name)
        if schema is None:
            return self.spark.read.parquet(self.location(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(name))
            .select(*schema.names)
        )


@contextmanager
def new_release(spark: SparkSession, output: str) -> Iterator[Release]:
    """Yield the next release of `output`, and commit it if the context exits without an error."""
    output_dir = CommitDirectory(spark, output)
    release_number = (
        max((int(name.split("-")[1]) for name in output_dir.committed()), default=0) + 1
    )
    name = f"release-{release_number:06d}-{uuid.uuid4().hex[:8]}"
    yield Release(spark, f"{output_dir.path}/{name}")
    output_dir.commit(name)
    log.info("Published %s/%s", output_dir.path, name)


def get_latest_release(spark: SparkSession, output: str) -> Release:
    """Return the latest committed release of `output`."""
    output_dir = CommitDirectory(spark, output)
    names = output_dir.committed()
    if not names:
        raise FileNotFoundError(f"No job has finished writing to {output}.")
    return Release(spark, f"{output_dir.path}/{names[-1]}")
