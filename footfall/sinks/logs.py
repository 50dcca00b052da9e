"""Raw data partitioned by day, appended by a stream and compacted into large files by a separate job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.scratch import materialize, releases_steps
from footfall.sinks.folder import build_glob_pattern
from footfall.sinks.parts import COMPACTED, Part
from footfall.sinks.tables import Table

TARGET_FILE_BYTES = 128 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when compacted rows do not match the source rows. The compaction is not committed."""


class LogTable(Table):
    """A table whose parts are all partitioned by the `layout` columns, the last of which is the day.

    A compacted part supersedes earlier parts only for the partitions that it contains.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_cols: Sequence[str]
    ):
        super().__init__(spark, path, schema, day=partition_cols[-1])
        self.layout = list(partition_cols)

    def days(self) -> DataFrame:
        """Return each partition's file count (`files`), size (`bytes`) and `is_finished` flag.

        A partition is finished once a later day exists with the same values in the other partition columns.
        """
        paths = self._folders(self._parts.live(), None)
        file_cols = (
            ["_metadata.file_path", "_metadata.file_size"]
            if paths
            else [F.lit(0).alias("file_size")]
        )
        return (
            self._read_folders(paths)
            .select(*self.layout, *file_cols)
            .distinct()
            .groupBy(*self.layout)
            .agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
            .withColumn(
                "is_finished",
                F.col(self.day)
                < F.max(self.day).over(Window.partitionBy(*self.layout[:-1])),
            )
        )

    @releases_steps
    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact finished partitions with more files than their size requires, verifying checksums before commit."""
        stats_df = self.days().withColumn(
            "needed", F.ceil(F.col("bytes") / target_file_bytes)
        )
        eligible_df = materialize(
            stats_df.filter("is_finished AND files > needed").select(
                *self.layout, "needed"
            )
        )
        num_files, dates = eligible_df.select(
            F.sum("needed"), F.collect_set(F.col(self.day).cast("string"))
        ).first()
        if not num_files:
            return
        # Safe to broadcast: there is only one row per partition.
        source_df = self.read(dates).join(F.broadcast(eligible_df), self.layout)
        compacted_part = self._parts.next(COMPACTED)
        self._store(
            source_df.repartition(
                num_files, *self.layout, F.pmod(F.xxhash64(*self.columns), "needed")
            ),
            compacted_part,
        )
        if (
            not self._checksums(source_df)
            .exceptAll(self._checksums(self._scan([compacted_part])))
            .isEmpty()
        ):
            raise CompactionMismatchError(
                f"{self._parts.location(compacted_part)} differs from the files that it was merged from."
            )
        self._parts.commit(compacted_part)

    def superseded(self) -> list[str]:
        parts = self._parts.live()
        return sorted(
            set(self._day_folders(parts, None)) - set(self._folders(parts, None))
        )

    def _checksums(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.layout).agg(
            F.count("*"), F.sum(F.xxhash64(*self.columns).cast("decimal(20)"))
        )

    def _layout(self, part: Part) -> list[str]:
        return self.layout

    def _day_folders(
        self, parts: list[Part], days: Sequence[date | str] | None
    ) -> list[str]:
        globs = [
            *(f"{name}=*" for name in self.layout[:-1]),
            f"{self.day}={'*' if days is None else build_glob_pattern(days)}",
        ]
        return (
            self._parts.folder.glob(
                "/".join([build_glob_pattern(part.name for part in parts), *globs])
            )
            if parts
            else []
        )

    def _folders(
        self, parts: list[Part], days: Sequence[date | str] | None
    ) -> list[str]:
        paths_by_partition: dict[tuple, list[str]] = {}
        for path in sorted(self._day_folders(parts, days)):
            part_name, *partition = path.split("/")[-1 - len(self.layout) :]
            if Part.parse(part_name).tag == COMPACTED:
                paths_by_partition.pop(tuple(partition), None)
            paths_by_partition.setdefault(tuple(partition), []).append(path)
        return [path for paths in paths_by_partition.values() for path in paths]

    def _store(self, df: DataFrame, part: Part) -> None:
        # Rebalance so each partition is written by as few tasks as its size allows, avoiding small files.
        super()._store(
            df if part.tag == COMPACTED else df.hint("rebalance", *self.layout), part
        )
