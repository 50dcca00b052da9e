"""Parquet tables with exactly-once micro-batch writes.

Each write adds one subdirectory, a *part*, containing only that batch's changes, so its cost does not grow
with the table. A *tag* identifies the batch and makes the write idempotent: repeating a tag is a no-op.
Parts are merged on read with an ordinary aggregation: a sum for counters, the latest row for upserts.
A table supports one writer at a time, and rejects a directory that was written with a different schema.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampType

from footfall.functions.clock import is_between_micros, is_on_days
from footfall.scratch import cached
from footfall.sinks.folder import build_glob_pattern
from footfall.sinks.parts import COMPACTED, INITIAL, PART, Part, PartDirectory


def new_write_tag() -> str:
    """Generate a unique tag for a non-streaming write."""
    return uuid.uuid4().hex


def get_writer_id(tag: str) -> str:
    """Return the tag prefix shared by all batches of one stream."""
    return tag.rpartition("-")[0] or tag


class Table:
    """An append-only table. Existing rows are rewritten only by `compact`.

    `day` names a date column used to prune reads. Large parts are partitioned by it. A single batch
    is only sorted by it, so that a few late rows do not each create a small file.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: str | None = None
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.names
        self.day = day
        self._parts = PartDirectory(spark, path, self.schema.simpleString())
        self.name = self._parts.folder.path.rpartition("/")[2]

    @property
    def last_tag(self) -> str | None:
        """The tag of the latest write, or None if the table has never been written to."""
        return next(
            (part.tag for part in reversed(self._parts.all()) if part.tag != COMPACTED),
            None,
        )

    def has(self, tag: str) -> bool:
        return self._parts.find(tag) is not None

    def read(
        self, days: Sequence[date | str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `days` or as it was before the write tagged `without`."""
        parts = self._parts.live(without)
        return self._merge(self._scan(parts, days), len(parts))

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str], without: str | None = None
    ) -> DataFrame:
        """Return the rows that match `keys_df` on the join keys `on`.

        The scan is pruned to the days in `keys_df` and, if the first join key is a bigint or timestamp, to
        its min/max range. If `keys_df` is small enough to broadcast, the join does not shuffle the table.
        """
        parts = self._parts.live(without)
        stored_df = (
            self._scan_near(keys_df, on[0], parts) if parts else self._scan(parts)
        )
        return self._merge(
            stored_df.join(keys_df.select(*on), list(on), "left_semi"), len(parts)
        )

    def changes(self, tag: str) -> DataFrame:
        """Return the full rows added or changed by the latest write, with its sequence number as `version`."""
        part = self._parts.find(tag)
        return self._whole_rows(part).withColumn(
            "version", F.lit(part.last).cast("long")
        )

    def open_with(self, rows: DataFrame) -> None:
        """Initialize a new table with `rows`. This is a no-op if the table has already been written to."""
        if not self._parts.live():
            self._write_once(rows, INITIAL)

    def write(self, rows: DataFrame, tag: str) -> DataFrame:
        """Write a batch unless its tag is already committed, and return the batch as stored."""
        return self._merge(self._scan([self._write_once(rows, tag)]), 1)

    def write_unseen(self, rows: DataFrame, on: Sequence[str], tag: str) -> DataFrame:
        """Deduplicate `rows` and insert those whose key `on` is new. Rows sharing a key must be identical."""
        if not self._parts.live(without=tag):
            return self.write(rows.distinct(), tag)
        with cached(rows.distinct()) as incoming_df:
            existing_keys = self.lookup(incoming_df, on, without=tag).select(*on)
            return self.write(
                incoming_df.join(existing_keys, list(on), "left_anti"), tag
            )

    def overwrite(self, rows: DataFrame, tag: str) -> None:
        """Overwrite the table with `rows`, unless the tag is already committed."""
        self._write_once(rows, tag, replace=True)

    def compact(self) -> None:
        """Merge the writes since the last compaction into one part, except the latest, which may be replayed."""
        parts = self._parts.live()[:-1]
        self._fold(
            parts[
                max(
                    (i + 1 for i, part in enumerate(parts) if part.tag == COMPACTED),
                    default=0,
                ) :
            ]
        )

    def superseded(self) -> list[str]:
        """List the directories that the table no longer reads. A run deletes only those that it wrote."""
        return [self._parts.location(part) for part in self._parts.superseded()]

    def _merge(self, rows: DataFrame, part_count: int) -> DataFrame:
        """Resolve the stored rows of `part_count` parts into the table's logical rows."""
        return rows.select(*self.columns)

    def _combine(self, rows: DataFrame, from_start: bool) -> DataFrame:
        """Combine the stored rows of consecutive parts into the rows of a single equivalent part."""
        return rows

    def _whole_rows(self, part: Part) -> DataFrame:
        return self._scan([part]).drop(PART)

    def _due_for_folding(self, before: Part) -> list[Part]:
        return []

    def _layout(self, part: Part) -> list[str]:
        return [self.day] if self.day and part.tag in (INITIAL, COMPACTED) else []

    def _folders(
        self, parts: list[Part], days: Sequence[date | str] | None
    ) -> list[str]:
        """Return the directories to scan for parts that share the same partition columns."""
        partition_cols = self._layout(parts[0])
        if days is None or not partition_cols:
            return [self._parts.location(part) for part in parts]
        partition_globs = [
            f"{name}={build_glob_pattern(days) if name == self.day else '*'}"
            for name in partition_cols
        ]
        return self._parts.folder.glob(
            "/".join(
                [build_glob_pattern(part.name for part in parts), *partition_globs]
            )
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        """Read directories with the same partitioning, with each row's part name in the `PART` column."""
        schema = StructType(list(self.schema)).add(PART, "string")
        if not paths:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._parts.folder.path)
            .parquet(*paths)
        )

    def _scan(
        self, parts: list[Part], days: Sequence[date | str] | None = None
    ) -> DataFrame:
        rows = self._read_folders([])
        for _, part_group in groupby(parts, self._layout):
            rows = rows.unionByName(
                self._read_folders(self._folders(list(part_group), days))
            )
        return rows if days is None else rows.filter(is_on_days(self.day, days))

    def _scan_near(
        self, keys_df: DataFrame, column: str, parts: list[Part]
    ) -> DataFrame:
        # Collect dates as strings and timestamps as integers: Python cannot represent or round-trip all Spark values.
        data_type = self.schema[column].dataType
        range_col = (
            F.unix_micros(column) if data_type == TimestampType() else F.col(column)
        )
        days = (
            F.collect_set(F.col(self.day).cast("string")) if self.day else F.lit(None)
        )
        min_value, max_value, days = keys_df.select(
            F.min(range_col), F.max(range_col), days
        ).first()
        stored_df = self._scan(parts, days)
        if data_type == TimestampType():
            return stored_df.filter(is_between_micros(column, min_value, max_value))
        return (
            stored_df.filter(F.col(column).between(min_value, max_value))
            if data_type == LongType()
            else stored_df
        )

    def _write_once(self, rows: DataFrame, tag: str, replace: bool = False) -> Part:
        part = self._parts.find(tag)
        if part is None:
            part = self._parts.next(tag, replace)
            self._fold(self._due_for_folding(before=part))
            self._store(rows, part)
            self._parts.commit(part)
            self._parts.remove_own_superseded()
        return part

    def _fold(self, parts: list[Part]) -> None:
        if len(parts) > 1:
            compacted_part = self._parts.new(parts[0].first, parts[-1].last, COMPACTED)
            rows = self._combine(
                self._scan(parts), from_start=compacted_part.first == 0
            )
            self._store(
                rows.hint("rebalance", *self._layout(compacted_part)), compacted_part
            )
            self._parts.commit(compacted_part)

    def _store(self, rows: DataFrame, part: Part) -> None:
        rows = rows.select(*self.schema.names).to(self.schema)
        partition_cols = self._layout(part)
        if self.day and not partition_cols:
            rows = rows.sortWithinPartitions(self.day)
        rows.write.partitionBy(*partition_cols).parquet(self._parts.location(part))


class KeyedTable(Table):
    """A table that merges rows with the same `key`, so that compaction reduces its size.

    `key` and `values` are the DDL for the key and value columns; the key includes `day`, if set. Keys
    must be unique within a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        values: str,
        day: str | None = None,
    ):
        super().__init__(spark, path, f"{key}, {values}", day)
        self.key = StructType.fromDDL(key).names

    def compact(self) -> None:
        """Merge all writes into one part, except the latest, which a restarted stream may still replay."""
        self._fold(self._parts.live()[:-1])

    def _due_for_folding(self, before: Part) -> list[Part]:
        return self._parts.due_for_folding(before)

    def _merge(self, rows: DataFrame, part_count: int) -> DataFrame:
        return (
            self._combine(rows, from_start=True) if part_count > 1 else rows
        ).select(*self.columns)

    def _whole_rows(self, part: Part) -> DataFrame:
        batch = super()._whole_rows(part)
        return self.lookup(batch, self.key) if part.first else batch


class AggregateTable(KeyedTable):
    """A table with one row per key. Value columns are summed unless `agg_exprs` specifies another aggregate."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        values: str,
        agg_exprs: Mapping[str, Column] | None = None,
        day: str | None = None,
    ):
        super().__init__(spark, path, key, values, day)
        self._rules = {
            name: F.sum(name) for name in self.columns if name not in self.key
        } | dict(agg_exprs or {})

    def write_and_compare(self, rows: DataFrame, tag: str) -> DataFrame:
        """Write a batch and return it with a `before` struct of each key's previous values (null for new keys)."""
        batch = self.write(rows, tag)
        previous_df = self.lookup(batch, self.key, without=tag)
        return batch.join(
            previous_df.select(*self.key, F.struct(*self._rules).alias("before")),
            self.key,
            "left",
        )

    def _combine(self, rows: DataFrame, from_start: bool) -> DataFrame:
        return rows.groupBy(*self.key).agg(
            *[agg_expr.alias(name) for name, agg_expr in self._rules.items()]
        )


class UpsertTable(KeyedTable):
    """A last-write-wins table with one row per key. Keys absent from a batch are left unchanged."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        values: str,
        day: str | None = None,
    ):
        super().__init__(spark, path, key, f"{values}, deleted boolean", day)
        self.columns = self.schema.names[:-1]

    def read(
        self, days: Sequence[date | str] | None = None, without: str | None = None
    ) -> DataFrame:
        # The oldest part is by far the largest. An anti join can drop its changed keys without shuffling it.
        parts = self._parts.live(without)
        base_df = self._merge(self._scan(parts[:1], days), 1)
        changes_df = self._scan(parts[1:], days)
        join_condition = [
            F.col(f"base.{name}").eqNullSafe(F.col(f"changes.{name}"))
            for name in self.key
        ]
        unchanged_df = base_df.alias("base").join(
            changes_df.alias("changes"), join_condition, "left_anti"
        )
        return unchanged_df.unionByName(self._merge(changes_df, len(parts) - 1))

    def replace(self, stale_df: DataFrame, rows: DataFrame, tag: str) -> DataFrame:
        """Upsert `rows` and, in the same write, delete the keys in `stale_df` that are not in `rows`."""
        tombstones = (
            stale_df.select(*self.key)
            .join(rows, self.key, "left_anti")
            .withColumn("deleted", F.lit(True))
        )
        changes_df = rows.withColumn("deleted", F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
        return self.write(changes_df, tag)

    def _store(self, rows: DataFrame, part: Part) -> None:
        super()._store(
            (
                rows
                if "deleted" in rows.columns
                else rows.withColumn("deleted", F.lit(False))
            ),
            part,
        )

    def _combine(self, rows: DataFrame, from_start: bool) -> DataFrame:
        values = F.struct(*[name for name in self.schema.names if name not in self.key])
        latest_df = (
            rows.groupBy(*self.key)
            .agg(F.max_by(values, PART).alias("row"))
            .select(*self.key, "row.*")
        )
        return latest_df.filter(~F.col("deleted")) if from_start else latest_df

    def _merge(self, rows: DataFrame, part_count: int) -> DataFrame:
        latest_df = self._combine(rows, from_start=False) if part_count > 1 else rows
        return latest_df.filter(~F.col("deleted")).select(*self.columns)

    def _whole_rows(self, part: Part) -> DataFrame:
        return self._scan([part]).drop(PART)
