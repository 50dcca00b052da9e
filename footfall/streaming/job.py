"""Base classes for streaming jobs: triggers, previews, writers, quarantine, state, recovery and graceful shutdown."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.decode import decode_access, decode_forum
from footfall.scratch import cached
from footfall.sinks.tables import Table, get_writer_id
from footfall.sources.tables import MESSAGE_SCHEMA

PREVIEW_ROWS = 10

# Callback that receives a table name and the rows a batch changed in that table (`Table.changes`).
BatchWriter = Callable[[str, DataFrame], None]


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in an output directory from a stream.

        job = DailyTraffic(spark, "hdfs:///traffic/daily")
        query = job.start(messages, progress="hdfs:///progress/daily")

    Spark checkpoints source offsets in `progress` and replays the last batch after a failure.
    Writes are idempotent: each table tracks its committed batches, so a replay only performs missing writes.
    A new `progress` directory starts a new stream, whose rows are added to the existing output.
    Stateful jobs would restart from empty state, so they reject output written by another stream.

    An optional `writer` receives each batch's changed rows for export to an external sink. Delivery is
    at-least-once: after a failure it may receive the same batch again, with identical rows.
    """

    source_schema = MESSAGE_SCHEMA
    trigger_interval = "5 seconds"
    output_mode = "append"
    shares_output = True

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return source

    @abstractmethod
    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        """Write a prepared micro-batch under its tag and return the rows to preview."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from its tables, whether or not it is running."""

    def advance(self, tag: str) -> None:
        """Run time-based processing once all source data up to batch `tag` has been applied."""

    def finish_advance(self) -> None:
        """Complete an `advance` that was interrupted by a failure."""

    def tables(self) -> dict[str, Table]:
        """Return the job's tables, keyed by directory name."""
        return {
            member.name: member
            for member in vars(self).values()
            if isinstance(member, Table)
        }

    def changes(self, tag: str) -> dict[str, DataFrame]:
        """Return the latest batch's changed rows for the writer, keyed by table name."""
        return {
            name: table.changes(tag)
            for name, table in self.tables().items()
            if table.has(tag)
        }

    def compact(self) -> Self:
        """Compact the small files in all tables. Stop the stream first."""
        for table in self.tables().values():
            table.compact()
        return self

    def start(
        self,
        source: DataFrame,
        progress: str,
        *,
        trigger_interval: str | None = None,
        topics: Sequence[str] | None = None,
        preview_rows: int = PREVIEW_ROWS,
        writer: BatchWriter | None = None,
    ) -> StreamingQuery:
        """Start a background query that runs until stopped, optionally filtered to the given topics."""
        trigger = {"processingTime": trigger_interval or self.trigger_interval}
        return self._launch(source, progress, trigger, topics, preview_rows, writer)

    def catch_up(
        self,
        source: DataFrame,
        progress: str,
        *,
        topics: Sequence[str] | None = None,
        preview_rows: int = PREVIEW_ROWS,
        writer: BatchWriter | None = None,
        should_stop: Callable[[], bool] = lambda: False,
    ) -> Self:
        """Process all available data, in any order, then stop. Use for backfills and scheduled runs."""
        query = self._launch(
            source, progress, {"availableNow": True}, topics, preview_rows, writer
        )
        run_until(query, should_stop)
        if not should_stop() and (last_tag := self._last_batch()):
            tag = f"{last_tag}-end"
            self.advance(tag)
            self._hand_over(tag, writer)
        return self

    def _last_batch(self) -> str | None:
        """Return the tag of the latest batch. Every batch writes to the job's first table."""
        return next(iter(self.tables().values())).last_tag

    def _hand_over(self, tag: str, writer: BatchWriter | None) -> None:
        if writer is not None:
            for name, changes_df in self.changes(tag).items():
                writer(name, changes_df)

    def _launch(
        self,
        source: DataFrame,
        progress: str,
        trigger: dict,
        topics: Sequence[str] | None,
        preview_rows: int,
        writer: BatchWriter | None,
    ) -> StreamingQuery:
        # The query ID is stable across restarts, but the first batch may start before it is available.
        query_id: Future[str] = Future()
        if last_tag := self._last_batch():
            # Spark replays an uncommitted batch, but not the finalization after the last batch of a `catch_up`.
            self.finish_advance()
            self._hand_over(f"{last_tag}-end", writer)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if (
                last_tag
                and not self.shares_output
                and get_writer_id(last_tag) != query_id.result()
            ):
                raise ValueError(
                    "This output's state is in another progress folder. Use that one, or a new output."
                )
            # Avoid writing a small cached result as one file per shuffle partition. The stream
            # runs in a cloned session, so the caller's configuration is unaffected.
            batch.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            tag = f"{query_id.result()}-{batch_id}"
            preview_df = self.apply(batch, tag)
            if "processingTime" in trigger:
                self.advance(tag)
            self._hand_over(tag, writer)
            if preview_rows:
                print(f"{type(self).__name__}, batch {batch_id}")
                preview_df.show(preview_rows, truncate=60)

        if topics is not None:
            source = source.filter(F.col("topic").isin(*topics))
        query = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(progress))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        query_id.set_result(query.id)
        return query


class ValidatedJob(StreamJob):
    """Base class for jobs that write invalid rows, in full and with a reject reason, to a `quarantine` table."""

    # Columns that `add` requires from the valid rows.
    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.quarantine = Table(
            spark,
            f"{output}/quarantine",
            f"{self.quarantined_schema}, reject_reason string",
        )

    @property
    def quarantined_schema(self) -> str:
        return self.source_schema

    @abstractmethod
    def check(self, source: DataFrame) -> DataFrame:
        """Validate rows, adding `reject_reason` (null for valid rows) and any decoded columns."""

    @abstractmethod
    def add(self, valid_df: DataFrame, tag: str, /) -> DataFrame:
        """Write the valid rows of a micro-batch under its tag and return the rows to preview."""

    def prepare(self, source: DataFrame) -> DataFrame:
        # Retain the raw record only for rejected rows to keep the cached batch small.
        rejected_record = F.when(
            F.isnotnull("reject_reason"), F.struct(*self.quarantine.columns)
        )
        return self.check(source).select(*self.columns, rejected_record.alias("reject"))

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        with cached(batch):
            return self._split(batch, tag)

    def _split(self, batch: DataFrame, tag: str) -> DataFrame:
        self.quarantine.write(
            batch.filter(F.isnotnull("reject")).select("reject.*"), tag
        )
        return self.add(batch.filter(F.isnull("reject")).drop("reject"), tag)


class AccessJob(ValidatedJob):
    """Base class for jobs that process valid lines from a stream of access log messages."""

    def check(self, source: DataFrame) -> DataFrame:
        return decode_access(source)


class ForumJob(ValidatedJob):
    """Base class for jobs that process valid events from a stream of forum messages."""

    def check(self, source: DataFrame) -> DataFrame:
        return decode_forum(source)


class RunningTotalsJob(ValidatedJob):
    """Base class for running totals in Spark's state store, so a batch's cost depends only on its own keys.

    There is no watermark: late rows are always counted, and state is retained for the life of the checkpoint.
    """

    output_mode = "update"
    shares_output = False

    @abstractmethod
    def tally(self, valid_df: DataFrame, /) -> DataFrame:
        """Aggregate the valid rows using a single aggregation."""

    @abstractmethod
    def update(self, totals_df: DataFrame, deltas_df: DataFrame, tag: str) -> DataFrame:
        """Write a micro-batch under its tag and return the rows to preview.

        For each key in the batch, `totals_df` holds the cumulative aggregate and `deltas_df` the batch aggregate.
        """

    def prepare(self, source: DataFrame) -> DataFrame:
        validated_df = super().prepare(source)
        totals_df = self.tally(validated_df.filter(F.isnull("reject"))).select(
            F.struct("*").alias("total")
        )
        return validated_df.unionByName(totals_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        with state_output(batch) as cached_df:
            return self._split(cached_df, tag)

    def add(self, df: DataFrame, tag: str) -> DataFrame:
        totals_df = df.filter(F.isnotnull("total")).select("total.*")
        return self.update(totals_df, self.tally(df.filter(F.isnull("total"))), tag)


class StatefulJob(StreamJob):
    """Base class for jobs that run a stateful aggregation in `prepare` and write its output to `table`."""

    output_mode = "update"
    shares_output = False
    table: Table

    def apply(self, batch: DataFrame, tag: str) -> DataFrame:
        with state_output(batch) as cached_df:
            return self.table.write(cached_df.hint("rebalance"), tag)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def state_output(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize and cache a stateful micro-batch, even if every table has already committed it.

    The state store is only updated when the entire batch is computed.
    """
    # Spark disables adaptive query execution for stateful streams, but queries on their batches can use it.
    conf = batch.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    previous_value = conf.get(aqe_key)
    with cached(batch):
        batch.count()
        conf.set(aqe_key, "true")
        try:
            yield batch
        finally:
            conf.set(aqe_key, previous_value)


def run_until(query: StreamingQuery, should_stop: Callable[[], bool]) -> None:
    """Wait for a query to terminate, stopping it gracefully once `should_stop` returns True."""
    try:
        while not query.awaitTermination(1):
            if should_stop():
                stop_gracefully(query)
    finally:
        query.stop()


def stop_gracefully(query: StreamingQuery, timeout: float = 600) -> None:
    """Wait up to `timeout` seconds for the running batch to commit, then stop the query."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    deadline = time.monotonic() + timeout
    initial_timestamp = get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        if get_progress_timestamp() != initial_timestamp:
            break
        time.sleep(0.02)
    query.stop()
