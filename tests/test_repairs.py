"""Tests for repairing, compacting and publishing streaming output. All log lines are synthetic."""

from datetime import timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.jobs.cells import recount_day
from footfall.jobs.landing import compact_landing
from footfall.jobs.repairs import rebuild_summary, replay_quarantine
from footfall.operators.cells import lookup_rows
from footfall.operators.decode import union_feeds
from footfall.sinks import parts
from footfall.sinks.folder import CommitDirectory
from footfall.sinks.logs import LogTable, CompactionMismatchError
from footfall.sinks.published import CellPublisher
from footfall.streaming.daily import DailyTraffic
from footfall.streaming.ingest import RawTopicIngest
from tests.compare import rows
from tests.sites import (
    SITE_UTC_OFFSET,
    make_access_line,
    deliver,
    make_df,
    make_message_rows,
    messages,
)
from tests.test_streams import NOON, Feed

DAY = NOON.date()
NEXT_DAY = NOON.date() + timedelta(days=1)


def hits(visitors: str) -> list[str]:
    return [make_access_line(NOON, visitor) for visitor in visitors]


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, DailyTraffic)


@pytest.fixture
def tables(tmp_path) -> tuple[Path, Path]:
    return tmp_path / "output/detail", tmp_path / "output/summary"


def test_daily_stream_resumes_after_recount(spark, feed, tables):
    feed.send(hits("aab"))
    recount_day(messages(spark, hits("aabc")), DAY, *tables)
    assert rows(feed.send(hits("c"))) == [(DAY, 5, 3)]
    assert [value for *_, value in rows(feed.job.detail.cells())] == ["2", "1", "2"]


def test_rebuilds_corrupted_summary_from_detail(spark, feed, tables):
    expected = rows(
        feed.send([*hits("aab"), make_access_line(NOON + timedelta(days=1), "a")])
    )
    corrupted_df = make_df(
        spark,
        "day string, pv bigint, uv bigint",
        [(str(DAY), 9, 9), ("2000-01-01", 1, 1)],
    )
    feed.job.summary.upsert(corrupted_df, "damage", outdated=feed.job.summary.read())
    assert rows(rebuild_summary(spark, *tables, day=DAY))[1:] == expected[:1]
    assert (
        rows(rebuild_summary(spark, *tables))
        == expected
        == [(DAY, 3, 2), (NEXT_DAY, 1, 1)]
    )

    versions = rows(feed.job.summary.read())
    rebuild_summary(spark, *tables)
    assert rows(feed.job.summary.read()) == versions
    assert rows(feed.send(hits("bc")))[0] == (DAY, 5, 3)
    for invalid_detail_path in (tables[1], feed.folder / "access_messages.parquet"):
        with pytest.raises(ValueError, match="schema"):
            rebuild_summary(spark, invalid_detail_path, tables[1])


def test_replay_interrupted_after_each_commit_counts_lines_exactly_once(
    spark, feed, tables, monkeypatch
):
    keyed_lines = [
        ("a", "192.0.2.1"),
        *[("c", make_access_line(NOON, ""))] * 2,
        ("x", make_access_line("-", "d")),
        (None, "192.0.2.1"),
    ]
    message_rows = [
        (0, "web", 0, key, line, NOON - SITE_UTC_OFFSET)
        for key, line in [*keyed_lines, ("e", "No match!!!")]
    ]
    deliver(
        feed.folder, "access_messages", message_rows + make_message_rows(hits("ab"))
    )
    feed.job.catch_up(feed.source(), feed.folder / "progress")
    original_commit = CommitDirectory.commit
    quarantine_path = feed.folder / "output/quarantine"

    def commit_and_interrupt(directory: CommitDirectory, name: str) -> None:
        original_commit(directory, name)
        raise InterruptedError

    for _ in range(5):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(CommitDirectory, "commit", commit_and_interrupt)
            replay_quarantine(spark, quarantine_path, *tables)
    assert rows(replay_quarantine(spark, quarantine_path, *tables)) == [
        (DAY, 6, 4, 4, 2)
    ]
    assert rows(feed.job.quarantine.read().select("reject_reason")) == [
        ("no_match",),
        ("short_line",),
    ]
    assert rows(feed.send(hits("c"))) == [(DAY, 7, 4)]


def test_published_cells_recover_from_failed_write_and_are_plain_parquet(
    spark, feed, tmp_path
):
    publisher = CellPublisher(tmp_path / "published")

    def fail_after_detail_write(table: str, cells_df) -> None:
        publisher(table, cells_df)
        if table == "detail":
            raise ConnectionError

    feed.send(hits("ab"), writer=publisher)
    with pytest.raises(StreamingQueryException):
        feed.send(hits("ac"), writer=fail_after_detail_write)
    detail_before_retry = rows(publisher.read(spark, "detail"))
    feed.job.catch_up(feed.source(), feed.folder / "progress", writer=publisher)

    assert rows(publisher.read(spark, "detail")) == detail_before_retry
    latest_values_sql = f"SELECT qualifier, arg_max(cell_value, version) FROM '{publisher.folder}/summary/*/*.parquet' GROUP BY 1"
    assert dict(duckdb.connect().sql(latest_values_sql).fetchall()) == {
        "PV": "4",
        "UV": "3",
    }
    matched_df = lookup_rows(
        publisher.read(spark, "detail"),
        make_df(spark, "row_requests", [(0, f"{DAY}+a")]),
    )
    assert rows(matched_df.select("cell_value")) == [("2",)]


def test_landing_files_are_written_once_and_merged_only_by_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "FOLD_SPANS", (2,))
    runner = Feed(spark, tmp_path, RawTopicIngest)
    table_path = tmp_path / "output/messages"

    def ingest_offsets(*offsets: int) -> list[tuple]:
        message_rows = [
            (2 * n + day, "web", 0, None, "é", NOON + timedelta(days=day))
            for n in offsets
            for day in (0, 1)
        ]
        deliver(tmp_path, "access_messages", message_rows)
        return rows(
            runner.job.catch_up(
                union_feeds({"a": runner.source()}), tmp_path / "progress"
            ).result()
        )

    ingested_rows = [ingest_offsets(offset) for offset in range(3)][-1]
    assert len(list(table_path.glob("part=*/*/*/*.parquet"))) == len(ingested_rows) == 6

    original_store = LogTable._store
    with monkeypatch.context() as patch, pytest.raises(CompactionMismatchError):
        patch.setattr(
            LogTable,
            "_store",
            lambda table, df, part: original_store(
                table, df.withColumn("line", F.lit("")), part
            ),
        )
        compact_landing(spark, table_path)
    assert rows(compact_landing(spark, table_path)) == [
        ("a", DAY, True, 3, 6, 3, 1),
        ("a", NEXT_DAY, False, 3, 6, 3, 3),
    ]
    assert (
        rows(runner.job.result()) == ingested_rows
        and len(runner.job.messages.superseded()) == 3
    )

    files = set(table_path.rglob("*"))
    compact_landing(spark, table_path)
    assert set(table_path.rglob("*")) == files
    assert len(ingest_offsets(0, 3)) == 8
