"""Tests for running, previewing and stopping streaming jobs, and for their auxiliary tables.

All log lines are synthetic.
"""

import gzip
import json
import os
import threading
import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.operators.decode import union_feeds
from footfall.operators.tokens import token_counts
from footfall.sources.streams import read_table_stream, read_text_stream
from footfall.streaming import current, daily, forum, ingest, pages, tokens, windows
from footfall.streaming.job import stop_gracefully
from footfall.streaming.preview import SourcePreview
from tests.compare import rows
from tests.sites import (
    SITE_UTC_OFFSET,
    make_access_line,
    deliver,
    make_forum_line,
    make_message_rows,
)

NOON = datetime(2024, 3, 5, 12)


def after(seconds: int) -> datetime:
    return NOON + timedelta(seconds=seconds)


class Feed:
    """Run a streaming job one micro-batch at a time, restarting the query for each batch."""

    def __init__(self, spark, base_dir, job_cls, **job_kwargs):
        self.spark, self.folder = spark, base_dir
        self.job = job_cls(spark, base_dir / "output", **job_kwargs)

    def source(self):
        return read_table_stream(
            self.spark, self.folder, "access_messages", files_per_batch=1
        )

    def deliver(self, lines, received_at=NOON):
        deliver(self.folder, "access_messages", make_message_rows(lines, received_at))

    def send(self, lines, received_at=NOON, **options):
        self.deliver(lines, received_at)
        return self.job.catch_up(
            self.source(), self.folder / "progress", **options
        ).result()


def test_daily_traffic_accumulates_hits_and_quarantines_invalid_lines(
    spark, tmp_path, capsys
):
    runner = Feed(spark, tmp_path, daily.DailyTraffic)
    runner.send(
        [
            make_access_line(NOON, "a"),
            make_access_line(NOON, "a"),
            make_access_line(NOON, "b"),
            "No match!!!",
        ]
    )
    summary_df = runner.send(
        [make_access_line(NOON, "a"), None], received_at=NOON + timedelta(days=400)
    )

    assert rows(summary_df) == [(NOON.date(), 4, 2)]
    detail_df = runner.job.detail.read().select("row_key", "day", "hits")
    assert rows(detail_df) == [
        ("2024-03-05+a", NOON.date(), 3),
        ("2024-03-05+b", NOON.date(), 1),
    ]
    assert rows(runner.job.summary.read().drop("written_at")) == [
        ("2024-03-05", "info", "PV", "4"),
        ("2024-03-05", "info", "UV", "2"),
    ]
    quarantined_df = runner.job.quarantine.read().select("line", "reject_reason")
    assert rows(quarantined_df) == [(None, "empty_ip"), ("No match!!!", "no_match")]
    assert "DailyTraffic, batch 1" in capsys.readouterr().out


def test_current_page_views_track_only_latest_interval(spark, tmp_path):
    runner = Feed(spark, tmp_path, current.CurrentPageViews)
    for line_count, arrival_seconds, expected in [
        (3, 0, "3"),
        (1, 5, "1"),
        (1, 9, "2"),
        (7, 4, "2"),
        (0, 60, "2"),
    ]:
        runner.send([""] * line_count, after(arrival_seconds))
        cell_df = runner.job.gauge.current.read().select(
            "row_key", "col_family", "qualifier", "cell_value"
        )
        assert rows(cell_df) == [("PV", "f", "PV", expected)]


def test_latest_message_ignores_empty_batches_and_other_topics(spark, tmp_path):
    runner = Feed(spark, tmp_path, current.LatestMessage)
    runner.send(["first", None])
    runner.send([])
    assert rows(
        runner.send(["elsewhere"], after(1), topics=["app"]).select("cell_value")
    ) == [("null",)]
    assert rows(
        runner.send(["here"], after(2), topics=["web"]).select("cell_value")
    ) == [("here",)]


def test_token_windows_merge_panes_by_default(spark, tmp_path):
    runner = Feed(spark, tmp_path, tokens.TokenWindows)
    runner.send(["a,b,a"], after(1))
    runner.send(["b"], after(10))
    assert rows(runner.send(["a,c"], after(6))) == [
        (NOON, "a", 3, True),
        (NOON, "b", 1, False),
        (NOON, "c", 1, True),
        (after(10), "b", 1, True),
    ]
    assert rows(runner.job.panes().filter("token = 'a'")) == [
        (NOON, NOON, "a", 2),
        (NOON, after(5), "a", 1),
    ]
    assert rows(runner.job.latest.read().select("token", "latest")) == [
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]


def test_closed_window_is_published_once_and_evicted_from_state(spark, tmp_path):
    runner = Feed(spark, tmp_path, windows.ClosedWindowTraffic)
    closing_time = after(40 * 60) - SITE_UTC_OFFSET
    next_year = NOON + timedelta(days=365)

    runner.send(
        [make_access_line(NOON, "a"), make_access_line(next_year, "fast clock")],
        NOON - SITE_UTC_OFFSET,
    )
    runner.send(
        [make_access_line(NOON, "a"), make_access_line(NOON, "b")],
        closing_time - timedelta(milliseconds=1),
    )
    assert rows(runner.job.published.read()) == []

    result_df = runner.send([make_access_line(NOON, "late")], closing_time)
    assert rows(runner.job.published.read()) == [(NOON, 3, 2)]
    assert rows(runner.job.open.read()) == [(next_year, "fast clock", 1)]
    assert rows(runner.job.late.read().select("line")) == [
        (make_access_line(NOON, "late"),)
    ]
    assert rows(result_df) == [(NOON, 3, 2, 1), (next_year, 1, 1, 0)]

    out_of_order_result_df = runner.send(
        [make_access_line(NOON, "c")], NOON - SITE_UTC_OFFSET
    )
    assert rows(out_of_order_result_df)[0] == (NOON, 3, 2, 2)


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    runner = Feed(spark, tmp_path, forum.ForumSessions)
    midnight = 12 * 3600
    separate_df = runner.send(
        [
            make_forum_line(after(midnight - 1800), 1),
            make_forum_line(after(midnight + 1800), 1, channel="b"),
        ]
    )
    assert separate_df.count() == 2
    merged_df = runner.send([make_forum_line(after(midnight), 1, action="Register")])
    assert rows(merged_df) == [
        (1, after(midnight - 1800), after(midnight + 1800), 3, 2, True)
    ]


def test_path_visitor_sketches_persist_across_restarts(spark, tmp_path):
    def make_visit_lines(path: str, visitor_ids: range) -> list[str]:
        return [
            make_access_line(NOON, f"visitor-{visitor_id}", request=f"GET {path}")
            for visitor_id in visitor_ids
        ]

    runner = Feed(spark, tmp_path, pages.PathVisitors)
    runner.send(
        make_visit_lines("/busy", range(20_000)) + make_visit_lines("/quiet", range(3))
    )
    (_, view_count, visitor_count), quiet_row = rows(
        runner.send(make_visit_lines("/busy", range(10_000, 30_000)))
    )
    assert view_count == 40_000 and abs(visitor_count - 30_000) <= 1500
    assert quiet_row == ("/quiet", 3, 3)


def test_raw_ingest_is_idempotent(spark, tmp_path):
    deliver(tmp_path, "access_messages", make_message_rows(["same", "same", None]))
    job = ingest.RawTopicIngest(spark, tmp_path / "output")
    for checkpoint_name in ("first", "second"):
        source_df = union_feeds(
            {"access": read_table_stream(spark, tmp_path, "access_messages")}
        )
        ingested_df = job.catch_up(source_df, tmp_path / checkpoint_name).result()
        assert rows(ingested_df.select("log_offset", "line")) == [
            (0, "same"),
            (1, "same"),
            (2, None),
        ]
    assert all(
        "/feed=access/arrival_day=2024-02-13/" in file
        for file in ingested_df.inputFiles()
    )


def test_raw_ingest_rejects_source_without_offsets(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text("same\nsame\n")
    source_df = union_feeds({"files": read_text_stream(spark, str(tmp_path / "logs"))})
    with pytest.raises(StreamingQueryException, match="offset"):
        ingest.RawTopicIngest(spark, tmp_path / "output").catch_up(
            source_df, tmp_path / "progress"
        )


def test_log_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    job = ingest.AccessLogIngest(spark, tmp_path / "output")

    (log_dir / "a.log").write_text(
        make_access_line(NOON, "茶") + "\n\n", encoding="utf-8"
    )
    job.catch_up(read_text_stream(spark, str(log_dir)), tmp_path / "progress")
    (log_dir / "b.log.gz").write_bytes(
        gzip.compress(
            f"No match!!!\r\n{make_access_line(after(9), 'b', size='-')}".encode()
        )
    )
    os.utime(log_dir / "b.log.gz", (1, 1))
    summary_df = job.catch_up(
        read_text_stream(spark, str(log_dir)), tmp_path / "progress"
    ).result()

    assert rows(summary_df) == [(date(2024, 3, 5), 2, 512, NOON, after(9))]
    assert rows(job.lines.read().select("agent_ip")) == [("b",), ("茶",)]
    assert rows(job.quarantine.read()) == [
        ("a.log", "", "empty_ip"),
        ("b.log.gz", "No match!!!", "no_match"),
    ]


def test_preview_applies_operator_to_each_batch_independently(spark, tmp_path, capsys):
    runner = Feed(
        spark,
        tmp_path,
        SourcePreview,
        operator=lambda df: token_counts(df).orderBy(F.desc("token")),
    )
    runner.send([",".join(f"token-{i:02d}" for i in range(30))])
    preview_rows = [
        (batch_id, json.loads(row))
        for batch_id, row in rows(runner.send(["token-29,token-29"]))
    ]
    first_batch = [(0, {"token": f"token-{i}", "total": 1}) for i in range(20, 30)]
    assert preview_rows == [*first_batch, (1, {"token": "token-29", "total": 2})]
    assert capsys.readouterr().out.count("token-") == 11


def test_graceful_stop_completes_in_flight_batch(spark, tmp_path):
    batch_started = threading.Event()

    class SlowCounters(tokens.TokenCounters):
        def apply(self, batch_df, tag):
            batch_started.set()
            time.sleep(1)
            return super().apply(batch_df, tag)

    runner = Feed(spark, tmp_path, SlowCounters)
    for line in ("a,b,a", "a,c"):
        deliver(tmp_path, "access_messages", make_message_rows([line]))
    query = runner.job.start(
        runner.source(), tmp_path / "progress", trigger_interval="1000 days"
    )
    assert batch_started.wait(60)
    stop_gracefully(query)

    assert not query.isActive and query.exception() is None
    assert (tmp_path / "progress" / "commits" / "0").exists()
    assert rows(runner.job.result().drop("row_key")) == [("a", 2), ("b", 1)]
    assert rows(runner.send(["b"]).drop("row_key")) == [("a", 3), ("b", 2), ("c", 1)]
