"""Tests for the read cost and output of micro-batches with existing state. All log lines are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.operators.decode import union_feeds
from footfall.sinks.tables import Table
from footfall.streaming import daily, forum, stalls, tokens, windows
from tests.compare import rows
from tests.sites import SITE_UTC_OFFSET, make_access_line, deliver, make_forum_line
from tests.test_streams import NOON, Feed, after

LAST_WEEK = NOON - timedelta(days=7)


def visits(count: int) -> list[str]:
    return [
        make_access_line(event_time, f"v{n}")
        for n in range(count)
        for event_time in (LAST_WEEK, NOON)
    ]


def events(count: int) -> list[str]:
    views = [
        make_forum_line(event_time, user_id)
        for user_id in range(count)
        for event_time in (LAST_WEEK, NOON)
    ]
    return [*views, make_forum_line(NOON, 1, action="Register")]


CASES = {
    "DailyTraffic": (daily.DailyTraffic, visits),
    "VisitorDayDetail": (daily.VisitorDayDetail, visits),
    "NewVisitors": (daily.NewVisitors, visits),
    "VisitorRateAlerts": (windows.VisitorRateAlerts, visits),
    "OnlineUsers": (forum.OnlineUsers, events),
    "ForumDashboard": (forum.ForumDashboard, events),
    "ForumSessions": (forum.ForumSessions, events),
    "RegistrationAttribution": (forum.RegistrationAttribution, events),
    "TrendingTokens": (
        tokens.TrendingTokens,
        lambda count: [f"t{n}" for n in range(count)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_rows_scanned_for_late_data_do_not_grow_with_state_size(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    scans, original_scan = [], Table._scan

    def record_scan(table: Table, *args):
        scans.append((table, scanned_df := original_scan(table, *args)))
        return scanned_df

    def count_scanned_rows(case: str, state_size: int) -> int:
        job_cls, make_lines = CASES[case]
        runner = Feed(spark, tmp_path / f"{case}-{state_size}", job_cls)
        runner.send(make_lines(state_size), preview_rows=0)
        runner.deliver(make_lines(10))
        start = len(scans)
        runner.job.catch_up(runner.source(), runner.folder / "progress")
        return sum(
            df.count()
            for table, df in scans[start:]
            if table in runner.job.tables().values()
        )

    def assert_constant_scan_size(case: str) -> None:
        assert count_scanned_rows(case, 100) == count_scanned_rows(case, 1000)

    monkeypatch.setattr(Table, "_scan", record_scan)
    side_by_side(assert_constant_scan_size)


def test_previews_and_writers_receive_cumulative_metrics(spark, tmp_path, capsys):
    written_dfs = {}
    for job_cls in (forum.OnlineUsers, forum.ForumDashboard):
        runner = Feed(spark, tmp_path / job_cls.__name__, job_cls)
        runner.send(
            [make_forum_line(NOON, 1), make_forum_line(NOON, 2)], preview_rows=0
        )
        runner.send(
            [make_forum_line(NOON, 3), make_forum_line(NOON, 2)],
            writer=written_dfs.__setitem__,
        )
    assert "|    3|" in capsys.readouterr().out
    assert rows(written_dfs["online"].select("ts", "users", "version")) == [
        (NOON, 3, 1)
    ]
    assert rows(written_dfs["dashboard"].select("pv", "uv", "bounce_rate")) == [
        (4, 3, 2 / 3)
    ]


def test_rejects_second_stream_unless_job_supports_shared_output(spark, tmp_path):
    runner = Feed(spark, tmp_path / "alone", forum.OnlineUsers)
    runner.send([make_forum_line(NOON, 1)])
    with pytest.raises(Exception, match="another progress folder"):
        runner.job.catch_up(runner.source(), tmp_path / "other-progress")

    live = Feed(spark, tmp_path / "live", daily.DailyTraffic)
    backfill = Feed(spark, tmp_path, daily.DailyTraffic)
    backfill.job = live.job
    for stream, visitor in [(live, "a"), (backfill, "b"), (live, "b")]:
        summary_df = stream.send(
            [make_access_line(NOON, "a"), make_access_line(NOON, visitor)],
            preview_rows=0,
        )
    assert rows(summary_df) == [(NOON.date(), 6, 2)]


def test_late_data_for_previous_hour_promotes_unranked_token(spark, tmp_path):
    runner = Feed(spark, tmp_path, tokens.TrendingTokens, limit=2)
    previous_hour = after(-3600)
    assert rows(runner.send(["a,a,a,,c,b,d"], after(3599))) == [
        (NOON, 1, "a", 3, 0),
        (NOON, 2, "b", 1, 0),
    ]
    assert rows(runner.send(["a,a,a"], after(-1))) == [
        (previous_hour, 1, "a", 3, 0),
        (NOON, 1, "b", 1, 0),
        (NOON, 2, "c", 1, 0),
    ]
    assert rows(runner.send(["a,a"], NOON))[1:] == [
        (NOON, 1, "a", 5, 3),
        (NOON, 2, "b", 1, 0),
    ]


def test_live_window_waits_for_slowest_shard(spark, tmp_path):
    runner = Feed(spark, tmp_path, windows.ClosedWindowTraffic)
    for shard, event_seconds, arrival_seconds in [
        (0, 0, 0),
        (1, 3000, 3000),
        (0, 1, 1),
        (0, 3000, 3000),
    ]:
        line = make_access_line(after(event_seconds), "a")
        deliver(
            tmp_path,
            "access_messages",
            [
                (
                    event_seconds,
                    "web",
                    shard,
                    None,
                    line,
                    after(arrival_seconds) - SITE_UTC_OFFSET,
                )
            ],
        )
    query = runner.job.start(
        runner.source(),
        tmp_path / "progress",
        trigger_interval="0 seconds",
        preview_rows=0,
    )
    query.processAllAvailable()
    query.stop()
    assert (
        rows(runner.job.published.read()) == [(NOON, 2, 1)]
        and runner.job.late.read().isEmpty()
    )


def test_arrivals_within_one_minute_are_reported_as_open_window(spark, tmp_path):
    runner = Feed(spark, tmp_path, windows.ArrivalTraffic)
    assert rows(runner.send([*visits(25), "junk"])) == [(NOON, 50, 25, 0, True)]
    assert runner.job.quarantine.read().count() == 1


def test_stall_alert_fires_while_ongoing_and_is_retracted_by_late_message(
    spark, tmp_path
):
    runner = Feed(spark, tmp_path, stalls.ShardStallAlerts)

    def send_and_get_alerts(shard: int, *seconds: float) -> list[tuple]:
        deliver(
            tmp_path,
            "access_messages",
            [(0, "web", shard, None, None, after(second)) for second in seconds],
        )
        alerts_df = runner.job.catch_up(
            union_feeds({"access": runner.source()}), tmp_path / "progress"
        ).result()
        return rows(
            alerts_df.filter(F.col("shard_no") == 0).drop(*stalls.SHARD_KEY_COLUMNS)
        )

    assert send_and_get_alerts(0, 0, 600) == []
    assert send_and_get_alerts(1, 1200.5) == [(after(600), None, 600)]
    assert send_and_get_alerts(0, 1500) == [(after(600), after(1500), 900)]
    assert send_and_get_alerts(0, 1000) == []
