"""Tests for batch job output, failure handling and idempotency."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.jobs import cells, logs
from footfall.jobs.counters import CounterMismatchError, compact_counter_log
from footfall.operators import counters
from footfall.sinks.cells import DailySummary
from footfall.sinks.releases import Release, get_latest_release, new_release
from footfall.sources.streams import read_table_stream
from footfall.sources.tables import read_table
from footfall.streaming.daily import VisitorDayDetail
from tests.compare import assert_matches_sql, rows, run_named_query
from tests.sites import make_access_line, deliver, make_df, make_message_rows, messages

DAY = date(2024, 2, 13)


def raise_interrupted(*_):
    raise InterruptedError


def test_interrupted_release_does_not_replace_previous_release(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, tmp_path)
    for row_count in (1, 2):
        with new_release(spark, tmp_path) as release:
            release.write("numbers", spark.range(row_count))
    with pytest.raises(InterruptedError), new_release(spark, tmp_path) as release:
        release.write("numbers", spark.range(3))
        raise_interrupted()
    assert get_latest_release(spark, tmp_path).read("numbers").count() == 2


def test_decode_partitions_valid_rows_by_day_and_quarantines_rejected_lines(
    spark, odd_site, tmp_path
):
    raw_df = read_table(spark, odd_site, "access_messages")
    logs.decode_access_log(raw_df, tmp_path)
    release = get_latest_release(spark, tmp_path)
    valid_df = release.read("decoded/outcome=valid")
    quarantined_df = release.read("decoded/outcome=quarantined")
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert "day=2024-02-29" in {
        Path(file).parent.name for file in valid_df.inputFiles()
    }
    assert ("No match!!!", "no_match") in rows(
        quarantined_df.select("line", "reject_reason")
    )


def test_upsert_cells_is_idempotent(spark, odd_site, tmp_path):
    puts_df = read_table(spark, odd_site, "cell_puts")
    first_run_df = cells.upsert_cells(
        read_table(spark, odd_site, "stored_cells"), puts_df, tmp_path
    )
    rerun_df = cells.upsert_cells(first_run_df, puts_df, tmp_path)
    assert rows(rerun_df.drop("outcome")) == rows(first_run_df.drop("outcome"))
    reasons_df = (
        get_latest_release(spark, tmp_path)
        .read("quarantine")
        .select("reject_reason")
        .distinct()
    )
    assert rows(reasons_df) == [
        ("empty_family",),
        ("empty_row_key",),
        ("null_qualifier",),
    ]


def test_rollup_upserts_by_day_and_is_idempotent(spark, odd_site, tmp_path):
    detail_df = read_table(spark, odd_site, "detail_cells")
    summary = DailySummary(spark, tmp_path / "summary")
    expected = [
        row[:3] for row in run_named_query(odd_site, "stored_detail_rollup_job")
    ]

    cells.roll_up_detail(detail_df, tmp_path / "summary", tmp_path / "runs", day=DAY)
    assert rows(summary.figures()) == [row for row in expected if row[0] == DAY]

    cells.roll_up_detail(detail_df, tmp_path / "summary", tmp_path / "runs")
    rows_before_rerun = rows(summary.read())
    cells.roll_up_detail(detail_df, tmp_path / "summary", tmp_path / "runs")
    assert rows(summary.read()) == rows_before_rerun
    assert rows(summary.figures()) == expected
    assert ("2024-02-30+x",) in rows(
        get_latest_release(spark, tmp_path / "runs")
        .read("quarantine")
        .select("row_key")
    )


def test_stream_resumes_from_recounted_day(spark, tmp_path):
    noon = datetime(2024, 2, 13, 12)

    def run_stream(*visitors: str):
        deliver(
            tmp_path,
            "access_messages",
            make_message_rows(
                [make_access_line(noon, visitor) for visitor in visitors]
            ),
        )
        source_df = read_table_stream(spark, tmp_path, "access_messages")
        return (
            VisitorDayDetail(spark, tmp_path)
            .catch_up(source_df, tmp_path / "progress")
            .result()
        )

    run_stream("a", "a", "a", "b")
    cells.recount_day(
        messages(spark, [make_access_line(noon, "a")]),
        DAY,
        tmp_path / "detail",
        tmp_path / "summary",
    )
    assert rows(run_stream("a").select("row_key", "cell_value")) == [
        ("2024-02-13+a", "2")
    ]


def test_repeated_compaction_does_not_double_count(spark, odd_site, tmp_path):
    snapshot_df = read_table(spark, odd_site, "stored_counters")
    log_df = read_table(spark, odd_site, "counter_deltas")
    expected_totals = [
        row[:3] for row in run_named_query(odd_site, "counter_increment_stream")
    ]
    for cutoff in (datetime(2024, 3, 1), datetime(2024, 3, 1), datetime(2025, 1, 1)):
        result = compact_counter_log(snapshot_df, log_df, cutoff, tmp_path)
        assert (
            rows(
                result.select(
                    *counters.COUNTER_KEY, F.expr("snapshot_total + pending_sum")
                )
            )
            == expected_totals
        )
        release = get_latest_release(spark, tmp_path)
        snapshot_df = release.read("snapshot")
        log_df = release.read("log")
        assert rows(snapshot_df.select("cutoff").distinct()) == [(cutoff,)]
    assert log_df.isEmpty()


def test_compacted_deltas_are_not_reapplied_to_new_snapshot(spark, odd_site, tmp_path):
    log_df = read_table(spark, odd_site, "counter_deltas")
    cutoff = datetime(2024, 3, 4)
    compact_counter_log(
        read_table(spark, odd_site, "stored_counters"), log_df, cutoff, tmp_path
    )
    rerun_df = compact_counter_log(
        get_latest_release(spark, tmp_path).read("snapshot"), log_df, cutoff, tmp_path
    )
    assert_matches_sql(rerun_df, odd_site, "counter_log_compaction")
    assert ("before_snapshot",) in rows(
        get_latest_release(spark, tmp_path).read("quarantine").select("reject_reason")
    )


def test_late_arriving_increment_is_applied_exactly_once(spark, tmp_path):
    deltas = [
        (day, "r", "c", delta, datetime(2024, 3, day))
        for delta, day in [(5, 1), (7, 5), (1000, 3)]
    ]
    snapshot_df = make_df(spark, "stored_counters", [("r", "c", 100)])
    for log, day, expected in [
        (deltas[:2], 4, (105, 1, 7)),
        (deltas[1:], 6, (1112, 0, 0)),
        (deltas, 7, (1112, 0, 0)),
    ]:
        result = compact_counter_log(
            snapshot_df,
            make_df(spark, "counter_deltas", log),
            datetime(2024, 3, day),
            tmp_path,
        )
        assert rows(result) == [("r", "c", *expected)]
        snapshot_df = get_latest_release(spark, tmp_path).read("snapshot")


def test_compaction_that_loses_increments_is_not_published(
    spark, odd_site, tmp_path, monkeypatch
):
    original_write = Release.write

    def write_with_empty_log(release, name, data, **kwargs):
        return original_write(
            release, name, data.filter(F.lit(name != "log")), **kwargs
        )

    monkeypatch.setattr(Release, "write", write_with_empty_log)
    snapshot_df = read_table(spark, odd_site, "stored_counters")
    log_df = read_table(spark, odd_site, "counter_deltas")
    with pytest.raises(CounterMismatchError):
        compact_counter_log(snapshot_df, log_df, datetime(2024, 3, 1), tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, tmp_path)
