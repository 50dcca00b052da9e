import os
import signal

import pytest
from pyspark.sql import DataFrame

from footfall import cli
from footfall.sinks.tables import Table
from footfall.sources import streams
from footfall.sources.tables import table_path
from tests import sites
from tests.compare import assert_matches_sql, rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_cli(*args) -> DataFrame:
        save_path = str(tmp_path / f"saved-{args[0]}")
        cli.main([*map(str, args), "--save", save_path])
        return spark.read.parquet(save_path)

    original_handler = signal.getsignal(signal.SIGTERM)
    yield run_cli
    signal.signal(signal.SIGTERM, original_handler)


def test_batch_job_accepts_table_paths(run, odd_site, tmp_path):
    table_args = [
        "--snapshot",
        table_path(odd_site, "stored_counters"),
        "--log",
        table_path(odd_site, "counter_deltas"),
    ]
    result = run(
        "job",
        "compact_counter_log",
        *table_args,
        "--cutoff",
        "2024-03-04",
        "--output",
        tmp_path / "output",
    )
    assert_matches_sql(result, odd_site, "counter_log_compaction")


def test_result_command_reads_output_of_completed_stream(run, odd_site, tmp_path):
    access_path, forum_path = (
        table_path(odd_site, name) for name in ("access_messages", "forum_messages")
    )
    feed_args = ["--feed", "access", access_path, "--feed", "forum", forum_path]
    output_args = ["--output", tmp_path / "output"]
    run(
        "stream",
        "topic_landing",
        *feed_args,
        *output_args,
        "--progress",
        tmp_path / "progress",
        "--once",
    )
    assert_matches_sql(
        run("result", "topic_landing", *output_args), odd_site, "topic_landing_stream"
    )


def test_versioned_table_is_rejected_as_plain_parquet_input(run, spark, tmp_path):
    Table(spark, tmp_path / "cells", "id bigint").write(spark.range(1), "batch")
    with pytest.raises(SystemExit, match="several versions"):
        run(
            "job",
            "export_wide_rows",
            "--stored",
            tmp_path / "cells",
            "--output",
            tmp_path / "output",
        )


@pytest.mark.parametrize("job", ["closed_window_traffic", "arrival_traffic"])
def test_windows_are_independent_of_backlog_order_and_batching(
    run, odd_site, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(streams, "BATCH_BYTES_PER_CORE", 1)
    for batch_index in range(4):
        sites.deliver(
            tmp_path,
            "access_messages",
            sites.generate_edge_case_tables()["access_messages"][batch_index::4],
        )
    path_args = ["--output", tmp_path / "output", "--progress", tmp_path / "progress"]
    result = run(
        "stream",
        job,
        "--source",
        table_path(tmp_path, "access_messages"),
        *path_args,
        "--once",
    )
    assert (tmp_path / "progress" / "commits" / "3").exists()
    assert_matches_sql(result, odd_site, f"{job}_stream")


def test_catch_up_reads_kafka_from_earliest_offset(run, tmp_path, monkeypatch):
    def fake_kafka_stream(_, options):
        raise ConnectionError(options["startingOffsets"])

    monkeypatch.setattr(streams, "kafka_stream", fake_kafka_stream)
    path_args = ["--output", tmp_path / "output", "--progress", tmp_path / "progress"]
    with pytest.raises(ConnectionError, match="earliest"):
        run(
            "stream",
            "daily_traffic",
            "--source",
            "kafka://a.example:1/web",
            *path_args,
            "--once",
        )


def count_and_ask_to_stop(batch_df: DataFrame) -> DataFrame:
    os.kill(os.getpid(), signal.SIGTERM)
    return batch_df.groupBy().count()


def test_live_stream_finishes_current_batch_on_sigterm(run, odd_site, tmp_path, spark):
    source = table_path(odd_site, "forum_messages")
    path_args = ["--output", tmp_path / "output", "--progress", tmp_path / "progress"]
    operator = f"{__name__}:count_and_ask_to_stop"
    preview_df = run(
        "stream",
        "source_preview",
        "--source",
        source,
        *path_args,
        "--operator",
        operator,
    )
    assert rows(preview_df) == [
        (0, f'{{"count":{spark.read.parquet(source).count()}}}')
    ]


def test_missing_option_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "recount_day", "--day", "2024-02-13"])
    assert "--messages" in capsys.readouterr().err
