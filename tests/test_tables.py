"""Tests for the streaming sink tables."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date
from footfall.sinks import parts
from footfall.sinks.folder import CommitDirectory
from footfall.sinks.tables import AggregateTable, Table, UpsertTable
from tests.compare import rows
from tests.sites import make_df

BATCHES = [{"a": 2, "b": 1}, {"a": 1, "c": 1}, {"b": 1}]


def counts(spark, **values):
    return make_df(spark, "name string, total bigint", list(values.items()))


def list_part_dirs(path: Path) -> set[str]:
    return {str(part_dir) for part_dir in path.glob("part=*")}


@pytest.fixture
def frequent_folds(monkeypatch):
    monkeypatch.setattr(parts, "FOLD_SPANS", (4, 2))


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (AggregateTable, [("a", 3), ("b", 2), ("c", 1)]),
        (UpsertTable, [("a", 1), ("b", 1), ("c", 1)]),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, kind, expected):
    for batch_id in (0, 1, 1, 2, 0):
        table = kind(spark, tmp_path, "name string", "total bigint")
        assert (
            dict(
                rows(
                    table.write(counts(spark, **BATCHES[batch_id]), f"batch-{batch_id}")
                )
            )
            == BATCHES[batch_id]
        )
    assert rows(table.read()) == expected


def test_write_is_visible_only_after_commit(spark, tmp_path, monkeypatch):
    table = Table(spark, tmp_path, "name string, total bigint")
    with monkeypatch.context() as patch:
        patch.setattr(CommitDirectory, "commit", lambda *_: None)
        table.write(counts(spark, a=1), "batch")
    assert rows(table.read()) == []
    table.write(counts(spark, a=1), "batch")
    assert rows(table.read()) == [("a", 1)]


def test_compaction_preserves_totals_and_snapshot_before_latest_batch(
    spark, tmp_path, frequent_folds
):
    table = AggregateTable(spark, tmp_path, "name string", "total bigint")
    for batch_id in range(11):
        comparison_df = table.write_and_compare(counts(spark, a=1), f"batch-{batch_id}")
        assert rows(comparison_df.select("before.total")) == [(batch_id or None,)]
    assert rows(table.read()) == [("a", 11)]
    assert len(list_part_dirs(tmp_path) - set(table.superseded())) == 4

    table.compact()
    assert len(list_part_dirs(tmp_path) - set(table.superseded())) == 2
    assert (rows(table.read()), rows(table.read(without="batch-10"))) == (
        [("a", 11)],
        [("a", 10)],
    )


def test_deleted_key_stays_deleted_after_compaction(spark, tmp_path, frequent_folds):
    table = UpsertTable(spark, tmp_path, "name string", "total bigint")
    table.write(counts(spark, a=1, b=1, c=1), "first")
    table.write(counts(spark, c=2), "second")
    table.replace(counts(spark, a=1, b=1), counts(spark, b=5), "third")
    for batch_id in range(3):
        assert rows(table.read()) == [("b", 5), ("c", 2)]
        table.write(counts(spark), f"idle-{batch_id}")
    table.write(counts(spark, a=9), "last")
    assert rows(table.read()) == [("a", 9), ("b", 5), ("c", 2)]


def test_cleanup_removes_only_parts_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "READER_GRACE", 0)
    Table(spark, tmp_path, "name string, total bigint").write(
        counts(spark, a=1), "earlier-run"
    )
    previous_run_parts = list_part_dirs(tmp_path)

    table = Table(spark, tmp_path, "name string, total bigint")
    table.write(counts(spark, b=1), "own")
    current_run_parts = list_part_dirs(tmp_path) - previous_run_parts
    table.overwrite(counts(spark, c=1), "replacement")
    assert current_run_parts <= list_part_dirs(tmp_path)
    table.write(counts(spark, d=1), "later")

    assert not current_run_parts & list_part_dirs(tmp_path)
    assert set(table.superseded()) == previous_run_parts <= list_part_dirs(tmp_path)
    assert rows(table.read()) == [("c", 1), ("d", 1)]


def test_lookup_prunes_day_partitions_and_pushes_down_filters(
    spark, tmp_path, capsys, frequent_folds
):
    def make_visits_df(*days: int):
        hits_df = make_df(
            spark,
            "ts timestamp, hits bigint",
            [(datetime(2024, 3, day), 1) for day in days],
        )
        return hits_df.withColumn("day", to_utc_date("ts"))

    table = AggregateTable(
        spark,
        tmp_path / "with space",
        "ts timestamp, day date",
        "hits bigint",
        day="day",
    )
    table.open_with(make_visits_df(1, 2, 3))
    for batch_id in range(4):
        table.write(make_visits_df(2, 4), f"batch-{batch_id}")
    matched_df = table.lookup(make_visits_df(2, 9), ["ts"])
    assert rows(matched_df) == [(datetime(2024, 3, 2), date(2024, 3, 2), 5)]

    # The initial load and compacted batches use partition pruning; the latest batch is pruned by Parquet statistics.
    *partition_dirs, latest_batch_dir = sorted(
        path.name for path in {Path(file).parent for file in matched_df.inputFiles()}
    )
    assert partition_dirs == [
        "day=2024-03-02",
        "day=2024-03-02",
    ] and latest_batch_dir.endswith("batch-3")
    matched_df.explain("formatted")
    assert re.search(
        r"PushedFilters: .*In\(day, .*GreaterThanOrEqual\(ts", capsys.readouterr().out
    )
    assert rows(table.lookup(make_visits_df(), ["ts"])) == []


def test_write_enforces_schema_and_validates_tag(spark, tmp_path):
    table = Table(spark, tmp_path, "name string, total bigint")
    with pytest.raises(Exception, match="total"):
        table.write(counts(spark, a=1).withColumnRenamed("total", "sum"), "batch")
    with pytest.raises(ValueError, match="tag"):
        table.write(counts(spark, a=1), "../batch")
    assert rows(
        table.write(
            counts(spark, a=1).select(F.lit(0).alias("extra"), "total", "name"), "batch"
        )
    ) == [("a", 1)]


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Table(spark, tmp_path / "run[1]", "name string")
