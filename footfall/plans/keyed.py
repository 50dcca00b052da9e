"""Scans, lookups and maintenance of the stored cell and counter tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import cells as cell_jobs
from footfall.jobs.counters import compact_counter_log
from footfall.operators import cells, counters
from footfall.scratch import new_scratch_dir
from footfall.sources.tables import read_table


def first_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first cell of every stored row."""
    return cells.get_first_cells(read_table(spark, data_dir, "stored_cells"))


def row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells of the requested rows."""
    return cells.lookup_rows(
        read_table(spark, data_dir, "stored_cells"),
        read_table(spark, data_dir, "row_requests"),
    )


def cell_bulk_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all puts into the stored cells and return each cell with its change status."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    puts_df = read_table(spark, data_dir, "cell_puts")
    return cell_jobs.upsert_cells(stored_df, puts_df, new_scratch_dir(spark, "cells"))


def summary_column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's PV and UV columns as numbers after applying all puts."""
    stored_df = read_table(spark, data_dir, "stored_cells")
    puts_df = read_table(spark, data_dir, "cell_puts")
    return cell_jobs.upsert_summary_columns(
        stored_df, puts_df, new_scratch_dir(spark, "summary")
    )


def wide_row_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored cells as wide rows, in chunks of at most 500 cells."""
    return cell_jobs.export_wide_rows(
        read_table(spark, data_dir, "stored_cells"), new_scratch_dir(spark, "wide-rows")
    )


def stored_detail_rollup_job(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Roll up the stored visitor-day table to daily page views and visitors, and write a summary table."""
    scratch_dir = new_scratch_dir(spark, "detail-rollup")
    detail_df = read_table(spark, data_dir, "detail_cells")
    return cell_jobs.roll_up_detail(
        detail_df, f"{scratch_dir}/summary", f"{scratch_dir}/runs", day
    )


def one_day_recount(
    spark: SparkSession, data_dir: str, day: date = date(2024, 2, 13)
) -> DataFrame:
    """Return a copy of the stored visitor-day table with one day recomputed from the raw log."""
    scratch_dir = new_scratch_dir(spark, "recount")
    messages_df = read_table(spark, data_dir, "access_messages")
    stored_df = read_table(spark, data_dir, "detail_cells")
    return cell_jobs.recount_day(
        messages_df,
        day,
        f"{scratch_dir}/detail",
        f"{scratch_dir}/summary",
        opening=stored_df,
    )


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total of each requested counter, defaulting to 0 for missing counters."""
    stored_df = read_table(spark, data_dir, "stored_counters")
    requests_df = read_table(spark, data_dir, "counter_requests")
    return counters.lookup_counters(stored_df, requests_df)


def counter_log_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 4, tzinfo=UTC),
) -> DataFrame:
    """Compact the delta log, reporting each counter's snapshot at `cutoff` and its remaining deltas."""
    stored_df = read_table(spark, data_dir, "stored_counters")
    deltas_df = read_table(spark, data_dir, "counter_deltas")
    return compact_counter_log(
        stored_df, deltas_df, cutoff, new_scratch_dir(spark, "counters")
    )


def counter_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's daily change and closing balance."""
    stored_df = read_table(spark, data_dir, "stored_counters")
    deltas_df = read_table(spark, data_dir, "counter_deltas")
    return counters.daily_balances(
        stored_df, counters.deduplicate_valid_deltas(deltas_df)
    )
