"""Batch jobs on keyed cell tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import cells, traffic
from footfall.operators.decode import filter_valid, access_lines, filter_rejected
from footfall.scratch import materialize, releases_steps
from footfall.sinks.cells import DailySummary, DetailCells
from footfall.sinks.releases import new_release
from footfall.sinks.tables import new_write_tag


def upsert_cells(stored: DataFrame, puts: DataFrame, output: str) -> DataFrame:
    """Upsert puts into a cell table. Write the result to `cells` and invalid puts to `quarantine`."""
    validated_df = cells.validate_puts(puts)
    with new_release(stored.sparkSession, output) as release:
        release.write("quarantine", filter_rejected(validated_df))
        return release.write("cells", cells.upsert(stored, filter_valid(validated_df)))


def upsert_summary_columns(
    stored: DataFrame, puts: DataFrame, output: str
) -> DataFrame:
    """Upsert `info:PV` and `info:UV` independently, and write a typed `summary` with one row per key."""
    merged_df = cells.upsert(
        stored.filter(F.col("row_key") != ""), filter_valid(cells.validate_puts(puts))
    )
    with new_release(stored.sparkSession, output) as release:
        return release.write(
            "summary",
            cells.pivot_numeric_columns(
                merged_df, cells.SUMMARY_FAMILY, DailySummary.QUALIFIERS
            ),
        )


@releases_steps
def export_wide_rows(
    stored: DataFrame, output: str, chunk_size: int = 500
) -> DataFrame:
    """Export a cell table as `wide_rows` of at most `chunk_size` cells each."""
    with new_release(stored.sparkSession, output) as release:
        return release.write("wide_rows", cells.wide_rows(stored, chunk_size))


def roll_up_detail(
    detail: DataFrame, summary: str, output: str, day: date | None = None
) -> DataFrame:
    """Aggregate a visitor-day cell table into the summary table at path `summary`, for all days or only `day`.

    Also writes this run's daily metrics to `days` and cells with malformed keys to `quarantine`, both in `output`.
    """
    spark = detail.sparkSession
    malformed_df = detail.filter(cells.parse_detail_day().isNull()).withColumn(
        "reject_reason", F.lit("malformed_key")
    )
    with new_release(spark, output) as release:
        release.write("quarantine", malformed_df)
        daily_metrics_df = release.write("days", cells.roll_up_detail(detail, day))
        DailySummary(spark, summary).upsert(daily_metrics_df, new_write_tag())
    return daily_metrics_df


@releases_steps
def recount_day(
    messages: DataFrame,
    day: date,
    detail: str,
    summary: str,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Recompute one day from the raw log and update the tables at paths `detail` and `summary`.

    Only that day's cells are replaced, in one atomic write. If the detail table does not exist yet, it is
    initialised from `opening`. Stop any stream that writes to the tables first. Returns the full detail table.
    """
    spark = messages.sparkSession
    detail_table = DetailCells(spark, detail)
    summary_table = DailySummary(spark, summary)
    write_tag = new_write_tag()
    if opening is not None:
        detail_table.open_with(opening)
    recomputed_df = cells.detail_cells(
        materialize(traffic.visitor_hits(access_lines(messages, day), "day"))
    )
    daily_metrics_df = recomputed_df.select(
        F.lit(str(day)).cast("date").alias("day"),
        F.zeroifnull(F.sum("hits")).alias("pv"),
        F.count("*").alias("uv"),
    )
    detail_table.claim_days(daily_metrics_df, write_tag)
    detail_table.replace(detail_table.read(days=[day]), recomputed_df, write_tag)
    summary_table.upsert(daily_metrics_df, write_tag)
    return detail_table.cells()
