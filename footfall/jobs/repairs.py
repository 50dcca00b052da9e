"""Repair jobs for a visitor-day table and its daily summary, such as those maintained by `DailyTraffic`.

Each job takes table paths. Stop the stream first; it resumes from its checkpoint on restart. Repairs are
idempotent and safe to rerun after an interruption.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import SITE_UTC_OFFSET
from footfall.operators import cells
from footfall.operators.decode import repair_access_lines
from footfall.operators.traffic import visitor_hits
from footfall.scratch import materialize, releases_steps
from footfall.sinks.cells import DailySummary, DetailCells
from footfall.sinks.tables import Table, new_write_tag
from footfall.sources.tables import MESSAGE_SCHEMA


@releases_steps
def rebuild_summary(
    spark: SparkSession, detail: str, summary: str, day: date | None = None
) -> DataFrame:
    """Rebuild the summary from the detail table, for all days or only `day`, and return it.

    Overwrites incorrect days, inserts missing days and deletes days that have no detail rows.
    """
    detail_table = DetailCells(spark, detail)
    summary_table = DailySummary(spark, summary)
    if detail_table.last_tag is None:
        raise ValueError(
            f"{detail} holds no table with the schema of a visitor-day detail."
        )
    stale_df = (
        summary_table.read()
        if day is None
        else summary_table.read().filter(F.col("row_key") == str(day))
    )
    summary_table.upsert(
        materialize(detail_table.figures(day and [day])), new_write_tag(), stale_df
    )
    return summary_table.figures()


def replay_quarantine(
    spark: SparkSession,
    quarantine: str,
    detail: str,
    summary: str,
    utc_offset: int = SITE_UTC_OFFSET,
) -> DataFrame:
    """Repair recoverable access lines in the quarantine and replay them into the detail and summary tables.

    Repaired lines move to `_recovered` under the quarantine path; all others are left unchanged. Returns each
    day's `pv` and `uv`, and the portion of each attributable to all lines recovered so far.
    """
    quarantine_table = Table(
        spark, quarantine, f"{MESSAGE_SCHEMA}, reject_reason string"
    )
    recovered_table = Table(
        spark,
        f"{quarantine}/_recovered",
        f"{MESSAGE_SCHEMA}, reject_reason string, day date, agent_ip string",
    )
    detail_table = DetailCells(spark, detail)
    summary_table = DailySummary(spark, summary)

    def replay(write_tag: str) -> None:
        # The first write pins the set of lines to replay. On retry, writes already committed are skipped.
        repaired_df = recovered_table.write(
            repair_access_lines(quarantine_table.read(), utc_offset), write_tag
        )
        affected_days = detail_table.claim_days(repaired_df, write_tag).touched
        detail_table.write(
            cells.detail_cells(
                detail_table.plus_stored(visitor_hits(repaired_df, "day"), write_tag)
            ),
            write_tag,
        )
        summary_table.upsert(detail_table.figures(affected_days), write_tag)
        quarantine_table.overwrite(
            quarantine_table.read().exceptAll(
                repaired_df.select(*quarantine_table.columns)
            ),
            write_tag,
        )
        recovered_table.write(repaired_df.limit(0), f"{write_tag}-done")

    if recovered_table.last_tag is not None and not recovered_table.last_tag.endswith(
        "-done"
    ):
        replay(recovered_table.last_tag)
    replay(new_write_tag())

    recovered_hits_df = cells.detail_cells(visitor_hits(recovered_table.read(), "day"))
    totals_df = detail_table.lookup(recovered_hits_df, cells.CELL_KEY).select(
        "row_key", F.col("hits").alias("total")
    )
    recovered_metrics_df = (
        recovered_hits_df.join(totals_df, "row_key")
        .groupBy("day")
        .agg(
            F.sum("hits").alias("recovered_pv"),
            F.count_if(F.col("hits") == F.col("total")).alias("recovered_uv"),
        )
    )
    return summary_table.figures().join(recovered_metrics_df, "day", "left").fillna(0)
