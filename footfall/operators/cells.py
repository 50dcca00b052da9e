"""Keyed cell tables in long format: one row per row key, column family and qualifier.

The long format lets a logical row with millions of columns be partitioned across the cluster.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import parse_day
from footfall.functions.text import composite_key, key_prefix, number
from footfall.operators.skew import number_rows, salted_join

CELL_KEY = ("row_key", "col_family", "qualifier")
CELL_COLUMNS = (*CELL_KEY, "cell_value", "written_at")

# Column families for visitor-day counts, daily summaries, per-peer counts and all other results,
# followed by the key of the wide row that holds one column per counter.
DETAIL_FAMILY = "timeIp"
SUMMARY_FAMILY = "info"
PEER_FAMILY = "c1"
DEFAULT_FAMILY = "f"
COUNTER_ROW = "Counter"


def cell(
    row_key: Column, family: str, qualifier: Column, value: Column
) -> list[Column]:
    """Return the four columns of a cell, with the value cast to a string."""
    return [
        row_key.alias("row_key"),
        F.lit(family).alias("col_family"),
        qualifier.alias("qualifier"),
        value.cast("string").alias("cell_value"),
    ]


def validate_puts(puts: DataFrame) -> DataFrame:
    """Add a `reject_reason` to puts with an incomplete cell key. An empty qualifier is valid."""
    reason = (
        F.when(F.coalesce("row_key", F.lit("")) == "", "empty_row_key")
        .when(F.coalesce("col_family", F.lit("")) == "", "empty_family")
        .when(F.isnull("qualifier"), "null_qualifier")
    )
    return puts.withColumn("reject_reason", reason)


def latest_version() -> Column:
    """Return an aggregate that selects a cell's latest version, breaking ties by the highest `put_id`."""
    return F.max(F.struct("written_at", "put_id", "cell_value"))


def get_latest_puts(puts: DataFrame) -> DataFrame:
    """Return the latest put for each cell."""
    return (
        puts.groupBy(*CELL_KEY)
        .agg(latest_version().alias("winner"))
        .select(*CELL_KEY, "winner.*")
    )


def upsert(existing_cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert valid puts into a table; `outcome` records whether each cell was inserted, updated or kept.

    The latest version wins. On a tie, puts override the existing cell and later puts override earlier ones.
    """
    # Existing cells have a null `put_id`, which sorts first, so they lose ties.
    versions = existing_cells.select(*CELL_COLUMNS).unionByName(
        puts.select(*CELL_COLUMNS, "put_id"), allowMissingColumns=True
    )
    merged = versions.groupBy(*CELL_KEY).agg(
        latest_version().alias("winner"),
        F.bool_or(F.isnull("put_id")).alias("was_stored"),
    )
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.isnull("winner.put_id"), "kept")
        .otherwise("updated")
    )
    return merged.select(
        *CELL_KEY, "winner.cell_value", "winner.written_at", outcome.alias("outcome")
    )


def get_first_cells(cells: DataFrame) -> DataFrame:
    """Return the first cell of each row, ordered by column family and qualifier."""
    first_cell = F.min(
        F.struct("col_family", "qualifier", "cell_value", "written_at")
    ).alias("first")
    return cells.groupBy("row_key").agg(first_cell).select("row_key", "first.*")


def lookup_rows(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each cell of the requested rows once, with its row's request count in `requests`."""
    request_counts = requests.groupBy("row_key").agg(F.count("*").alias("requests"))
    return salted_join(cells, request_counts, ["row_key"])


def wide_rows(cells: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Collect the cells of each row and family into arrays of at most `chunk_size`, sorted by qualifier."""
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("qualifier", "cell_value"))
    ).alias("cells")
    return (
        number_rows(
            cells.select(*CELL_KEY, "cell_value"),
            ["row_key", "col_family"],
            ["qualifier"],
            "position",
        )
        .groupBy(
            "row_key",
            "col_family",
            F.floor(F.col("position") / chunk_size).alias("chunk_no"),
        )
        .agg(sorted_cells)
        .select(
            "row_key",
            "col_family",
            "chunk_no",
            F.size("cells").alias("cell_count"),
            F.col("cells.qualifier").alias("qualifiers"),
            F.col("cells.cell_value").alias("cell_values"),
        )
    )


def pivot_numeric_columns(
    cells: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Pivot qualifiers into numeric columns: `PV` becomes `pv`, with its version in `pv_written_at`."""

    def pivot_qualifier(qualifier: str, value: Column) -> Column:
        return F.max(F.when(F.col("qualifier") == qualifier, value))

    values = [
        pivot_qualifier(name, number(F.col("cell_value"))).alias(name.lower())
        for name in qualifiers
    ]
    versions = [
        pivot_qualifier(name, F.col("written_at")).alias(f"{name.lower()}_written_at")
        for name in qualifiers
    ]
    selected_cells = cells.filter(
        (F.col("col_family") == family) & F.col("qualifier").isin(*qualifiers)
    )
    return selected_cells.groupBy("row_key").agg(*values, *versions)


def parse_detail_day() -> Column:
    """Parse the day from a visitor-day row key, returning null if the key is malformed."""
    return parse_day(key_prefix(F.col("row_key")))


def detail_cells(visitor_days: DataFrame) -> DataFrame:
    """Convert `(day, agent_ip, hits)` rows to count cells with `<day>+<address>` as row key and qualifier."""
    row_key = composite_key(F.col("day"), F.col("agent_ip"))
    return visitor_days.select(
        *cell(row_key, DETAIL_FAMILY, row_key, F.col("hits")), "day", "hits"
    )


def roll_up_detail(cells: DataFrame, day: date | None = None) -> DataFrame:
    """Count page views and visitors per day, or for one day, from a visitor-day cell table.

    Each row key counts as one visitor. A missing or non-numeric count adds no views and is reported in `unreadable`.
    """
    cells_with_day = cells.withColumn("day", parse_detail_day())
    is_count_cell = (F.col("col_family") == DETAIL_FAMILY) & (
        F.col("qualifier") == F.col("row_key")
    )
    return (
        cells_with_day.filter(
            F.isnotnull("day")
            if day is None
            else F.col("row_key").startswith(f"{day}+")
        )
        .groupBy("day", "row_key")
        .agg(F.max(F.when(is_count_cell, number(F.col("cell_value")))).alias("hits"))
        .groupBy("day")
        .agg(
            F.coalesce(F.sum("hits"), F.lit(0)).alias("pv"),
            F.count("*").alias("uv"),
            F.count_if(F.isnull("hits")).alias("unreadable"),
        )
    )
