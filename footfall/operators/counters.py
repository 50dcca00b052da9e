"""Running counters built from opening balances and a log of deltas, where retries share a `delta_id`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date
from footfall.operators.decode import filter_valid
from footfall.operators.skew import salted_join

COUNTER_KEY = ("row_key", "counter_name")
DELTA_COLUMNS = ("delta_id", *COUNTER_KEY, "delta", "sent_at")


def validate_deltas(deltas: DataFrame) -> DataFrame:
    """Add a `reject_reason` to deltas that cannot be applied. An empty counter name is valid."""
    reason = (
        F.when(F.coalesce("row_key", F.lit("")) == "", "empty_row_key")
        .when(F.isnull("counter_name"), "null_name")
        .when(F.isnull("delta"), "null_delta")
    )
    return deltas.withColumn("reject_reason", reason)


def deduplicate_valid_deltas(deltas: DataFrame) -> DataFrame:
    """Drop invalid deltas and deduplicate the rest."""
    return filter_valid(validate_deltas(deltas)).select(*DELTA_COLUMNS).distinct()


def lookup_counters(counters: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the counter total for each request, defaulting to 0 for missing counters."""
    joined = salted_join(
        requests, counters.select(*COUNTER_KEY, "total"), COUNTER_KEY, "left"
    )
    return joined.select(
        *requests.columns,
        F.coalesce("total", F.lit(0)).alias("total"),
        F.isnotnull("total").alias("is_stored")
    )


def compute_totals(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas from `deduplicate_valid_deltas` to the opening balances."""
    entries = counters.select(*COUNTER_KEY, "total").union(
        deltas.select(*COUNTER_KEY, "delta")
    )
    return entries.groupBy(*COUNTER_KEY).agg(F.sum("total").alias("total"))


def summarize_pending_deltas(snapshot: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each counter's snapshot total with the count and sum of the deltas not yet applied to it."""
    entries = snapshot.unionByName(deltas, allowMissingColumns=True)
    return entries.groupBy(*COUNTER_KEY).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("snapshot_total"),
        F.count("delta").alias("pending_count"),
        F.coalesce(F.sum("delta"), F.lit(0)).alias("pending_sum"),
    )


def daily_balances(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each counter's net change and closing total for days with a delta from `deduplicate_valid_deltas`."""
    # The opening balance has a null day, so it sorts first in the running total.
    entries = deltas.select(
        *COUNTER_KEY, to_utc_date("sent_at").alias("day"), "delta"
    ).unionByName(
        counters.select(*COUNTER_KEY, F.col("total").alias("delta")),
        allowMissingColumns=True,
    )
    return (
        entries.groupBy(*COUNTER_KEY, "day")
        .agg(F.sum("delta").alias("day_change"))
        .withColumn(
            "closing_total",
            F.sum("day_change").over(Window.partitionBy(*COUNTER_KEY).orderBy("day")),
        )
        .filter(F.isnotnull("day"))
    )
