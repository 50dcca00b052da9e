"""Approximate aggregations using bounded-size sketches, for when exact counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.decode import filter_page_requests

# A HyperLogLog sketch of precision p takes at most 2^p bytes, with a relative error of about 1.04 / sqrt(2^p).
DAY_PRECISION = 14
PATH_PRECISION = 12


def daily_visitor_sketches(
    access_df: DataFrame, precision: int = DAY_PRECISION
) -> DataFrame:
    """Compute each day's page views and a mergeable HyperLogLog sketch of its visitors."""
    return access_df.groupBy("day").agg(
        F.count("*").alias("pv"),
        F.hll_sketch_agg("agent_ip", precision).alias("visitors"),
    )


def merge_sketches(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum page views and union visitor sketches per group. A visitor in several sketches counts once."""
    return sketches_df.groupBy(*group_cols).agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("visitors").alias("visitors")
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate unique visitors by day, week (from Monday) and month from the daily sketches alone."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged_df = merge_sketches(
        sketches_df.select(F.inline(F.array(*periods)), "pv", "visitors"),
        "grain",
        "period_start",
    )
    return merged_df.withColumn("uv_estimate", F.hll_sketch_estimate("visitors")).drop(
        "visitors"
    )


def path_visitor_estimates(
    access_df: DataFrame, precision: int = PATH_PRECISION
) -> DataFrame:
    """Count page views and estimate unique visitors per path. Streaming queries keep the sketch as state."""
    uv_estimate = F.hll_sketch_estimate(F.hll_sketch_agg("agent_ip", precision))
    return (
        filter_page_requests(access_df)
        .groupBy("path")
        .agg(F.count("*").alias("pv"), uv_estimate.alias("uv_estimate"))
    )


def response_size_quantiles(access_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily p50, p95 and p99 response sizes, with a relative rank error within 1 / `accuracy`."""
    daily_df = (
        access_df.filter(F.isnotnull("bytes_sent"))
        .groupBy("day")
        .agg(
            F.count("*").alias("responses"),
            F.percentile_approx("bytes_sent", [0.5, 0.95, 0.99], accuracy).alias(
                "quantiles"
            ),
            F.max("bytes_sent").alias("max_bytes"),
        )
    )

    def get_quantile(index: int) -> Column:
        # The sketch stores doubles, which lose precision above 2^53, so use the exact maximum when it matches.
        value = F.get("quantiles", index)
        max_bytes = F.col("max_bytes")
        return F.when(
            value.cast("double") == max_bytes.cast("double"), max_bytes
        ).otherwise(value)

    quantile_cols = [
        get_quantile(index).alias(name)
        for index, name in enumerate(("p50", "p95", "p99"))
    ]
    return daily_df.select("day", "responses", *quantile_cols, "max_bytes")


def find_heavy_hitters(tokens_df: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find tokens that make up at least `min_support` of all occurrences, using a fixed number of counters.

    A Misra-Gries pass keeps slightly more than 1 / `min_support` candidates, with no false negatives.
    A second pass counts the candidates exactly and puts all other tokens in a single group.
    """
    candidates = tokens_df.freqItems(["token"], support=0.8 * min_support).first()[0]
    candidate_token = F.when(F.col("token").isin(candidates), F.col("token")).alias(
        "token"
    )
    return (
        tokens_df.groupBy(candidate_token)
        .agg(F.count("*").alias("count_estimate"))
        .agg(
            F.collect_list(F.struct("token", "count_estimate")).alias("counts"),
            F.sum("count_estimate").alias("all_tokens"),
        )
        .select(F.inline("counts"), "all_tokens")
        .filter(
            F.isnotnull("token")
            & (F.col("count_estimate") / F.col("all_tokens") >= min_support)
        )
    )
