"""Counts of the comma-separated tokens in messages, overall and in arrival-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, interval_start, add_seconds
from footfall.functions.text import non_empty_tokens, tokens
from footfall.operators.pairs import deduplicate_baskets, find_frequent_pairs
from footfall.operators.skew import top_n_per_key


def explode_tokens(messages_df: DataFrame) -> DataFrame:
    """Explode each line into one row per `token`."""
    return messages_df.withColumn("token", F.explode(tokens(F.col("line")))).drop(
        "line"
    )


def token_counts(messages_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count the occurrences of each token, overall or in each group."""
    return (
        explode_tokens(messages_df)
        .groupBy(*group_cols, "token")
        .agg(F.count("*").alias("total"))
    )


def windowed_token_counts(
    messages_df: DataFrame, window_seconds: int = 10, slide_seconds: int | None = None
) -> DataFrame:
    """Count tokens in tumbling windows of `window_seconds`, or sliding windows if `slide_seconds` is set."""
    window = F.window(
        "received_at",
        f"{window_seconds} seconds",
        f"{slide_seconds or window_seconds} seconds",
    )
    return token_counts(messages_df, window).select(
        F.col("window.start").alias("window_start"), "token", "total"
    )


def hourly_token_counts(messages_df: DataFrame) -> DataFrame:
    """Count each non-empty token in every clock hour (`total`) and in the previous hour (`previous_total`)."""
    hour = interval_start("received_at", HOUR)
    return (
        explode_tokens(messages_df)
        .filter(F.col("token") != "")
        .select(
            "token",
            F.posexplode(F.array(hour, add_seconds(hour, HOUR))).alias(
                "hours_ago", "hour_start"
            ),
        )
        .groupBy("hour_start", "token")
        .agg(
            F.sum(1 - F.col("hours_ago")).alias("total"),
            F.sum("hours_ago").alias("previous_total"),
        )
    )


def gain() -> Column:
    return (F.col("total") - F.col("previous_total")).alias("gain")


def rising_tokens(hourly_df: DataFrame, limit: int = 5) -> DataFrame:
    """Rank each hour's tokens by hour-over-hour gain, given the output of `hourly_token_counts`."""
    ranked_df = top_n_per_key(
        hourly_df.select("*", gain()).filter("gain > 0"),
        ["hour_start"],
        [F.desc("gain"), "token"],
        limit,
    )
    return ranked_df.select("hour_start", "rank_no", "token", "total", "previous_total")


def cooccurrence(messages_df: DataFrame, min_lines: int = 3) -> DataFrame:
    """Find token pairs that co-occur in at least `min_lines` lines; `lift` > 1 means more often than chance."""
    baskets_df = deduplicate_baskets(
        messages_df.select(non_empty_tokens(F.col("line")).alias("items"))
    )
    total_lines = baskets_df.select(F.sum("copies")).scalar()
    support_product = F.col("support_a").cast("double") * F.col("support_b")
    return find_frequent_pairs(baskets_df, min_lines).select(
        F.col("item_a").alias("token_a"),
        F.col("item_b").alias("token_b"),
        F.col("support_both").alias("lines_both"),
        F.col("support_a").alias("lines_a"),
        F.col("support_b").alias("lines_b"),
        (F.col("support_both").cast("double") * total_lines / support_product).alias(
            "lift"
        ),
    )
