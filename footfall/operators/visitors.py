"""Visitor analytics: bot detection, active visitors, retention and loyalty.

The log is aggregated to one row per visitor and day before any window function, so even the busiest IP
contributes at most one row per day to a task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_BUCKETS = 1_000_000


def is_bot_user_agent(user_agent: Column) -> Column:
    """Check whether a user agent contains `bot`, ignoring ASCII case."""
    return user_agent.rlike("(?i)bot")


def human_traffic_daily(access_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Split daily traffic into humans and bots: IPs ever labelled as a bot or seen with a bot user agent."""
    labelled_bots_df = (
        labels_df.filter("is_bot")
        .groupBy("agent_ip")
        .agg(F.lit(True).alias("labelled"))
    )
    has_bot_user_agent = F.max("declared").over(Window.partitionBy("agent_ip"))
    visitor_days_df = (
        access_df.groupBy("agent_ip", "day")
        .agg(
            F.count("*").alias("hits"),
            F.bool_or(is_bot_user_agent(F.col("browser"))).alias("declared"),
        )
        .join(labelled_bots_df, "agent_ip", "left")
        .withColumn("is_robot", has_bot_user_agent | F.isnotnull("labelled"))
    )
    is_robot = F.col("is_robot")
    return visitor_days_df.groupBy("day").agg(
        F.sum(F.when(~is_robot, F.col("hits")).otherwise(0)).alias("human_pv"),
        F.count_if(~is_robot).alias("human_uv"),
        F.sum(F.when(is_robot, F.col("hits")).otherwise(0)).alias("robot_pv"),
        F.count_if(is_robot).alias("robot_uv"),
    )


def rolling_active_visitors(
    access_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact unique visitors over the trailing n days as `uv_<n>`, for every day with traffic.

    A visit counts until it leaves the window or the visitor returns. Visits are pre-aggregated by day
    and by days until the next visit, to avoid exploding each one into 28 windows. `stickiness` is the
    shortest window's count divided by the longest's.
    """
    next_visit = F.lead("day").over(Window.partitionBy("agent_ip").orderBy("day"))
    visit_gaps_df = (
        access_df.select("agent_ip", "day")
        .distinct()
        .select(
            "day",
            F.least(F.datediff(next_visit, "day"), F.lit(max(window_days))).alias(
                "wait"
            ),
        )
        .groupBy("day", "wait")
        .count()
    )
    uv_cols = [
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(f"uv_{days}")
        for days in window_days
    ]
    return (
        visit_gaps_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("wait") - 1))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("day"))
        .agg(F.min("age").alias("days_idle"), *uv_cols)
        .filter(F.col("days_idle") == 0)
        .drop("days_idle")
        .withColumn(
            "stickiness",
            F.col(f"uv_{min(window_days)}") / F.col(f"uv_{max(window_days)}"),
        )
    )


def retention_cohorts(access_df: DataFrame) -> DataFrame:
    """Group visitors into cohorts by first-seen day and compute each cohort's daily retention."""
    # All members are active at age 0, so a cohort's maximum count is its size.
    return (
        access_df.select("agent_ip", "day")
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("agent_ip")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("age_days"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def loyalty(access_df: DataFrame) -> DataFrame:
    """Profile each visitor: first and last visit, activity, longest daily streak and most used browser."""
    counts_df = access_df.groupingSets(
        [["agent_ip", "day"], ["agent_ip", "browser"]], "agent_ip", "day", "browser"
    ).agg(
        F.count("*").alias("hits"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    browser_rank = F.when(F.isnull("day"), F.struct(-F.col("hits"), "browser"))
    sorted_days = F.sort_array(F.collect_list(F.unix_date("day")))
    return counts_df.groupBy("agent_ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum(F.when(F.isnotnull("day"), F.col("hits"))).alias("hits"),
        F.count("day").alias("active_days"),
        _longest_run(sorted_days).alias("longest_streak"),
        F.min(browser_rank)["browser"].alias("main_browser"),
    )


def _longest_run(sorted_values: Column) -> Column:
    """Return the length of the longest run of consecutive numbers in an array sorted in ascending order."""

    def update_run(acc: Column, value: Column) -> Column:
        run_length = F.when(value == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return F.struct(
            value.alias("last"),
            run_length.alias("run"),
            F.greatest(run_length, acc["best"]).alias("best"),
        )

    initial_state = F.lit(None).cast("struct<last: int, run: bigint, best: bigint>")
    return F.aggregate(sorted_values, initial_state, update_run)["best"]


def sample_visitors(
    access_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Deterministically sample a fraction of visitors by IP hash, keeping all of their requests."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), "agent_ip"), F.lit(SAMPLE_BUCKETS))
    return access_df.filter(bucket < fraction * SAMPLE_BUCKETS)
