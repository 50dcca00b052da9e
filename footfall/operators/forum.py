"""Forum view, user and registration metrics. In `uv` and `users`, all anonymous viewers count as one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import DAY, to_utc_date, seconds_between
from footfall.operators.decode import (
    EVENT_ORDER,
    identified,
    is_registration,
    is_view,
    filter_page_views,
    viewer,
)
from footfall.operators.pairs import (
    deduplicate_baskets,
    find_frequent_pairs,
    similar_sets,
)


def channel_views(events: DataFrame) -> DataFrame:
    """Count views per second and channel."""
    return (
        events.filter(is_view())
        .groupBy("ts", "channel")
        .agg(F.count("*").alias("views"))
    )


def sliding_channel_views(
    events: DataFrame, window_seconds: int = 3, slide_seconds: int = 1
) -> DataFrame:
    """Count views per channel in sliding windows of `window_seconds` that start every `slide_seconds`."""
    return (
        channel_views(events)
        .groupBy(
            F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
            "channel",
        )
        .agg(F.sum("views").alias("views"))
        .select(F.col("window.start").alias("window_start"), "channel", "views")
    )


def viewer_views(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count views per `viewer` within each group."""
    return (
        events.filter(is_view())
        .groupBy(*group_cols, viewer())
        .agg(F.count("*").alias("views"))
    )


def page_pv_uv(events: DataFrame) -> DataFrame:
    """Return the view count and exact distinct viewer count for each page."""
    viewers = viewer_views(events.filter(F.isnotnull("page_id")), "page_id")
    return viewers.groupBy("page_id").agg(
        F.sum("views").alias("pv"), F.count("*").alias("uv")
    )


def daily_registrations(events: DataFrame) -> DataFrame:
    """Count registrations and distinct identified registrants for each day with at least one event."""
    registrant = F.when(is_registration(), F.col("user_id")).alias("registrant")
    return (
        events.groupBy("day", registrant)
        .agg(F.count_if(is_registration()).alias("registrations"))
        .groupBy("day")
        .agg(
            F.sum("registrations").alias("registrations"),
            F.count("registrant").alias("registered_users"),
        )
    )


def daily_bounce_rate(events: DataFrame) -> DataFrame:
    """Compute the daily fraction of identified viewers with exactly one view."""
    return (
        viewer_views(identified(events), "day")
        .groupBy("day")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.col("views") == 1).alias("bounced"),
        )
        .withColumn("bounce_rate", F.col("bounced") / F.col("viewers"))
    )


def user_states(events: DataFrame) -> DataFrame:
    """Aggregate events into one record per identified user. In streaming, this is the only state kept per user."""
    last_event = F.max(F.struct(*EVENT_ORDER, "page_id", "channel", "action"))
    return (
        identified(events)
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_seen"),
            last_event["ts"].alias("last_seen"),
            last_event["page_id"].alias("last_page_id"),
            last_event["channel"].alias("last_channel"),
            last_event["action"].alias("last_action"),
            F.count_if(is_view()).alias("views"),
            F.min(F.when(is_registration(), F.col("ts"))).alias("registered_at"),
        )
    )


def registration_funnel(events: DataFrame, window_seconds: int = 7 * DAY) -> DataFrame:
    """Count users at each funnel stage: first view, registration within `window_seconds`, view on a later day."""
    view_time = F.when(is_view(), F.col("ts"))
    # Aggregate each user's views into one row, plus one row per distinct registration timestamp.
    milestones = (
        identified(events)
        .groupBy(
            "user_id", F.when(is_registration(), F.col("ts")).alias("registered_at")
        )
        .agg(F.min(view_time).alias("first_view"), F.max(view_time).alias("last_view"))
        .withColumn(
            "first_view", F.min("first_view").over(Window.partitionBy("user_id"))
        )
    )
    in_conversion_window = seconds_between("first_view", "registered_at").between(
        1, window_seconds
    )
    users = (
        milestones.filter(F.isnotnull("first_view"))
        .groupBy("user_id", to_utc_date("first_view").alias("first_view_day"))
        .agg(
            F.min(F.when(in_conversion_window, F.col("registered_at"))).alias(
                "registered_at"
            ),
            F.max("last_view").alias("last_view"),
        )
    )
    return (
        users.groupBy("first_view_day")
        .agg(
            F.count("*").alias("viewers"),
            F.count("registered_at").alias("registered"),
            F.count_if(to_utc_date("last_view") > to_utc_date("registered_at")).alias(
                "returned"
            ),
        )
        .withColumn("conversion", F.col("registered") / F.col("viewers"))
    )


def channel_audience_overlap(events: DataFrame) -> DataFrame:
    """Count the identified viewers shared by each pair of channels.

    Users who viewed the same set of channels are grouped together, so the work after the first
    aggregation scales with the number of distinct sets rather than the number of users.
    """
    user_channels = (
        identified(events).filter(is_view()).select("user_id", "channel").distinct()
    )
    baskets = deduplicate_baskets(
        user_channels.groupBy("user_id").agg(F.collect_list("channel").alias("items"))
    )
    overlap = F.col("support_both")
    return find_frequent_pairs(baskets, min_support=1).select(
        F.col("item_a").alias("channel_a"),
        F.col("item_b").alias("channel_b"),
        F.col("support_a").alias("users_a"),
        F.col("support_b").alias("users_b"),
        overlap.alias("users_both"),
        (overlap / (F.col("support_a") + F.col("support_b") - overlap)).alias(
            "jaccard"
        ),
    )


def similar_pages(
    events: DataFrame, threshold: float = 0.5, min_users: int = 3
) -> DataFrame:
    """Find page pairs with at least `min_users` viewers each and audience Jaccard similarity >= `threshold`."""
    page_viewers = filter_page_views(events).select(
        F.col("page_id").alias("set_id"), F.col("user_id").alias("member")
    )
    column_mapping = {"set_a": "page_a", "set_b": "page_b", "common": "users_both"}
    return similar_sets(page_viewers, threshold, min_users).withColumnsRenamed(
        column_mapping
    )
