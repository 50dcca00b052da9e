"""Forum user journeys: page transitions and attribution of registrations to views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE, interval_index, seconds_between
from footfall.operators import graph
from footfall.operators.decode import (
    EVENT_ORDER,
    identified,
    is_registration,
    is_view,
    filter_page_views,
)
from footfall.operators.sessions import SESSION_GAP
from footfall.operators.skew import with_next_row, with_share
from footfall.scratch import materialize, releases_steps


def with_next_event(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Deduplicate events and add a `next` struct with the `ts` and `page_id` of the user's next event.

    `next` is null if no event follows within `gap` seconds.
    """
    distinct_events = materialize(
        events.select("user_id", *EVENT_ORDER, "page_id").distinct()
    )
    events_with_next = with_next_row(
        distinct_events, ["user_id"], EVENT_ORDER, ["ts", "page_id"]
    )
    return events_with_next.withColumn(
        "next", F.when(seconds_between("ts", "next.ts") <= gap, F.col("next"))
    )


@releases_steps
def page_transitions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return each page transition's count, distinct users and share of the source page's transitions."""
    transitions = materialize(
        with_next_event(filter_page_views(events), gap)
        .filter(F.isnotnull("next"))
        .groupBy(
            F.col("page_id").alias("from_page"), F.col("next.page_id").alias("to_page")
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )
    return with_share(transitions, ["from_page"], "moves", "move_share")


@releases_steps
def reading_clusters(
    events: DataFrame,
    min_moves: int = 2,
    min_share: float = 0.25,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Cluster pages into the connected components of the graph of frequent transitions.

    An edge requires at least `min_moves` transitions and `min_share` of the source page's transitions
    to other pages. The cluster ID is the minimum page ID in the cluster.
    """
    other_page = F.nullif(F.col("next.page_id"), F.col("page_id"))
    transition_counts = materialize(
        with_next_event(filter_page_views(events), gap)
        .select(F.col("page_id").alias("from_page"), other_page.alias("to_page"))
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("moves"))
    )
    edges = (
        with_share(
            transition_counts.filter(F.isnotnull("to_page")),
            ["from_page"],
            "moves",
            "move_share",
        )
        .filter((F.col("moves") >= min_moves) & (F.col("move_share") >= min_share))
        .select(F.col("from_page").alias("source"), F.col("to_page").alias("target"))
    )
    pages = transition_counts.select(F.col("from_page").alias("node")).distinct()
    return pages.join(graph.components(edges), "node", "left").select(
        F.col("node").alias("page_id"),
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


@releases_steps
def registration_chance(
    events: DataFrame, steps: int = 15, gap: int = SESSION_GAP
) -> DataFrame:
    """Estimate the probability that a session reaches a registration within `steps` events of each page."""
    # From here on, a null `page_id` marks a registration.
    journey_events = (
        identified(events)
        .filter(is_registration() | (is_view() & F.isnotnull("page_id")))
        .withColumn("page_id", F.when(is_view(), F.col("page_id")))
    )
    next_is_registration = F.isnotnull("next") & F.isnull("next.page_id")
    transitions = materialize(
        with_next_event(journey_events, gap)
        .filter(F.isnotnull("page_id"))
        .groupBy("page_id", F.col("next.page_id").alias("next_page"))
        .agg(
            F.count("*").alias("views"),
            F.count_if(next_is_registration).alias("registrations"),
        )
    )
    pages = materialize(
        transitions.groupBy(F.col("page_id").alias("node")).agg(
            F.sum("views").alias("views"),
            (F.sum("registrations") / F.sum("views")).alias("value"),
        )
    )
    # Reverse the edges so that probability propagates back to the preceding pages.
    reversed_edges = (
        with_share(transitions, ["page_id"], "views", "weight")
        .filter(F.isnotnull("next_page"))
        .select(
            F.col("next_page").alias("source"),
            F.col("page_id").alias("target"),
            "weight",
        )
    )
    one_step_probs = pages.select("node", "value")
    probs = graph.propagate(
        reversed_edges,
        constant=one_step_probs,
        start=one_step_probs,
        iterations=steps - 1,
    )
    return (
        pages.drop("value")
        .join(probs, "node")
        .withColumnsRenamed({"node": "page_id", "value": "chance"})
    )


def build_lookback_blocks(events: DataFrame, lookback: int = SESSION_GAP) -> DataFrame:
    """Return the last `view` per user and time block, with the `registrations` whose lookback covers the block.

    Each registration's `lookback` window is split into whole-minute blocks, plus one-second blocks at both ends.
    This turns the as-of join into a single aggregation with bounded groups. It also supports streaming, where
    a block is re-emitted whenever a view or registration updates it. `view` structs sort in event order.
    """
    second = F.unix_seconds("ts")
    minute = interval_index("ts", MINUTE) * MINUTE
    cutoff = second - lookback
    minutes_start = F.least(F.ceil(cutoff / MINUTE) * MINUTE, second + 1)
    minutes_end = F.greatest(F.floor((second + 1) / MINUTE) * MINUTE, minutes_start)

    def split_range(start: Column, end: Column, width: int) -> Column:
        starts = F.array_remove(F.sequence(start, end, F.lit(width)), end)
        return F.transform(
            starts, lambda ts: F.struct(ts.alias("start"), F.lit(width).alias("width"))
        )

    view_blocks = F.concat(
        split_range(second, second + 1, 1), split_range(minute, minute + MINUTE, MINUTE)
    )
    lookback_blocks = F.concat(
        split_range(cutoff, minutes_start, 1),
        split_range(minutes_start, minutes_end, MINUTE),
        split_range(minutes_end, second + 1, 1),
    )
    return (
        identified(events)
        .withColumn(
            "block",
            F.explode(
                F.when(is_view(), view_blocks).when(is_registration(), lookback_blocks)
            ),
        )
        .groupBy("user_id", "block.start", "block.width")
        .agg(
            F.max(
                F.when(is_view(), F.struct(*EVENT_ORDER, "page_id", "channel"))
            ).alias("view"),
            F.collect_set(F.when(is_registration(), F.col("ts"))).alias(
                "registrations"
            ),
        )
        .filter(F.size("registrations") > 0)
    )


def attribute_registrations(blocks: DataFrame) -> DataFrame:
    """Attribute each registration (`user_id`, `ts`) to its last `view` from `build_lookback_blocks`, or null."""
    candidate_views = blocks.select(
        "user_id", F.explode("registrations").alias("ts"), "view"
    )
    return candidate_views.groupBy("user_id", "ts").agg(F.max("view").alias("view"))
