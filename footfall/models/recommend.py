"""Recommending unread forum pages."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import start_of_day
from footfall.operators.decode import EVENT_ORDER, forum_events, filter_page_views
from footfall.operators.journeys import with_next_event
from footfall.operators.skew import (
    HotKeys,
    block_join,
    number_rows,
    salted_join,
    get_shuffle_partitions,
    spread,
    top_n_per_key,
    with_share,
)
from footfall.scratch import materialize, releases_steps
from footfall.sinks.releases import new_release

# Votes are fixed-point integers (billionths), so sums are exact regardless of order.
VOTE_SCALE = 10**9
POSITIONS_PER_ROW = 10_000

# Pruning threshold: votes at least this large are always joined, which caps the first pass's fan-out at
# 500 per page. It does not affect the recommendations.
LARGE_VOTE = VOTE_SCALE // 500
# The threshold is divided by this factor on each further pass over users whose top pages are unresolved.
VOTE_STEP = 4
VOTES_PER_TASK = 500_000


@releases_steps
def recommend_pages(
    messages: DataFrame, cutoff: date, output: str, limit: int = 10
) -> DataFrame:
    """Recommend `limit` unread pages to each user, based on the views before `cutoff`.

    Each page a user has read contributes one vote, split among the pages that users viewed immediately
    before or after it. One more vote is split among the most popular pages, which fills every list as long
    as the user has unread pages. Writes the `suggestions` and a `quality` report that compares them with a
    popularity baseline on held-out later views.
    """
    views = materialize(
        filter_page_views(forum_events(messages)).select(
            "user_id", "page_id", *EVENT_ORDER
        )
    )
    is_training = F.col("ts") < start_of_day(F.lit(cutoff))
    read = materialize(
        views.filter(is_training).select("user_id", "page_id").distinct()
    )
    ranked_pages = materialize(_rank_by_popularity(read))

    neighbours = materialize(_compute_neighbour_votes(views.filter(is_training)))
    popular = materialize(_get_popular_candidates(read, ranked_pages, limit))
    scores = _score_candidates(
        read, neighbours, popular.drop("position"), limit, LARGE_VOTE
    )
    top_pages = _select_top_pages(scores, limit).select(
        "user_id", "rank_no", "page_id", (F.col("votes") / VOTE_SCALE).alias("score")
    )
    baseline = top_n_per_key(
        _exclude_read_pages(popular, read), ["user_id"], ["position"], limit
    )

    with new_release(messages.sparkSession, output) as release:
        suggestions = release.write("suggestions", top_pages)
        test_views = _exclude_read_pages(
            views.filter(~is_training).select("user_id", "page_id").distinct(), read
        )
        release.report(
            "quality",
            _count_hits(
                test_views.join(ranked_pages, "page_id", "left_semi"),
                suggestions,
                baseline,
            ),
        )
    return suggestions


def _share_to_votes(share: Column) -> Column:
    return F.floor(share * VOTE_SCALE).alias("votes")


def _exclude_read_pages(rows: DataFrame, read: DataFrame) -> DataFrame:
    # Force a sort-merge join: IDs compress so well on disk that Spark would otherwise broadcast tables
    # that take hundreds of megabytes in memory.
    return rows.join(read.hint("merge"), ["user_id", "page_id"], "left_anti")


def _tally(votes: DataFrame, read: DataFrame) -> DataFrame:
    """Sum the votes for each user's unread pages. `place` is a lower bound on the page's rank for the user.

    Votes far outnumber their source rows, so they are first repartitioned, with the partition count scaled
    to their volume. Rows are partitioned by user, and hot users are further split by page.
    """
    hot_users = HotKeys(votes, ["user_id"])
    num_partitions = max(
        get_shuffle_partitions(votes.sparkSession), votes.count() // VOTES_PER_TASK
    )
    rank_window = Window.partitionBy("user_id", "slice").orderBy(
        F.desc("votes"), "page_id"
    )
    return (
        votes.unionByName(
            read.withColumn("is_read", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("slice", F.when(hot_users.is_hot, F.col("page_id")))
        .repartition(num_partitions, "user_id", "slice")
        .groupBy("user_id", "slice", "page_id")
        .agg(F.sum("votes").alias("votes"), F.max("is_read").alias("is_read"))
        .filter(F.isnull("is_read"))
        .select(
            "user_id",
            "page_id",
            "votes",
            F.row_number().over(rank_window).alias("place"),
        )
    )


def _select_top_pages(scores: DataFrame, limit: int) -> DataFrame:
    return top_n_per_key(scores, ["user_id"], [F.desc("votes"), "page_id"], limit)


def _join_neighbour_votes(read: DataFrame, neighbours: DataFrame) -> DataFrame:
    return salted_join(read, neighbours, ["page_id"]).select(
        "user_id", F.col("neighbour").alias("page_id"), "votes"
    )


@releases_steps
def _score_candidates(
    read: DataFrame,
    neighbours: DataFrame,
    popular: DataFrame,
    limit: int,
    large_vote: int,
) -> DataFrame:
    """Return exact `votes` totals for all pages that could rank in a user's top `limit`.

    Hub pages have too many small votes to join in full, so votes below `large_vote` are pruned at first.
    A page can gain at most the user's `slack` from them: the sum of the largest small vote of each page read.
    Small votes are looked up only for pages within `slack` of the score at rank `limit`. If that rules out no
    pages, or needs more lookups than there are small votes, the user is rescored with a lower `large_vote`.
    """
    is_large = F.col("votes") >= large_vote
    partial_scores = materialize(
        _tally(
            _join_neighbour_votes(read, neighbours.filter(is_large)).unionByName(
                popular
            ),
            read,
        )
    )
    partial_top_pages = partial_scores.filter(F.col("place") <= limit).drop("place")
    small_votes = neighbours.filter(~is_large)
    if small_votes.isEmpty():
        return partial_top_pages

    small_vote_stats = small_votes.groupBy("page_id").agg(
        F.max("votes").alias("most"), F.count("*").alias("uncast")
    )
    hub_reads = materialize(salted_join(read, small_vote_stats, ["page_id"]))
    user_bounds = materialize(
        hub_reads.groupBy("user_id")
        .agg(
            F.sum("most").alias("slack"),
            F.sum("uncast").alias("uncast"),
            F.count("*").alias("hubs"),
        )
        .join(
            _select_top_pages(partial_top_pages, limit).filter(
                F.col("rank_no") == limit
            ),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "uncast",
            "hubs",
            (F.zeroifnull("votes") - F.col("slack")).alias("needed"),
        )
    )
    # Use a shuffle hash join with the user bounds as the build side to avoid sorting the partial scores.
    within_bounds = partial_scores.join(
        user_bounds.hint("shuffle_hash"), "user_id"
    ).filter("needed > 0 AND votes >= needed")
    candidates = materialize(within_bounds.select(*partial_top_pages.columns))
    candidate_counts = user_bounds.join(
        candidates.groupBy("user_id").count(), "user_id", "left"
    )
    unresolved_users = materialize(
        candidate_counts.filter("needed <= 0 OR hubs * count > uncast").select(
            "user_id"
        )
    )

    resolved_candidates = materialize(
        candidates.join(unresolved_users, "user_id", "left_anti")
    )
    lookup_keys = resolved_candidates.select(
        "user_id", F.col("page_id").alias("neighbour")
    )
    matched_votes = block_join(
        hub_reads.select(*read.columns), lookup_keys, "user_id"
    ).join(small_votes, ["page_id", "neighbour"])
    votes = spread(
        resolved_candidates.union(
            matched_votes.select("user_id", "neighbour", "votes")
        ),
        "user_id",
        "page_id",
    )
    exact_scores = votes.groupBy("user_id", "page_id").agg(
        F.sum("votes").alias("votes")
    )
    exact_scores = materialize(
        exact_scores.union(partial_top_pages.join(user_bounds, "user_id", "left_anti"))
    )
    if unresolved_users.isEmpty():
        return exact_scores
    read, popular = (
        materialize(rows.join(unresolved_users, "user_id", "left_semi"))
        for rows in (read, popular)
    )
    return exact_scores.union(
        _score_candidates(read, neighbours, popular, limit, large_vote // VOTE_STEP)
    )


def _rank_by_popularity(read: DataFrame) -> DataFrame:
    reader_counts = read.groupBy("page_id").agg(F.count("*").alias("readers"))
    ranked_pages = number_rows(
        reader_counts, [], [F.desc("readers"), "page_id"], "position"
    )
    return ranked_pages.select(
        "page_id",
        "position",
        _share_to_votes(F.col("readers") / read.select(F.count("*")).scalar()),
    )


def _compute_neighbour_votes(views: DataFrame) -> DataFrame:
    """Split each page's vote in proportion to the distinct users who navigated to or from each `neighbour`."""
    bidirectional_edges = F.array(
        F.struct(F.col("page_id"), F.col("next.page_id").alias("neighbour")),
        F.struct(
            F.col("next.page_id").alias("page_id"), F.col("page_id").alias("neighbour")
        ),
    )
    pair_counts = materialize(
        with_next_event(views)
        .filter(F.col("next.page_id") != F.col("page_id"))
        .select("user_id", F.inline(bidirectional_edges))
        .groupBy("page_id", "neighbour")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    shares = with_share(pair_counts, ["page_id"], "users", "share")
    return shares.select("page_id", "neighbour", _share_to_votes(F.col("share")))


def _get_popular_candidates(
    read: DataFrame, ranked_pages: DataFrame, limit: int
) -> DataFrame:
    """Return the n + `limit` most popular pages for a user who has read n, so that at least `limit` are unread."""
    chunk_end = F.least(F.col("first") + POSITIONS_PER_ROW, F.col("needed")) - 1
    chunks = (
        read.groupBy("user_id")
        .agg((F.count("*") + limit).alias("needed"))
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("needed") - 1, F.lit(POSITIONS_PER_ROW))
            ),
        )
    )
    position = F.explode(F.sequence("first", chunk_end)).alias("position")
    return salted_join(
        spread(chunks, "user_id", "first").select("user_id", position),
        ranked_pages,
        ["position"],
    )


def _count_hits(
    test_views: DataFrame, suggestions: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count the test users who viewed a previously unread page, and those with a suggestion or baseline hit."""
    join_keys = ["user_id", "page_id"]
    suggestions = suggestions.hint("merge")
    baseline = baseline.hint("merge")
    user_hits = (
        test_views.join(
            suggestions.select(*join_keys, F.lit(True).alias("hit")), join_keys, "left"
        )
        .join(
            baseline.select(*join_keys, F.lit(True).alias("baseline_hit")),
            join_keys,
            "left",
        )
        .groupBy("user_id")
        .agg(F.max("hit").alias("hit"), F.max("baseline_hit").alias("baseline_hit"))
        .join(suggestions, "user_id", "left_semi")
    )
    return user_hits.select(
        F.count("*").alias("test_users"),
        F.count("hit").alias("hits"),
        F.count("baseline_hit").alias("baseline_hits"),
    )
