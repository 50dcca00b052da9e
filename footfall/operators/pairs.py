"""Exact frequent-pair mining and set similarity joins. Both prune their input before generating pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.skew import (
    block_join,
    number_rows,
    salted_join,
    spread,
    top_n_per_key,
)
from footfall.scratch import materialize, releases_steps

# Baskets with more items than this use lookups instead of pair generation wherever the result stays exact.
LARGE_BASKET = 1000

# The remaining items of a large basket are split into chunks, each generating the pairs for this many items.
ITEMS_PER_PIECE = 100

# Maximum set sizes for using member pairs as join keys and for comparing sets as arrays, respectively.
SMALL_SET_SIZE = 16
SMALL_SET = 1000


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize each distinct non-empty set of `items` with an ID and its occurrence count in `copies`."""
    return materialize(
        baskets.groupBy(F.sort_array(F.array_distinct("items")).alias("items"))
        .agg(F.count("*").alias("copies"))
        .filter(F.size("items") > 0)
        .withColumn("basket", F.monotonically_increasing_id())
    )


def find_frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that co-occur at least `min_support` times in baskets from `deduplicate_baskets`.

    The result has `item_a` < `item_b`, `support_a`, `support_b` and `support_both`.

    Pairs are generated once per distinct basket, after pruning infrequent items. Each item also skips
    its largest baskets, up to `min_support` - 1 copies in total. A frequent pair must still co-occur in a
    smaller basket, so the skipped baskets only need to be probed for the candidate pairs found there.
    """
    members = baskets.select(
        "basket",
        "copies",
        F.size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    large_basket_members = members.filter(F.col("size") > LARGE_BASKET)
    items = (
        members.groupBy("item")
        .agg(F.sum("copies").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    if min_support > 1 and not large_basket_members.isEmpty():
        items = items.join(
            _select_baskets_to_skip(large_basket_members, min_support - 1),
            "item",
            "left",
        )
        basket_items = salted_join(members, items, ["item"]).withColumn(
            "skipped", F.coalesce("skipped", F.array())
        )
        items_to_pair = basket_items.filter(
            ~F.array_contains("skipped", F.col("basket"))
        )
        chunks = spread(
            _split_baskets(items_to_pair, "item", "support", "skipped"),
            "basket",
            "start",
        )
        pairs = _add_skipped_baskets(_count_pairs(chunks), large_basket_members)
    else:
        pairs = _count_pairs(
            _split_baskets(salted_join(members, items, ["item"]), "item", "support")
        )
    return pairs.filter(F.col("support_both") >= min_support)


def _select_baskets_to_skip(members: DataFrame, max_copies: int) -> DataFrame:
    largest_baskets = top_n_per_key(
        members, ["item"], [F.desc("size"), "basket"], max_copies
    )
    return (
        largest_baskets.withColumn(
            "so_far",
            F.sum("copies").over(Window.partitionBy("item").orderBy("rank_no")),
        )
        .filter(F.col("so_far") <= max_copies)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("skipped"))
    )


def _split_baskets(basket_items: DataFrame, *fields: str) -> DataFrame:
    """Return suffixes of each basket's sorted `items`, starting at intervals of `ITEMS_PER_PIECE`."""
    return (
        spread(basket_items, "basket")
        .groupBy("basket", "copies")
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.size("items"), F.lit(ITEMS_PER_PIECE))),
        )
        .withColumn("items", F.slice("items", F.col("start"), F.size("items")))
    )


def _count_pairs(chunks: DataFrame) -> DataFrame:
    """Pair the leading items of each chunk with all later items, and sum the support for each pair."""
    fields = chunks.schema["items"].dataType.elementType.names
    leading_items = F.slice("items", 1, ITEMS_PER_PIECE)
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return (
        chunks.select(
            "copies", "items", F.posexplode(leading_items).alias("position", "a")
        )
        .select("copies", "a", F.explode(later_items).alias("b"))
        .groupBy(
            *[
                F.col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in fields
                for side in "ab"
            ]
        )
        .agg(F.sum("copies").alias("support_both"))
    )


def _add_skipped_baskets(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the support from baskets that were skipped for either item of a pair but contain both."""

    def build_lookup_keys(baskets: Column, item_col: str) -> Column:
        return F.transform(
            baskets,
            lambda basket: F.struct(
                basket.alias("basket"), F.col(item_col).alias("item")
            ),
        )

    pairs = materialize(pairs)
    pair_cols = ["item_a", "item_b", "support_a", "support_b"]
    lookup_keys = F.concat(
        build_lookup_keys(F.col("skipped_a"), "item_b"),
        build_lookup_keys(F.array_except("skipped_b", "skipped_a"), "item_a"),
    )
    matches = salted_join(
        pairs.select(*pair_cols, F.inline(lookup_keys)), members, ["basket", "item"]
    )
    return (
        pairs.select(*pair_cols, "support_both")
        .union(matches.select(*pair_cols, "copies"))
        .groupBy(*pair_cols)
        .agg(F.sum("support_both").alias("support_both"))
    )


@releases_steps
def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets whose Jaccard similarity is at least `threshold`.

    The input has `set_id` and `member`. The result has `set_a` < `set_b`, `common` and `jaccard`.

    This is a prefix-filter join (Xiao et al., WWW 2008) with extended prefixes (Wang et al., SIGMOD
    2012). Each set's members are sorted by ascending frequency, and two similar sets must share several
    prefix members. A member that occurs in almost every set sorts last and generates no candidates,
    whereas with MinHash banding it would put all small sets into one bucket. Very small sets, which
    may consist mostly of such frequent members, are joined on pairs of members instead.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    memberships = materialize(memberships.select("set_id", "member").distinct())
    sizes = (
        memberships.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("reach"))
    sized = materialize(salted_join(memberships, sizes, ["set_id"]))
    members_with_frequency = materialize(salted_join(sized, frequencies, ["member"]))
    ranked_members = materialize(
        number_rows(members_with_frequency, ["set_id"], ["reach", "member"], "position")
    )

    overlap = F.col("common")
    return (
        _common_members(
            materialize(_generate_candidate_pairs(ranked_members, threshold)), sized
        )
        .select(
            F.least("small", "large").alias("set_a"),
            F.greatest("small", "large").alias("set_b"),
            overlap,
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "jaccard"
            ),
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _common_members(candidates: DataFrame, sized: DataFrame) -> DataFrame:
    """Add each candidate pair's intersection size as `common`. Large sets are never collected into one row."""
    is_small = F.col("large_size") <= SMALL_SET
    arrays = materialize(
        sized.filter(F.col("size") <= SMALL_SET)
        .groupBy("set_id")
        .agg(F.collect_list("member"))
    )
    small_pairs = candidates.filter(is_small)
    for side in ("small", "large"):
        small_pairs = salted_join(
            small_pairs, arrays.toDF(side, f"{side}_members"), [side]
        )
    overlap = (
        F.size(F.array_intersect("small_members", "large_members"))
        .cast("long")
        .alias("common")
    )

    members = sized.select("set_id", "member")
    probes = block_join(
        candidates.filter(~is_small), members.toDF("small", "member"), "small"
    )
    large_pairs = (
        probes.join(members.toDF("large", "member"), ["large", "member"])
        .groupBy(*candidates.columns)
        .count()
    )
    return small_pairs.select(*candidates.columns, overlap).union(large_pairs)


def _generate_candidate_pairs(ranked_members: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs of sets with comparable sizes and enough prefix members in common."""

    def tolerant_ceil(value: Column) -> Column:
        return F.ceil(value * (1 - 1e-12))

    def min_overlap(combined_size: Column) -> Column:
        return tolerant_ceil(combined_size * (threshold / (1 + threshold)))

    def uses_pair_keys(size: Column) -> Column:
        return (size <= SMALL_SET_SIZE * threshold) & (min_overlap(2 * size) >= 2)

    def min_matches(size: Column) -> Column:
        # Two large sets nearly always share a member, so they require more prefix matches.
        # Small sets require only one, which keeps their prefixes short and free of frequent members.
        return tolerant_ceil(size * (threshold / 8))

    def build_prefix_keys(
        single_df: DataFrame, pair_df: DataFrame, overlap: Column, side: str
    ) -> DataFrame:
        """Build join keys from single prefix members, or pairs of them, for the required `overlap`."""
        singles = single_df.filter(
            position < size - overlap + min_matches(size)
        ).withColumn("place", F.array("member"))
        prefixes = pair_df.filter(position < size - overlap + 2)
        preceding_window = (
            Window.partitionBy("set_id")
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefixes = prefixes.withColumn(
            "earlier", F.collect_list("member").over(preceding_window)
        )
        pairs = prefixes.withColumn("earlier", F.explode("earlier"))
        # A pair key represents two matches, so it takes the position just before its second member.
        pairs = pairs.withColumns(
            {"place": F.array("earlier", "member"), "position": position - 1}
        )
        set_info = F.struct("size", "set_id", "position").alias(side)
        return materialize(
            singles.select("place", set_info).union(pairs.select("place", set_info))
        )

    size = F.col("size")
    position = F.col("position")
    shared = ranked_members.filter("reach > 1")
    small_keys = build_prefix_keys(
        shared.filter(~uses_pair_keys(size)),
        shared.filter(uses_pair_keys(size)),
        min_overlap(2 * size),
        "s",
    )
    large_keys = build_prefix_keys(
        shared,
        shared.filter(size <= SMALL_SET_SIZE),
        tolerant_ceil(size * threshold),
        "l",
    )
    small_size = F.col("s.size")
    large_size = F.col("l.size")
    required_matches = F.when(uses_pair_keys(small_size), 1).otherwise(
        min_matches(small_size)
    )
    suffix_length = min_overlap(small_size + large_size) - required_matches
    return (
        block_join(small_keys, large_keys, "place")
        .filter(F.struct("s.size", "s.set_id") < F.struct("l.size", "l.set_id"))
        .filter(small_size >= tolerant_ceil(large_size * threshold))
        .filter(
            (F.col("s.position") < small_size - suffix_length)
            & (F.col("l.position") < large_size - suffix_length)
        )
        .groupBy(
            F.col("s.set_id").alias("small"),
            F.col("l.set_id").alias("large"),
            small_size.alias("small_size"),
            large_size.alias("large_size"),
            required_matches.alias("needed"),
        )
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .drop("needed", "count")
    )
