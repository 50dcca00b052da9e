"""Segmenting forum users by the channels they view."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.models.training import repartition_deterministically
from footfall.operators.decode import forum_events, identified, is_view
from footfall.operators.skew import broadcast_if_small, lookup_join, number_rows
from footfall.scratch import materialize, releases_steps
from footfall.sinks.releases import new_release


@releases_steps
def segment_users(
    messages: DataFrame,
    output: str,
    segments: int = 5,
    min_views: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the users with at least `min_views` by their profile: the share of their views per channel.

    `distance` is the Euclidean distance from a user's profile to the mean profile of their segment.
    Writes the `users` table, and a `segments` table with each segment's size and mean profile.
    """
    users = _cluster_profiles(
        materialize(_build_user_profiles(forum_events(messages), min_views)),
        segments,
        seed,
    )
    with new_release(messages.sparkSession, output) as release:
        centroids = broadcast_if_small(
            release.write("segments", _summarize_segments(users))
        )
        distance = _euclidean_distance(F.col("profile"), F.col("mean_profile")).alias(
            "distance"
        )
        return release.write(
            "users",
            users.join(centroids, "segment").select(
                "user_id", "views", "segment", distance
            ),
        )


def _collect_channel_map(value: Column) -> Column:
    """Aggregate into a map from channel to value, sorted by channel so that sums over it are deterministic."""
    return F.map_from_entries(F.sort_array(F.collect_list(F.struct("channel", value))))


def _build_user_profiles(events: DataFrame, min_views: int) -> DataFrame:
    return (
        identified(events)
        .filter(is_view())
        .groupBy("user_id", "channel")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("views"),
            _collect_channel_map(F.col("count")).alias("counts"),
        )
        .filter(F.col("views") >= min_views)
        .select(
            "user_id",
            "views",
            F.transform_values("counts", lambda _, n: n / F.col("views")).alias(
                "profile"
            ),
        )
    )


def _cluster_profiles(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Run k-means on sparse vectors with one dimension per channel."""
    num_clusters = (
        profiles.select(F.map_entries("profile")).distinct().limit(segments).count()
    )
    if num_clusters < 2:
        return profiles.withColumn("segment", F.lit(0))
    shares = profiles.select("user_id", F.explode("profile").alias("channel", "share"))
    channels = materialize(
        number_rows(shares.select("channel").distinct(), [], ["channel"], "index")
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "share")))
    features = _sparse_vector(
        channels.count(), entries["index"], entries["share"]
    ).alias("features")
    user_vectors = materialize(
        lookup_join(shares, channels, ["channel"]).groupBy("user_id").agg(features)
    )
    k_means = KMeans(k=num_clusters, seed=seed, maxIter=30, predictionCol="segment")
    model = k_means.fit(
        repartition_deterministically(user_vectors, "user_id", user_vectors.count())
    )
    return profiles.join(model.transform(user_vectors).drop("features"), "user_id")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from its `VectorUDT` struct (type 0 is sparse), as Spark only has a dense equivalent."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        *[field.alias(name) for name, field in fields.items()]
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(vector_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def _summarize_segments(users: DataFrame) -> DataFrame:
    # Count each user once, at their first channel. Sum as decimals so the result does not depend on row order.
    return (
        users.select(
            "segment", F.posexplode("profile").alias("position", "channel", "share")
        )
        .groupBy("segment", "channel")
        .agg(
            F.count_if(F.col("position") == 0).alias("users"),
            F.sum(F.col("share").cast("decimal(20, 18)"))
            .cast("double")
            .alias("shares"),
        )
        .groupBy("segment")
        .agg(
            F.sum("users").alias("size"),
            _collect_channel_map(F.col("shares")).alias("shares"),
        )
        .select(
            "segment",
            "size",
            F.transform_values("shares", lambda _, s: s / F.col("size")).alias(
                "mean_profile"
            ),
        )
    )


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = F.map_zip_with(
        left, right, lambda _, a, b: (F.zeroifnull(a) - F.zeroifnull(b)) ** 2
    )
    return F.sqrt(_total(F.map_values(squared_diffs)))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
