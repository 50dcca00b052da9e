"""Counter log compaction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_utc_date, timestamp_literal
from footfall.operators import counters
from footfall.operators.decode import filter_valid, filter_rejected
from footfall.scratch import materialize, releases_steps
from footfall.sinks.folder import CommitDirectory, build_glob_pattern
from footfall.sinks.releases import Release, new_release


class CounterMismatchError(RuntimeError):
    """Raised when a compaction would change a counter total. The release is not published."""


@releases_steps
def compact_counter_log(
    snapshot: DataFrame, log: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Compact the deltas sent before `cutoff` (UTC if no time zone is given) into a new snapshot.

    The new `snapshot`, the remaining `log` and a `quarantine` are published as one release after the written
    files are reconciled with the input. The release also includes `folded` (the compacted delta IDs,
    partitioned by day) and `lineage` (the releases whose deltas the snapshot contains). A delta already
    compacted by one of those releases is quarantined as `before_snapshot`; any other is compacted however
    late it arrives. Retain both tables of an old release for as long as any snapshot derives from it.
    """
    spark = log.sparkSession
    new_cutoff = timestamp_literal(cutoff)
    validated_df = counters.validate_deltas(log.select(*counters.DELTA_COLUMNS))
    lineage = []
    if "cutoff" in snapshot.columns and (
        snapshot_metadata := snapshot.select(F.unix_micros("cutoff"), "release").first()
    ):
        old_cutoff = F.timestamp_micros(F.lit(snapshot_metadata[0]))
        lineage = [
            row.release
            for row in Release(spark, snapshot_metadata.release)
            .read("lineage")
            .collect()
        ]
        validated_df = _reject_compacted_deltas(validated_df, old_cutoff, lineage)
        new_cutoff = F.greatest(new_cutoff, old_cutoff)

    deltas_df = materialize(filter_valid(validated_df).distinct())
    is_before_cutoff = F.col("sent_at") < new_cutoff
    with new_release(spark, output) as release:
        release.write("quarantine", filter_rejected(validated_df))
        release.write(
            "lineage",
            spark.range(1).select(
                F.explode(F.lit([*lineage, release.path])).alias("release")
            ),
        )
        to_compact_df = deltas_df.filter(is_before_cutoff)
        compacted_ids_df = to_compact_df.select(
            "delta_id", to_utc_date("sent_at").alias("day")
        )
        release.write(
            "folded", compacted_ids_df.hint("rebalance", "day"), partition_by=["day"]
        )
        totals_df = counters.compute_totals(snapshot, to_compact_df).withColumns(
            {"cutoff": new_cutoff, "release": F.lit(release.path)}
        )
        new_snapshot_df = release.write("snapshot", totals_df)
        new_log_df = release.write("log", deltas_df.filter(~is_before_cutoff))
        _verify_totals(snapshot, deltas_df, new_snapshot_df, new_log_df)
    return counters.summarize_pending_deltas(new_snapshot_df, new_log_df)


def _reject_compacted_deltas(
    validated_df: DataFrame, cutoff: Column, lineage: list[str]
) -> DataFrame:
    """Flag already compacted deltas as rejected, reading only partitions for days with deltas before `cutoff`."""
    spark = validated_df.sparkSession
    late_df = validated_df.filter(F.col("sent_at") < cutoff)
    days = late_df.select(F.collect_set(to_utc_date("sent_at").cast("string"))).first()[
        0
    ]
    id_dirs = [
        CommitDirectory(spark, Release(spark, path).location("folded"))
        for path in lineage
        if days
    ]
    if missing_paths := [
        id_dir.path for id_dir in id_dirs if not id_dir.glob("_SUCCESS")
    ]:
        raise FileNotFoundError(
            f"Without {missing_paths[0]}, a late increment cannot be told from one that is folded."
        )
    partition_paths = [
        partition_path
        for id_dir in id_dirs
        for partition_path in id_dir.glob(f"day={build_glob_pattern(days)}")
    ]
    compacted_ids_df = (
        spark.read.schema("delta_id bigint")
        .parquet(*partition_paths)
        .withColumn("known", F.lit("before_snapshot"))
    )
    flagged_df = validated_df.join(compacted_ids_df, "delta_id", "left")
    return flagged_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", "known")
    ).drop("known")


def _verify_totals(
    snapshot_df: DataFrame,
    log_df: DataFrame,
    new_snapshot_df: DataFrame,
    new_log_df: DataFrame,
) -> None:
    key_cols = counters.COUNTER_KEY
    diff_df = counters.compute_totals(
        snapshot_df.select(*key_cols, "total").union(
            new_snapshot_df.select(*key_cols, -F.col("total"))
        ),
        log_df.select(*key_cols, "delta").union(
            new_log_df.select(*key_cols, -F.col("delta"))
        ),
    )
    mismatch = diff_df.filter(F.col("total") != 0).first()
    if mismatch is not None:
        raise CounterMismatchError(
            f"Counter {mismatch.row_key!r}, {mismatch.counter_name!r} would be off by {mismatch.total}."
        )
