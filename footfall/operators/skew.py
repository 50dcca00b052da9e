"""Skew-aware joins and rankings that stay parallel when one key holds a large share of the rows.

Sampling only affects partitioning. The results are the same regardless of which hot keys are detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.scratch import materialize

# Approximate row count at which a key is considered hot. Only the top `MAX_HOT_KEYS` are split across
# partitions, which leaves no other key with more than about 0.1% of all rows.
HOT_ROWS = 200_000
MAX_HOT_KEYS = 1000
SAMPLED_ROWS_PER_HOT_KEY = 100

MAX_BROADCAST_BYTES = 32 << 20

ROWS_PER_BLOCK = 1000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The most frequent keys of a table, found by one sampled scan of its key columns."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # The other side of a join may hold the keys in a narrower type, which would hash differently.
        self._hash = F.xxhash64(
            *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_ROWS)
        key_counts_df = (
            rows.select(self._hash.alias("key"))
            .sample(fraction, seed=0)
            .groupBy("key")
            .count()
        )
        hot_keys_df = key_counts_df.filter(
            F.col("count") >= fraction * HOT_ROWS
        ).orderBy(F.desc("count"))
        self._hashes = [row.key for row in hot_keys_df.limit(MAX_HOT_KEYS).collect()]
        self._keys = list(keys)
        self._slices = get_shuffle_partitions(rows.sparkSession)

    def __bool__(self) -> bool:
        return bool(self._hashes)

    @property
    def is_hot(self) -> Column:
        return self._hash.isin(self._hashes)

    @property
    def salted_keys(self) -> list[str]:
        """The partition columns for salted rows."""
        return [*self._keys, "_salt"] if self else self._keys

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt the rows of each hot key, using a row hash so that task retries are deterministic."""
        if not self:
            return rows
        salt = F.pmod(F.hash(*rows.columns), F.lit(self._slices))
        return rows.withColumn("_salt", F.when(self.is_hot, salt).otherwise(0))

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to `lookup`, replicating its hot-key rows for every salt value."""
        if self:
            max_salt = F.when(self.is_hot, self._slices - 1).otherwise(0)
            lookup = lookup.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
        return salted_df.join(lookup, self.salted_keys, how).drop("_salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join distinct `rows` to a table with few rows per key, salting any hot keys."""
    hot_keys = HotKeys(rows, keys)
    return hot_keys.join(hot_keys.scatter(rows), lookup, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame's estimated uncompressed size is within `MAX_BROADCAST_BYTES`."""
    return (
        rows.select(F.sum(_estimate_value_bytes(F.struct("*"), rows.schema))).first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    word_size = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * word_size,
        )
    if isinstance(kind, MapType):
        map_arrays = (F.map_keys(value), kind.keyType), (
            F.map_values(value),
            kind.valueType,
        )
        return sum(
            (
                _estimate_value_bytes(items, ArrayType(item_type))
                for items, item_type in map_arrays
            ),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return F.coalesce(
            F.aggregate(
                value,
                3 * word_size,
                lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
            ),
            word_size,
        )
    return (
        word_size + F.zeroifnull(F.octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else word_size
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if small enough. Otherwise both sides are shuffled."""
    rows = materialize(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup`, then join to it with `measured_join`."""
    return measured_join(rows, materialize(lookup), keys, how)


def measured_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the already materialized `lookup` is small enough, otherwise `salted_join`."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def block_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner-join two materialized DataFrames of distinct rows that may both be skewed on the join key.

    Each side's rows for a key are hashed into blocks of about `ROWS_PER_BLOCK`, and each pair of blocks
    is joined independently.
    """

    def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy(key).agg(
            F.ceil(F.count("*") / ROWS_PER_BLOCK).alias(output_col)
        )

    def assign_blocks(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        block_ids = {
            salt_col: F.pmod(F.xxhash64(*rows.columns), salt_col),
            replica_col: F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)),
        }
        return spread(
            salted_join(rows, block_counts_df, [key]).withColumns(block_ids),
            *block_counts_df.columns,
        )

    block_counts_df = materialize(
        count_blocks(left_df, "_down").join(count_blocks(right_df, "_across"), key)
    )
    return (
        assign_blocks(left_df, "_down", "_across")
        .join(assign_blocks(right_df, "_across", "_down"), block_counts_df.columns)
        .drop("_down", "_across")
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out, using a fixed partition count rather than one based on input size."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def with_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its key's total `value_col`. Materialize `rows` first, as it is read three times."""
    totals_df = rows.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    return salted_join(rows, totals_df, keys).select(
        *rows.columns, (F.col(value_col) / F.col("_total")).alias(output_col)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number within each key, sorted by `order_by`, which must have no ties.

    A window would sort a whole key in one task, so hot keys, or the whole table when there are no
    `keys`, use a distributed sort instead.
    """
    if not keys:
        return _number_across_partitions(rows, keys, order_by, output_col)
    row_index = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
        - 1
    )
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return rows.withColumn(output_col, row_index)
    non_skewed_df = rows.filter(~hot_keys.is_hot).withColumn(output_col, row_index)
    return non_skewed_df.unionByName(
        _number_across_partitions(
            rows.filter(hot_keys.is_hot), keys, order_by, output_col
        )
    )


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a `next` struct with `columns` from the key's following row, or null. `order_by` must have no ties."""
    fields = F.struct(*columns)
    next_row = F.lead(fields).over(Window.partitionBy(*keys).orderBy(*order_by))
    hot_keys = HotKeys(rows, keys)
    if not hot_keys:
        return rows.withColumn("next", next_row)
    numbered_df = _number_across_partitions(
        rows.filter(hot_keys.is_hot), keys, order_by, "_position"
    )
    # Wrap the keys in a struct for a null-safe join, matching how a window treats null keys.
    numbered_df = numbered_df.withColumn("_key", F.struct(*keys))
    shifted_df = numbered_df.select(
        "_key", (F.col("_position") - 1).alias("_position"), fields.alias("next")
    )
    joined_df = numbered_df.join(shifted_df, ["_key", "_position"], "left").drop(
        "_key", "_position"
    )
    return (
        rows.filter(~hot_keys.is_hot)
        .withColumn("next", next_row)
        .unionByName(joined_df)
    )


def _number_across_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    # Range boundaries come from a sample, so materialize the sorted rows before reading them twice.
    sorted_df = materialize(
        rows.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_run", F.struct(*keys, F.spark_partition_id().alias("_task")))
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_stats_df = sorted_df.groupBy("_run").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    cumulative_window = Window.partitionBy(*[f"_run.{key}" for key in keys]).orderBy(
        "_run._task"
    )
    rows_before = F.sum("rows").over(cumulative_window) - F.col("rows")
    offsets_df = partition_stats_df.select(
        "_run", (rows_before - F.col("first_id")).alias("_shift")
    )
    # The offsets are safe to broadcast: at most one row per partition plus one per hot key.
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_run")
    return joined_df.select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first `limit` rows of each key, numbered from 1 in `rank_no`.

    Spark also applies the limit in every task before the shuffle, so hot keys do not cause skew.
    """
    ranked_df = rows.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("rank_no") <= limit)
