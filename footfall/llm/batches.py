"""Helpers for running NumPy code on text inside Spark tasks, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.llm.arrays import slice_by_size

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 256


def add_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    compute_fn: Callable[..., Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus those in `schema`, which replace any of the same name.

    `compute_fn` takes one Arrow array per input column and returns one per new column. Each call receives
    whole rows, about `slice_bytes` of the first input column, which must be of binary or array type.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = (
        (df if keep is None else df.select(*keep)).drop(*added_schema.names).schema
    )
    # Pass columns to the Python worker by position to avoid name collisions.
    input_df = df.select(
        *[
            F.col("`" + name.replace("`", "``") + "`")
            for name in passthrough_schema.names
        ],
        *input_cols,
    )
    input_df = input_df.toDF(*[f"c{i}" for i in range(len(input_df.columns))])
    output_schema = StructType(
        [
            StructField(f"c{i}", field.dataType)
            for i, field in enumerate([*passthrough_schema, *added_schema])
        ]
    )
    num_passthrough = len(passthrough_schema)
    output_names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_input = batch.column(num_passthrough)
            lengths = (
                pc.list_value_length(first_input)
                if pa.types.is_list(first_input.type)
                else pc.binary_length(first_input)
            )
            for row_slice in slice_by_size(
                lengths.fill_null(0).to_numpy() + ROW_BYTES, slice_bytes
            ):
                columns = batch[row_slice].columns
                yield pa.record_batch(
                    [
                        *columns[:num_passthrough],
                        *compute_fn(*columns[num_passthrough:]),
                    ],
                    names=output_names,
                )
        release_memory()

    return map_batches(input_df, process_batches, output_schema).toDF(
        *passthrough_schema.names, *added_schema.names
    )


def map_batches(df: DataFrame, map_fn: Callable, schema: StructType | str) -> DataFrame:
    """Call `mapInArrow`, first setting the session's batch size limit to `ARROW_BATCH_BYTES` if it is unset.

    With Spark's default, a text batch can reach tens of megabytes, with several copies held off-heap.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return df.mapInArrow(map_fn, schema)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
