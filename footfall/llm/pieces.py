"""Encodes texts as sampled SentencePiece ids for subword regularisation, and decodes them. Requires no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import add_arrow_columns
from footfall.llm.columns import to_utf8_bytes
from footfall.llm.lattice import PieceSampler

# Larger slices contain more repeated words, which reuse the same lattice.
SLICE_BYTES = 1 << 20


def encode(
    docs: DataFrame,
    sampler: PieceSampler,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `piece_ids`, their count `n_pieces`, and `lossless`, which is true if they decode to the original text.

    Segmentation depends only on a row's text, its key (which may be null) and `seed`, so it is deterministic
    across reruns, task retries and duplicate rows; change the seed for each epoch. Long texts are not
    truncated. An empty text yields an empty list, and a null text yields a null list. The columns in
    `keep` (all by default) are preserved unless they share a name with an added column.
    """

    def encode_batch(
        texts: pa.Array, is_null: pa.Array, seeds: pa.Array
    ) -> list[pa.Array]:
        originals = texts.to_pylist()
        ids = sampler.encode(originals, seeds.to_numpy().view(np.uint64))
        lossless = pa.array(
            map(bytes.__eq__, originals, sampler.decode(ids)), pa.bool_()
        )
        return [
            pa.ListArray.from_arrays(ids.offsets, ids.values, mask=is_null),
            ids.value_lengths(),
            lossless,
        ]

    inputs = [to_utf8_bytes(text), F.isnull(text), F.xxhash64(F.lit(seed), key)]
    return add_arrow_columns(
        docs,
        inputs,
        encode_batch,
        "piece_ids array<int>, n_pieces int, lossless boolean",
        keep,
        SLICE_BYTES,
    )


def decode(
    rows: DataFrame, sampler: PieceSampler, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Add or replace `text` with the decoded ids. A null list decodes to null, and control pieces are skipped."""

    def decode_batch(id_lists: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                sampler.decode(id_lists),
                pa.binary(),
                mask=np.asarray(id_lists.is_null()),
            )
        ]

    return add_arrow_columns(
        rows, [F.col(ids)], decode_batch, f"`{text}` binary"
    ).withColumn(text, F.col(text).cast("string"))
