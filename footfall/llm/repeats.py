"""Exact, byte-level substring deduplication: removes every passage that occurs more than once in a corpus.

A *window* is a substring of the minimum match length. A single suffix array over the corpus would make
identical windows adjacent but would not fit on one machine, so the windows are sharded by content:

1. A window's *anchor* is its minimizer: the substring, `slack` bytes shorter, with the smallest hash.
   Identical windows have the same anchor. Consecutive windows with the same anchor form a *segment*.
2. Only hashes are shuffled to find anchors that occur more than once. Identical segments are deduplicated.
3. An anchor's distinct segments are sent to one task, where a suffix array finds their matching windows.
4. Skewed anchors that are too frequent for one task are resharded by the full window.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from footfall.llm.batches import add_arrow_columns
from footfall.llm.columns import unpack_rows, pack_documents, let, to_utf8_bytes
from footfall.llm.suffixes import build_suffix_array
from footfall.operators.skew import broadcast_if_small, lookup_join, salted_join, spread
from footfall.scratch import materialize, releases_steps

# More slack means fewer segments to shuffle, but more symbols to sort.
SLACK = 127
# These limit per-task memory and do not affect the result.
WINDOWS_PER_SCAN = 1 << 15
SEGMENTS_PER_ARRAY = 200
MAX_SEGMENTS_PER_ANCHOR = 2000

SEGMENT_TYPE = pa.struct(
    [
        ("anchor", pa.int64()),
        ("content", pa.int64()),
        ("start", pa.int32()),
        ("size", pa.int32()),
        ("lead", pa.int32()),
    ]
)


@releases_steps
def remove_repeats(
    docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `removed`, the maximal spans (`start`, `end`) of repeated UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is repeated if it is part of a `length`-byte substring that also occurs elsewhere, even in the same text.
    All occurrences are removed, and matches never span texts. A span boundary may split a character, so `kept` is
    binary. Null texts are treated as empty, long texts are not truncated, and duplicate rows match each other.
    Keys may be null or non-unique. Existing columns are preserved unless they share a name with an added column.
    """
    texts = pack_documents(docs, key, text).withColumn("text", to_utf8_bytes("text"))
    spans = _merge_spans(
        _find_repeated_spans(texts.drop("row"), length, min(SLACK, length // 3))
    )
    removed = F.coalesce("removed", F.array())
    joined = texts.join(broadcast_if_small(spans), "doc", "left")
    return unpack_rows(
        joined, {"removed": removed, "kept": _remove_spans(F.col("text"), removed)}
    )


@releases_steps
def _find_repeated_spans(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return possibly overlapping spans (`doc`, `start`, `end`) that cover exactly the repeated windows."""
    shared = _filter_shared_anchors(_extract_segments(texts, length, slack))
    duplicate_spans = shared.filter("NOT varies").select(
        "doc", "start", (F.col("start") + F.col("size")).alias("end")
    )
    candidates = shared.filter("varies").withColumn(
        "segment", F.struct("anchor", "content")
    )
    if candidates.isEmpty():
        return duplicate_spans

    representative = F.min(F.struct("doc", "start", "size", "lead", "uses")).alias(
        "example"
    )
    distinct_segments = materialize(
        candidates.groupBy("segment")
        .agg(F.count("*").alias("copies"), representative)
        .select("segment", "copies", "example.*")
    )
    segment_texts = materialize(_with_segment_text(distinct_segments, texts))
    is_skewed = (F.col("uses") > MAX_SEGMENTS_PER_ANCHOR) & F.lit(slack > 0)
    segment_spans = _find_matching_windows(
        segment_texts.filter(~is_skewed), length, slack
    )
    segment_spans = segment_spans.union(
        distinct_segments.filter("copies > 1").select("segment", F.lit(0), "size")
    )
    skewed = segment_texts.filter(is_skewed).select(
        F.col("segment").alias("doc"), "text"
    )
    if not skewed.isEmpty():
        segment_spans = segment_spans.union(
            _merge_spans(_find_repeated_spans(skewed, length, 0)).select(
                "doc", F.inline("removed")
            )
        )
    matches = lookup_join(
        candidates.select("segment", "doc", F.col("start").alias("offset")),
        segment_spans,
        ["segment"],
    )
    return duplicate_spans.union(
        matches.select(
            "doc", F.col("offset") + F.col("start"), F.col("offset") + F.col("end")
        )
    )


@releases_steps
def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once, adding its count (`uses`) and whether their content `varies`."""
    segments = materialize(segments)
    varies = (F.min("content") < F.max("content")).alias("varies")
    anchors = segments.groupBy("anchor").agg(F.count("*").alias("uses"), varies)
    return materialize(salted_join(segments, anchors.filter("uses > 1"), ["anchor"]))


def _extract_segments(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return each segment's anchor and content hashes, its position in the text, and its anchor offset (`lead`)."""
    width = length - slack
    # Polynomial rolling hash. The extra factor lets even an anchor's first byte affect the high bits.
    powers = np.cumprod(np.full(WINDOWS_PER_SCAN + length, GOLDEN_GAMMA))
    inverses = GOLDEN_GAMMA * np.cumprod(
        np.full_like(powers, pow(int(GOLDEN_GAMMA), -1, 2**64))
    )
    positions = np.arange(len(powers), dtype=np.uint64)

    def scan_chunk(text: bytes, offset: int) -> np.ndarray:
        data = text[offset : offset + WINDOWS_PER_SCAN + length - 1]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(np.frombuffer(data, np.uint8) * powers[: len(data)], out=sums[1:])
        hashes = (sums[width:] - sums[:-width]) * inverses[: len(sums) - width]
        minimizers = hashes & np.uint64(0xFFFFFFFF << 32) | positions[: len(hashes)]
        covered = 1
        while covered <= slack:
            step = min(covered, slack + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = find_run_starts(minimizers)
        ends = np.append(starts[1:], len(minimizers)) + (length - 1)
        anchor_starts = minimizers[starts].view(np.int64) & 0xFFFFFFFF
        content_hashes = np.array(
            [
                xxh3_64_intdigest(data[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ],
            np.uint64,
        )
        position_fields = [starts + offset, ends - starts, anchor_starts - starts]
        return np.array(
            [
                hashes[anchor_starts].view(np.int64),
                content_hashes.view(np.int64),
                *position_fields,
            ]
        )

    def segment_batch(column: pa.Array) -> list[pa.Array]:
        scans = [
            [
                scan_chunk(text, offset)
                for offset in range(0, len(text) - length + 1, WINDOWS_PER_SCAN)
            ]
            for text in column.to_pylist()
        ]
        fields = np.concatenate([part for parts in scans for part in parts], axis=1)
        segments = pa.StructArray.from_arrays(list(fields), SEGMENT_TYPE.names).cast(
            SEGMENT_TYPE
        )
        return [
            to_list_array(
                segments, [sum(part.shape[1] for part in parts) for parts in scans]
            )
        ]

    schema = "segments array<struct<anchor: long, content: long, start: int, size: int, lead: int>>"
    eligible_texts = texts.filter(F.octet_length("text") >= length)
    return add_arrow_columns(
        eligible_texts, [F.col("text")], segment_batch, schema, keep=["doc"]
    ).select("doc", F.inline("segments"))


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each segment's `text`. Byte ranges are grouped by document, so a long text is processed only once."""
    # Pack each range into one long, with the start in the upper 32 bits and the size in the lower 32.
    keyed_segments = segments.withColumn(
        "place", F.shiftleft(F.col("start").cast("long"), 32) + F.col("size")
    )
    ranges_by_doc = keyed_segments.groupBy("doc").agg(
        F.collect_list("place").alias("places")
    )

    def slice_text(packed_range: Column) -> Column:
        text = F.substring(
            "text",
            F.shiftright(packed_range, 32) + 1,
            packed_range.bitwiseAND(0xFFFFFFFF),
        )
        return F.struct(packed_range.alias("place"), text.alias("text"))

    slices = texts.join(broadcast_if_small(ranges_by_doc), "doc").select(
        "doc", F.inline(F.transform("places", slice_text))
    )
    join_keys = ["doc", "place"]
    return keyed_segments.join(slices.dropDuplicates(join_keys), join_keys).select(
        "segment", "lead", "uses", "text"
    )


def _find_matching_windows(segments: DataFrame, length: int, slack: int) -> DataFrame:
    """Return the spans (`segment`, `start`, `end`) of the windows shared between distinct segments."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard in _batch_by_anchor(rows):
            anchor_hashes, content_hashes, anchor_offsets, texts = zip(*shard)
            segment_ids, firsts, lasts = _find_repeated_runs(
                texts, anchor_offsets, length, slack
            )
            keys = [
                pa.array(hashes, pa.int64()).take(segment_ids)
                for hashes in (anchor_hashes, content_hashes)
            ]
            spans = [
                pa.array(offsets, pa.int32()) for offsets in (firsts, lasts + length)
            ]
            yield pa.record_batch(
                [*keys, *spans], names=["anchor", "content", "start", "end"]
            )

    return (
        spread(segments.select("segment.*", "lead", "text"), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "anchor long, content long, start int, end int")
        .select(F.struct("anchor", "content").alias("segment"), "start", "end")
    )


def _batch_by_anchor(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Batch rows sorted by anchor into lists of about `SEGMENTS_PER_ARRAY`, keeping each anchor's rows together."""
    shard: list[tuple] = []
    for _, segments in groupby(rows, itemgetter(0)):
        shard.extend(segments)
        if len(shard) >= SEGMENTS_PER_ARRAY:
            yield shard
            shard = []
    if shard:
        yield shard


def _find_repeated_runs(
    texts: Iterable[bytes], anchor_offsets: Iterable[int], length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each run of repeated windows as its segment index and its first and last window offsets in that segment.

    Every window of a segment contains the full anchor, so the anchor's bytes are sorted as a single symbol.
    """
    width = length - slack
    anchor_symbols = {}
    parts = []
    for text, offset in zip(texts, anchor_offsets):
        part = np.frombuffer(
            text[: offset + 1] + text[offset + width :], np.uint8
        ).astype(np.uint16)
        part[offset] = anchor_symbols.setdefault(
            text[offset : offset + width], 256 + len(anchor_symbols)
        )
        parts.append(part)
    symbols = np.concatenate(parts)
    sizes = [len(part) for part in parts]
    offsets = lengths_to_offsets(sizes)
    segment_ids = np.repeat(np.arange(len(parts)), sizes)

    suffixes = build_suffix_array(symbols)
    starts = suffixes[suffixes + slack < offsets[segment_ids[suffixes] + 1]]
    windows = sliding_window_view(symbols, slack + 1)[starts]
    equals_next = (windows[:-1] == windows[1:]).all(axis=1)
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[starts[:-1][equals_next]] = is_repeated[starts[1:][equals_next]] = True

    repeated = np.flatnonzero(is_repeated)
    run_starts = find_run_starts(
        repeated + segment_ids[repeated] - np.arange(len(repeated))
    )
    firsts = repeated[run_starts]
    lasts = repeated[np.roll(run_starts, -1) - 1]
    return (
        segment_ids[firsts],
        firsts - offsets[segment_ids[firsts]],
        lasts - offsets[segment_ids[firsts]],
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, and collect them into a sorted `removed` array for each `doc`."""
    span_window = Window.partitionBy("doc").orderBy("start", "end")
    after_gap = F.col("start") > F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", after_gap)
        .withColumn("run", F.count_if("after_gap").over(span_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    gaps = let(
        data,
        lambda utf8: F.zip_with(
            starts, ends, lambda a, b: F.substring(utf8, a + 1, b - a).cast("string")
        ),
    )
    # Casts between binary and string do not validate UTF-8, so partial characters are preserved.
    return F.array_join(gaps, "").cast("binary")
