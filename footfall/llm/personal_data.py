"""Detects and redacts personal data (PII). Inference uses only built-in Spark functions.

Validated e-mail addresses, IP addresses, card and phone numbers are always detected. Boosted trees score
the lower-confidence candidates from `spans`, which are then filtered by a calibrated threshold per kind.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.boosting import fit_trees
from footfall.llm.calibration import Thresholds, calibrate_thresholds
from footfall.llm.columns import unpack_rows, pack_documents, let
from footfall.llm.spans import (
    SPAN_KINDS,
    LOOSE_DETECTORS,
    find_candidate_spans,
    features,
)
from footfall.operators.skew import broadcast_if_small
from footfall.scratch import materialize, releases_steps

UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as SQL expressions over the `spans.features` columns, with a logit threshold per span kind."""

    trees: Sequence[str]
    thresholds: Thresholds

    @property
    def margin(self) -> Column:
        threshold = F.coalesce(
            *[
                F.when(
                    F.col("kind") == detector.kind, self.thresholds.of(detector.kind)
                )
                for detector in LOOSE_DETECTORS
            ]
        )
        return F.expr(" + ".join(self.trees)) - threshold


@releases_steps
def fit_span_model(
    annotated: DataFrame,
    max_examples: int = 50_000,
    miss_cost: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    spans: str = "spans",
) -> SpanModel:
    """Train on texts whose `spans` (`start` and `end` in code points; null for none) annotate all personal data.

    A candidate is positive if it overlaps an annotated span. The trees are fitted on the driver using at
    most `max_examples` candidates from two thirds of the texts. The thresholds are calibrated on all
    candidates from the remaining third, with a false negative costing as much as `miss_cost` false
    positives. A model trained without examples redacts every candidate.
    """
    texts = pack_documents(annotated, key, text).select(
        "doc", "text", F.col("row")[spans].alias("marked")
    )
    overlaps = F.exists(
        "marked",
        lambda span: (span["start"] < F.col("end")) & (F.col("start") < span["end"]),
    )
    feature_cols = features()
    examples = materialize(
        find_candidate_spans(texts.drop("marked"))
        .filter("NOT certain")
        .join(texts.drop("text"), "doc")
        .withColumns(
            {
                "label": overlaps.eqNullSafe(True),
                "held_out": F.xxhash64("doc") % 3 == 0,
                **feature_cols,
            }
        )
    )
    sample = (
        examples.filter("NOT held_out")
        .orderBy(F.xxhash64("doc", "kind", "start"))
        .limit(max_examples)
    )
    train = np.array(sample.select("label", *feature_cols).collect(), float).reshape(
        -1, 1 + len(feature_cols)
    )
    model = SpanModel(
        fit_trees(train[:, 1:], list(feature_cols), train[:, 0]), Thresholds(0.0, {})
    )
    scored = examples.filter("held_out").select(
        F.col("kind").alias("group"), model.margin.alias("logit"), "label"
    )
    return replace(model, thresholds=calibrate_thresholds(scored, miss_cost))


@releases_steps
def redact(
    docs: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add the detected personal data `spans`, and `redacted`, the text with each span replaced by its kind.

    A span has a `start`, an `end` (code points, end exclusive), a `kind`, a `score` from 0.5 to 1, and is
    `certain` if it was validated. Spans are sorted by start, then by kind in `spans.SPAN_KINDS` order.
    Validated spans may overlap; any other span is dropped if it is contained in another. Long texts are not
    truncated. Null and empty texts have no spans and are unchanged, duplicate rows get identical results, and
    keys may be null or non-unique. Existing columns are preserved unless they share a name with an added column.
    """
    texts = pack_documents(docs, key, text)
    rank = F.array_position(F.lit(SPAN_KINDS), F.col("kind")).alias("rank")
    span_window = Window.partitionBy("doc").orderBy("start", F.desc("end"), rank)
    span = F.struct("start", "end", "kind", "score", "certain").alias("span")
    score = (
        F.when(F.col("certain"), 1.0)
        .otherwise(1 / (1 + F.exp(-model.margin)))
        .alias("score")
    )
    candidates = find_candidate_spans(texts.drop("row")).withColumns(features())
    spans_by_doc = (
        # Materialize to block predicate pushdown, which would inline the feature expressions at every tree node.
        materialize(candidates.select("doc", "start", "end", "kind", score, "certain"))
        .filter("score >= 0.5")
        .withColumn(
            "covered_to",
            F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("certain") | (F.col("end") > F.zeroifnull("covered_to")))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", rank, span)))["span"].alias(
                "spans"
            )
        )
    )
    redacted = F.when(F.isnull("spans"), F.col("text")).otherwise(
        _redact_spans(F.col("text"), F.col("spans"))
    )
    new_columns = {"spans": F.coalesce("spans", F.array()), "redacted": redacted}
    return unpack_rows(
        texts.join(broadcast_if_small(spans_by_doc), "doc", "left"), new_columns
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[kind]`. The text is sliced as fixed-width UTF-32, so offsets need no scan."""
    # Starts and ends are sorted independently, so the gap between overlapping spans is empty.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    gap_ends = F.array_append(spans["start"], F.length(text).cast("long"))

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # Decoding strips one leading BOM, so prepend one to preserve any BOM in the text itself.
        return F.decode(
            F.concat(
                F.lit(UTF32_BOM), F.substring(utf32, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    gaps = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.zip_with(
            gap_starts, gap_ends, lambda a, b: decode_slice(utf32, a, b)
        ),
    )
    tags = F.transform(
        spans["kind"], lambda kind: F.concat(F.lit("["), kind, F.lit("]"))
    )
    return F.array_join(
        F.zip_with(gaps, tags, lambda gap, tag: F.concat_ws("", gap, tag)), ""
    )
