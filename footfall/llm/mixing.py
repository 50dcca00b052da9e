"""Mixes sources to target weights using hash-based sampling, without sorting or shuffling the documents.

Each document's key is hashed into the `draw` column. A source is included in full as many times as its
target allows, and the remainder is sampled by keeping documents whose hash is below a threshold. The
threshold is found with size histograms over the leading hash bits, refining only the bucket that contains
it on each pass. All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.columns import unpack_rows
from footfall.operators.skew import broadcast_if_small, lookup_join
from footfall.scratch import materialize, releases_steps

DRAW_BITS = 60
BITS_PER_PASS = 12


@dataclass(frozen=True)
class CorpusMixer:
    """Samples documents by source weight, including each document at most `max_copies` times.

    Null or negative sizes count as 0. A null source is treated as its own source, and sources without a
    positive weight contribute no rows. Rows with the same key (including null) have the same hash, so
    they are sampled or dropped together.
    """

    max_copies: int = 2
    seed: int = 0
    key: str = "doc_id"
    source: str = "source"
    size: str = "size"

    @releases_steps
    def plan(
        self, docs: DataFrame, weights: DataFrame, budgets: Sequence[float]
    ) -> DataFrame:
        """Compute `source_size`, `target` and sampling parameters per source and `budget` (a multiple of corpus size).

        `weights` has a `weight` for each source. The budget is allocated by weight; targets are capped at
        `max_copies` times the source size, and the excess is redistributed. The sampling parameters are the
        number of full `passes` and a hash `threshold`, which meet the target to within half a document.
        """
        hashed_docs = materialize(
            docs.select(
                self._source, self._draw.alias("draw"), self._size.alias("size")
            )
        )
        source_weights = weights.groupBy(self._source).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = materialize(
            hashed_docs.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "source", "left")
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        total = sources.select(F.zeroifnull(F.sum("source_size"))).first()[0]
        rates = [
            F.struct(
                F.lit(float(budget)).alias("budget"),
                F.lit(self._rate(sources, budget * total)).alias("rate"),
            )
            for budget in dict.fromkeys(budgets)
        ]
        target = F.least(
            F.col("rate") * F.col("weight"), self.max_copies * F.col("source_size")
        )
        passes = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
        targets = sources.select("*", F.inline(F.array(*rates))).select(
            "source",
            "budget",
            "source_size",
            target.alias("target"),
            passes.alias("passes"),
        )
        remainder = (F.col("target") - F.col("passes") * F.col("source_size")).alias(
            "lacking"
        )
        thresholds = _find_sampling_thresholds(
            hashed_docs,
            targets.select("source", "budget", remainder).filter("lacking > 0"),
        )
        return targets.join(thresholds, ["source", "budget"], "left").select(
            F.col("source.name").alias("source"),
            *targets.columns[1:],
            F.zeroifnull("threshold").alias("threshold")
        )

    def assign(self, docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
        """Add `copies`, `source_size` and `target` columns for the given budget of a plan.

        Existing columns are preserved unless they share a name with an added column.
        """
        new_columns = {
            name: F.col(name) for name in ("source_size", "target", "copies")
        }
        return unpack_rows(self._with_copies(docs, plan, budget), new_columns)

    def mix(self, docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
        """Return each row, with all its columns, as many times as the plan specifies for the given budget."""
        copies = F.explode(F.array_repeat("row", "copies")).alias("row")
        return self._with_copies(docs, plan, budget).select(copies).select("row.*")

    def _with_copies(
        self, docs: DataFrame, plan: DataFrame, budget: float
    ) -> DataFrame:
        budget_plan = plan.filter(F.col("budget") == budget).withColumn(
            "source", F.struct(F.col("source").alias("name"))
        )
        rows = docs.select(
            self._source, self._draw.alias("draw"), F.struct("*").alias("row")
        )
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return rows.join(broadcast_if_small(budget_plan), "source").withColumn(
            "copies", copies.cast("int")
        )

    def _rate(self, sources: DataFrame, budget: float) -> float:
        """Return the size allocated per unit of weight, iteratively capping sources and redistributing the excess."""
        rate = 0.0
        cap = self.max_copies * F.col("source_size")
        while True:
            capped = (rate * F.col("weight") >= cap).cast("int")
            capped_size, uncapped_weight = sources.select(
                F.sum(cap * capped), F.sum(F.col("weight") * (1 - capped))
            ).first()
            if not uncapped_weight or (budget - capped_size) / uncapped_weight <= rate:
                return rate
            rate = (budget - capped_size) / uncapped_weight

    @property
    def _source(self) -> Column:
        # Wrap the source in a struct to make it a null-safe join key.
        return F.struct(F.col(self.source).alias("name")).alias("source")

    @property
    def _draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), self.key), 64 - DRAW_BITS
        )

    @property
    def _size(self) -> Column:
        return F.greatest(F.col(self.size).cast("long"), F.lit(0))


def _find_sampling_thresholds(hashed_docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash threshold at which the cumulative size is closest to `lacking`.

    Each pass narrows the search to a longer hash `prefix`. A search ends at a bucket with a single hash
    value, which is included if that brings the cumulative size closer to the target.
    """
    search_keys = ["source", "budget", "lacking"]
    searches = searches.withColumn("prefix", F.lit(0).cast("long"))
    thresholds = None
    for shift in reversed(range(0, DRAW_BITS, BITS_PER_PASS)):
        preceding_size = F.sum("size").over(
            Window.partitionBy(*search_keys).orderBy("bucket")
        ) - F.col("size")
        prefixed_docs = hashed_docs.withColumn(
            "prefix", F.shiftright("draw", shift + BITS_PER_PASS)
        )
        boundaries = materialize(
            lookup_join(prefixed_docs, searches, ["source", "prefix"])
            .groupBy(*search_keys, F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("first"),
                F.max("draw").alias("last"),
            )
            .withColumn("rest", F.col("lacking") - preceding_size)
            .filter("rest > 0 AND rest <= size")
        )
        threshold = F.col("first") + (2 * F.col("rest") >= F.col("size")).cast("long")
        resolved = boundaries.filter("first = last").select(
            "source", "budget", threshold.alias("threshold")
        )
        thresholds = resolved if thresholds is None else thresholds.union(resolved)
        searches = (
            boundaries.filter("first < last")
            .select("source", "budget", "rest", "bucket")
            .toDF(*search_keys, "prefix")
        )
        if searches.isEmpty():
            break
    return thresholds
