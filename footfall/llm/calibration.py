"""Per-group calibration of a classifier's decision thresholds, using all labelled rows."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bin width of the logit histogram, and the number of bins on each side of 0.
BIN_WIDTH = 0.125
NUM_BINS = 128
MIN_EXAMPLES = 10


@dataclass(frozen=True)
class Thresholds:
    """Minimum logit for a positive prediction in each group, with `pooled` as the fallback."""

    pooled: float
    by_group: Mapping[str, float]

    def of(self, group: str) -> float:
        return self.by_group.get(group, self.pooled)


def calibrate_thresholds(
    scored_df: DataFrame, false_negative_cost: float = 1.0
) -> Thresholds:
    """Return minimum-cost thresholds for rows with a low-cardinality `group`, a `logit` and a boolean `label`.

    A false positive costs 1 and a false negative costs `false_negative_cost`. Ties go to the threshold closest
    to 0, the classifier's default. A group needs at least `MIN_EXAMPLES` of each label to get its own threshold.
    """
    bin_expr = (
        F.greatest(
            F.least(F.floor(F.col("logit") / BIN_WIDTH), F.lit(NUM_BINS - 1)),
            F.lit(-NUM_BINS),
        )
        + NUM_BINS
    )
    histograms: dict[str, np.ndarray] = {}
    for group, label, bin_idx, count in (
        scored_df.groupBy("group", "label", bin_expr).count().collect()
    ):
        histograms.setdefault(group, np.zeros((2, 2 * NUM_BINS)))[
            int(label), bin_idx
        ] = count

    def find_best_threshold(histogram: np.ndarray) -> float:
        true_negatives, false_negatives = histogram.cumsum(axis=1)[:, :-1]
        candidates = np.arange(1 - NUM_BINS, NUM_BINS) * BIN_WIDTH
        return float(
            candidates[
                np.lexsort(
                    [
                        abs(candidates),
                        false_negative_cost * false_negatives - true_negatives,
                    ]
                )[0]
            ]
        )

    eligible_histograms = {
        group: counts
        for group, counts in histograms.items()
        if counts.sum(axis=1).min() >= MIN_EXAMPLES
    }
    pooled_threshold = find_best_threshold(
        sum(histograms.values(), np.zeros((2, 2 * NUM_BINS)))
    )
    return Thresholds(
        pooled_threshold,
        {
            group: find_best_threshold(counts)
            for group, counts in eligible_histograms.items()
        },
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
