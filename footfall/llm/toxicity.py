"""Scores texts for toxicity using a convolutional network and per-language thresholds.

The language is detected from the text, so a score depends only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import convolution
from footfall.llm.arrays import encode_letters
from footfall.llm.batches import add_arrow_columns, release_memory
from footfall.llm.calibration import Thresholds, calibrate_thresholds, sigmoid
from footfall.llm.columns import to_utf8_bytes
from footfall.llm.language import LanguageModel, TextProfiler, fit_languages
from footfall.operators.skew import broadcast_if_small
from footfall.scratch import materialize, releases_steps

# The language is only used to select a threshold, so low-dimensional profiles are sufficient.
PROFILER = TextProfiler(dimensions=512)


@dataclass(frozen=True)
class ToxicityModel:
    network: convolution.TextCNN
    languages: LanguageModel
    thresholds: Thresholds

    def assess(self, texts: Sequence[bytes]) -> tuple[list[str], np.ndarray]:
        """Return each text's detected language and margin (its logit minus that language's threshold)."""
        codes, offsets = encode_letters(texts)
        detected_languages, _ = self.languages.identify(codes, offsets)
        logits = self.network.logits(convolution.hash_words_to_buckets(codes, offsets))
        return detected_languages, logits - [
            self.thresholds.of(language) for language in detected_languages
        ]


@releases_steps
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_bytes: int = 48 << 20,
    miss_cost: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `key` has a `label` (0 or 1) in `labels`.

    The network is trained on the driver using a deterministic sample of full texts, capped at `max_examples`
    (half per class) and `max_bytes`. The language model and thresholds are fitted on all labelled
    documents, with one false negative costing as much as `miss_cost` false positives.

    Null keys and labels are ignored, and a key with conflicting labels is treated as toxic. Rows with a
    null language are not used to fit the language model. Unless both classes are present, all texts get
    the same score, which is below 0.5 if there are no labels.
    """
    labels_by_key = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label).cast("boolean")).alias("label")
    )
    texts = docs.select(
        F.col(key).alias("key"),
        to_utf8_bytes(text).alias("text"),
        F.col(language).cast("string").alias("lang"),
    )
    labelled = materialize(
        texts.join(broadcast_if_small(labels_by_key.dropna()), "key")
    )
    network = convolution.train(
        *_collect_training_examples(labelled, max_examples, max_bytes)
    )
    release_memory()
    model = ToxicityModel(
        network, fit_languages(labelled, PROFILER), Thresholds(0.0, {})
    )

    def assess_batch(texts: pa.Array) -> list[pa.Array]:
        return list(map(pa.array, model.assess(texts.to_pylist())))

    scored = add_arrow_columns(
        labelled,
        [F.col("text")],
        assess_batch,
        "group string, logit double",
        keep=["label"],
    )
    return replace(model, thresholds=calibrate_thresholds(scored, miss_cost))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `score` (0 to 1, with each language's threshold mapped to 0.5) and `predicted` (1 if `score` >= 0.5).

    Texts are never truncated, and identical texts get identical scores. Texts that are null, empty or have
    no letters are scored as if no convolutional filter activated. The columns in `keep` (all by default)
    are retained, unless their names collide with the new columns.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        scores = sigmoid(model.assess(texts.to_pylist())[1])
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_arrow_columns(
        docs, [to_utf8_bytes(text)], score_batch, "score double, predicted int", keep
    )


def _collect_training_examples(
    labelled: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect a sample as hashed words and labels. Text sizes are collected first to enforce both limits."""
    hashed = labelled.select(F.xxhash64("key", "text").alias("draw"), "label", "text")
    sizes = materialize(
        hashed.select("draw", "label", F.octet_length("text").alias("size")).distinct()
    )
    sampled_hashes = []
    for label in (True, False):
        remaining_bytes = max_bytes // 2
        for row in (
            sizes.filter(F.col("label") == label)
            .orderBy("draw")
            .take(max_examples // 2)
        ):
            if row.size <= remaining_bytes:
                sampled_hashes.append(row.draw)
                remaining_bytes -= row.size
    sample_keys = labelled.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    word_buckets, labels = [], []
    for row in (
        materialize(hashed.join(F.broadcast(sample_keys), "draw").distinct())
        .orderBy("draw")
        .toLocalIterator()
    ):
        word_buckets.extend(
            convolution.hash_words_to_buckets(*encode_letters([row.text]))
        )
        labels.append(row.label)
    return word_buckets, np.array(labels, bool)
