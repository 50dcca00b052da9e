"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its letter
vectors, each rotated by its position. A text's profile is the sum over its n-grams, and a language's
prototype is the sum over its texts. All sums are integers, so results do not depend on partitioning.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import GOLDEN_GAMMA, encode_letters, splitmix64, slice_by_size
from footfall.llm.batches import ROW_BYTES, SLICE_BYTES, add_arrow_columns, map_batches
from footfall.llm.columns import to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
GRAMS_PER_PRODUCT = 512


@dataclass(frozen=True)
class TextProfiler:
    """Builds n-gram profiles of texts.

    `dimensions` must be a multiple of 64. Cosine similarities have noise of about 1 / sqrt(`dimensions`).
    """

    dimensions: int = 2048
    gram_length: int = 3

    def profiles(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        group_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the profile of each text from `encode_letters`, summed by `group_ids` if given."""
        group_ids = np.arange(len(offsets) - 1) if group_ids is None else group_ids
        sums = np.zeros((group_ids.max() + 1, self.dimensions))
        alphabet = np.flatnonzero(np.bincount(codes))
        code_to_index = np.zeros(alphabet[-1] + 1, np.int64)
        code_to_index[alphabet] = np.arange(len(alphabet))
        letters = code_to_index.take(
            np.append(codes, np.zeros(self.gram_length - 1, codes.dtype))
        )
        ngrams = letters[: len(codes)]
        for shift in range(1, self.gram_length):
            ngrams = ngrams * len(alphabet) + letters[shift : shift + len(codes)]

        # Pre-aggregate counts by (n-gram, group) so that one matrix product covers all occurrences.
        keys = ngrams * len(sums) + np.repeat(group_ids, np.diff(offsets))
        invalid_starts = np.maximum(
            offsets[1:, None] - np.arange(1, self.gram_length), offsets[:-1, None]
        )
        keys, counts = np.unique(
            np.delete(keys, invalid_starts.ravel()), return_counts=True
        )
        ngrams, rows = np.divmod(keys, len(sums))
        columns, ngrams = pd.factorize(ngrams)
        rotated = [
            np.roll(self.letter_vectors(alphabet), shift, axis=1)
            for shift in reversed(range(self.gram_length))
        ]
        for start in range(0, len(ngrams), GRAMS_PER_PRODUCT):
            letter_ids = np.unravel_index(
                ngrams[start : start + GRAMS_PER_PRODUCT],
                [len(alphabet)] * self.gram_length,
            )
            ngram_vectors = rotated[0][letter_ids[0]]
            for vectors, ids in zip(rotated[1:], letter_ids[1:]):
                ngram_vectors *= vectors[ids]
            chunk = slice(
                *np.searchsorted(columns, [start, start + len(ngram_vectors)])
            )
            count_matrix = np.zeros((len(sums), len(ngram_vectors)), np.float32)
            count_matrix[rows[chunk], columns[chunk] - start] = counts[chunk]
            sums += count_matrix @ ngram_vectors.astype(np.float32)
        return sums

    def letter_vectors(self, codes: np.ndarray) -> np.ndarray:
        """Return the vector of each code point, derived from a hash so that it is identical across tasks."""
        counters = codes.astype(np.uint64)[:, None] << 32 | np.arange(
            1, self.dimensions // 64 + 1, dtype=np.uint64
        )
        return (
            np.unpackbits(
                splitmix64(counters * GOLDEN_GAMMA).view(np.uint8), axis=1
            ).view(np.int8)
            * 2
            - 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """Holds the `languages`, sorted by name, and a unit-length prototype for each."""

    profiler: TextProfiler
    languages: Sequence[str]
    prototypes: np.ndarray

    def identify(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[str], np.ndarray]:
        """Return the nearest language and its cosine similarity (clipped at 0) per text from `encode_letters`."""
        if not self.languages:
            return [UNDETERMINED] * (len(offsets) - 1), np.zeros(len(offsets) - 1)
        similarities = (
            _l2_normalize(self.profiler.profiles(codes, offsets)) @ self.prototypes.T
        ).round(9)
        best_matches = zip(similarities.argmax(axis=1), np.diff(offsets) > 1)
        labels = [
            self.languages[index] if has_letter else UNDETERMINED
            for index, has_letter in best_matches
        ]
        return labels, similarities.max(axis=1).clip(0, 1)


def fit_languages(
    docs: DataFrame,
    profiler: TextProfiler = TextProfiler(),
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Fit one prototype per language by summing the profiles of its texts.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Each task pre-aggregates its rows and emits one vector per language, regardless of skew.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(profiler.dimensions, np.int64)
        )
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, SLICE_BYTES
            ):
                labels = batch["language"][rows].dictionary_encode()
                profiles = profiler.profiles(
                    *encode_letters(batch["text"][rows].to_pylist()),
                    labels.indices.to_numpy(),
                )
                for label, profile in zip(labels.dictionary.to_pylist(), profiles):
                    sums[label] += profile.astype(np.int64)
            _check_language_count(len(sums), language)
        if sums:
            yield pa.record_batch({"language": list(sums), "sums": list(sums.values())})

    texts = docs.select(
        F.col(language).cast("string").alias("language"),
        to_utf8_bytes(text).alias("text"),
    )
    prototypes = (
        map_batches(
            texts.where(F.isnotnull("language")),
            sum_profiles,
            "language string, sums array<long>",
        )
        .select("language", F.posexplode("sums"))
        .groupBy("language", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "prototype"
            )
        )
        .where(F.exists("prototype", lambda total: total != 0))
        .orderBy("language")
        .take(MAX_LANGUAGES + 1)
    )
    _check_language_count(len(prototypes), language)
    vectors = np.array([row.prototype for row in prototypes], float).reshape(
        -1, profiler.dimensions
    )
    return LanguageModel(
        profiler, [row.language for row in prototypes], _l2_normalize(vectors)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred` and `score`, the full text's cosine similarity to that language (0 if negative).

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no
    languages. Ties are broken by language name, and duplicate rows get identical results. Columns in `keep`
    (all by default) are preserved unless their name collides with an output column.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        labels, scores = model.identify(*encode_letters(texts.to_pylist()))
        return [pa.array(labels, pa.string()), pa.array(scores)]

    return add_arrow_columns(
        docs,
        [to_utf8_bytes(text)],
        predict_batch,
        "lang_pred string, score double",
        keep,
    )


def _check_language_count(num_languages: int, column: str) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"Column {column} has more than {MAX_LANGUAGES} values, so it does not name languages."
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
