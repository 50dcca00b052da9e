"""A convolutional text classifier in NumPy (based on Kim, EMNLP 2014).

Each word embedding is the sum of the hashed embeddings of the word and its stems. The network applies
convolution filters of several widths, followed by ReLU, max-over-time pooling and a linear output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import GOLDEN_GAMMA, splitmix64
from footfall.llm.calibration import sigmoid

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_LENGTHS = (4, 6)
WORDS_PER_PASS = 1 << 13
# Embedding row 0 is all zeros. Texts are padded with it so that every word starts a window of every width.
PADDING = np.zeros((max(FILTER_WIDTHS) - 1, 1 + len(STEM_LENGTHS)), np.int32)
# Weights are rounded to multiples of this step, so float32 sums are exact and scores do not depend on batching.
QUANTIZATION_STEP = 2.0**-8


def hash_words_to_buckets(codes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return an array per text from `encode_letters`, where each row holds the buckets of a word and its stems."""
    separators = np.flatnonzero(codes == 0)
    word_indices = np.flatnonzero(np.diff(separators) > 1)
    starts = separators[word_indices]
    ends = separators[word_indices + 1]
    positions = np.arange(len(codes)) - np.repeat(
        separators, np.diff(separators, append=len(codes))
    )
    multipliers = splitmix64(
        np.arange(positions.max() + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    prefix_sums = np.cumsum(multipliers.take(positions) * codes)
    feature_ends = [
        ends,
        *(np.minimum(ends, starts + length) for length in STEM_LENGTHS),
    ]
    hashes = np.stack(
        [
            prefix_sums[end] - prefix_sums[starts] + i
            for i, end in enumerate(feature_ends)
        ],
        axis=1,
    )
    buckets = (1 + ((splitmix64(hashes) >> 32) * (NUM_BUCKETS - 1) >> 32)).astype(
        np.int32
    )
    return np.split(buckets, np.searchsorted(starts, offsets[1:-1]))


@dataclass
class TextCNN:
    """Model weights. `filters` has one row per filter, zero-padded beyond that filter's width."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the logit of each full text, given the output of `hash_words_to_buckets`."""
        return self.pool(texts)[0].astype(float) @ self.output + self.intercept

    def pool(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation per text and filter, and the buckets of the selected window."""
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        windows = np.zeros(
            (*pooled.shape, max(FILTER_WIDTHS), PADDING.shape[1]), np.int32
        )
        filter_indices = np.arange(len(self.filters))
        shifts = np.arange(max(FILTER_WIDTHS))
        for row, text in enumerate(texts):
            padded = np.concatenate([text, PADDING])
            for start in range(0, len(text), WORDS_PER_PASS):
                words = padded[start : start + WORDS_PER_PASS + len(PADDING)]
                embedded, count = self.embeddings.take(words.T, axis=0).sum(
                    axis=0
                ), len(words) - len(PADDING)
                feature_maps = (
                    self.filters
                    @ np.hstack([embedded[shift : shift + count] for shift in shifts]).T
                )
                positions = feature_maps.argmax(axis=1)
                maxima = feature_maps[filter_indices, positions] + self.biases
                higher = maxima > pooled[row]
                pooled[row, higher], windows[row, higher] = (
                    maxima[higher],
                    words[positions[higher, None] + shifts],
                )
        return pooled, windows


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    num_steps: int = 1500,
    batch_size: int = 32,
    lr: float = 0.8,
) -> TextCNN:
    """Train on `hash_words_to_buckets` output and boolean labels, using gradient descent on the log loss.

    Unless both classes are present, training is skipped and every text gets the labels' smoothed log odds.
    """
    rng = np.random.default_rng(0)
    network, filter_mask = _init_network(texts, labels, rng)
    if labels.all() or not labels.any():
        network.output[:], network.intercept[:] = 0, np.log(
            (labels.sum() + 1) / ((~labels).sum() + 2)
        )
        num_steps = 0
    for step_size in np.linspace(lr / batch_size, 0, num_steps):
        batch = rng.integers(len(texts), size=batch_size)
        pooled, windows = network.pool([texts[i] for i in batch])
        errors = (
            sigmoid(pooled @ network.output + network.intercept) - labels[batch]
        ) * step_size
        # Gradients flow only through the window selected by max pooling.
        conv_grads = (errors[:, None] * network.output * (pooled > 0)).astype(
            np.float32
        )
        inputs = network.embeddings[windows].sum(axis=3).reshape(*conv_grads.shape, -1)
        input_grads = (conv_grads[:, :, None] * network.filters).reshape(
            *windows.shape[:3], 1, EMBEDDING_DIM
        )
        network.intercept -= errors.sum()
        network.output -= errors @ pooled
        network.biases -= conv_grads.sum(axis=0)
        network.filters -= np.einsum("tf,tfi->fi", conv_grads, inputs) * filter_mask
        np.subtract.at(network.embeddings, windows, input_grads)
        network.embeddings[0] = 0
    for weights in vars(network).values():
        weights /= QUANTIZATION_STEP
        np.round(weights, out=weights)
        weights *= QUANTIZATION_STEP
    return network


def _init_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> tuple[TextCNN, np.ndarray]:
    """Return the initial network and a mask of the `filters` entries within each filter's width.

    Max pooling backpropagates to one window only, so random initialisation seldom finds a rare predictive word
    in a long text. The first embedding dimension is therefore set from each bucket's association with the label.
    """
    doc_counts = np.zeros((2, NUM_BUCKETS))
    for text, label in zip(texts, labels):
        doc_counts[int(label), text.ravel()] += 1
    base_rate = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)
    count = np.maximum(doc_counts.sum(axis=0), 1)
    # Lower bound of the Wilson score interval (z = 3) for each bucket's positive rate.
    rate = doc_counts[1] / count
    lower_bound = (
        rate + 4.5 / count - 3 * np.sqrt(rate * (1 - rate) / count + 2.25 / count**2)
    ) / (1 + 9 / count)
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings[count > 1] = rng.normal(0, 0.01, (np.sum(count > 1), EMBEDDING_DIM))
    embeddings[:, 0] = 2 * np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)

    mask = (
        np.arange(max(FILTER_WIDTHS) * EMBEDDING_DIM)
        < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
    )
    filters = rng.normal(0, 0.3, mask.shape) * mask
    filters[:, ::EMBEDDING_DIM] = 2 * abs(filters[:, ::EMBEDDING_DIM])
    weights = (
        embeddings,
        filters,
        np.zeros(len(filters)),
        np.full(len(filters), 0.3),
        np.full(1, -3),
    )
    return TextCNN(*(array.astype(np.float32) for array in weights)), mask
