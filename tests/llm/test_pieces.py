import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from footfall.llm import lattice, pieces
from footfall.llm.queries import PIECE_MODEL, load_default_sampler
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table


@pytest.fixture(scope="module")
def sampler():
    return load_default_sampler()


def generate_seeds(count: int) -> np.ndarray:
    return np.random.default_rng(0).integers(2**64, size=count, dtype=np.uint64)


@settings(deadline=None)
@given(st.lists(st.binary() | st.text().map(str.encode), min_size=1))
def test_arbitrary_bytes_round_trip(sampler, texts):
    assert sampler.decode(sampler.encode(texts, generate_seeds(len(texts)))) == texts


def test_encoding_is_compatible_with_sentencepiece_decoder(sampler):
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "  two  spaces ",
        "<s> <0x41>",
        "茶\U00010348\r\n",
        "x" * 3000,
    ]
    assert (
        processor.decode(
            sampler.encode(
                [text.encode() for text in texts], generate_seeds(len(texts))
            ).to_pylist()
        )
        == texts
    )


def test_sampled_segmentations_match_exact_distribution(sampler):
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(sampler.spellings.to_pylist())
    }

    def enumerate_segmentations(text: bytes) -> list[tuple]:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[prefix], *rest)
                for prefix in prefixes
                for rest in enumerate_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    weights = {
        path: math.exp(sampler.log_weights[list(path)].sum())
        for path in enumerate_segmentations(b" there in")
    }
    sample_counts = Counter(
        map(
            tuple,
            sampler.encode(
                [b"there in"] * 100_000, generate_seeds(100_000)
            ).to_pylist(),
        )
    )
    assert len(sample_counts) > 20 and sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        expected = 100_000 * weight / sum(weights.values())
        assert abs(sample_counts[path] - expected) <= 5 * math.sqrt(expected) + 2


def test_segmentation_is_independent_of_batching(sampler, monkeypatch):
    texts = [
        generate_text(random.Random(n), 300).encode() + b"=" * 700 for n in range(5)
    ]
    batched_ids = sampler.encode(texts, generate_seeds(5)).to_pylist()
    monkeypatch.setattr(lattice, "BYTES_PER_LATTICE", 600)
    assert [
        sampler.encode([text], generate_seeds(5)[n : n + 1])[0].as_py()
        for n, text in enumerate(texts)
    ] == batched_ids


def test_dataframe_with_edge_case_and_long_texts_round_trips(spark, sampler):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 400_000)]
    encoded = pieces.encode(
        corpus.with_conflicting_columns(documents(spark, texts)), sampler
    )
    actual = sorted(pieces.decode(encoded.drop("text"), sampler).collect())
    assert [row.text for row in actual] == texts
    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in actual
    )
    assert [row.piece_ids for row in actual[:2]] == [None, []]
    corpus.assert_conflicting_columns_preserved(actual)


def test_sampling_is_deterministic_per_key_and_seed(spark, sampler):
    text = generate_text(random.Random(0), 200)
    docs = table(
        spark,
        "doc_id long, text string",
        [(None, text), (1, text), (1, text), (2, text)],
    )
    baseline = rows(pieces.encode(docs, sampler, keep=["doc_id"]))
    assert baseline[0][1] != baseline[1][1] == baseline[2][1] != baseline[3][1]
    assert rows(pieces.encode(docs.coalesce(1), sampler, keep=["doc_id"])) == baseline
    assert rows(pieces.encode(docs, sampler, seed=1, keep=["doc_id"])) != baseline
