"""All insults and languages in these tests are synthetic."""

import random

import numpy as np
import pytest

from footfall.llm import convolution, toxicity
from footfall.llm.arrays import encode_letters
from footfall.llm.calibration import calibrate_thresholds
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

VOCABULARY = {
    lang: generate_text(random.Random(0), 150, alphabet).split()
    for lang, alphabet in [("x", "abcde"), ("y", "rstuv")]
}
INSULTS = {"x": ["blaggard", "cabbagehead"], "y": ["rustwurst", "sturtz"]}


def example(seed: int, is_toxic: bool, num_words: int = 60) -> tuple[str, str]:
    rng = random.Random(seed)
    lang = rng.choice("xy")
    words = rng.choices(VOCABULARY[lang], k=num_words) + rng.choices(
        INSULTS[lang], k=is_toxic
    )
    return " ".join(rng.sample(words, len(words))), lang


def make_labelled_tables(spark):
    docs = [(n, *example(n, n % 5 == 0)) for n in range(400)] + [
        (400, None, None),
        (None, "", "x"),
        (401, "", None),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(402)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (999, 1),
    ]
    docs = table(spark, "doc_id long, text string, lang string", docs + docs[:3])
    return corpus.with_conflicting_columns(docs), table(
        spark, "doc_id long, toxic int", labels
    )


def compute_word_buckets(texts: list[str]) -> list[np.ndarray]:
    return convolution.hash_words_to_buckets(
        *encode_letters([text.encode() for text in texts])
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_tables(spark))


def test_classifies_held_out_texts(spark, model):
    texts = [example(1000 + n, n % 2 == 1)[0] for n in range(100)]
    assert rows(
        score_toxicity(documents(spark, texts), model).select("doc_id", "predicted")
    ) == [(n, n % 2) for n in range(100)]
    assert model.thresholds.by_group.keys() == {"x", "y"}


def test_scores_edge_cases_duplicates_and_long_text_with_trailing_insult(spark, model):
    non_toxic_text = example(0, False, 200_000)[0]
    texts = [
        non_toxic_text,
        f"{non_toxic_text} STURTZ!",
        *EDGE_CASE_TEXTS,
        example(7, True)[0],
        example(7, True)[0],
    ]
    actual = sorted(
        score_toxicity(corpus.with_conflicting_columns(documents(spark, texts)), model)
        .drop("text")
        .collect()
    )
    assert [row.predicted for row in actual] == [
        0,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
        1,
        1,
    ]
    assert (
        actual[2].score == actual[3].score > 0
        and actual[-1].score == actual[-2].score <= 1
    )
    corpus.assert_conflicting_columns_preserved(actual)


def test_predicts_non_toxic_without_training_labels(spark):
    docs, labels = make_labelled_tables(spark)
    assert (
        score_toxicity(docs, fit_toxicity(docs, labels.limit(0)), keep=[])
        .distinct()
        .first()
        .predicted
        == 0
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    labelled_docs = table(
        spark,
        "key long, text binary, label boolean",
        [(n, b"ab " * 10, n < 50) for n in range(300)],
    )
    assert (
        sorted(toxicity._collect_training_examples(labelled_docs, 20, 10**6)[1])
        == [False] * 10 + [True] * 10
    )
    assert (
        sorted(toxicity._collect_training_examples(labelled_docs, 20, 200)[1])
        == [False] * 3 + [True] * 3
    )


def test_convolution_learns_word_order_and_is_independent_of_chunk_size(monkeypatch):
    def make_text(n: int) -> str:
        return " ".join(
            [
                example(n, False, 6)[0],
                "you turnip" if n % 2 else "turnip you",
                example(-n, False, 6)[0],
            ]
        )

    network = convolution.train(
        compute_word_buckets([make_text(n) for n in range(600)]),
        np.arange(600) % 2 == 1,
    )
    held_out = compute_word_buckets([make_text(n) for n in range(600, 700)])
    logits = network.logits(held_out)
    assert np.mean((logits > 0) == (np.arange(100) % 2 == 1)) > 0.95
    monkeypatch.setattr(convolution, "WORDS_PER_PASS", 7)
    assert network.logits(held_out).tolist() == logits.tolist()


def test_calibrates_threshold_per_group_with_enough_examples(spark):
    scored_rows = [
        ("high", 2.0, False),
        ("high", 4.0, True),
        ("low", -99.0, False),
        ("low", -3.0, True),
    ] * 10
    scored_rows += [("rare", 1.0, False), ("rare", 99.0, True)]
    thresholds = calibrate_thresholds(
        table(spark, "group string, logit double, label boolean", scored_rows)
    )
    assert [thresholds.of(group) for group in ("high", "low", "rare", "unknown")] == [
        2.125,
        -3.0,
        2.125,
        2.125,
    ]
