import random
import re

import numpy as np

from footfall.llm import language
from footfall.llm.arrays import encode_letters
from footfall.llm.language import TextProfiler, fit_languages, identify_languages
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, table

# Synthetic languages; the first two differ only in letter order.
SYLLABLES = {
    "up": ["abc", "bcd", "cde"],
    "down": ["cba", "dcb", "edc"],
    "han": ["茶", "水山"],
}


def generate_language_text(lang: str, num_words: int, seed: int = 0) -> str:
    return generate_text(random.Random(seed), num_words, SYLLABLES[lang])


def test_profile_equals_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "GRAMS_PER_PRODUCT", 7)
    profiler = TextProfiler(dimensions=128)
    texts = ["", "a", "Ab, ab!  Éb9c", "12", generate_text(random.Random(0), 30)]
    for text, profile in zip(
        texts, profiler.profiles(*encode_letters([text.encode() for text in texts]))
    ):
        code_points = np.array(
            [ord(letter) for letter in re.sub(r"[\W\d]+", "\0", f" {text.lower()} ")]
        )
        vectors = profiler.letter_vectors(code_points).astype(int)
        trigrams = [
            np.roll(a, 2) * np.roll(b, 1) * c
            for a, b, c in zip(vectors, vectors[1:], vectors[2:])
        ]
        assert profile.tolist() == sum(trigrams, np.zeros(128)).tolist()


def test_identifies_language_of_unseen_edge_case_and_long_texts(spark):
    training_rows = [
        (generate_language_text(lang, 30, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    training_rows += [
        (None, "up"),
        ("123", "digits"),
        (generate_language_text("up", 500), None),
    ]
    model = fit_languages(table(spark, "text string, lang string", training_rows))
    assert model.languages == ["down", "han", "up"]

    cases = [(generate_language_text(lang, 3).upper(), lang) for lang in SYLLABLES] * 2
    cases += [
        (
            generate_language_text("up", 20_000)
            + generate_language_text("down", 60_000),
            "down",
        ),
        (None, "und"),
        ("", "und"),
        ("1 + 2", "und"),
    ]
    docs = corpus.with_conflicting_columns(
        documents(spark, [text for text, _ in cases])
    )
    actual = sorted(
        identify_languages(docs.withColumn("score", docs.doc_id), model)
        .drop("text")
        .collect()
    )
    assert [row.lang_pred for row in actual] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.3 < row.score <= 1
        for row in actual
    )
    assert [row.score for row in actual[:3]] == [row.score for row in actual[3:6]]
    corpus.assert_conflicting_columns_preserved(actual)


def test_handles_tied_scores_and_empty_training_set(spark):
    tied_docs = table(
        spark, "text string, lang string", [("abc", "second"), ("abc", "first")]
    )
    assert (
        rows(identify_languages(tied_docs, fit_languages(tied_docs), keep=[]))
        == [("first", 1.0)] * 2
    )
    assert (
        rows(identify_languages(tied_docs, fit_languages(tied_docs.limit(0)), keep=[]))
        == [("und", 0.0)] * 2
    )
