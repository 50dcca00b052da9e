import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import repeats
from footfall.llm.suffixes import build_suffix_array
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    table,
)


def brute_force_remove_repeats(texts: list[str | None], min_length: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[n : n + min_length]
        for text in encoded_texts
        for n in range(len(text) - min_length + 1)
    )
    results = []
    for text in encoded_texts:
        repeat_mask = bytearray(len(text))
        for n in range(len(text) - min_length + 1):
            if window_counts[text[n : n + min_length]] > 1:
                repeat_mask[n : n + min_length] = b"x" * min_length
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], deduplicated)
        )
    return results


def run_repeat_removal(spark, texts: list[str | None], min_length: int) -> list[tuple]:
    results = sorted(
        repeats.remove_repeats(documents(spark, texts), min_length)
        .drop("text")
        .collect()
    )
    return [(list(map(tuple, row.removed)), row.kept) for row in results]


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda n: symbols[n:]
    )


def test_removes_400_byte_repeats_and_keeps_399_byte_repeats(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, above_threshold = (
        generate_text(rng, 100, "abcdefgh")[:size] for size in (400, 399, 450)
    )
    original = generate_text(rng, 900)
    long_text = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            at_threshold,
            f"1{below_threshold}2",
            f"3{below_threshold}4",
            f"{above_threshold}|{above_threshold}",
        ],
        *[replace_random_words(rng, original, 8) for _ in range(6)],
        *[long_text, long_text[30_000:36_000], "z" * 400, "y" * 401, "ab" * 700],
        *[
            f"é{above_threshold}é",
            f"ũ{above_threshold}è",
            below_threshold[:200],
            below_threshold[200:] + "2",
        ],
    ]
    assert run_repeat_removal(spark, texts, 400) == brute_force_remove_repeats(
        texts, 400
    )


@pytest.mark.parametrize("length", [1, 15])
def test_skewed_anchors_and_chunked_scans_match_brute_force(
    spark, monkeypatch, large_corpus_plans, length
):
    for name, value in {
        "WINDOWS_PER_SCAN": 50,
        "SEGMENTS_PER_ARRAY": 20,
        "MAX_SEGMENTS_PER_ANCHOR": 6,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(60)] + [
        "c"
    ]
    assert run_repeat_removal(spark, texts, length) == brute_force_remove_repeats(
        texts, length
    )


def test_remove_repeats_handles_null_keys_duplicates_and_extra_columns(spark):
    input_rows = [
        (None, "-abcdef+"),
        (1, "abcdef!"),
        (1, "uvwxyz"),
        (2, "012345"),
        (2, "012345"),
    ]
    docs = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows)
    )
    actual = (
        repeats.remove_repeats(docs.withColumn("kept", docs.doc_id), 6)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.kept for row in actual] == [b"-+", b"!", b"uvwxyz", b"", b""]
    corpus.assert_conflicting_columns_preserved(actual)
