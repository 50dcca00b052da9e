"""All addresses, numbers and keys in these tests are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.boosting import fit_trees
from footfall.llm.personal_data import fit_span_model, redact
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

ANNOTATED_SCHEMA = "doc_id long, text string, spans array<struct<start: int, end: int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


def annotated(seed: int) -> tuple[int, str, list[tuple]]:
    """Generate an annotated document in which only the preceding word determines whether a value is PII."""
    rng = random.Random(seed)
    key = f"a1{rng.getrandbits(120):030x}"
    number = str(rng.randrange(10**9, 10**10))
    context_word, value = rng.choice(
        [("token", key), ("commit", key), ("call", number), ("order", number)]
    )
    prefix = f"{generate_text(rng, 8, 'bdfgé')} {context_word} "
    spans = (
        [(len(prefix), len(prefix) + len(value))]
        if context_word in ("token", "call")
        else []
    )
    return seed, f"{prefix}{value} {generate_text(rng, 8)}", spans


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        table(
            spark, ANNOTATED_SCHEMA, [*map(annotated, range(400)), (None, None, None)]
        )
    )


def test_validated_spans_match_reference_patterns(spark, model):
    rng = random.Random(0)
    fragments = [
        *"@@...--  +()\né\U0001f600_0",
        "a",
        "b.c",
        "x@y.z",
        "255",
        "256",
        "1.2.",
        "0000000000001",
        "+1 555",
    ]
    fragments += ["4111 1111 1111 1111", "30569309025904", "0100 22"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(fragments, k=40)) for _ in range(400)],
    ]
    actual = sorted(redact(documents(spark, texts), model).collect())
    certain_spans = [
        [(span.kind, span.start, span.end) for span in row.spans if span.certain]
        for row in actual
    ]
    assert certain_spans == list(map(validated_spans, texts))
    assert {
        kind for spans in certain_spans for kind, *_ in spans
    } == REFERENCE_PATTERNS.keys()
    for row in actual:
        redacted_positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        remaining_text = row.text and "".join(
            char
            for position, char in enumerate(row.text)
            if position not in redacted_positions
        )
        assert (
            row.redacted and re.sub(r"\[[a-z]+\]", "", row.redacted)
        ) == remaining_text


def test_detects_pii_from_context_in_held_out_texts(spark, model):
    held_out = list(map(annotated, range(1000, 1100)))
    actual = sorted(redact(table(spark, ANNOTATED_SCHEMA, held_out), model).collect())
    assert [[(span.start, span.end) for span in row.spans] for row in actual] == [
        spans for *_, spans in held_out
    ]


def test_redact_handles_long_texts_null_keys_duplicates_and_extra_columns(spark, model):
    long_runs = " , ".join(
        ["a" * 200_000, "7" * 200_000, "1 " * 100_000, "999." * 50_000, "a-" * 100_000]
    )
    input_rows = [
        (None, "\ufeff a@b.c"),
        (1, "a@b.c é " * 20_000),
        (1, f"{long_runs} a@b.c"),
        *[(2, "at 10.0.0.1")] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", input_rows)
    )
    actual = sorted(
        redact(docs, model).collect(), key=lambda row: (row.doc_id or 0, row.text)
    )
    assert [row.redacted for row in actual[:2]] == [
        "\ufeff [email]",
        "[email] é " * 20_000,
    ]
    assert [(span.kind, span.start) for span in actual[2].spans if span.certain] == [
        ("email", len(long_runs) + 1)
    ]
    assert [row.redacted for row in actual[3:]] == ["at [ip]"] * 2
    corpus.assert_conflicting_columns_preserved(actual)


def test_untrained_model_redacts_every_candidate(spark):
    untrained_model = fit_span_model(table(spark, ANNOTATED_SCHEMA, []))
    assert (
        redact(documents(spark, ["order 1234567890."]), untrained_model)
        .first()
        .redacted
        == "order [number]."
    )


def test_boosted_tree_sql_captures_feature_interaction(spark):
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)
    logit = F.expr(" + ".join(fit_trees(features[:2000], ["x", "y"], labels[:2000])))
    predictions = (
        table(spark, "x double, y double", features[2000:].tolist())
        .select(logit > 0)
        .collect()
    )
    assert np.mean(np.ravel(predictions) == labels[2000:]) > 0.95
