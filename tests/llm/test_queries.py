"""Tests for the built-in queries and the pipeline on the sample corpus, edge-case tables and empty tables."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from footfall.llm import queries
from footfall.scratch import materialize
from footfall.sources.tables import table_path
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import table
from tests.llm.test_near_duplicates import brute_force_deduplicate
from tests.llm.test_neighbours import brute_force_knn, recall
from tests.llm.test_repeats import brute_force_remove_repeats

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def column(site_dir: str, table_name: str, column_name: str) -> dict:
    arrow_table = pq.read_table(table_path(site_dir, table_name))
    return dict(
        sorted(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_site):
    texts = list(column(sample_site, "documents", "text").values())
    assert rows(
        queries.near_duplicate_groups(spark, sample_site)
    ) == brute_force_deduplicate(texts)


def test_repeated_passages_match_brute_force(spark, sample_site, tmp_path):
    docs = pq.read_table(table_path(sample_site, "documents")).sort_by("doc_id")[:150]
    pq.write_table(docs, table_path(tmp_path, "documents"))
    texts = docs["text"].to_pylist()
    expected = [
        (
            n,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for n, (text, (spans, deduplicated)) in enumerate(
            zip(texts, brute_force_remove_repeats(texts, 400))
        )
    ]
    assert rows(queries.repeated_passages(spark, tmp_path)) == expected and any(
        row[2] for row in expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample_site):
    labels = column(sample_site, "documents", "lang")
    predictions = queries.predicted_languages(spark, sample_site).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_toxicity_accuracy_on_held_out_documents(spark, sample_site):
    labels = column(sample_site, "labels", "toxic")
    predictions = queries.toxicity_scores(spark, sample_site).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in predictions
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.93
    )


def test_source_mix_respects_budget_weights_and_cap(spark, sample_site):
    texts, sources = (
        column(sample_site, "documents", column_name)
        for column_name in ("text", "source")
    )
    actual = queries.source_mix(spark, sample_site).toPandas()
    assert list(actual["size"]) == [
        len(re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])) for doc_id in actual.doc_id
    ]
    by_source = actual.groupby(actual.doc_id.map(sources))
    assert by_source.target.first().sum() == pytest.approx(1.5 * actual["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
    target_per_weight = by_source.target.first() / np.resize(
        queries.MIX_WEIGHTS, by_source.ngroups
    )
    assert (
        np.isclose(target_per_weight, target_per_weight.max())
        | (by_source.target.first() == 2 * by_source["size"].sum())
    ).all()


def test_nearest_embeddings_recall(spark, sample_site):
    vectors = np.array(list(column(sample_site, "embeddings", "embedding").values()))
    expected = brute_force_knn(vectors, range(0, len(vectors), 100))
    assert recall(rows(queries.nearest_embeddings(spark, sample_site)), expected) >= 0.9


@pytest.fixture(scope="module")
def empty_corpus(sample_site, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(table_path(sample_site, table_name)).empty_table(),
            table_path(corpus_dir, table_name),
        )
    return str(corpus_dir)
