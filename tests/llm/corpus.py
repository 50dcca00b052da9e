"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "A",
    "\x00",
    "\U0001f600",
    "É é é",
    "a b\x1cc",
    "\ufeff▁",
]

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "doc",
    "row",
    "node",
    "group",
    "bucket",
    "count",
    "draw",
    "label",
    "term",
    "c0",
    "c1",
    "a.b",
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly selected words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Sequence[tuple]
) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
