"""Predefined corpus queries. Each takes a session and the directory containing `documents`, `labels` and `embeddings`."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (
    language,
    near_duplicates,
    neighbours,
    pieces,
    repeats,
    toxicity,
)
from footfall.llm.columns import fold, to_utf8_bytes, word_count
from footfall.llm.lattice import PieceSampler
from footfall.llm.mixing import CorpusMixer
from footfall.operators.skew import number_rows
from footfall.scratch import materialize, releases_steps
from footfall.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
# Standard mix: weights are assigned round-robin to sources sorted by name. The budget is 150% of the corpus word count.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates.find_near_duplicates(read_corpus(spark, data_dir))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sampled segmentation of each document and whether it decodes to the original text."""
    return pieces.encode(
        read_corpus(spark, data_dir), load_default_sampler(), keep=["doc_id"]
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the three quarters that are not `held_out`."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold("doc_id", 4) == 2)
    model = language.fit_languages(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model, keep=["doc_id", "held_out"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document as repeats of at least 400 bytes, with a digest of the remaining text."""
    size = F.octet_length(to_utf8_bytes("text")).cast("long")
    return repeats.remove_repeats(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


@releases_steps
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words `taken` from each document in the standard mix, counting all copies."""
    sizes = materialize(
        read_corpus(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    mixed = CorpusMixer().assign(sizes, standard_mix(sizes), MIX_BUDGET)
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of the four fifths that are not `held_out`."""
    held_out = fold("doc_id", 5) == 0
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = toxicity.fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])


@releases_steps
def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
    )


def load_default_sampler(tokenizer_dir: str | None = None) -> PieceSampler:
    """Load `PIECE_MODEL` from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return PieceSampler(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


@releases_steps
def standard_mix(sizes: DataFrame) -> DataFrame:
    """Build the standard mix plan for documents with a `size` column. A null source sorts last."""
    sources = number_rows(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit(list(MIX_WEIGHTS))[(F.col("place") % len(MIX_WEIGHTS)).cast("int")]
    return CorpusMixer().plan(
        sizes, sources.select("source", weight.alias("weight")), [MIX_BUDGET]
    )
