"""Reports on lines of comma-separated tokens."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches, tokens
from footfall.sources.tables import read_table


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of occurrences of each token."""
    return tokens.token_counts(read_table(spark, data_dir, "token_lines"))


def token_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the most frequent tokens using a fixed number of counters."""
    return sketches.find_heavy_hitters(
        tokens.explode_tokens(read_table(spark, data_dir, "token_lines")), share
    )


def token_cooccurrence(
    spark: SparkSession, data_dir: str, min_lines: int = 3
) -> DataFrame:
    """Find token pairs that co-occur in a line, and score their frequency relative to chance."""
    return tokens.cooccurrence(read_table(spark, data_dir, "token_lines"), min_lines)
