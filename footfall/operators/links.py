"""Graph metrics over the internal links that visitors follow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.web import extract_site_path
from footfall.operators import graph
from footfall.operators.decode import filter_page_requests


def followed_links(lines: DataFrame, site: str) -> DataFrame:
    """Count requests per referrer path on `site` (`source`) and requested path (`target`), excluding self-links."""
    return (
        filter_page_requests(lines)
        .groupBy(
            extract_site_path(F.col("referer"), site).alias("source"),
            F.col("path").alias("target"),
        )
        .agg(F.count("*").alias("weight"))
        .filter(F.col("source") != F.col("target"))
    )


def page_rank(
    lines: DataFrame, site: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each path, weighting links by request count. The scores sum to 1."""
    scores = graph.page_rank(
        followed_links(lines, site),
        unused_id="",
        iterations=iterations,
        damping=damping,
    )
    return scores.withColumnRenamed("node", "path")


def click_depth(lines: DataFrame, site: str, home_path: str = "/") -> DataFrame:
    """Compute the minimum number of clicks from the home page to each path, or null if it is unreachable."""
    return graph.hop_distances(
        followed_links(lines, site), home_path
    ).withColumnRenamed("node", "path")
