"""Detecting bots from visitor behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import (
    MINUTE,
    hour_of_day,
    timestamp_literal,
    interval_index,
)
from footfall.functions.web import has_no_referer, request_path
from footfall.models import training
from footfall.operators.decode import access_lines
from footfall.operators.visitors import is_bot_user_agent
from footfall.scratch import materialize, releases_steps
from footfall.sinks.releases import new_release

# Hours before this one, in the site's local time, count as night.
NIGHT_END_HOUR = 6


@releases_steps
def score_robots(
    messages: DataFrame, labels: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Train on the labels reviewed before `cutoff`, and compute a `bot_score` for every visitor.

    A visitor counts as a bot if any of their labels is positive. Writes the `model`, the `scores` and a
    `quality` report on the held-out visitors that were first labelled at or after the cutoff.
    """
    is_training = F.col("reviewed_at") < timestamp_literal(cutoff)
    visitor_labels = labels.groupBy("agent_ip").agg(
        F.bool_or(F.when(is_training, F.col("is_bot"))).alias("train_label"),
        F.bool_or(F.when(~is_training, F.col("is_bot"))).alias("test_label"),
    )
    visitor_features = _build_visitor_features(access_lines(messages))
    feature_cols = [
        name for name in visitor_features.columns if name not in ("agent_ip", "hits")
    ]
    visitors = materialize(visitor_features.join(visitor_labels, "agent_ip", "left"))
    with new_release(messages.sparkSession, output) as release:
        training.train_scorer(
            visitors, "agent_ip", feature_cols, "train_label", release.location("model")
        )
        scores = release.write(
            "scores", training.score(visitors, release.location("model"), "bot_score")
        )
        held_out = scores.filter(F.isnull("train_label"))
        release.report(
            "quality", training.evaluate_auc(held_out, "bot_score", "test_label")
        )
    return scores.select("agent_ip", "hits", "train_label", "bot_score")


def rescore_robots(messages: DataFrame, model: str, output: str) -> DataFrame:
    """Write `scores` for the visitors in another log, using the `model` directory saved by `score_robots`."""
    scores = training.score(
        _build_visitor_features(access_lines(messages)), model, "bot_score"
    )
    with new_release(messages.sparkSession, output) as release:
        return release.write("scores", scores).select("agent_ip", "hits", "bot_score")


def _build_visitor_features(lines: DataFrame) -> DataFrame:
    """Compute each visitor's request volume and rate, and the share of their requests matching each bot signal."""
    signals = {
        "without_referer": has_no_referer(F.col("referer")),
        "failed": F.col("status") >= 400,
        "at_night": hour_of_day("ts") < NIGHT_END_HOUR,
        "declared": is_bot_user_agent(F.col("browser")),
        "on_index_page": request_path(F.col("request")).endswith("/"),
    }
    hits = F.sum("requests")
    return (
        lines.groupBy("agent_ip", interval_index("ts", MINUTE))
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(condition).alias(name) for name, condition in signals.items()],
        )
        .groupBy("agent_ip")
        .agg(
            hits.alias("hits"),
            F.log(hits).alias("volume"),
            F.log(hits / F.count("*")).alias("usual_pace"),
            F.log(F.max("requests")).alias("top_pace"),
            *[(F.sum(name) / hits).alias(name) for name in signals],
        )
    )
