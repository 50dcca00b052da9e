"""Predicting which visitors will return."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models import training
from footfall.operators.decode import access_lines
from footfall.operators.traffic import visitor_hits
from footfall.scratch import materialize, releases_steps
from footfall.sinks.releases import new_release

WEEK = timedelta(days=7)
FEATURES = (
    "active_days",
    "volume",
    "days_away",
    "earlier_day_share",
    "earlier_week_share",
)


@releases_steps
def predict_returns(
    messages: DataFrame, first_day: date, cutoff: date, output: str
) -> DataFrame:
    """Predict the probability that each visitor active in the week before `cutoff` returns the following week.

    The model is trained on features and labels as of one week earlier, so it uses only the lines from
    `first_day` (the start of the log) up to the cutoff. Writes the `model`, the `scores`, and a `quality`
    report based on the `returned` labels observed in the log so far.
    """
    if cutoff - first_day < 2 * WEEK:
        raise ValueError(
            "Learning who returns takes at least two weeks of log before the cutoff."
        )
    lines = access_lines(messages).filter(
        (F.col("day") >= first_day) & (F.col("day") < cutoff + WEEK)
    )
    visitor_days = materialize(visitor_hits(lines, "day"))
    examples = materialize(
        _build_features_as_of(visitor_days, first_day, cutoff - WEEK)
    )
    with new_release(messages.sparkSession, output) as release:
        training.train_scorer(
            examples, "agent_ip", FEATURES, "returned", release.location("model")
        )
        visitor_features = _build_features_as_of(visitor_days, first_day, cutoff)
        scores = release.write(
            "scores",
            training.score(visitor_features, release.location("model"), "return_score"),
        )
        release.report(
            "quality", training.evaluate_auc(scores, "return_score", "returned")
        )
    return scores.select("agent_ip", "active_days", "return_score", "returned")


def _build_features_as_of(
    visitor_days: DataFrame, first_day: date, cutoff: date
) -> DataFrame:
    """Build the `FEATURES` and the `returned` label for visitors active in the week before `cutoff`."""
    days_ago = F.datediff(F.lit(cutoff), "day")
    in_last_week = days_ago.between(1, 7)
    is_earlier = days_ago > 7
    # Normalize earlier activity by the length of the history so it is comparable between training and scoring.
    history_days = max((cutoff - WEEK - first_day).days, 1)
    earlier_active_weeks = F.size(
        F.collect_set(F.when(is_earlier, F.ceil(days_ago / 7)))
    )
    return (
        visitor_days.groupBy("agent_ip")
        .agg(
            F.count_if(in_last_week).alias("active_days"),
            F.log(F.sum(F.when(in_last_week, F.col("hits")))).alias("volume"),
            F.min(F.when(in_last_week, days_ago)).alias("days_away"),
            (F.count_if(is_earlier) / history_days).alias("earlier_day_share"),
            (earlier_active_weeks * 7 / history_days).alias("earlier_week_share"),
            F.bool_or(days_ago.between(-6, 0)).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )
