"""Forecasting the forum's hourly views."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.clock import (
    HOUR,
    to_utc_date,
    hour_of_day,
    interval_start,
    start_of_day,
    add_seconds,
)
from footfall.operators.decode import forum_events, is_view
from footfall.scratch import materialize, releases_steps
from footfall.sinks.releases import new_release


@releases_steps
def forecast_views(
    messages: DataFrame, first_day: date, cutoff: date, output: str, days: int = 7
) -> DataFrame:
    """Forecast hourly views per channel for `days` days starting at `cutoff`.

    The model is trained on data from `first_day` up to the cutoff. It multiplies a weekday factor, shared by
    all channels, by the channel's median for that hour of the day, which makes it robust to one-off traffic
    spikes. Writes the `forecast` and a `quality` report with the mean absolute error of the forecast and of
    a baseline that always predicts the channel's mean.
    """
    if cutoff - first_day < timedelta(days=7):
        raise ValueError("Weekday factors take at least a week of training days.")
    total_days = (cutoff - first_day).days + days
    in_date_range = F.datediff("day", F.lit(first_day)).between(0, total_days - 1)
    hourly_views = materialize(
        forum_events(messages)
        .filter(is_view() & in_date_range)
        .groupBy("channel", interval_start("ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual_views"))
    )
    is_training = F.col("hour_start") < start_of_day(F.lit(cutoff))
    weekday = F.weekday(to_utc_date("hour_start")).alias("weekday")
    training_views = F.when(is_training, F.col("actual_views"))

    hourly_grid = (
        hourly_views.filter(is_training)
        .select("channel")
        .distinct()
        .withColumn(
            "hour_no", F.explode(F.sequence(F.lit(0), F.lit(total_days * 24 - 1)))
        )
        .select(
            "channel",
            add_seconds(start_of_day(F.lit(first_day)), F.col("hour_no") * HOUR).alias(
                "hour_start"
            ),
        )
        .join(hourly_views, ["channel", "hour_start"], "left")
        .fillna({"actual_views": 0})
    )
    # Only seven rows. Each factor is that weekday's mean views per channel-hour; its scale cancels out below.
    weekday_factors = hourly_grid.groupBy(weekday).agg(
        (F.sum(training_views) / F.count(training_views)).alias("factor")
    )
    channel_hour_window = Window.partitionBy("channel", hour_of_day("hour_start"))
    predicted = F.median(F.try_divide(training_views, "factor")).over(
        channel_hour_window
    ) * F.col("factor")
    training_mean = F.avg(training_views).over(Window.partitionBy("channel"))
    forecast = (
        hourly_grid.withColumn("weekday", weekday)
        .join(F.broadcast(weekday_factors), "weekday")
        .withColumn("baseline_views", training_mean)
        .withColumn("predicted_views", predicted)
        .filter(~is_training)
        .select(
            "channel", "hour_start", "predicted_views", "actual_views", "baseline_views"
        )
    )
    with new_release(messages.sparkSession, output) as release:
        saved_forecast = release.write("forecast", forecast)
        errors = saved_forecast.select(
            F.avg(F.abs(F.col("predicted_views") - F.col("actual_views"))).alias(
                "forecast_error"
            ),
            F.avg(F.abs(F.col("baseline_views") - F.col("actual_views"))).alias(
                "baseline_error"
            ),
        )
        release.report("quality", errors)
    return saved_forecast.drop("baseline_views")
