"""Forecast hourly play counts for the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import is_play
from playmart.functions.time import WEEK_MS, midnight_ms, utc_date, utc_hour
from playmart.session import materialize
from playmart.sources.tables import read_events


def forecast_hourly_plays(
    events: DataFrame, cutoff: dt.date, half_life_weeks: float = 4
) -> DataFrame:
    """Return forecast and actual plays for the 168 hours from ``cutoff``, fit on all earlier plays.

    Each forecast is the weekday's level times the hour's share of daily plays. Historical days are
    weighted with exponential decay: the weight halves every ``half_life_weeks``, measured from the
    latest date with the same weekday. The level is a weighted median, so it is robust to outages,
    traffic spikes and outlier dates.
    """
    hourly_plays = materialize(
        events.filter(is_play() & (F.col("ts") < midnight_ms(cutoff) + WEEK_MS))
        .groupBy(utc_date().alias("event_date"), utc_hour().alias("hour"))
        .agg(F.count("*").alias("plays")),
        "hourly-plays",
    )
    age_weeks = "datediff(max(event_date) OVER (PARTITION BY weekday), event_date) / 7"
    history = (
        hourly_plays.filter(F.col("event_date") < cutoff)
        .withColumn("weekday", F.weekday("event_date"))
        .withColumn("say", F.pow(0.5, F.expr(age_weeks) / half_life_weeks))
        .withColumn(
            "day_plays", F.expr("sum(plays) OVER (PARTITION BY weekday, event_date)")
        )
    )
    weekday_levels = (
        history.select("weekday", "event_date", "day_plays", "say")
        .distinct()
        .selectExpr(
            "*",
            "sum(say) OVER (PARTITION BY weekday ORDER BY day_plays, event_date) AS say_so_far",
            "sum(say) OVER (PARTITION BY weekday) AS all_say",
        )
        .filter("2 * say_so_far >= all_say")
        .groupBy("weekday")
        .agg(F.min("day_plays").alias("level"))
    )
    hourly_weights = history.groupBy("hour").agg(
        F.expr("sum(say * plays / day_plays) AS votes")
    )

    day = F.date_add(F.lit(cutoff), F.expr("int(id div 24)"))
    forecast_hours = events.sparkSession.range(7 * 24, numPartitions=1).select(
        day.alias("event_date"),
        F.weekday(day).alias("weekday"),
        F.expr("int(id % 24) AS hour"),
    )
    # A weekday with no history falls back to the mean level of the other weekdays.
    forecast_expr = (
        "coalesce(level, avg(level) OVER ()) * 7 * votes / sum(votes) OVER ()"
    )
    return (
        forecast_hours.join(weekday_levels, "weekday", "left")
        .join(hourly_weights, "hour", "left")
        .join(hourly_plays, ["event_date", "hour"], "left")
        .selectExpr(
            "event_date",
            "hour",
            "coalesce(plays, 0) AS actual_plays",
            f"coalesce({forecast_expr}, 0) AS forecast_plays",
        )
    )


def run_forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 1, 20)
) -> DataFrame:
    """Forecast a week of hourly plays and return the forecast alongside the actual counts."""
    return forecast_hourly_plays(read_events(spark, data_dir), cutoff)
