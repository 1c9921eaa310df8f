"""Traffic reports: listening times, client platforms, error rates and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.analytics.catalogue import count_catalogue_entries, select_song_requests
from playmart.functions.aggregates import total, sum_if
from playmart.functions.events import (
    SONG_KEY,
    all_not_null,
    is_error,
    is_play,
    user_id_or_null,
    song_seconds,
)
from playmart.functions.time import (
    HOUR_MS,
    event_time,
    is_valid_timestamp,
    period_index,
    utc_date,
    utc_hour,
    weekday_from_sunday,
)
from playmart.operators.skew import salted_join
from playmart.sources.tables import read_events, read_staging


def plays_by_weekday_hour(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count total, free and paid songplays for all 168 hours of the week. Weekday 0 is Sunday."""
    requests = select_song_requests(events.filter(is_valid_timestamp()), "ts", "level")
    timestamp, level = event_time(), F.col("level")
    play_stats = (
        salted_join(requests, count_catalogue_entries(songs), SONG_KEY)
        .groupBy(
            weekday_from_sunday(timestamp).alias("weekday"),
            F.hour(timestamp).alias("hour"),
        )
        .agg(
            total("copies").alias("plays"),
            sum_if(level == "free", "copies").alias("free_plays"),
            sum_if(level == "paid", "copies").alias("paid_plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    hour_range = events.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = hour_range.selectExpr(
        "int(id div 24) AS weekday", "int(id % 24) AS hour"
    )
    return hour_spine.join(play_stats, ["weekday", "hour"], "left").fillna(0)


def listening_cube(events: DataFrame) -> DataFrame:
    """Build a cube of plays, exact distinct listeners and seconds by month, level and gender.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for level, 1 for gender.
    Plays are pre-aggregated per user, so the cube's 8x expansion applies to those rows rather than
    to raw events.
    """
    dimensions = ["month_start", "level", "gender"]
    per_user = (
        events.filter(is_play() & is_valid_timestamp())
        .groupBy(
            F.trunc(utc_date(), "month").alias("month_start"),
            "level",
            "gender",
            user_id_or_null(),
        )
        .agg(F.count("*").alias("heard"), F.sum(song_seconds()).alias("heard_seconds"))
    )
    return (
        per_user.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("heard").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.sum("heard_seconds").alias("seconds"),
        )
        .select("rolled_up", *dimensions, "plays", "listeners", "seconds")
    )


def platform_error_rates(events: DataFrame) -> DataFrame:
    """Compute daily request counts and error rates by platform.

    The platform is the first item inside the user agent's parentheses.
    """
    user_agent = F.col("useragent")
    platform = F.when(
        user_agent.contains("("), F.regexp_extract(user_agent, r"\(([^;)]*)", 1)
    )
    per_user = (
        events.filter(is_valid_timestamp())
        .withColumn("platform", platform.otherwise("unknown"))
        .groupBy(utc_date().alias("event_date"), "platform", user_id_or_null())
        .agg(F.count("*").alias("sent"), F.count_if(is_error()).alias("failed"))
    )
    return per_user.groupBy("event_date", "platform").agg(
        F.sum("sent").alias("requests"),
        F.sum("failed").alias("errors"),
        F.expr("sum(failed) / sum(sent) AS error_rate"),
        F.count("user_id").alias("users"),
        F.expr("count(user_id) FILTER (WHERE failed > 0) AS users_with_errors"),
    )


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Return each hour's peak concurrency, measured at play starts, and when it first occurs.

    Uses a sweep line: each play emits +1 at its start and -1 at its end, and concurrency is the
    running sum. Each hour's peak is computed independently from at most one row per millisecond.
    The carry-over from earlier hours is then added, using one row per hour.
    """
    deltas = (
        events.filter(is_play() & is_valid_timestamp() & (F.col("length") > 0))
        .selectExpr(
            "stack(2, ts, 1, try_add(ts, try_multiply(bigint(length), 1000)), -1) AS (ts, step)"
        )
        .filter(all_not_null("ts"))
        .groupBy("ts")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS started"))
    )
    hour_window = (
        Window.partitionBy("hour_no")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hourly_stats = (
        deltas.withColumn("hour_no", period_index(HOUR_MS))
        .withColumn("rise", F.sum("change").over(hour_window))
        .groupBy("hour_no")
        .agg(
            F.sum("started").alias("plays_started"),
            F.sum("change").alias("change"),
            F.expr("max(rise) FILTER (WHERE started > 0) AS peak_rise"),
            F.expr("min_by(ts, (-rise, ts)) FILTER (WHERE started > 0) AS peak_ts"),
        )
    )
    carry_over = F.sum("change").over(Window.orderBy("hour_no")) - F.col("change")
    return (
        hourly_stats.withColumn("peak_plays", carry_over + F.col("peak_rise"))
        .filter("plays_started > 0")
        .select(
            utc_date("peak_ts").alias("event_date"),
            utc_hour("peak_ts").alias("hour"),
            "plays_started",
            "peak_plays",
            "peak_ts",
        )
    )


def run_plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free and paid songplays by weekday and hour."""
    return plays_by_weekday_hour(*read_staging(spark, data_dir))


def run_listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listening by month, subscription level and gender with all subtotals."""
    return listening_cube(read_events(spark, data_dir))


def run_platform_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic and error rates by client platform."""
    return platform_error_rates(read_events(spark, data_dir))


def run_peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peak concurrent plays per hour for capacity planning."""
    return peak_concurrent_plays(read_events(spark, data_dir))
