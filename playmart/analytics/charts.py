"""Song charts by week and by listener location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.analytics.catalogue import count_catalogue_entries, select_song_requests
from playmart.functions.events import SONG_KEY, all_not_null, is_play
from playmart.functions.time import is_valid_timestamp, week_start
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_events, read_staging


def weekly_song_chart(events: DataFrame, size: int = 20) -> DataFrame:
    """Return each week's top ``size`` songs by plays, with previous rank and weeks on the chart.

    The previous week's rank may be far outside the top ``size``. It is computed by counting the
    songs ranked at or above each charted song, which avoids sorting a whole week in one task.
    """
    weekly_plays = materialize(
        events.filter(is_play() & is_valid_timestamp() & all_not_null(*SONG_KEY))
        .groupBy(week_start().alias("week_start"), *SONG_KEY)
        .agg(F.count("*").alias("plays")),
        "weekly-plays",
    )
    chart = top_n_per_group(
        weekly_plays, ["week_start"], [F.desc("plays"), *SONG_KEY], size, "chart_rank"
    )
    # ``standing`` is the sort key: smaller values rank higher.
    previous_week = weekly_plays.selectExpr(
        "date_add(week_start, 7) AS week_start",
        *SONG_KEY,
        "(-plays, song, artist) AS standing",
    )
    entries = materialize(
        chart.join(previous_week, ["week_start", *SONG_KEY], "left"), "chart"
    )

    chart_key = ["week_start", "chart_rank"]
    previous_sort_keys = previous_week.selectExpr("week_start", "standing AS rival")
    previous_ranks = (
        salted_join(
            previous_sort_keys, entries.select(*chart_key, "standing"), "week_start"
        )
        .filter("rival <= standing")
        .groupBy(*chart_key)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    weeks_on_chart = F.row_number().over(
        Window.partitionBy(*SONG_KEY).orderBy("week_start")
    )
    return entries.join(previous_ranks, chart_key, "left").select(
        *chart_key,
        *SONG_KEY,
        "plays",
        "previous_rank",
        weeks_on_chart.alias("weeks_on_chart"),
    )


def top_songs_by_location(
    events: DataFrame, songs: DataFrame, size: int = 3
) -> DataFrame:
    """Return the most played song ids per location, with their share of its songplays.

    Null and empty locations form two separate groups.
    """
    entries = count_catalogue_entries(songs.filter(all_not_null("song_id")), "song_id")
    play_counts = (
        salted_join(select_song_requests(events, "location"), entries, SONG_KEY)
        .groupBy("location", "song_id")
        .agg(F.sum("copies").alias("plays"))
    )
    location_totals = play_counts.groupBy(F.col("location").alias("area")).agg(
        F.sum("plays").alias("all_plays")
    )
    return (
        top_n_per_group(
            play_counts, ["location"], [F.desc("plays"), "song_id"], size, "chart_rank"
        )
        .join(location_totals, F.expr("location <=> area"))
        .selectExpr(
            "location", "chart_rank", "song_id", "plays", "plays / all_plays AS share"
        )
    )


def run_weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top 20 songs, with the previous week's rank and weeks on the chart."""
    return weekly_song_chart(read_events(spark, data_dir))


def run_top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most played catalogue songs per listener location."""
    return top_songs_by_location(*read_staging(spark, data_dir))
