"""Catalogue listening metrics by song, artist, release decade and artist location.

An event counts regardless of its page if its title and artist name exactly match a catalogue row.
The catalogue is aggregated to one row per join key and group before it is joined to events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import total, sum_if
from playmart.functions.events import (
    SONG_KEY,
    rename_to_song_key,
    has_coordinates,
    all_not_null,
    user_id_or_null,
)
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_staging


def select_song_requests(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the song key, ``user_id`` and ``extra_columns`` of events with a non-null song key."""
    return events.filter(all_not_null(*SONG_KEY)).select(
        *SONG_KEY, user_id_or_null(), *extra_columns
    )


def count_catalogue_entries(songs: DataFrame, *group_columns: str) -> DataFrame:
    """Count catalogue rows per ``(song, artist, *group_columns)`` as ``copies``."""
    return (
        rename_to_song_key(songs)
        .groupBy(*SONG_KEY, *group_columns)
        .agg(F.count("*").alias("copies"))
    )


def with_request_counts(
    entries: DataFrame, events: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join catalogue ``entries`` to the pre-aggregated event ``count`` per song key."""
    request_counts = select_song_requests(events).groupBy(*SONG_KEY).count()
    return salted_join(entries, request_counts, SONG_KEY, how, costly_left=True)


def song_play_counts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count plays and listeners per song id, including unplayed songs.

    Duplicate catalogue rows do not inflate the counts.
    """
    valid_songs = songs.filter(all_not_null("song_id"))
    requests = select_song_requests(events, "level", "ts")
    play_stats = (
        salted_join(requests, count_catalogue_entries(valid_songs, "song_id"), SONG_KEY)
        .groupBy("song_id")
        .agg(
            F.count("*").alias("plays"),
            F.expr("count_if(level = 'paid') AS paid_plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.max("ts").alias("last_ts"),
        )
    )
    titles = valid_songs.groupBy("song_id").agg(F.min("title").alias("title"))
    return titles.join(play_stats, "song_id", "left").fillna(
        0, ["plays", "paid_plays", "listeners"]
    )


def top_artists(events: DataFrame, songs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` most played artist ids with their listener counts.

    Ties are broken by ascending id. Ranking only needs per-song counts, so distinct listeners are
    counted for the top artists only.
    """
    valid_songs = songs.filter(all_not_null("artist_id"))
    requests = select_song_requests(events)
    entries = count_catalogue_entries(valid_songs, "artist_id")
    order_by = [F.desc("plays"), "artist_id"]
    chart = materialize(
        with_request_counts(entries, events)
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("plays"),
            F.count_distinct("song").alias("titles_played"),
        )
        .orderBy(*order_by)
        .limit(limit)
        .withColumn("chart_rank", F.row_number().over(Window.orderBy(*order_by))),
        "artist-chart",
    )
    # Safe to broadcast: the chart has at most ``limit`` rows.
    top_artist_songs = valid_songs.join(F.broadcast(chart), "artist_id", "semi")
    names = top_artist_songs.groupBy("artist_id").agg(
        F.min("artist_name").alias("name")
    )
    listener_counts = (
        salted_join(
            requests, count_catalogue_entries(top_artist_songs, "artist_id"), SONG_KEY
        )
        .groupBy("artist_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    return (
        chart.join(names, "artist_id")
        .join(listener_counts, "artist_id")
        .select(
            "artist_id", "chart_rank", "name", "plays", "listeners", "titles_played"
        )
    )


def plays_by_release_decade(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate catalogue rows and songplays by release decade. Unknown years map to decade 0."""
    entries = (
        rename_to_song_key(songs)
        .groupBy(*SONG_KEY, F.expr("IF(year > 0, year - year % 10, 0) AS decade"))
        .agg(F.count("*").alias("copies"), F.sum("duration").alias("duration"))
    )
    totals = (
        with_request_counts(entries, events, "left")
        .groupBy("decade")
        .agg(
            total("copies").alias("catalog_rows"),
            sum_if(all_not_null("count"), "copies").alias("played_rows"),
            total(F.expr("count * copies")).alias("plays"),
            total(F.expr("count * duration")).cast("decimal(28,5)").alias("seconds"),
        )
    )
    listener_counts = (
        salted_join(
            select_song_requests(events), entries.select(*SONG_KEY, "decade"), SONG_KEY
        )
        .groupBy("decade")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    return (
        totals.join(listener_counts, "decade", "left")
        .fillna(0, "listeners")
        .select(
            "decade", "catalog_rows", "played_rows", "plays", "listeners", "seconds"
        )
    )


def artist_origin_grid(
    events: DataFrame, songs: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count artists, songplays and listeners per grid cell, keyed by its south-west corner."""

    def floor_to_grid(coordinate: str) -> Column:
        whole_degrees = F.floor(coordinate).cast("int")
        return whole_degrees - F.pmod(whole_degrees, degrees)

    cell_columns = {
        f"cell_{axis}": floor_to_grid(f"artist_{axis}")
        for axis in ("latitude", "longitude")
    }
    geolocated_songs = songs.filter(has_coordinates()).withColumns(cell_columns)
    play_stats = (
        salted_join(
            select_song_requests(events),
            count_catalogue_entries(geolocated_songs, *cell_columns),
            SONG_KEY,
        )
        .groupBy(*cell_columns)
        .agg(
            F.sum("copies").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
    artist_counts = geolocated_songs.groupBy(*cell_columns).agg(
        F.count_distinct("artist_id").alias("artists")
    )
    return artist_counts.join(play_stats, list(cell_columns), "left").fillna(
        0, ["plays", "listeners"]
    )


def run_song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for every catalogue song, ignoring duplicate catalogue rows."""
    return song_play_counts(*read_staging(spark, data_dir))


def run_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most played catalogue artists."""
    return top_artists(*read_staging(spark, data_dir))


def run_plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue size and usage by release decade."""
    return plays_by_release_decade(*read_staging(spark, data_dir))


def run_artist_origin_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    return artist_origin_grid(*read_staging(spark, data_dir))
