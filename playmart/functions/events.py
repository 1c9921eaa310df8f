"""Predicates and column helpers for staged events and the song catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join key to the catalogue. Events identify a song only by title and artist name.
SONG_KEY = ["song", "artist"]


def is_play() -> Column:
    """Check whether the event is a successful song request."""
    return F.expr("page = 'NextSong' AND status = 200")


def is_error() -> Column:
    return F.expr("status >= 400")


def has_user() -> Column:
    """Check whether the event has a user ID. The ID is empty for logged-out events."""
    return F.expr("userid <> ''")


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def user_id_or_null() -> Column:
    """Return ``user_id``, with null for logged-out events so that counts exclude them."""
    return F.expr("nullif(userid, '')").alias("user_id")


def song_seconds() -> Column:
    """Return the song duration in seconds, or 0 if unknown."""
    return F.expr("coalesce(CAST(length AS bigint), 0)")


def rename_to_song_key(songs_df: DataFrame) -> DataFrame:
    """Rename the catalogue's title and artist name columns to match the event schema."""
    return songs_df.withColumnsRenamed({"title": "song", "artist_name": "artist"})


def has_coordinates() -> Column:
    """Check whether a catalogue row has a valid artist latitude and longitude."""
    return F.expr(
        "artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180"
    )
