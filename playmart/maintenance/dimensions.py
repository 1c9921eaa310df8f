"""Dimensions deduplicated to one row per id to prevent join fan-out, plus user plan history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import has_coordinates, has_user, all_not_null, is_play
from playmart.functions.time import HOUR_MS, is_valid_timestamp, period_index
from playmart.operators.sequences import Timeline, along_time
from playmart.plans.parsing import read_new_events, read_new_songs
from playmart.plans.star import dim_time
from playmart.schema import DIM_SONGS, DIM_TIME, DIM_USERS, TableSpec
from playmart.sources.keyed import KeyedTable
from playmart.sources.tables import read_events, read_songs
from playmart.sources.warehouse import Table, Warehouse

USERS = TableSpec("users", {**DIM_USERS.columns, "last_ts": "bigint"})
SONGS = TableSpec("songs", DIM_SONGS.columns)
HOURS = TableSpec("hours", DIM_TIME.columns)

# Deduplication orderings: the highest row is kept, nulls sort lowest, later columns break ties.
USER_RECENCY_ORDER = ["last_ts", "level", "last_name", "first_name", "gender"]
STAGED_SONG_ORDER = ["year", "duration", "title", "artist_id"]
UPLOAD_ORDER = ["modified_at", "file_path"]


def upsert_users(warehouse: Warehouse, events: DataFrame) -> KeyedTable:
    """Upsert each user's attributes from their latest play into the keyed table ``users``.

    An existing row is updated only by a strictly newer play, so late or duplicate events cannot
    overwrite newer data and deliveries can be merged in any order.
    """
    table = KeyedTable(warehouse, USERS, ["user_id"])
    renames = {"userid": "user_id", "firstname": "first_name", "lastname": "last_name"}
    latest = (
        events.filter(all_not_null("userid") & is_play())
        .withColumnsRenamed(renames)
        # Hash-aggregate first to reduce the plays to a few rows per user before any sort.
        .groupBy(*DIM_USERS.columns)
        .agg(F.max("ts").alias("last_ts"))
        .groupBy("user_id")
        .agg(F.max(F.struct(*USER_RECENCY_ORDER)).alias("arrived"))
    )
    existing = table.read().select(
        "user_id", F.struct(*USER_RECENCY_ORDER).alias("stored")
    )
    updates = latest.join(existing, "user_id", "left").filter(
        "stored IS NULL OR arrived > stored"
    )
    table.upsert(updates.select("user_id", "arrived.*"))
    return table


def upsert_songs(
    warehouse: Warehouse, songs: DataFrame, precedence: list[str]
) -> KeyedTable:
    """Upsert the highest row by ``precedence`` for each song id into the keyed table ``songs``.

    That row overwrites all existing values, even with nulls. Rows without an id are ignored.
    """
    table = KeyedTable(warehouse, SONGS, ["song_id"])
    attributes = F.struct("title", "artist_id", "year", "duration")
    deduplicated = (
        songs.filter(all_not_null("song_id"))
        .groupBy("song_id")
        .agg(F.max_by(attributes, F.struct(*precedence)).alias("arrived"))
    )
    existing = table.read().select("song_id", attributes.alias("stored"))
    updates = deduplicated.join(existing, "song_id", "left").filter(
        "arrived IS DISTINCT FROM stored"
    )
    table.upsert(updates.select("song_id", "arrived.*"))
    return table


def unique_artists(songs: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates.

    Empty strings and invalid coordinates are ignored, and ties go to the smallest value.
    """
    attributes = ["name", "location", "position"]
    position = F.expr(
        "struct(artist_latitude AS latitude, artist_longitude AS longitude)"
    )
    value_counts = (
        songs.filter(all_not_null("artist_id"))
        .select(
            "artist_id",
            F.expr("nullif(artist_name, '') AS name"),
            F.expr("nullif(artist_location, '') AS location"),
            F.when(has_coordinates(), position).alias("position"),
        )
        .groupingSets(
            [["artist_id", attr] for attr in attributes], "artist_id", *attributes
        )
        .agg(F.count("*").alias("votes"))
    )
    mode_exprs = [
        F.expr(
            f"min_by({attr}, (-votes, {attr})) FILTER (WHERE {attr} IS NOT NULL) AS {attr}"
        )
        for attr in attributes
    ]
    return (
        value_counts.groupBy("artist_id")
        .agg(
            *mode_exprs,
            F.count("name").alias("name_count"),
            F.expr(f"sum(votes) div {len(attributes)} AS catalog_rows"),
        )
        .select(
            "artist_id", "name", "location", "position.*", "name_count", "catalog_rows"
        )
    )


def insert_missing_hours(warehouse: Warehouse, events: DataFrame) -> Table:
    """Insert missing rows into ``hours``, the time dimension with one row per date and hour."""
    table = warehouse.ensure(HOURS)
    # Derive calendar fields once per hour instead of per event, using the star schema's time logic.
    seconds = events.filter(is_valid_timestamp()).selectExpr("ts - ts % 1000 AS ts")
    hour_starts = seconds.select(
        (period_index(HOUR_MS) * HOUR_MS).alias("ts")
    ).distinct()
    table.append(dim_time(hour_starts).exceptAll(table.read()))
    return table


def user_level_history(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each user's plan, versioned from 1, with no gaps or overlaps.

    If a user has several events with the same timestamp, the maximum level is used.
    """

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = df.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
        changes = timeline.with_previous(deduplicated, "level").filter(
            "NOT level <=> previous.level"
        )
        versioned = timeline.with_running_sum(changes, "version", F.lit(1))
        return timeline.with_next(versioned, "ts")

    valid_events = events.filter(has_user() & all_not_null("ts", "level"))
    levels = valid_events.selectExpr("userid AS user_id", "ts", "level")
    return along_time(levels, ["user_id"], ["ts"], build_periods).selectExpr(
        "user_id",
        "int(version) AS version",
        "level",
        "ts AS valid_from_ts",
        "next.ts AS valid_to_ts",
        "next IS NULL AS is_current",
    )


def run_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed user table from history, upsert the delivery, and report what changed."""
    warehouse = Warehouse.scratch(spark)
    upsert_users(warehouse, read_events(spark, data_dir))
    return upsert_users(warehouse, read_new_events(spark, data_dir)).read_with_change()


def run_upsert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed song table from history, upsert the delivery, and report what changed."""
    warehouse = Warehouse.scratch(spark)
    upsert_songs(warehouse, read_songs(spark, data_dir), STAGED_SONG_ORDER)
    new_songs = read_new_songs(spark, data_dir, keep=UPLOAD_ORDER)
    return upsert_songs(warehouse, new_songs, UPLOAD_ORDER).read_with_change()


def run_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension, deduplicated to one row per id."""
    return Warehouse.scratch(spark).save(
        "artists", unique_artists(read_songs(spark, data_dir))
    )


def run_unique_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension, deduplicated to one row per date and hour."""
    return insert_missing_hours(
        Warehouse.scratch(spark), read_events(spark, data_dir)
    ).read()


def run_user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of each user's free and paid periods."""
    history = user_level_history(read_events(spark, data_dir))
    return Warehouse.scratch(spark).save("user_level_history", history)
