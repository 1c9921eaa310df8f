"""The star schema: one song-play fact table and four dimensions, all derived from staging.

Nothing here deduplicates. A dimension has one row per contributing staging row, and duplicate keys
on either side of the fact join cause fan-out. ``playmart.maintenance`` builds the keyed versions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.functions.events import (
    SONG_KEY,
    rename_to_song_key,
    all_not_null,
    is_play,
)
from playmart.functions.time import event_time, weekday_from_sunday
from playmart.operators.frames import union_all
from playmart.operators.skew import lookup_join
from playmart.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOG_DATA,
    SONG_DATA,
    STAGING_TABLES,
    STAR_TABLES,
    TableSpec,
)
from playmart.session import map_concurrently
from playmart.sources.tables import read_events, read_songs, read_staging, table_path
from playmart.sources.warehouse import Warehouse, new_batch_name

log = logging.getLogger(__name__)

# Returns a star table's DataFrame by name, like ``Warehouse.read``.
TableReader = Callable[[str], DataFrame]
# Event columns needed to build the fact table.
REQUEST_COLUMNS = [
    *SONG_KEY,
    "ts",
    "userid",
    "level",
    "sessionid",
    "location",
    "useragent",
]


def build_songplays_with_ts(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Build the ``fact_songplays`` rows, keeping each event's original ``ts``."""
    requests = events.filter(all_not_null(*SONG_KEY)).select(*REQUEST_COLUMNS)
    catalog = rename_to_song_key(songs).select(*SONG_KEY, "song_id", "artist_id")
    timestamp, separator = event_time(), F.lit("-")
    # Avoid date_format: it converts via the session time zone and shifts times in a DST gap.
    songplay_id = F.concat(
        timestamp.cast("string"), separator, "userid", separator, "song_id"
    )
    return lookup_join(requests, catalog, SONG_KEY).select(
        songplay_id.alias("songplay_id"),
        timestamp.cast("date").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
        "ts",
    )


def fact_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Join events, regardless of page, to the song catalog on exact title and artist name.

    ``songplay_id`` concatenates the timestamp (to the second), user id and song id. It is null if
    any of them is null, and is not unique.
    """
    return build_songplays_with_ts(events, songs).drop("ts")


def dim_users(events: DataFrame) -> DataFrame:
    """Select user attributes as of each play, dropping null user ids but keeping empty ones."""
    return events.filter(all_not_null("userid") & is_play()).selectExpr(
        "userid AS user_id",
        "firstname AS first_name",
        "lastname AS last_name",
        "gender",
        "level",
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Select the song attributes from every catalog row."""
    return songs.select(*DIM_SONGS.columns)


def dim_artists(songs: DataFrame) -> DataFrame:
    """Select the artist attributes from every catalog row."""
    attributes = ["name", "location", "latitude", "longitude"]
    return songs.selectExpr(
        "artist_id", *(f"artist_{attr} AS {attr}" for attr in attributes)
    )


def dim_time(events: DataFrame) -> DataFrame:
    """Derive the date and calendar fields of every event, using ISO week but calendar year."""
    return events.select(event_time().alias("time")).select(
        F.col("time").cast("date").alias("start_time"),
        F.hour("time").alias("hour"),
        F.dayofmonth("time").alias("day"),
        F.weekofyear("time").alias("week"),
        F.month("time").alias("month"),
        F.year("time").alias("year"),
        weekday_from_sunday("time").alias("weekday"),
    )


def make_star_reader(events: DataFrame, songs: DataFrame) -> TableReader:
    """Return a reader that builds each star table on demand from the given staging tables."""
    builders = {
        FACT_SONGPLAYS.name: lambda: fact_songplays(events, songs),
        DIM_USERS.name: lambda: dim_users(events),
        DIM_SONGS.name: lambda: dim_songs(songs),
        DIM_ARTISTS.name: lambda: dim_artists(songs),
        DIM_TIME.name: lambda: dim_time(events),
    }
    return lambda name: builders[name]()


def load_star_schema(
    warehouse: Warehouse, batch: str | None = None, concurrently: bool = True
) -> list[str]:
    """Append rows built from the full staging tables to each star table, one commit per table.

    Tables that already contain ``batch`` are skipped. The five tables are independent, so by
    default they load concurrently. Returns the names of the tables that were written.
    """
    batch = batch or new_batch_name()
    star_reader = make_star_reader(
        warehouse.read(LOG_DATA.name), warehouse.read(SONG_DATA.name)
    )

    def load_table(spec: TableSpec) -> bool:
        table = warehouse.ensure(spec)
        if table.has_batch(batch):
            return False
        log.info("filling %s", spec.name)
        return table.append(star_reader(spec.name), batch)

    if concurrently:
        results = map_concurrently(warehouse.spark, load_table, STAR_TABLES)
    else:
        results = [load_table(spec) for spec in STAR_TABLES]
    return [spec.name for spec, was_written in zip(STAR_TABLES, results) if was_written]


def count_star_rows(warehouse: Warehouse) -> DataFrame:
    """Return each star table's load step number, row count and distinct row count."""

    def count_rows(step_no: int, spec: TableSpec) -> DataFrame:
        row_counts = warehouse.read(spec.name).groupBy(*spec.columns).count()
        return row_counts.agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(step_no).alias("step_no"),
            total("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )

    return union_all(
        count_rows(step_no, spec) for step_no, spec in enumerate(STAR_TABLES, start=1)
    )


def create_scratch_star_schema(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the star schema in a scratch warehouse, reading staging in place from ``data_dir``."""
    warehouse = Warehouse.scratch(spark)
    for spec in STAGING_TABLES:
        warehouse.link(spec, table_path(data_dir, spec))
    load_star_schema(warehouse)
    return warehouse


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table and the four dimensions from staging, and report their row counts."""
    return count_star_rows(create_scratch_star_schema(spark, data_dir))


def run_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song-play fact table: events joined to the catalog on title and artist name."""
    return _store(FACT_SONGPLAYS, fact_songplays(*read_staging(spark, data_dir)))


def run_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension: one row per successful song request."""
    return _store(DIM_USERS, dim_users(read_events(spark, data_dir)))


def run_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song dimension: one row per catalog row."""
    return _store(DIM_SONGS, dim_songs(read_songs(spark, data_dir)))


def run_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the artist dimension: one row per catalog row."""
    return _store(DIM_ARTISTS, dim_artists(read_songs(spark, data_dir)))


def run_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time dimension: the calendar fields of every event."""
    return _store(DIM_TIME, dim_time(read_events(spark, data_dir)))


def _store(spec: TableSpec, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).create(spec, df).read()
