"""Incremental load: stage a delivery, then apply only that delivery to the keyed tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import SONG_KEY, rename_to_song_key
from playmart.functions.time import utc_date
from playmart.maintenance.dimensions import (
    STAGED_SONG_ORDER,
    UPLOAD_ORDER,
    insert_missing_hours,
    unique_artists,
    upsert_songs,
    upsert_users,
)
from playmart.maintenance.facts import SONGPLAYS, merge_songplays, refresh_daily_totals
from playmart.operators.frames import union_all
from playmart.operators.pruning import deduplicate_new_events, prefilter_by_keys
from playmart.operators.skew import salted_join
from playmart.plans.parsing import select_valid_rows, parse_songs
from playmart.plans.pipeline import Delivery, create_scratch_staging, stage_delivery
from playmart.plans.star import REQUEST_COLUMNS
from playmart.schema import LOG_DATA, SONG_DATA, TableSpec
from playmart.session import map_concurrently, materialize
from playmart.sources.raw import read_song_tree
from playmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_HISTORY = "history"
_MERGE_LOG = TableSpec(
    "merges", {"delivery": "string", "state": "string", "at": "timestamp"}
)

# Summary table name -> (stored table name, string key expression, columns to display).
_SUMMARY_SPECS = {
    "users": ("users", "user_id", ["user_id", "last_name", "level", "last_ts"]),
    "songs": (
        "songs",
        "song_id",
        ["song_id", "title", "year", "duration", "artist_id"],
    ),
    "artists": ("artists", "artist_id", ["artist_id", "name", "catalog_rows"]),
    "hours": (
        "hours",
        "printf('%s %02d', string(start_time), hour)",
        ["start_time", "year"],
    ),
    "songplays": (
        "songplays",
        "songplay_id",
        ["user_id", "level", "song_id", "artist_id", "start_time", "session_id"],
    ),
    "days": ("daily_totals", "string(event_date)", ["event_count", "plays", "users"]),
}


class UnfinishedMergeError(RuntimeError):
    """Raised when another delivery's merge was interrupted and must be rerun first."""


def get_merge_log(warehouse: Warehouse) -> Table:
    """Return the table that logs the ``begun`` and ``finished`` times of each delivery's merge."""
    return warehouse.records().ensure(_MERGE_LOG)


def build_keyed_tables(warehouse: Warehouse) -> None:
    """Run the initial load of the six keyed tables from staging, unless it already completed."""
    merge_log = get_merge_log(warehouse)
    if not merge_log.has_batch(f"{_HISTORY}-finished"):
        events = warehouse.ensure(LOG_DATA).read()
        songs = warehouse.ensure(SONG_DATA).read()
        _update_keyed_tables(warehouse, events, None, events, songs, STAGED_SONG_ORDER)
        _note(merge_log, _HISTORY, "finished")


def merge_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    name: str | None = None,
    strict: bool = False,
    backfill: bool = True,
) -> bool:
    """Stage a delivery and merge it into the keyed tables. Return False if already merged.

    The keyed tables are ``songplays``, ``users``, ``songs``, ``artists``, ``hours`` and
    ``daily_totals``. If a song has several files, the latest upload takes precedence. An event
    that already matched a song is not matched again, so a reissued song adds no plays for it, even
    if the event is redelivered. With ``backfill``, historical plays are added for songs that are
    new to the catalogue, which requires a scan of the event history.

    Every step is idempotent, so rerunning completes an interrupted merge.
    """
    name, merge_log = name or delivery.load_id(), get_merge_log(warehouse)
    if merge_log.has_batch(f"{name}-finished"):
        return False
    log_batches = set(merge_log.batches())
    for other in (
        {batch.removesuffix("-begun") for batch in log_batches} - log_batches - {name}
    ):
        if f"{other}-finished" not in log_batches:
            raise UnfinishedMergeError(
                f"the merge of {other} is unfinished; run it again first"
            )

    # Compaction drops upload times, so read the song files once for both staging and the upsert.
    song_files = delivery.songs
    if isinstance(song_files, str):
        song_files = materialize(
            read_song_tree(warehouse.spark, song_files), "song-files"
        )
    delivery = replace(delivery, songs=song_files)
    delivery.prepare(warehouse.spark, strict)
    build_keyed_tables(warehouse)
    _note(merge_log, name, "begun")
    stage_delivery(warehouse, delivery, name, strict)

    events = warehouse.table(LOG_DATA.name)
    songs = warehouse.table(SONG_DATA.name)
    new_events = events.read(name)
    old_events = events.read_without(name)
    unmatched = deduplicate_new_events(new_events, old_events).select(*REQUEST_COLUMNS)
    if backfill:
        new_songs, old_songs = (
            rename_to_song_key(df)
            for df in (songs.read(name), songs.read_without(name))
        )
        late_songs = materialize(
            new_songs.select(SONG_KEY).subtract(old_songs.select(SONG_KEY).distinct())
        )
        candidate_events = prefilter_by_keys(
            old_events.select(*REQUEST_COLUMNS), late_songs
        )
        unmatched = unmatched.unionByName(
            salted_join(candidate_events, late_songs, SONG_KEY, "semi")
        )
    uploads = select_valid_rows(
        parse_songs(song_files, UPLOAD_ORDER, delivery.round_decimals)
    )
    _update_keyed_tables(
        warehouse, new_events, old_events, materialize(unmatched), uploads, UPLOAD_ORDER
    )
    _note(merge_log, name, "finished")
    return True


def summarize_keyed_tables(warehouse: Warehouse) -> DataFrame:
    """Union the summary columns of the six keyed tables, keyed by ``table_name``, ``row_key``."""
    return union_all(
        _select_summary_columns(name, warehouse.read(stored_name))
        for name, (stored_name, _, _) in _SUMMARY_SPECS.items()
    )


def run_merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two deliveries, replay the first, and report which delivery added each keyed row."""
    warehouse = create_scratch_staging(spark, data_dir)
    key_cols = ["table_name", "row_key"]
    delivery_by_batch = {}

    def summarize_other_tables() -> DataFrame:
        return summarize_keyed_tables(warehouse).filter(
            F.col("table_name") != SONGPLAYS.name
        )

    def snapshot_keys(delivery_number: int) -> DataFrame:
        # Songplays stay in the batch that inserted them, so their keys need no snapshot.
        for batch in warehouse.table(SONGPLAYS.name).batches():
            delivery_by_batch.setdefault(batch, delivery_number)
        return materialize(
            summarize_other_tables().select(
                *key_cols, F.lit(delivery_number).alias("added_in")
            )
        )

    build_keyed_tables(warehouse)
    key_snapshots = [snapshot_keys(0)]
    for delivery_number, prefix in [(1, ""), (2, "later_"), (1, "")]:
        delivery = Delivery.archived(spark, data_dir, prefix)
        if merge_delivery(warehouse, delivery, f"delivery-{delivery_number}"):
            key_snapshots.append(snapshot_keys(delivery_number))

    origins = (
        union_all(key_snapshots)
        .groupBy(*key_cols)
        .agg(F.min("added_in").alias("added_in"))
    )
    staged_counts = (
        warehouse.read(LOG_DATA.name)
        .groupBy(
            F.lit("days").alias("table_name"),
            utc_date().cast("string").alias("row_key"),
        )
        .agg(F.count("*").alias("staged_rows"))
    )
    table = warehouse.table(SONGPLAYS.name)
    plays = [
        _select_summary_columns(SONGPLAYS.name, table.read(batch)).withColumn(
            "added_in", F.lit(delivery_number)
        )
        for batch, delivery_number in delivery_by_batch.items()
    ]
    return union_all(
        [
            origins.join(staged_counts, key_cols, "left").join(
                summarize_other_tables(), key_cols
            ),
            *plays,
        ]
    )


def _select_summary_columns(name: str, df: DataFrame) -> DataFrame:
    _, key_expr, summary_cols = _SUMMARY_SPECS[name]
    return df.selectExpr(
        f"'{name}' AS table_name", f"{key_expr} AS row_key", *summary_cols
    )


def _update_keyed_tables(
    warehouse: Warehouse,
    new_events: DataFrame,
    old_events: DataFrame | None,
    unmatched_events: DataFrame,
    new_songs: DataFrame,
    song_order: list[str],
) -> None:
    """Update the six keyed tables concurrently, since they are independent of each other."""
    log.info("updating the keyed tables")
    catalogue = warehouse.table(SONG_DATA.name).read()
    steps = [
        lambda: merge_songplays(warehouse, unmatched_events, catalogue),
        lambda: upsert_users(warehouse, new_events),
        lambda: upsert_songs(warehouse, new_songs, song_order),
        lambda: warehouse.save("artists", unique_artists(catalogue)),
        lambda: insert_missing_hours(warehouse, new_events),
        lambda: refresh_daily_totals(warehouse, new_events, old_events),
    ]
    map_concurrently(warehouse.spark, lambda step: step(), steps)


def _note(merge_log: Table, delivery: str, state: str) -> None:
    values = {
        "delivery": F.lit(delivery),
        "state": F.lit(state),
        "at": F.current_timestamp(),
    }
    row = merge_log.spark.range(1, numPartitions=1).withColumns(values).drop("id")
    merge_log.append(row, f"{delivery}-{state}")
