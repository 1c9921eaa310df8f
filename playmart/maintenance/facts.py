"""Incremental maintenance of the songplays fact table and the daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import (
    SONG_KEY,
    rename_to_song_key,
    all_not_null,
    is_play,
    user_id_or_null,
)
from playmart.functions.time import is_valid_timestamp, utc_date
from playmart.operators.frames import repartition_by_row_count, union_all
from playmart.operators.pruning import (
    DayRanges,
    aggregate_duplicates,
    prefilter_by_keys,
)
from playmart.operators.ranking import first_per_group
from playmart.operators.skew import HotKeys, salted_join
from playmart.plans.parsing import read_new_events, read_new_songs
from playmart.plans.star import fact_songplays, build_songplays_with_ts
from playmart.schema import FACT_SONGPLAYS, TableSpec
from playmart.session import materialize
from playmart.sources.keyed import KeyedTable
from playmart.sources.tables import read_events, read_staging
from playmart.sources.warehouse import Table, Warehouse, new_batch_name

SONGPLAYS = TableSpec("songplays", FACT_SONGPLAYS.columns, dated_by="ts")
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "event_date": "date",
        "event_count": "bigint",
        "plays": "bigint",
        "users": "bigint",
    },
)

# Deduplication ordering: among rows with the same id, the lowest is kept.
_PRECEDENCE = [
    "ts",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]
_CATALOGUE_JOIN_KEY = ["title", "artist_name"]


def merge_songplays(
    warehouse: Warehouse, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Insert plays with new ids into ``songplays``, deduplicated by id, and return them.

    The merge is insert-only, so redelivered events and reruns add no rows. Plays without an id
    are quarantined in the same commit (see ``read_quarantined_songplays``).
    """
    table = warehouse.ensure(SONGPLAYS)
    candidates = materialize(build_songplays_with_ts(events, songs), "songplays")
    has_id = all_not_null("songplay_id")
    quarantined = candidates.filter(~has_id)
    existing = None
    if table.batches():
        # Ids are prefixed with the play's time to the second, so only nearby days can collide.
        days = DayRanges.of(candidates)
        nearby_plays = days.rows_near(table.read(kept="ts bigint"), margin_ms=1000)
        existing = prefilter_by_keys(nearby_plays, candidates.select("songplay_id"))
        quarantined = quarantined.exceptAll(
            read_quarantined_songplays(table).filter(days.near("ts"))
        )
    new_plays = _deduplicate_new_songplays(candidates.filter(has_id), existing)
    batch = new_batch_name()
    table.append(
        new_plays,
        batch,
        keep=["ts"],
        attach={"unidentified": quarantined},
        by_time=True,
    )
    return table.read(batch)


def _deduplicate_new_songplays(
    candidates: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the first candidate for each id not in ``existing``, partitioned by time.

    Id ranges correspond to time ranges, so a single shuffle both deduplicates and clusters by day.
    """
    key_cols = ["songplay_id"]
    order_by = ["_is_new", *map(F.asc_nulls_last, _PRECEDENCE)]
    hot_keys = HotKeys.probe(candidates, key_cols)
    df = candidates.withColumn("_is_new", F.lit(True))
    row_count = hot_keys.row_count
    if hot_keys:
        deduplicated_hot = first_per_group(
            df.filter(hot_keys.is_hot()), key_cols, order_by
        )
        df = df.filter(~hot_keys.is_hot()).unionByName(deduplicated_hot)
    if existing is not None:
        df = union_all([df, existing.select(*key_cols, F.lit(False).alias("_is_new"))])
        row_count += existing.count()
    partitioned = repartition_by_row_count(df, row_count, *key_cols, ranged=True)
    return (
        first_per_group(partitioned, key_cols, order_by)
        .filter("_is_new")
        .drop("_is_new")
    )


def read_quarantined_songplays(table: Table) -> DataFrame:
    """Read the plays ``merge_songplays`` quarantined for a missing timestamp, user or song id."""
    return table.attached("unidentified", f"{table.spec.schema}, ts bigint")


def backfill_songplays(
    fact_table: Table, events: DataFrame, songs: DataFrame, new_songs: DataFrame
) -> DataFrame:
    """Append and return the historical plays that match ``new_songs`` but not ``songs``.

    Backfilled songs are recorded in the same commit, so later runs of this or any other
    delivery do not duplicate their plays.
    """
    already_backfilled = fact_table.attached(
        "backfilled", "title string, artist_name string"
    )
    known_keys = (
        songs.select(*_CATALOGUE_JOIN_KEY).unionByName(already_backfilled).distinct()
    )
    late_songs = materialize(
        salted_join(
            new_songs, known_keys, _CATALOGUE_JOIN_KEY, "anti", costly_left=True
        ),
        "new-songs",
    )
    batch = new_batch_name()
    backfilled_keys = late_songs.select(*_CATALOGUE_JOIN_KEY)
    candidate_events = prefilter_by_keys(
        events, rename_to_song_key(late_songs).select(*SONG_KEY)
    )
    fact_table.append(
        fact_songplays(candidate_events, late_songs),
        batch,
        attach={"backfilled": backfilled_keys},
    )
    return fact_table.read(batch)


def daily_totals(events: DataFrame) -> DataFrame:
    """Count events, plays and distinct users per UTC date, counting exact duplicates once."""
    return (
        aggregate_duplicates(
            events.filter(is_valid_timestamp()), lambda df: df.distinct()
        )
        .groupBy(utc_date().alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
            F.count_distinct(user_id_or_null()).alias("users"),
        )
    )


def refresh_daily_totals(
    warehouse: Warehouse, new_events: DataFrame, history: DataFrame | None = None
) -> KeyedTable:
    """Recompute and upsert the daily totals for only the dates present in ``new_events``.

    ``history`` holds the previously staged events and is read only for the affected dates.
    """
    table = KeyedTable(warehouse, DAILY_TOTALS, ["event_date"])
    events = new_events
    if history is not None:
        affected_dates = new_events.select(utc_date().alias("touched")).distinct()
        pruned_history = history.filter(DayRanges.of(new_events).near("ts"))
        # Safe to broadcast: there is only one row per date.
        events = events.unionByName(
            pruned_history.join(
                F.broadcast(affected_dates), utc_date() == F.col("touched"), "semi"
            )
        )
    table.upsert(daily_totals(events))
    return table


def run_merge_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed fact table from history, merge the delivery, and label each row's origin."""
    warehouse = Warehouse.scratch(spark)
    events, songs = read_staging(spark, data_dir)
    existing = merge_songplays(warehouse, events, songs)
    new_events = materialize(read_new_events(spark, data_dir), "new-events")
    inserted = merge_songplays(warehouse, new_events, songs)
    return existing.withColumn("origin", F.lit("existing")).unionByName(
        inserted.withColumn("origin", F.lit("inserted"))
    )


def run_backfill_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from history, then backfill and return the plays of the new songs."""
    events, songs = read_staging(spark, data_dir)
    fact_table = Warehouse.scratch(spark).create(
        FACT_SONGPLAYS, fact_songplays(events, songs)
    )
    return backfill_songplays(
        fact_table, events, songs, read_new_songs(spark, data_dir)
    )


def run_refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily totals from history, then recompute the dates affected by the delivery."""
    warehouse = Warehouse.scratch(spark)
    history = read_events(spark, data_dir)
    refresh_daily_totals(warehouse, history)
    new_events = materialize(read_new_events(spark, data_dir), "new-events")
    totals = refresh_daily_totals(warehouse, new_events, history).read_with_change()
    return totals.selectExpr(
        *DAILY_TOTALS.columns, "change <> 'unchanged' AS refreshed"
    )
