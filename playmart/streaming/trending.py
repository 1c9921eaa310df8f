"""Rank the most played songs in each sliding window.

Plays can arrive arbitrarily late, so a windowed aggregation would have to keep state for every
song and window indefinitely. Instead, each micro-batch appends its counts per slide interval to a
history table and reads back only the counts near its own time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import SONG_KEY, all_not_null, is_play
from playmart.functions.time import HOUR_MS, period_index
from playmart.operators.pruning import DayRanges, prefilter_by_keys
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import repartition_and_aggregate
from playmart.schema import LOG_DATA, TableSpec
from playmart.session import materialize
from playmart.sources.keyed import KeyedTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    replay,
    start,
)

_SONG_PLAY_COLUMNS = {"song": "string", "artist": "string", "plays": "bigint"}
SLIDE_PLAYS = TableSpec(
    "trending_slide_plays", {"ts": "bigint", **_SONG_PLAY_COLUMNS}, dated_by="ts"
)
TRENDING_SONGS = TableSpec(
    "trending_songs",
    {"window_start_ts": "bigint", "chart_rank": "int", **_SONG_PLAY_COLUMNS},
)


def chart_changes(
    updated_counts: DataFrame, existing_charts: DataFrame, size: int
) -> DataFrame:
    """Return the chart entries that are new or changed after applying ``updated_counts``.

    Counts never decrease, so a window's new top songs can only come from its existing chart and the
    songs whose counts changed.
    """
    order_by = [F.desc("plays"), *SONG_KEY]
    top_updated_songs = top_n_per_group(
        updated_counts, ["window_start_ts"], order_by, size, "rank"
    ).drop("rank")
    candidates = (
        top_updated_songs.unionByName(existing_charts, allowMissingColumns=True)
        .groupBy("window_start_ts", *SONG_KEY)
        .agg(
            F.max("plays").alias("plays"),
            F.min("plays").alias("old_plays"),
            F.max("chart_rank").alias("old_rank"),
        )
    )
    return (
        top_n_per_group(candidates, ["window_start_ts"], order_by, size, "chart_rank")
        .filter("NOT chart_rank <=> old_rank OR plays > old_plays")
        .select(*TRENDING_SONGS.columns)
    )


def stream_trending_songs(
    events: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    size: int = 10,
    slide_ms: int = 6 * HOUR_MS,
    slides_per_window: int = 4,
) -> StreamingTable:
    """Maintain the ``size`` most played songs per window (default: 24 hours with a 6-hour slide)."""
    history_table = warehouse.ensure(SLIDE_PLAYS)
    table = KeyedTable(warehouse, TRENDING_SONGS, ["window_start_ts", "chart_rank"])
    overlap_ms = (slides_per_window - 1) * slide_ms
    window_starts = F.expr(f"sequence(ts - {overlap_ms:d}, ts, {slide_ms:d})")

    def count_plays_per_slide(plays: DataFrame) -> DataFrame:
        return plays.groupBy("ts", *SONG_KEY).agg(F.count("*").alias("plays"))

    def sum_plays_per_window(slide_counts: DataFrame) -> DataFrame:
        exploded_df = slide_counts.withColumn(
            "window_start_ts", F.explode(window_starts)
        )
        return exploded_df.groupBy("window_start_ts", *SONG_KEY).agg(
            F.sum("plays").alias("plays")
        )

    def write_batch(plays: DataFrame, batch: str) -> None:
        new_counts = materialize(
            repartition_and_aggregate(plays, ["ts", *SONG_KEY], count_plays_per_slide)
        )
        history_table.append(new_counts, batch)
        day_ranges = DayRanges.of(new_counts)
        is_affected = day_ranges.near("window_start_ts", before_ms=overlap_ms)
        pruned_history = prefilter_by_keys(
            day_ranges.rows_near(history_table.read(), overlap_ms),
            new_counts.select(*SONG_KEY),
        )
        # Repartition by song before exploding slides into windows, so fewer rows are shuffled.
        window_counts = repartition_and_aggregate(
            pruned_history, SONG_KEY, sum_plays_per_window
        ).filter(is_affected)
        table.upsert(
            chart_changes(window_counts, table.read(where=is_affected), size), batch
        )

    slide_start = (period_index(slide_ms) * slide_ms).alias("ts")
    valid_plays = events.filter(is_play() & all_not_null("ts", *SONG_KEY))
    return start(
        valid_plays.select(slide_start, *SONG_KEY),
        warehouse,
        table,
        trigger,
        write_batch,
        history_table,
    )


def run_stream_trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into song charts over sliding 24-hour windows."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_trending_songs(events, Warehouse.scratch(spark)).result()
