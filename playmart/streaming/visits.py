"""Sessionize each user's events into visits separated by an inactivity gap.

Spark's session windows emit a session once the watermark closes it and drop rows that arrive
later. Here an arbitrarily late event can still extend a visit or merge two. Each micro-batch is
therefore merged with nearby stored visits, and superseded visits are deleted in the same commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.events import has_user, all_not_null, is_play
from playmart.functions.time import MINUTE_MS, period_index
from playmart.operators.pruning import DayRanges
from playmart.schema import LOG_DATA, TableSpec
from playmart.session import materialize
from playmart.sources.keyed import DELETED, KeyedTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    replay,
    start,
)

_MEASURES = ["start_ts", "end_ts", "event_count", "plays"]
USER_VISITS = TableSpec(
    "user_visits",
    {"user_id": "string", **dict.fromkeys(_MEASURES, "bigint")},
    dated_by="end_ts",
)


def compute_visit_changes(
    events: DataFrame, existing_visits: DataFrame, gap_ms: int
) -> DataFrame:
    """Return the upserts and deletes needed to merge ``events`` into ``existing_visits``.

    A user's events in the same gap-sized time bucket always belong to one visit, so each bucket is
    pre-aggregated. This bounds the rows per user by the time range, however active the user is.
    """
    new_intervals = (
        events.filter(has_user() & all_not_null("ts"))
        .groupBy(F.col("userid").alias("user_id"), period_index(gap_ms + 1))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
        )
        .select("user_id", *_MEASURES, F.lit(False).alias("is_stored"))
    )
    intervals = existing_visits.withColumn("is_stored", F.lit(True)).unionByName(
        new_intervals
    )

    user_window = Window.partitionBy("user_id").orderBy("start_ts", "is_stored")
    max_previous_end = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_visit_start = F.when(
        F.col("start_ts") - max_previous_end <= gap_ms, None
    ).otherwise(F.col("start_ts"))
    visits = (
        intervals.withColumn("opening", new_visit_start)
        .withColumn("visit_start", F.max("opening").over(user_window))
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            F.sum("plays").alias("plays"),
            F.bool_and("is_stored").alias("untouched"),
            F.expr("collect_list(start_ts) FILTER (WHERE is_stored) AS stored_starts"),
        )
        .filter("NOT untouched")
    )
    # Tombstones take the merged visit's end_ts, so end_ts never decreases for a key.
    return visits.selectExpr(
        "*", "explode(array_union(array(visit_start), stored_starts)) AS start_ts"
    ).select("user_id", *_MEASURES, F.expr("start_ts <> visit_start").alias(DELETED))


def stream_user_visits(
    events: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    gap_ms: int = 30 * MINUTE_MS,
) -> StreamingTable:
    """Maintain one row per visit, starting a new visit after more than ``gap_ms`` of inactivity."""
    table = KeyedTable(warehouse, USER_VISITS, ["user_id", "start_ts"])

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        batch_df = materialize(batch_df, "arrivals")
        # All visits in a file end on the same day, so file statistics allow data skipping.
        time_filter = DayRanges.of(batch_df).near(
            "start_ts", "end_ts", before_ms=gap_ms, after_ms=gap_ms
        )
        existing_visits = table.read(
            where=time_filter, among=batch_df.selectExpr("userid AS user_id")
        )
        table.upsert(compute_visit_changes(batch_df, existing_visits, gap_ms), batch)

    valid_events = events.filter(has_user() & all_not_null("ts")).select(
        "userid", "ts", "page", "status"
    )
    return start(valid_events, warehouse, table, trigger, write_batch)


def run_stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into visits using a 30-minute inactivity gap."""
    return stream_user_visits(
        replay(spark, data_dir, LOG_DATA), Warehouse.scratch(spark)
    ).result()
