"""Streaming aggregations that maintain summary tables by event time.

There is no watermark because events may arrive arbitrarily late, so the state store holds one
entry per summary row. Each micro-batch upserts only the rows that it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_if
from playmart.functions.events import (
    has_user,
    all_not_null,
    is_error,
    is_play,
    song_seconds,
)
from playmart.functions.time import is_valid_timestamp, utc_date, utc_hour
from playmart.quality.tables import (
    WITHIN_THRESHOLD,
    unpivot_null_counts,
    build_count_exprs,
)
from playmart.schema import LOG_DATA, TableSpec
from playmart.sources.keyed import KeyedTable
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    replay,
    start,
)


def stream_current_users(
    events: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain each user's activity totals and latest subscription level, location and user agent."""

    def latest_non_null(column: str) -> Column:
        return F.expr(
            f"(max((ts, {column})) FILTER (WHERE {column} IS NOT NULL)).{column}"
        )

    users = (
        events.filter(has_user() & all_not_null("ts"))
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            latest_non_null("level").alias("level"),
            latest_non_null("location").alias("location"),
            latest_non_null("useragent").alias("user_agent"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
        )
    )
    table = KeyedTable(warehouse, TableSpec.like("current_users", users), ["user_id"])
    return start(users, warehouse, table, trigger)


def stream_hourly_activity(
    events: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Aggregate requests, plays, seconds played and errors by hour and subscription level."""
    hourly_activity = (
        events.filter(is_valid_timestamp())
        .groupBy(utc_date().alias("event_date"), utc_hour().alias("hour"), "level")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_play()).alias("plays"),
            sum_if(is_play(), song_seconds()).alias("seconds"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    table = KeyedTable(
        warehouse,
        TableSpec.like("hourly_activity", hourly_activity),
        hourly_activity.columns[:3],
    )
    return start(hourly_activity, warehouse, table, trigger)


def stream_daily_null_check(
    events: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Run the null check per day and column, grouping events with no timestamp under a null date."""
    count_exprs = map(F.expr, build_count_exprs(events.columns))
    daily_counts = events.groupBy(utc_date().alias("event_date")).agg(*count_exprs)
    checks = unpivot_null_counts(daily_counts, "event_date", events.columns).selectExpr(
        "*", WITHIN_THRESHOLD
    )
    table = KeyedTable(
        warehouse, TableSpec.like("daily_null_check", checks), checks.columns[:2]
    )
    return start(checks, warehouse, table, trigger)


def run_stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into a table of each user's latest attributes and activity totals."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_current_users(events, Warehouse.scratch(spark)).result()


def run_stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into hourly counts by subscription level."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_hourly_activity(events, Warehouse.scratch(spark)).result()


def run_stream_daily_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events through a continuous null check."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_daily_null_check(events, Warehouse.scratch(spark)).result()
