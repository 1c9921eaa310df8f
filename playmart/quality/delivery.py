"""Dry-run checks on a raw delivery: records a load would reject and keys it would ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import json_tags, json_text
from playmart.plans.parsing import (
    select_valid_rows,
    select_events_with_file_date,
    select_delivered_songs,
    parse_events,
    parse_songs,
    rejected,
)
from playmart.schema import SONG_DATA
from playmart.session import materialize
from playmart.sources.mapping import KeyMapping, get_top_level_keys
from playmart.sources.tables import (
    read_event_lines,
    read_event_mapping,
    read_song_files,
)
from playmart.sources.warehouse import Warehouse


def load_errors(lines: DataFrame, files: DataFrame, mapping: KeyMapping) -> DataFrame:
    """Return every event line and song file that would fail a strict load, with the reason."""
    error_columns = ["reason", "column_name"]
    event_errors = rejected(parse_events(lines, mapping, keep=["file_path", "line_no"]))
    song_errors = rejected(parse_songs(files, keep=["file_path"]))
    return event_errors.selectExpr(
        "'events' AS source", "file_path", "line_no", *error_columns
    ).unionByName(
        song_errors.selectExpr(
            "'songs' AS source", "file_path", "1L AS line_no", *error_columns
        )
    )


def raw_key_drift(lines: DataFrame, files: DataFrame, mapping: KeyMapping) -> DataFrame:
    """Count occurrences of each top-level key by JSON type, and flag the keys the load uses.

    A key that is not ``mapped`` is silently dropped by the load, and a key with multiple types
    indicates upstream schema drift.
    """
    events = select_valid_rows(select_events_with_file_date(lines)).selectExpr(
        "'events' AS source", "line_text AS text"
    )
    songs = select_valid_rows(select_delivered_songs(files)).selectExpr(
        "'songs' AS source", "body AS text"
    )
    # Most objects share a few shapes, so explode the keys of only one example per shape.
    shapes = (
        events.unionByName(songs)
        .groupBy("source", F.expr(json_text.shape("text")).alias("shape"))
        .agg(F.count("*").alias("objects"), F.any_value("text").alias("example"))
        .filter(json_text.is_object("example"))
    )
    # Append a null member to each shape so the same pass also yields the total object count.
    members_expr = f"inline(array_append({json_tags.members('example')}, NULL))"
    counts = materialize(
        shapes.selectExpr("source", "objects", members_expr)
        .groupBy(
            "source",
            F.expr(json_tags.string_text("key")).alias("json_key"),
            F.expr(json_tags.type_name("value")).alias("json_type"),
        )
        .agg(F.sum("objects").alias("occurrences")),
        "key-counts",
    )
    totals = counts.filter("json_key IS NULL").selectExpr(
        "source", "occurrences AS objects"
    )
    key = F.col("json_key")
    is_event_key = key.isin([*get_top_level_keys(mapping).values()])
    is_song_key = key.isin([*SONG_DATA.columns])
    is_mapped = F.when(F.col("source") == "events", is_event_key).otherwise(is_song_key)
    # The totals have one row per source, so they are safe to broadcast.
    return (
        counts.filter(key.isNotNull())
        .join(F.broadcast(totals), "source")
        .select(
            *counts.columns,
            F.expr("occurrences / objects AS share"),
            is_mapped.alias("mapped"),
        )
    )


def run_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of lines and files that would fail a strict load of the delivery."""
    errors = load_errors(*_read_delivery(spark, data_dir))
    return Warehouse.scratch(spark).save("load_errors", errors)


def run_raw_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the delivery that the load would ignore, or whose type varies."""
    return raw_key_drift(*_read_delivery(spark, data_dir))


def _read_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, KeyMapping]:
    return (
        read_event_lines(spark, data_dir),
        read_song_files(spark, data_dir),
        read_event_mapping(spark, data_dir),
    )
