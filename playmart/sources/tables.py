"""Readers for input tables stored as ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schema import (
    EVENT_LINES,
    LOG_DATA,
    LOG_JSON_PATHS,
    SONG_DATA,
    SONG_FILES,
    TableSpec,
)
from playmart.sources.mapping import KeyMapping, mapping_from_table


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_DATA)


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_DATA)


def read_staging(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the event and song staging tables."""
    return read_events(spark, data_dir), read_songs(spark, data_dir)


def read_staging_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        spec.name: read_table(spark, data_dir, spec) for spec in (LOG_DATA, SONG_DATA)
    }


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENT_LINES)


def read_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SONG_FILES)


def read_event_mapping(spark: SparkSession, data_dir: str) -> KeyMapping:
    return mapping_from_table(read_table(spark, data_dir, LOG_JSON_PATHS), LOG_DATA)
