"""Load JSON into the typed staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.ranking import first_per_group
from playmart.operators.skew import salted_join
from playmart.plans.compaction import EVENTS, SONGS, Compactor
from playmart.plans.parsing import (
    RejectedInputError,
    extract_columns,
    parse_events,
    rejected,
)
from playmart.schema import LOG_DATA, SONG_DATA, TableSpec
from playmart.session import materialize
from playmart.sources.files import sidecar_location, write_with_rejects
from playmart.sources.mapping import KeyMapping, mapping_by_name
from playmart.sources.tables import (
    read_event_lines,
    read_event_mapping,
    read_song_files,
)
from playmart.sources.warehouse import Table, Warehouse, new_batch_name

_REJECT_SCHEMA = "reason string, column_name string, text string"
_FILE_STATUS_SCHEMA = (
    "file_path string, line_count bigint, bad_lines bigint, status string, run_no int"
)


def read_json_lines(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    mapping: KeyMapping | None = None,
    round_decimals: bool = False,
) -> DataFrame:
    """Parse JSON lines under ``path`` into raw ``text``, ``spec`` columns and a validation result.

    Keys are mapped to columns using ``mapping``, or by name if it is omitted. Extra decimal places
    are truncated unless ``round_decimals`` is set.
    """
    lines = spark.read.text(path, lineSep="\n").toDF("text")
    mapping = mapping_by_name(spec) if mapping is None else mapping
    return extract_columns(lines, "text", spec, mapping, ["text"], round_decimals)


def require_loadable(parsed: DataFrame, spec: TableSpec) -> None:
    """Raise ``RejectedInputError`` if any parsed line is invalid."""
    if first_reject := rejected(parsed).first():
        target = (
            f"{spec.name}.{first_reject.column_name}"
            if first_reject.column_name
            else spec.name
        )
        raise RejectedInputError(f"bad line for {target}: {first_reject.reason}")


def load_json_lines(
    table: Table,
    path: str,
    mapping: KeyMapping | None = None,
    strict: bool = False,
    batch: str | None = None,
    round_decimals: bool = False,
) -> bool:
    """Append the JSON lines under ``path`` to a typed table, in one pass and one commit.

    Lines are parsed with ``read_json_lines``. Invalid lines are quarantined; with ``strict`` they
    fail the load instead and leave the table unchanged. Skips the load and returns False if the
    table already contains a batch with that name.
    """
    batch = batch or new_batch_name()
    if table.has_batch(batch):
        return False
    parsed = read_json_lines(table.spark, path, table.spec, mapping, round_decimals)
    is_invalid = F.col("reason").isNotNull()
    flagged = parsed.withColumns(
        {"text": F.when(is_invalid, F.col("text")), "rejected": is_invalid}
    )
    with table.new_batch(batch) as pending_batch:
        if write_with_rejects(flagged, pending_batch, "parquet") and strict:
            rejects = table.spark.read.parquet(
                sidecar_location(pending_batch, "rejects").path
            )
            require_loadable(rejects, table.spec)
    return True


def quarantine(table: Table) -> DataFrame:
    """Return ``reason``, ``column_name`` and ``text`` for lines rejected by loads into ``table``."""
    return table.attached("rejects", _REJECT_SCHEMA)


def load_clean_files(table: Table, lines: DataFrame, mapping: KeyMapping) -> None:
    """Load each event file atomically, skipping files that are already loaded.

    A file with any invalid line is rejected without blocking the others, and is retried on the
    next run. File status records are committed together with the loaded rows.
    """
    loaded_files = file_records(table).filter("status = 'loaded'").select("file_path")
    pending = salted_join(lines, loaded_files, "file_path", "anti")
    parsed = materialize(parse_events(pending, mapping, keep=["file_path"]), "parsed")
    file_statuses = materialize(
        parsed.groupBy("file_path")
        .agg(F.count("*").alias("line_count"), F.count("reason").alias("bad_lines"))
        .withColumn("status", F.expr("IF(bad_lines = 0, 'loaded', 'refused')"))
        .withColumn("run_no", F.lit(table.commit_count() + 1)),
        "file-records",
    )
    clean_files = file_statuses.filter("status = 'loaded'").select("file_path")
    rows_to_load = salted_join(
        parsed.drop("reason", "column_name"), clean_files, "file_path", "semi"
    )
    table.append(rows_to_load, keep=["file_path"], attach={"files": file_statuses})


def file_records(table: Table) -> DataFrame:
    """Return every file status recorded by ``load_clean_files``, with its run number."""
    return table.attached("files", _FILE_STATUS_SCHEMA)


def file_load_status(table: Table) -> DataFrame:
    """Return each file's latest load status and the number of its rows stored in the table."""
    latest = first_per_group(
        file_records(table), ["file_path"], [F.desc("run_no")]
    ).drop("run_no")
    stored_counts = table.read(kept="file_path string").groupBy("file_path").count()
    return latest.join(stored_counts, "file_path", "left").select(
        *latest.columns, F.coalesce("count", F.lit(0)).alias("loaded_rows")
    )


def run_load_log_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivered events and load them using the positional path mapping."""
    compactor = Compactor.scratch(spark)
    compactor.compact_events(read_event_lines(spark, data_dir))
    table = Warehouse.scratch(spark).create(LOG_DATA)
    load_json_lines(table, compactor.path(EVENTS), read_event_mapping(spark, data_dir))
    return table.read()


def run_load_song_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivered songs and load them, matching keys to columns by name."""
    compactor = Compactor.scratch(spark)
    compactor.compact_songs(read_song_files(spark, data_dir))
    table = Warehouse.scratch(spark).create(SONG_DATA)
    load_json_lines(table, compactor.path(SONGS))
    return table.read()


def run_load_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean event files, retry the rejected ones, and report each file's status."""
    lines = read_event_lines(spark, data_dir)
    mapping = read_event_mapping(spark, data_dir)
    table = Warehouse.scratch(spark).create(LOG_DATA)
    load_clean_files(table, lines, mapping)
    load_clean_files(table, lines, mapping)
    return file_load_status(table)
