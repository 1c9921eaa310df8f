"""CLI command handlers. Each function's name and docstring are the command's name and help text."""

from __future__ import annotations

import argparse
import hashlib
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.cli.menu import DELIVERY_CHECKS, REPORTS, STREAMS
from playmart.jobs import get_all_jobs
from playmart.maintenance.delivery import merge_delivery
from playmart.maintenance.erasure import erase_users
from playmart.plans import layout
from playmart.plans.compaction import EVENTS, Compactor
from playmart.plans.gate import gated_refresh
from playmart.plans.nested import load_nested_fields
from playmart.plans.parsing import (
    FILE_DATE_COLUMNS,
    select_valid_rows,
    parse_events,
    parse_songs,
)
from playmart.plans.pipeline import (
    Delivery,
    full_refresh,
    load_delivery,
    recreate_tables,
)
from playmart.plans.publishing import PublishedDelivery, publish_delivery
from playmart.plans.replay import (
    load_lines_with_lineage,
    refused_lines,
    replay_quarantine,
)
from playmart.plans.staging import file_load_status, load_clean_files
from playmart.quality.tables import write_quality_report
from playmart.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    EVENT_LINES,
    FACT_SONGPLAYS,
    LOG_DATA,
    LOG_JSON_PATHS,
    SONG_DATA,
)
from playmart.session import temporary_scratch
from playmart.sources.files import Location
from playmart.sources.mapping import KeyMapping, mapping_from_file, paths_from_file
from playmart.sources.raw import (
    RawTree,
    read_event_tree,
    read_song_tree,
    stream_event_tree,
)
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import AVAILABLE_NOW, read_parquet_stream

# Maps a parameter name to a factory for its value, called only if the job declares that parameter.
InputProviders = dict[str, Callable[[], object]]

_POLL_INTERVAL_SECONDS = 60


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact raw event and song files into two JSON Lines datasets."""
    Compactor(spark, args.compacted, args.strict, args.files).compact(
        args.events, args.songs
    )


def create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop and recreate the staging and star schema tables."""
    recreate_tables(_open_warehouse(spark, args), args.slices)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to staging, then append all staged data to the star schema."""
    load_delivery(
        _open_warehouse(spark, args),
        _build_delivery(spark, args),
        args.load_id,
        args.strict,
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the staging and star schema tables from one delivery."""
    delivery = _build_delivery(spark, args)
    full_refresh(
        _open_warehouse(spark, args), delivery, args.load_id, args.strict, args.slices
    )


def gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh, replacing the live tables only if row count and null checks pass."""
    warehouse = _open_warehouse(spark, args)
    delivery = _build_delivery(spark, args)
    gated_refresh(
        warehouse, delivery, args.max_null_share, args.exempt, args.strict, args.slices
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a compacted delivery and its mapping to an object store, and mark it complete."""
    paths_df = spark.createDataFrame(
        paths_from_file(spark, args.mapping), LOG_JSON_PATHS.schema
    )
    publish_delivery(Compactor(spark, args.compacted), paths_df.coalesce(1), args.store)


def load_published(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a published delivery to staging, unless any of its files are missing."""
    PublishedDelivery(spark, args.store).stage(
        _open_warehouse(spark, args), args.strict
    )


def load_fields(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append selected fields of compacted events, including nested fields, to a custom table."""
    fields = json.loads(Location(spark, args.fields).read_text())
    path = Compactor(spark, args.compacted).finished_path(EVENTS)
    load_nested_fields(
        _open_warehouse(spark, args), args.table, path, fields, args.strict
    )


def load_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage event lines with their source file and line number so invalid ones can be corrected."""
    lines_df = read_event_tree(spark, args.events, numbered=True)
    load_lines_with_lineage(
        _open_warehouse(spark, args).ensure(LOG_DATA),
        lines_df,
        _load_key_mapping(spark, args),
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage corrected lines from quarantine and list those that are still invalid."""
    table = _open_warehouse(spark, args).table(args.table or LOG_DATA.name)
    replay_quarantine(
        table, spark.read.parquet(args.mends), _load_key_mapping(spark, args)
    )
    _output_result(refused_lines(table), "refused_lines", args)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase users from staging and the star schema, and list old directories that must be expired."""
    print(
        *erase_users(_open_warehouse(spark, args), spark.read.parquet(args.users)),
        sep="\n",
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's batches into one. The table must have no active writers."""
    _open_warehouse(spark, args).table(args.table).rewrite()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphaned table directories and their sizes in bytes. Nothing is deleted."""
    warehouse = _open_warehouse(spark, args)
    for name in warehouse.root.folder_names():
        for folder in warehouse.unused_folders(name, 3600 * args.grace_hours):
            print(folder.total_size(), folder, sep="\t")


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery to staging and incrementally merge it into the keyed tables."""
    delivery = _build_delivery(spark, args)
    merge_delivery(
        _open_warehouse(spark, args), delivery, args.load_id, args.strict, args.backfill
    )


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage new event files that have no invalid lines, and list every file's load status."""
    table = _open_warehouse(spark, args).ensure(LOG_DATA)
    load_clean_files(
        table, read_event_tree(spark, args.events), _load_key_mapping(spark, args)
    )
    _output_result(file_load_status(table), "file_load_status", args)


def partition(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write events partitioned by source file date and report arrival delays."""
    lines_df = read_event_tree(spark, args.events)
    events_df = select_valid_rows(
        parse_events(lines_df, _load_key_mapping(spark, args), keep=FILE_DATE_COLUMNS)
    )
    table = layout.write_partitioned_by_file_date(
        _open_warehouse(spark, args), events_df
    )
    _output_result(layout.arrival_delays(table.read()), "arrival_delays", args)


def distribute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write copies of the star schema tables distributed by ID and report data skew."""
    warehouse = _open_warehouse(spark, args)
    balance_df = layout.distribute_star_tables(warehouse, warehouse.read, args.slices)
    _output_result(balance_df, "slice_balance", args)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a delivery without loading it, on its own or against a warehouse's history."""
    mapping = _load_key_mapping(spark, args)
    lines_df = read_event_tree(spark, args.events, numbered=args.check == "load_errors")
    song_files_df = read_song_tree(spark, args.songs)
    inputs = (
        _get_warehouse_inputs(_open_warehouse(spark, args)) if args.warehouse else {}
    )
    inputs |= {
        "lines": lambda: lines_df,
        "files": lambda: song_files_df,
        "mapping": lambda: mapping,
        "new_events": lambda: select_valid_rows(
            parse_events(lines_df, mapping, keep=["file_path"])
        ),
        "new_tables": lambda: {
            LOG_DATA.name: select_valid_rows(parse_events(lines_df, mapping)),
            SONG_DATA.name: select_valid_rows(parse_songs(song_files_df)),
        },
    }
    _output_result(
        _call_job(DELIVERY_CHECKS[args.check], inputs, args), args.check, args
    )


def quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Markdown report of the row count and null checks."""
    failed = write_quality_report(
        _open_warehouse(spark, args), args.report, args.exempt
    )
    if args.enforce and failed:
        raise SystemExit(f"checks failed for {', '.join(failed)}; see {args.report}")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check or model against a warehouse."""
    inputs = _get_warehouse_inputs(_open_warehouse(spark, args))
    _output_result(_call_job(REPORTS[args.name], inputs, args), args.name, args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a warehouse table by streaming files from a landing directory."""
    if args.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", args.state_partitions)
    warehouse = _open_warehouse(spark, args)
    inputs = _get_warehouse_inputs(warehouse) | {
        "trigger": lambda: (
            {"processingTime": args.every} if args.every else AVAILABLE_NOW
        ),
        "events": lambda: read_parquet_stream(
            spark, args.feed, LOG_DATA, args.files_per_batch
        ),
        "lines": lambda: read_parquet_stream(
            spark, args.feed, EVENT_LINES, args.files_per_batch
        ),
        "mapping": lambda: _load_key_mapping(spark, args),
    }
    feed_path = Location(spark, args.feed).absolute().path
    digest = hashlib.sha1(
        f"{feed_path} {dict(args.set).get('into', '')}".encode()
    ).hexdigest()
    file_log_path = f"{warehouse.root}/_feeds/{args.name}-{digest[:16]}"
    if args.raw:
        inputs["lines"] = lambda: stream_event_tree(
            spark, feed_path, file_log_path, args.files_per_batch
        )
        inputs["events"] = lambda: select_valid_rows(
            parse_events(inputs["lines"](), _load_key_mapping(spark, args))
        )
    query = _call_job(STREAMS[args.name], inputs, args).query
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        if args.raw and args.every:
            with temporary_scratch(spark):
                RawTree(spark, feed_path).note_arrivals(file_log_path)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against a warehouse using unqualified table names."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_open_warehouse(spark, args).database)
    try:
        _output_result(spark.sql(args.query), "query_result", args)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a standalone job on a directory of Parquet input tables."""
    _output_result(get_all_jobs()[args.name](spark, args.data), args.name, args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _load_key_mapping(spark: SparkSession, args: argparse.Namespace) -> KeyMapping:
    if not args.mapping:
        raise SystemExit("reading raw event lines needs --mapping")
    return mapping_from_file(spark, args.mapping, LOG_DATA)


def _build_delivery(spark: SparkSession, args: argparse.Namespace) -> Delivery:
    mapping = _load_key_mapping(spark, args)
    return Delivery(
        args.events, args.songs, mapping, args.compacted, args.round_decimals
    )


def _get_warehouse_inputs(warehouse: Warehouse) -> InputProviders:
    return {
        "warehouse": lambda: warehouse,
        "read": lambda: warehouse.read,
        "tables": lambda: {
            name: warehouse.read(name) for name in (LOG_DATA.name, SONG_DATA.name)
        },
        "events": lambda: warehouse.read(LOG_DATA.name),
        "songs": lambda: warehouse.read(SONG_DATA.name),
        "fact": lambda: warehouse.read(FACT_SONGPLAYS.name),
        "song_rows": lambda: warehouse.read(DIM_SONGS.name),
        "artist_rows": lambda: warehouse.read(DIM_ARTISTS.name),
    }


def _call_job(job_fn: Callable, inputs: InputProviders, args: argparse.Namespace):
    """Call a job with the ``--set`` values and the ``inputs`` that match its parameter names."""
    settings = dict(args.set)
    signature = inspect.signature(job_fn)
    input_kwargs = {
        name: provider()
        for name, provider in inputs.items()
        if name in signature.parameters
    }
    try:
        signature.bind(**input_kwargs, **settings)
    except TypeError as error:
        raise SystemExit(f"{job_fn.__name__}: {error}") from error
    return job_fn(**input_kwargs, **settings)


def _output_result(df: DataFrame, name: str, args: argparse.Namespace) -> None:
    if args.output:
        df = Warehouse(df.sparkSession, args.output).save(name, df)
    df.show(args.rows, truncate=60)
