"""Pipeline orchestration: recreate the tables, load a delivery, or run a full refresh."""

from __future__ import annotations

import hashlib
import itertools
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.plans.compaction import EVENTS, SONGS, Compactor, RawInput
from playmart.plans.staging import load_json_lines, read_json_lines, require_loadable
from playmart.plans.star import load_star_schema
from playmart.quality.tables import describe_columns
from playmart.schema import (
    EVENT_LINES,
    ID_COLUMNS,
    LOG_DATA,
    SONG_DATA,
    SONG_FILES,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from playmart.session import map_concurrently, scratch_path
from playmart.sources.mapping import KeyMapping
from playmart.sources.tables import read_event_mapping, read_table
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# (staging table spec, compacted data path, key mapping)
_Source = tuple[TableSpec, str, KeyMapping | None]


@dataclass(frozen=True)
class Delivery:
    """A batch of raw events and songs.

    ``compacted`` is the compaction output folder. Complete datasets in it are reused as is, so
    each delivery needs its own folder. With ``round_decimals``, numbers that exceed their column's
    decimal scale are rounded instead of truncated.
    """

    events: RawInput
    songs: RawInput
    event_mapping: KeyMapping
    compacted: str
    round_decimals: bool = False

    def load_id(self, load_number: int = 1) -> str:
        """Return the ID of this delivery's nth load, which is stable across restarts."""
        digest = hashlib.sha1(self.compacted.rstrip("/").encode()).hexdigest()
        return f"delivery-{digest[:16]}-{load_number}"

    def prepare(self, spark: SparkSession, strict: bool) -> None:
        """Compact the delivery and, with ``strict``, validate that every record can be loaded."""
        for spec, path, mapping in _compact_delivery(spark, self, strict):
            if strict:
                log.info("validating %s", path)
                parsed_df = read_json_lines(
                    spark, path, spec, mapping, self.round_decimals
                )
                require_loadable(parsed_df, spec)

    @classmethod
    def archived(cls, spark: SparkSession, data_dir: str, prefix: str = "") -> Delivery:
        """Create a delivery from the tables in ``data_dir``, using scratch space for compaction."""
        return cls(
            read_table(spark, data_dir, EVENT_LINES.named(prefix + EVENT_LINES.name)),
            read_table(spark, data_dir, SONG_FILES.named(prefix + SONG_FILES.name)),
            read_event_mapping(spark, data_dir),
            scratch_path(spark, "compacted"),
        )


def recreate_tables(warehouse: Warehouse, slices: int | None = None) -> None:
    """Drop the staging and star tables if they exist, and recreate them empty.

    With ``slices``, each star table that has an ID column is bucketed by it in all later loads.
    """
    for spec in WAREHOUSE_TABLES:
        log.info("recreating %s", spec.name)
        key = ID_COLUMNS.get(spec.name)
        warehouse.drop(spec.name)
        warehouse.create(spec.distributed(key, slices) if key and slices else spec)


def stage_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    load_id: str,
    strict: bool = False,
    concurrently: bool = True,
) -> list[str]:
    """Compact a delivery and append it to both staging tables as the batch ``load_id``.

    In strict mode, songs are loaded only after events load successfully. Returns the names of the
    tables that did not already contain the batch.
    """

    def load_source(source: _Source) -> bool:
        spec, path, mapping = source
        log.info("loading %s as %s", spec.name, load_id)
        table = warehouse.ensure(spec)
        return load_json_lines(
            table, path, mapping, strict, load_id, delivery.round_decimals
        )

    sources = _compact_delivery(warehouse.spark, delivery, strict)
    if concurrently and not strict:
        results = map_concurrently(warehouse.spark, load_source, sources)
    else:
        results = [load_source(source) for source in sources]
    return [
        spec.name for spec, was_written in zip(STAGING_TABLES, results) if was_written
    ]


def load_delivery(
    warehouse: Warehouse,
    delivery: Delivery,
    load_id: str | None = None,
    strict: bool = False,
    concurrently: bool = True,
) -> list[str]:
    """Append a delivery to staging, then append star rows built from the *entire* staging tables.

    On a populated warehouse this duplicates the history in the star tables. Use ``full_refresh``
    to rebuild from scratch, or ``playmart.maintenance`` for an incremental merge.

    Each of the seven tables commits independently under ``load_id`` and is skipped if it already
    has that batch. Retries are therefore idempotent and resume a load from wherever it stopped.
    Without a ``load_id``, this delivery's incomplete load is resumed, or a new one is started.
    Returns the names of the tables written by this call.
    """
    load_id = load_id or _resolve_load_id(warehouse, delivery)
    staged_tables = stage_delivery(warehouse, delivery, load_id, strict, concurrently)
    return staged_tables + load_star_schema(warehouse, load_id, concurrently)


def get_completed_steps(warehouse: Warehouse, load_id: str) -> list[str]:
    """Return the names of the tables that have committed ``load_id``, in load order."""
    names = [spec.name for spec in WAREHOUSE_TABLES if warehouse.has_table(spec.name)]
    return [name for name in names if warehouse.table(name).has_batch(load_id)]


def full_refresh(
    warehouse: Warehouse,
    delivery: Delivery,
    load_id: str | None = None,
    strict: bool = False,
    slices: int | None = None,
) -> None:
    """Rebuild all seven tables from a single delivery, discarding their existing data.

    Unreadable input, or invalid input with ``strict``, fails the job before any table is dropped.
    """
    delivery.prepare(warehouse.spark, strict)
    recreate_tables(warehouse, slices)
    load_delivery(warehouse, delivery, load_id, strict)


def summarize_load(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return each table's row counts before and after the latest load, and the rows it added."""

    def count_rows(name: str) -> DataFrame:
        is_from_load = F.col("_metadata.file_path").rlike(f"/{load_id}/[^/]+$")
        df = warehouse.table(name).read()
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count_if(~is_from_load).alias("rows_before"),
            F.count_if(is_from_load).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )

    return union_all(count_rows(spec.name) for spec in WAREHOUSE_TABLES)


def create_scratch_staging(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the historical staging data in ``data_dir``."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(spec: TableSpec) -> None:
        warehouse.create(spec, read_table(spark, data_dir, spec), batch="history")

    map_concurrently(spark, copy_table, STAGING_TABLES)
    return warehouse


def run_recreate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse seeded with historical staging data, and describe the resulting schema."""
    warehouse = create_scratch_staging(spark, data_dir)
    recreate_tables(warehouse)
    return describe_columns(warehouse)


def run_warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to a warehouse built from historical staging data, and report row counts."""
    warehouse = create_scratch_staging(spark, data_dir)
    load_star_schema(warehouse)
    delivery = Delivery.archived(spark, data_dir)
    load_delivery(warehouse, delivery)
    return summarize_load(warehouse, delivery.load_id())


def _resolve_load_id(warehouse: Warehouse, delivery: Delivery) -> str:
    load_ids = map(delivery.load_id, itertools.count(1))
    num_steps = len(WAREHOUSE_TABLES)
    return next(
        load_id
        for load_id in load_ids
        if len(get_completed_steps(warehouse, load_id)) < num_steps
    )


def _compact_delivery(
    spark: SparkSession, delivery: Delivery, strict: bool
) -> list[_Source]:
    """Compact a delivery's events and songs concurrently."""
    compactor = Compactor(spark, delivery.compacted, strict)
    steps = {
        EVENTS: lambda: compactor.compact_events(delivery.events),
        SONGS: lambda: compactor.compact_songs(delivery.songs),
    }

    def compact_dataset(dataset: str) -> None:
        if not steps[dataset]() and strict:
            compactor.require_clean(dataset)

    map_concurrently(spark, compact_dataset, list(steps))
    return [
        (LOG_DATA, compactor.path(EVENTS), delivery.event_mapping),
        (SONG_DATA, compactor.path(SONGS), None),
    ]
