"""Append-only streams for staging raw lines, deduplicating events and loading songplays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.events import SONG_KEY, all_not_null
from playmart.operators.pruning import deduplicate_new_events
from playmart.plans.replay import load_lines_with_lineage
from playmart.plans.star import REQUEST_COLUMNS, fact_songplays
from playmart.schema import EVENT_LINES, FACT_SONGPLAYS, LOG_DATA, TableSpec
from playmart.session import materialize
from playmart.sources.mapping import KeyMapping
from playmart.sources.tables import read_event_mapping, read_songs
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    replay,
    start,
)

_LINE_KEY_COLUMNS = {"file_path": "string", "line_no": "bigint"}


def stream_load_events(
    lines: DataFrame,
    mapping: KeyMapping,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    into: str = "traced_log_data",
) -> StreamingTable:
    """Load incoming lines into the typed table ``into``, with their source file and line number.

    Loading into ``log_data`` makes the events available to the star schema and reports. Invalid
    lines never fail the stream: they go to ``plans.replay.refused_lines`` in the same commit.
    """
    lineage_spec = TableSpec(into, {**_LINE_KEY_COLUMNS, **LOG_DATA.columns})
    table = warehouse.ensure(LOG_DATA if into == LOG_DATA.name else lineage_spec)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        load_lines_with_lineage(table, batch_df, mapping, batch)

    return start(lines, warehouse, table, trigger, write_batch)


def stream_songplays(
    events: DataFrame,
    songs: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingTable:
    """Join incoming events to a static song catalog and append the matches to ``fact_songplays``.

    Joining within each micro-batch reuses the batch job's skew handling for popular songs.
    """
    table = warehouse.ensure(FACT_SONGPLAYS)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(fact_songplays(batch_df, songs), batch)

    # Filters and projections inside foreachBatch are not pushed down to the scan, so apply them here.
    requests = events.filter(all_not_null(*SONG_KEY)).select(*REQUEST_COLUMNS)
    return start(requests, warehouse, table, trigger, write_batch)


def stream_dedupe_events(
    events: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    into: str = "unique_log_data",
) -> StreamingTable:
    """Append each event's first occurrence to ``into``, dropping even arbitrarily late duplicates.

    Without a watermark, the state store would hold a second copy of the whole table, so events are
    deduplicated against the table itself. Duplicates share an event date, so only the dates present
    in the micro-batch are read.
    """
    table = warehouse.ensure(TableSpec(into, LOG_DATA.columns, dated_by="ts"))

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        table.append(
            deduplicate_new_events(
                materialize(batch_df, "arrivals"), table.read(), dated=True
            ),
            batch,
        )

    return start(events, warehouse, table, trigger, write_batch)


def run_stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw event lines into staging with exactly-once semantics."""
    lines = replay(spark, data_dir, EVENT_LINES)
    mapping = read_event_mapping(spark, data_dir)
    return stream_load_events(lines, mapping, Warehouse.scratch(spark)).result()


def run_stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into the songplays fact table."""
    events = replay(spark, data_dir, LOG_DATA)
    songs = read_songs(spark, data_dir)
    return stream_songplays(events, songs, Warehouse.scratch(spark)).result()


def run_stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events into a deduplicated table."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_dedupe_events(events, Warehouse.scratch(spark)).result()
