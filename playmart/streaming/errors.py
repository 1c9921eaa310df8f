"""Join failed requests to the song plays that shortly preceded them in the same session.

Either side of the join can arrive arbitrarily late, so a stream-stream join could never evict
plays from its state. Instead, each micro-batch appends its plays and errors to a history table and
is joined with the stored rows for the same sessions and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null, is_error, is_play
from playmart.functions.time import period_index
from playmart.operators.pruning import DayRanges, prefilter_by_keys
from playmart.operators.skew import salted_join
from playmart.schema import LOG_DATA, TableSpec
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse
from playmart.streaming.runner import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    replay,
    start,
)

_SONG_COLUMNS = {"song": "string", "artist": "string"}
PLAYS_AND_ERRORS = TableSpec(
    "plays_and_errors",
    {
        "session_id": "bigint",
        "ts": "bigint",
        "status": "int",
        **_SONG_COLUMNS,
        "batch": "string",
    },
    dated_by="ts",
)
PLAYS_BEFORE_ERRORS = TableSpec(
    "plays_before_errors",
    {
        "session_id": "bigint",
        "error_ts": "bigint",
        "status": "int",
        "play_ts": "bigint",
        **_SONG_COLUMNS,
    },
)


def join_plays_to_errors(requests: DataFrame, batch: str, within_ms: int) -> DataFrame:
    """Return the matching play-error pairs in which at least one row belongs to ``batch``.

    The join key includes a time bucket of width ``within_ms``. Each error is matched only against
    its own bucket and the previous one, which also spreads very long sessions across tasks.
    """
    time_bucket = period_index(max(within_ms, 1))
    bucketed_df = requests.withColumns(
        {"slot": time_bucket, "is_new": F.col("batch") == batch}
    )
    plays = bucketed_df.filter(~is_error()).selectExpr(
        "session_id", "slot", "ts AS play_ts", "song", "artist", "is_new AS is_new_play"
    )
    errors = bucketed_df.filter(is_error()).selectExpr(
        "session_id",
        "explode(array(slot, slot - 1)) AS slot",
        "ts AS error_ts",
        "status",
        "is_new AS is_new_error",
    )
    # Materialize errors so the planner knows they are small and can avoid shuffling plays.
    return (
        salted_join(plays, materialize(errors, "errors"), ["session_id", "slot"])
        .filter("is_new_play OR is_new_error")
        .filter(F.expr("error_ts - play_ts").between(0, within_ms))
        .select(*PLAYS_BEFORE_ERRORS.columns)
    )


def stream_plays_before_errors(
    events: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    within_ms: int = 600_000,
) -> StreamingTable:
    """Append each error paired with every play up to ``within_ms`` earlier in the same session."""
    history_table = warehouse.ensure(PLAYS_AND_ERRORS)
    table = warehouse.ensure(PLAYS_BEFORE_ERRORS)

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        new_requests = materialize(batch_df, "arrivals")
        history_table.append(new_requests.withColumn("batch", F.lit(batch)), batch)
        pruned_history = DayRanges.of(new_requests).rows_near(
            history_table.read(), margin_ms=within_ms
        )
        requests = prefilter_by_keys(pruned_history, new_requests.select("session_id"))
        table.append(join_plays_to_errors(requests, batch, within_ms), batch)

    valid_events = events.filter(
        all_not_null("sessionid", "ts") & (is_play() | is_error())
    )
    requests = valid_events.selectExpr(
        "sessionid AS session_id", "ts", "status", *_SONG_COLUMNS
    )
    return start(requests, warehouse, table, trigger, write_batch, history_table)


def run_stream_plays_before_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged events, joining failed requests to the plays shortly before them."""
    events = replay(spark, data_dir, LOG_DATA)
    return stream_plays_before_errors(events, Warehouse.scratch(spark)).result()
