"""Write streams to warehouse tables and replay stored tables as streams.

After a restart, Spark may retry the last micro-batch with the same batch ID and input. To make
writes idempotent, each micro-batch is committed under a name derived from the query ID and batch
ID, and the write is skipped if that name is already committed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schema import TableSpec
from playmart.session import default_settings, scratch_path, temporary_scratch
from playmart.sources.files import Location
from playmart.sources.keyed import KeyedTable
from playmart.sources.tables import read_table, table_path
from playmart.sources.warehouse import Table, Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

_MIN_ROWS_PER_FILE = 25_000
# These tables accept arbitrarily late events, so state is never evicted and must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: Table | KeyedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, as it does with ``AVAILABLE_NOW``, and read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table | KeyedTable,
    trigger: Trigger,
    write_batch: Callable[[DataFrame, str], object] | None = None,
    history_table: Table | None = None,
) -> StreamingTable:
    """Start writing ``stream_df`` to ``table``, resuming from its checkpoint if one exists.

    By default, rows are appended to a plain table or upserted into a keyed table. ``write_batch``
    overrides this; it receives each micro-batch and the batch name it must commit under.
    ``history_table`` is where ``write_batch`` stores rows from earlier micro-batches.

    The checkpoint is tied to the table ID. If the table is recreated, the stream restarts from the
    beginning of its source, and its history table must have been dropped as well.
    """
    spark = stream_df.sparkSession
    is_keyed = isinstance(table, KeyedTable)
    write_batch = write_batch or (table.upsert if is_keyed else table.append)
    checkpoint = (
        warehouse.root
        / "_streams"
        / f"{table.spec.name}-{table.identity()}".rstrip("-")
    )
    if history_table:
        _validate_checkpoint_history(checkpoint, history_table, table.spec.name)

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_text())["id"]
        batch = f"stream-{query_id}-{batch_id:010d}"
        if table.has_batch(batch):
            # Force evaluation: stateful operators only commit state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(spark):
            write_batch(batch_df, batch)

    # The state partition count is fixed on first start. Use the session setting, or one per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, {**_STATE_STORE_SETTINGS, **shuffle_settings}):
        query = (
            stream_df.writeStream.outputMode("update" if is_keyed else "append")
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(write_batch_idempotently)
            .trigger(**trigger)
            .start()
        )
    return StreamingTable(query, table)


def _validate_checkpoint_history(
    checkpoint: Location, history_table: Table, table_name: str
) -> None:
    history_id_file = checkpoint / "history"
    if not history_id_file.exists() and (
        checkpoint.exists() or not history_table.batches()
    ):
        history_id_file.publish_text(history_table.identity())
    if (
        not history_id_file.exists()
        or history_id_file.read_text() != history_table.identity()
    ):
        raise ValueError(
            f"{table_name} and {history_table.spec.name} are out of step: drop both to start over"
        )


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream with the schema of ``spec``."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    spark: SparkSession, data_dir: str, spec: TableSpec, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a streaming source of about ``num_batches`` micro-batches.

    Micro-batches consist of whole files, so a table with too few is first split into smaller files.
    """
    source_df = read_table(spark, data_dir, spec)
    path = table_path(data_dir, spec)
    num_files = len(source_df.inputFiles())
    if num_files < num_batches:
        rows_per_batch = math.ceil(source_df.count() / num_batches)
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            1 + rows_per_batch // _MIN_ROWS_PER_FILE,
        )
        path = scratch_path(spark, "feed")
        source_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(path)
        num_files = len(spark.read.schema(spec.schema).parquet(path).inputFiles())
    return read_parquet_stream(spark, path, spec, math.ceil(num_files / num_batches))
