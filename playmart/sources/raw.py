"""Readers for directory trees of raw event and song files.

Their output matches the ``event_lines`` and ``song_files`` archive tables byte for byte, so every
job accepts either source. File paths are relative to the root directory.

Spark's file sources skip empty files and names that start with ``_``, fail on names containing a
colon, and strip byte-order marks. Every input line must be loaded or reported, so files are listed
and read on the executors using Arrow file systems. Large event files are read in splits.
"""

from __future__ import annotations

import itertools
import math
import re
import sys
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.session import materialize
from playmart.sources.files import Location

# Pickle this module by value so executors can run its helpers without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A null size marks a directory that has not been listed yet.
_FILE_ENTRY_SCHEMA = "file_path string, modified_at timestamp_ntz, size bigint"
# A split contains the lines that start within its byte range.
_FILE_SPLIT_SCHEMA = "file_path string, start bigint, end bigint, lines_before bigint"
_PIECE_BYTES = 128 * 2**20
_READ_BYTES = 8 * 2**20
_FILES_PER_TASK = 20_000
_ROWS_PER_BATCH = 2_000


def is_delivered() -> Column:
    """Build a ``file_path`` predicate matching ``.json`` files with no dot-prefixed component."""
    path = F.col("file_path")
    return path.endswith(".json") & ~path.startswith(".") & ~path.contains("/.")


class RawTree:
    """A snapshot of the input ``files`` under a root directory and their ``size`` in bytes."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = _ArrowFileStore(Location(spark, root).absolute().path)
        parallelism = spark.sparkContext.defaultParallelism
        root_df = spark.sql(
            "SELECT '' AS file_path, NULL::timestamp_ntz AS at, NULL::bigint AS size"
        )
        entries_df = _flat_map(
            root_df,
            partial(self._store.expand, until_pending=2 * parallelism),
            _FILE_ENTRY_SCHEMA,
        )
        entries_df = _flat_map(
            entries_df.repartition(parallelism), self._store.expand, _FILE_ENTRY_SCHEMA
        )

        metrics = Observation()
        observed_df = entries_df.observe(
            metrics, F.count("*").alias("files"), F.sum("size").alias("size")
        )
        self.files = materialize(observed_df, "listing")
        self.size = metrics.get["size"] or 0
        estimated_tasks = (
            metrics.get["files"] / _FILES_PER_TASK + self.size / _PIECE_BYTES
        )
        self._tasks = max(parallelism, math.ceil(estimated_tasks))

    def event_lines(self, numbered: bool = False) -> DataFrame:
        """Return one row per line of each file: ``file_path``, ``line_no`` and ``line_text``.

        Numbering lines after a file's first split requires an extra scan, so ``line_no`` is null
        for those lines unless ``numbered`` is set.
        """
        return self._lines(self._pieces(self.files, numbered).repartition(self._tasks))

    def song_files(self) -> DataFrame:
        """Return ``file_path``, ``modified_at`` and ``body`` per file, including empty files."""
        schema = "file_path string, modified_at timestamp_ntz, body binary"
        contents_df = _flat_map(
            self.files.repartition(self._tasks), self._store.read_body, schema
        )
        return contents_df.withColumn("body", F.col("body").cast("string"))

    def note_arrivals(self, ledger: str) -> None:
        """Register new non-empty files in the ``ledger`` manifest directory in a single commit."""
        manifest_dir = Location(self.files.sparkSession, ledger)
        manifest_dir.make_folder()
        manifest_df = manifest_dir.spark.read.schema(_FILE_SPLIT_SCHEMA).parquet(
            ledger, recursiveFileLookup=True
        )
        new_files_df = materialize(
            self.files.where("size > 0").join(manifest_df, "file_path", "anti")
        )
        if not new_files_df.isEmpty():
            with manifest_dir.publishing(f"arrivals-{uuid.uuid4().hex}") as staging_dir:
                splits_df = self._pieces(new_files_df, numbered=True)
                splits_df.write.option("maxRecordsPerFile", 1).parquet(staging_dir.path)

    def stream_lines(
        self, ledger: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream numbered lines from current and future files in the ``ledger`` manifest."""
        reader = self.files.sparkSession.readStream.schema(_FILE_SPLIT_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._lines(reader.parquet(ledger, recursiveFileLookup=True))

    def _pieces(self, files: DataFrame, numbered: bool) -> DataFrame:
        start_offsets = F.explode(
            F.expr(f"sequence(0, size - 1, {_PIECE_BYTES}L)")
        ).alias("start")
        splits_df = files.where("size > 0").select("file_path", "size", start_offsets)
        splits_df = splits_df.withColumn("end", F.col("start") + _PIECE_BYTES)
        line_offset = F.when(F.col("start") == 0, 0)
        if numbered:
            schema = "file_path string, start bigint, end bigint, lines bigint"
            splits_df = _flat_map(
                splits_df.repartition(self._tasks), self._store.count_lines, schema
            )
            line_offset = F.sum("lines").over(
                Window.partitionBy("file_path").orderBy("start")
            )
            line_offset -= F.col("lines")
        return splits_df.select(
            "file_path", "start", "end", line_offset.cast("long").alias("lines_before")
        )

    def _lines(self, splits_df: DataFrame) -> DataFrame:
        store = self._store

        def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for path, start, end, line_offset in _values(batches):
                for lines in store.read_lines(path, start, end):
                    line_numbers = pa.nulls(len(lines), pa.int64())
                    if line_offset is not None:
                        line_numbers = np.arange(len(lines)) + line_offset + 1
                        line_offset = line_offset + len(lines)
                    columns = [
                        pa.repeat(path, len(lines)),
                        line_numbers,
                        pa.array(lines, pa.binary()),
                    ]
                    yield pa.record_batch(
                        columns, ["file_path", "line_no", "line_text"]
                    )

        lines_df = splits_df.mapInArrow(
            read_splits, "file_path string, line_no bigint, line_text binary"
        )
        return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def read_event_tree(
    spark: SparkSession, root: str, numbered: bool = False
) -> DataFrame:
    return RawTree(spark, root).event_lines(numbered)


def read_song_tree(spark: SparkSession, root: str) -> DataFrame:
    return RawTree(spark, root).song_files()


def stream_event_tree(
    spark: SparkSession, root: str, ledger: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the event files under ``root``. Files must arrive by atomic rename.

    ``ledger`` is the manifest directory that tracks this stream's discovered files, and must stay
    the same across restarts. Call ``RawTree(spark, root).note_arrivals(ledger)`` to make new files
    available to a running stream.
    """
    tree = RawTree(spark, root)
    tree.note_arrivals(ledger)
    return tree.stream_lines(ledger, files_per_batch)


class _ArrowFileStore:
    """A handle to a directory tree on an Arrow file system, cheap to serialize with each task."""

    def __init__(self, uri: str):
        arrow_uri = re.sub(r"\As3[an]:", "s3:", quote(uri, safe="/:@"))
        self.files, self.base = arrow_fs.FileSystem.from_uri(arrow_uri)
        if self.files.get_file_info(self.base).type != arrow_fs.FileType.Directory:
            raise NotADirectoryError(f"there is no folder {uri}")

    def walk(self, directory: str, until_pending: int = sys.maxsize) -> Iterator[tuple]:
        """List input files breadth-first.

        Once at least ``until_pending`` directories are queued, stop and yield them unexpanded.
        """
        pending_dirs = deque([directory])
        while 0 < len(pending_dirs) < until_pending:
            parent = pending_dirs.popleft()
            for info in self.files.get_file_info(
                arrow_fs.FileSelector(f"{self.base}/{parent}")
            ):
                if info.base_name.startswith("."):
                    continue
                if info.type == arrow_fs.FileType.Directory:
                    pending_dirs.append(f"{parent}{info.base_name}/")
                elif info.base_name.endswith(".json"):
                    yield parent + info.base_name, info.mtime, info.size or 0
        yield from ((path, None, None) for path in pending_dirs)

    def expand(
        self, path: str, modified_at, size: int | None, **limit: int
    ) -> Iterable[tuple]:
        return self.walk(path, **limit) if size is None else [(path, modified_at, size)]

    def read_body(self, path: str, modified_at, size: int) -> Iterator[tuple]:
        with self.files.open_input_stream(f"{self.base}/{path}") as stream:
            yield path, modified_at, stream.read()

    def count_lines(
        self, path: str, size: int, start: int, end: int
    ) -> Iterator[tuple]:
        """Count a split's lines. The last split reports 0, as no line offset depends on it."""
        line_chunks = self.read_lines(path, start, end) if end < size else []
        yield path, start, end, sum(map(len, line_chunks))

    def read_lines(self, path: str, start: int, end: int) -> Iterator[list[bytes]]:
        """Yield the lines that start in the byte range ``[start, end)``, in chunks of a few MB."""
        with self.files.open_input_file(f"{self.base}/{path}") as file:

            def read_to_line_end(offset: int) -> bytes:
                chunks = [file.read_at(2**16, offset)]
                while chunks[-1] and b"\n" not in chunks[-1]:
                    offset += len(chunks[-1])
                    chunks.append(file.read_at(2**16, offset))
                return b"".join([*chunks[:-1], *chunks[-1].partition(b"\n")[:2]])

            offset = start - 1 + len(read_to_line_end(start - 1)) if start else 0
            end = min(end, file.size())
            while offset < end:
                data = file.read_at(min(_READ_BYTES, end - offset) - 1, offset)
                data += read_to_line_end(offset + len(data))
                offset += len(data)
                yield data.removesuffix(b"\n").split(b"\n")


def _values(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterable]:
    return (row.values() for batch in batches for row in batch.to_pylist())


def _flat_map(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results into bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def flat_map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = itertools.chain.from_iterable(
            itertools.starmap(func, _values(batches))
        )
        while chunk := list(itertools.islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(flat_map_batches, schema)
