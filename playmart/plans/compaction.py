"""Compact many small raw files into a JSON Lines dataset with few files.

Opening a small file costs far more than reading it, so a delivery is compacted once and loaded
from the compacted output as often as needed. Lines are processed as text to preserve all keys and
values, including unknown ones. Invalid input is quarantined inside the output, hidden from readers.

A ``_SUCCESS`` marker indicates a complete output. It is written after the output has been moved
into place, so it is also safe on storage without atomic renames. A complete output is never
overwritten, even if the input has since changed.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.functions import json_text
from playmart.operators.frames import estimate_size_bytes
from playmart.operators.json_values import STRING, WRONG_TYPE, with_json_values
from playmart.plans.parsing import (
    FILE_DATE_COLUMNS,
    RejectedInputError,
    select_events_with_file_date,
    select_delivered_songs,
)
from playmart.schema import quoted
from playmart.session import scratch_path
from playmart.sources.files import (
    AuditHook,
    Location,
    sidecar_location,
    write_with_rejects,
)
from playmart.sources.raw import RawTree, read_song_tree

log = logging.getLogger(__name__)

EVENTS = "events"
SONGS = "songs"

# The root path of a raw directory tree, or a DataFrame in the format the tree readers return.
RawInput = str | DataFrame

_SUCCESS_MARKER = "_SUCCESS"
# Minimum and maximum input bytes per output file when coalescing without a shuffle.
_SMALLEST_FILE = 64 * 2**20
_LARGEST_FILE = 512 * 2**20
_REJECT_SCHEMA = "file_path string, line_no bigint, reason string, text string"


class Compactor:
    """Writes and reads the compacted ``events`` and ``songs`` datasets in a folder.

    With ``strict``, any invalid line or file fails the dataset and none of it is published. The
    file count scales with input size unless ``file_count`` is set. ``audit`` is called on each
    written dataset before it is published and can abort publishing by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        strict: bool = False,
        file_count: int | None = None,
        audit: AuditHook | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, folder).absolute()
        self.strict = strict
        self.file_count = file_count
        self.audit = audit

    @classmethod
    def scratch(cls, spark: SparkSession) -> Compactor:
        """Create a compactor that writes to a new folder in the shared scratch space."""
        return cls(spark, scratch_path(spark, "compacted"))

    def compact(self, events: RawInput, songs: RawInput) -> dict[str, bool]:
        """Compact events, then songs. Map each dataset to True if written or False if skipped."""
        return {EVENTS: self.compact_events(events), SONGS: self.compact_songs(songs)}

    def compact_events(self, source: RawInput) -> bool:
        """Write each valid event line, adding its file's year, month and day as JSON keys."""

        def build_lines() -> DataFrame:
            tree = (
                None if isinstance(source, DataFrame) else RawTree(self.spark, source)
            )
            lines = tree.event_lines() if tree else source
            input_bytes = tree.size if tree else estimate_size_bytes(source)
            json_expr = json_text.append_members("line_text", FILE_DATE_COLUMNS)
            documents = select_events_with_file_date(lines).selectExpr(
                "file_path",
                "line_no",
                "reason",
                "line_text AS text",
                f"{json_expr} AS document",
            )
            return self._in_few_files(_lines(documents), input_bytes)

        return self._write(EVENTS, build_lines)

    def compact_songs(self, source: RawInput) -> bool:
        """Write each valid song file as one line."""

        def build_lines() -> DataFrame:
            files = (
                source
                if isinstance(source, DataFrame)
                else read_song_tree(self.spark, source)
            )
            documents = select_delivered_songs(files).selectExpr(
                "file_path",
                "1 AS line_no",
                "reason",
                "body AS text",
                "body AS document",
            )
            return self._in_few_files(_lines(documents), estimate_size_bytes(files))

        return self._write(SONGS, build_lines)

    def path(self, dataset: str) -> str:
        return (self.folder / dataset).path

    def is_finished(self, dataset: str) -> bool:
        return (self.folder / dataset / _SUCCESS_MARKER).exists()

    def finished_path(self, dataset: str) -> str:
        if not self.is_finished(dataset):
            raise FileNotFoundError(f"no finished data set at {self.path(dataset)}")
        return self.path(dataset)

    def read(self, dataset: str) -> DataFrame:
        """Read the lines of a complete dataset into a ``payload`` column."""
        return self.spark.read.text(self.finished_path(dataset)).toDF("payload")

    def inspect(self, dataset: str, keys: list[str]) -> DataFrame:
        """Return each line's string values for ``keys``, its ``key_count`` and the raw ``payload``."""
        field_specs = [(key, STRING) for key in keys]
        return with_json_values(
            self.read(dataset), "payload", field_specs, "found"
        ).selectExpr(
            *(
                f"nullif(found[{i}], {WRONG_TYPE}) AS {quoted(key)}"
                for i, key in enumerate(keys)
            ),
            f"{json_text.key_count('payload')} AS key_count",
            "payload",
        )

    def quarantine(self, dataset: str) -> DataFrame:
        """Read rejected records: ``file_path``, ``line_no`` (if known), ``reason`` and ``text``."""
        return self._rejects(self.folder / dataset)

    def require_clean(self, dataset: str) -> None:
        """Raise ``RejectedInputError`` if a complete dataset has any quarantined records."""
        self._require_clean(dataset, self.folder / dataset)

    def _require_clean(self, dataset: str, output: Location) -> None:
        if first_reject := self._rejects(output).first():
            raise RejectedInputError(
                f"bad {dataset} input in {first_reject.file_path}: {first_reject.reason}"
            )

    def _rejects(self, output: Location) -> DataFrame:
        rejects = sidecar_location(output, "rejects")
        return self.spark.read.schema(_REJECT_SCHEMA).json(
            [rejects.path] if rejects.exists() else []
        )

    def _in_few_files(self, lines: DataFrame, input_bytes: int) -> DataFrame:
        """Use ``file_count`` if set; otherwise coalesce if each core gets a large file, or rebalance."""
        if self.file_count:
            return lines.repartition(self.file_count)
        parallelism = self.spark.sparkContext.defaultParallelism
        num_files = max(parallelism, math.ceil(input_bytes / _LARGEST_FILE))
        # The planner reports a huge default estimate when the input size is unknown.
        if input_bytes >= num_files * _SMALLEST_FILE and num_files < 2**31:
            return lines.coalesce(num_files)
        return lines.hint("rebalance")

    def _write(self, dataset: str, build_lines: Callable[[], DataFrame]) -> bool:
        output = self.folder / dataset
        if self.is_finished(dataset):
            log.info("skipping %s: %s is finished", dataset, output)
            return False
        log.info("compacting %s into %s", dataset, output)
        lines = build_lines()
        with self.folder.publishing(dataset) as temp_output:
            if write_with_rejects(lines, temp_output, "text") and self.strict:
                self._require_clean(dataset, temp_output)
            if self.audit:
                self.audit(dataset, temp_output)
            if output.exists():
                backup = self.folder / f"_unfinished-{dataset}-{uuid.uuid4().hex}"
                log.warning(
                    "%s is unfinished; keeping it for inspection as %s", output, backup
                )
                output.move_to(backup)
        (output / _SUCCESS_MARKER).write_text("")
        return True


def _lines(documents: DataFrame) -> DataFrame:
    """Build one output line per row: its ``document`` if valid, otherwise a JSON reject record."""
    payload_expr = (
        f"IF(reason IS NULL, {json_text.as_object('document')}, NULL) AS payload"
    )
    reject_expr = (
        "to_json(struct(file_path, line_no, ifnull(reason, 'json') AS reason, text))"
    )
    return documents.selectExpr("*", payload_expr).selectExpr(
        f"coalesce({json_text.remove_line_breaks('payload')}, {reject_expr}) AS value",
        "payload IS NULL AS rejected",
    )
