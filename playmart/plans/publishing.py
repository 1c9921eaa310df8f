"""Publish a compacted delivery to an object store, where directory renames are not atomic.

Each attempt writes to its own folder, then commits by writing a small manifest that lists the
folder and its files. Single-file writes are atomic, so readers see either a complete delivery or
none, and partial output from failed attempts is never read. All I/O goes through the Spark
session's file systems.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.compaction import EVENTS, SONGS, Compactor
from playmart.plans.staging import load_json_lines
from playmart.schema import LOG_DATA, LOG_JSON_PATHS, SONG_DATA
from playmart.sources.files import AuditHook, Location
from playmart.sources.mapping import mapping_from_table
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAPPING = "mapping"
_MANIFEST = "manifest.json"


class UnfinishedDeliveryError(FileNotFoundError):
    """Raised when a delivery's manifest is missing or does not match its files."""


def publish_delivery(
    compactor: Compactor,
    mapping_df: DataFrame,
    uri: str,
    audit: AuditHook | None = None,
) -> bool:
    """Copy both compacted datasets and the mapping's ``(path_no, json_path)`` rows to ``uri``.

    Returns False without writing if a delivery is already published there. ``audit`` is called on
    each dataset after it is written and can abort the attempt by raising.
    """
    location = Location(compactor.spark, uri)
    if (location / _MANIFEST).exists():
        return False
    attempt_id = f"delivery-{uuid.uuid4().hex}"
    file_sizes = {}
    datasets = {
        EVENTS: compactor.read(EVENTS),
        SONGS: compactor.read(SONGS),
        MAPPING: mapping_df.selectExpr("to_json(struct(path_no, json_path))"),
    }
    for name, lines in datasets.items():
        folder = location / attempt_id / name
        log.info("publishing %s", folder)
        lines.write.text(folder.path)
        file_sizes[name] = folder.file_sizes()
        if audit:
            audit(name, folder)
    (location / _MANIFEST).publish_text(
        json.dumps({"attempt": attempt_id, "files": file_sizes}, indent=2)
    )
    return True


class PublishedDelivery:
    """A delivery published at ``uri``. Raises ``UnfinishedDeliveryError`` if missing or incomplete."""

    def __init__(self, spark: SparkSession, uri: str):
        location = Location(spark, uri)
        if not (location / _MANIFEST).exists():
            raise UnfinishedDeliveryError(f"no finished delivery lies at {uri}")
        manifest = json.loads((location / _MANIFEST).read_text())
        self.name = manifest["attempt"]
        self._folder = location / self.name
        for dataset, expected_sizes in manifest["files"].items():
            if (self._folder / dataset).file_sizes() != expected_sizes:
                raise UnfinishedDeliveryError(
                    f"the {dataset} files at {uri} differ from the manifest"
                )

    def path(self, dataset: str) -> str:
        return (self._folder / dataset).path

    def stage(self, warehouse: Warehouse, strict: bool = False) -> None:
        """Append the delivery to each staging table using its own mapping, unless already loaded."""
        mapping_df = warehouse.spark.read.schema(LOG_JSON_PATHS.schema).json(
            self.path(MAPPING)
        )
        sources = [
            (LOG_DATA, EVENTS, mapping_from_table(mapping_df, LOG_DATA)),
            (SONG_DATA, SONGS, None),
        ]
        for spec, dataset, mapping in sources:
            load_json_lines(
                warehouse.ensure(spec), self.path(dataset), mapping, strict, self.name
            )
