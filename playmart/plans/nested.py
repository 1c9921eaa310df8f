"""Load event fields that staging ignores, including nested fields, into a custom table."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.compaction import EVENTS, Compactor
from playmart.plans.staging import load_json_lines, read_json_lines
from playmart.schema import TEXT, TableSpec
from playmart.sources.mapping import parse_path
from playmart.sources.tables import read_event_lines
from playmart.sources.warehouse import Table, Warehouse

# Column name -> (data type, JSON path).
Fields = Mapping[str, tuple[str, str]]

EXPERIMENT_FIELDS: Fields = {
    "user_id": (TEXT, "$.userId"),
    "ts": ("bigint", "$['ts']"),
    "song": (TEXT, "$.song"),
    "app_version": (TEXT, "$.appVersion"),
    "arm": (TEXT, "$['experiment']['arm']"),
    "promoted_song": (TEXT, "$.experiment.song"),
    "first_flag": ("int", "$.experiment.flags[0]"),
    "second_flag": ("int", "$['experiment'].flags[1]"),
    "region": (TEXT, "$.location.region"),
}

_QUARANTINE_COLUMNS = ("text", "reason", "column_name", "rejected")


def load_nested_fields(
    warehouse: Warehouse, name: str, path: str, fields: Fields, strict: bool = False
) -> Table:
    """Append ``fields`` from the JSON lines at ``path`` to table ``name``, creating it if needed.

    Missing path segments yield null, and strings are not parsed as nested JSON. Casting and
    quarantining follow the staging rules. An unsupported path, type or name raises before anything
    is created.
    """
    for column in fields:
        if column in _QUARANTINE_COLUMNS or not re.fullmatch("[a-z][a-z0-9_]*", column):
            raise ValueError(f"a column cannot be called {column!r}")
    spec = TableSpec(
        name, {column: data_type for column, (data_type, _) in fields.items()}
    )
    mapping = {
        column: parse_path(json_path) for column, (_, json_path) in fields.items()
    }
    # Building the read plan validates the data types and the input path.
    read_json_lines(warehouse.spark, path, spec, mapping)

    table = warehouse.ensure(spec)
    if table.spec.columns != spec.columns:
        raise ValueError(f"{name} is stored with other columns: {table.spec.columns}")
    load_json_lines(table, path, mapping, strict)
    return table


def run_load_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the app version and experiment fields of each delivered event into a typed table."""
    compactor = Compactor.scratch(spark)
    compactor.compact_events(read_event_lines(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    path = compactor.path(EVENTS)
    return load_nested_fields(warehouse, "experiments", path, EXPERIMENT_FIELDS).read()
