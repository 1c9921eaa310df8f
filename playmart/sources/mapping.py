"""Mappings between table columns and JSON paths."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schema import TableSpec
from playmart.sources.files import Location

log = logging.getLogger(__name__)

# A top-level key, or a sequence of keys and array indices addressing a nested value.
JsonPath = str | tuple[str | int, ...]
# Column name -> JSON path. Unmapped columns load as null.
KeyMapping = dict[str, JsonPath]

_PATH_STEP_PATTERN = re.compile(
    r"""\.([^][.*?@()'"\s]+)|\['([^']*)'\]|\[([0-9]{1,9})\]"""
)


def parse_path(path: str) -> JsonPath:
    """Parse a JSON path, allowing only ``$`` followed by ``.key``, ``['key']`` or ``[0]`` steps."""
    if not re.fullmatch(rf"\$(?:{_PATH_STEP_PATTERN.pattern})+", path):
        raise ValueError(f"unsupported JSON path {path}")
    steps = [
        int(index) if index else dot_key or bracket_key
        for dot_key, bracket_key, index in _PATH_STEP_PATTERN.findall(path)
    ]
    return steps[0] if len(steps) == 1 and isinstance(steps[0], str) else tuple(steps)


def get_path_steps(path: JsonPath) -> tuple[str | int, ...]:
    return (path,) if isinstance(path, str) else path


def get_top_level_keys(mapping: KeyMapping) -> dict[str, str]:
    """Return each column's top-level JSON key, skipping paths that start with an array index."""
    first_steps = {column: get_path_steps(path)[0] for column, path in mapping.items()}
    return {column: key for column, key in first_steps.items() if isinstance(key, str)}


def mapping_by_name(spec: TableSpec) -> KeyMapping:
    """Map each column to the JSON key with exactly the same name."""
    return {column: column for column in spec.columns}


def mapping_by_position(
    paths: Iterable[tuple[int, str]], spec: TableSpec
) -> KeyMapping:
    """Map columns to JSON paths by 1-based position, given pairs like ``(n, "$['key']")``."""
    columns_by_position = dict(enumerate(spec.columns, start=1))
    mapping = {}
    for position, path in paths:
        try:
            mapping[columns_by_position[position]] = parse_path(path)
        except (KeyError, ValueError):
            log.warning("path %d, %s, fills no column of %s", position, path, spec.name)
    return mapping


def mapping_from_table(paths_df: DataFrame, spec: TableSpec) -> KeyMapping:
    """Read a positional mapping from ``(path_no, json_path)`` rows, one per column."""
    in_range_df = paths_df.filter(F.col("path_no").between(1, len(spec.columns)))
    return mapping_by_position(
        in_range_df.select("path_no", "json_path").collect(), spec
    )


def paths_from_file(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Read ``(position, path)`` pairs from a file like ``{"jsonpaths": ["$['artist']", ...]}``."""
    return list(
        enumerate(json.loads(Location(spark, path).read_text())["jsonpaths"], start=1)
    )


def mapping_from_file(spark: SparkSession, path: str, spec: TableSpec) -> KeyMapping:
    return mapping_by_position(paths_from_file(spark, path), spec)
