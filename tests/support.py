"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schema import (
    EVENT_LINES,
    LOG_DATA,
    LOG_JSON_PATHS,
    SONG_DATA,
    SONG_FILES,
    TableSpec,
    to_dataframe_type,
)

INPUT_TABLES = (LOG_DATA, SONG_DATA, EVENT_LINES, SONG_FILES, LOG_JSON_PATHS)
MAPPING_FILE = Path(__file__).parents[1] / "conf" / "event_paths.json"
EVENT_PATHS = json.loads(MAPPING_FILE.read_text())["jsonpaths"]
MAPPING = {column: path[3:-2] for column, path in zip(LOG_DATA.columns, EVENT_PATHS)}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,0)": pa.decimal128(18, 0),
    "decimal(10,5)": pa.decimal128(10, 5),
    "timestamp_ntz": pa.timestamp("us"),
}


def epoch_ms(timestamp: str) -> int:
    """Convert a UTC timestamp such as ``2025-01-31 23:59:07`` to epoch milliseconds."""
    since_epoch = dt.datetime.fromisoformat(timestamp) - dt.datetime(1970, 1, 1)
    return since_epoch // dt.timedelta(milliseconds=1)


def make_event(**overrides) -> dict:
    """Build a successful play event that matches the default ``song()`` record."""
    play = {"page": "NextSong", "status": 200, "song": "Tune", "artist": "Band"}
    listener = {"userid": "7", "level": "free", "sessionid": 1, "iteminsession": 0}
    return {
        **play,
        "length": Decimal(200),
        **listener,
        "ts": epoch_ms("2025-01-06 12:00:00"),
        **overrides,
    }


def song(**overrides) -> dict:
    return {
        "song_id": "S1",
        "title": "Tune",
        "artist_id": "A1",
        "artist_name": "Band",
        **overrides,
    }


def make_event_line(**overrides) -> str:
    """Return ``make_event(**overrides)`` as a raw JSON log line."""
    return json.dumps(
        {MAPPING[k]: v for k, v in make_event(**overrides).items()}, default=float
    )


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[to_dataframe_type(data_type)])
        for name, data_type in spec.columns.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    spec = TableSpec("rows", dict(column.split() for column in schema.split(", ")))
    return create_df(spark, spec, (dict(zip(spec.columns, row)) for row in rows))


def create_event_lines_df(
    spark: SparkSession, lines_by_path: Mapping[str, list[str]]
) -> DataFrame:
    rows = (
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, start=1)
    )
    return create_df(spark, EVENT_LINES, rows)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write the five input tables as Parquet. Omitted tables are written empty."""
    for spec in INPUT_TABLES:
        rows = tables.get(spec.name, [])
        pq.write_table(
            create_arrow_table(spec, rows), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


def write_tree(root: Path, files: Mapping[str, str]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection.sql(sql)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""

    def normalise(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return (
            tuple(map(normalise, value)) if isinstance(value, (list, tuple)) else value
        )

    return Counter(
        map(normalise, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_equals_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    assert_rows_equal_sql(result_df.columns, result_df.collect(), data_dir, sql)


def assert_rows_equal_sql(
    columns: list[str], rows: list[tuple], data_dir: str, sql: str
) -> None:
    sql_result = query(data_dir, sql)
    assert columns == sql_result.columns, f"{columns} are not {sql_result.columns}"
    actual = to_multiset(rows)
    expected = to_multiset(sql_result.fetchall())
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
