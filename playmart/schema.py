"""Table definitions for the raw inputs, the two staging tables and the star schema."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame


def get_max_length(declared_type: str) -> int | None:
    """Return the maximum length of a ``varchar`` or ``char`` type, or None for other types."""
    match = re.fullmatch(r"(?:var)?char\((\d+)\)", declared_type)
    return int(match[1]) if match else None


def to_dataframe_type(declared_type: str) -> str:
    """Convert a SQL type to its DataFrame type: ``varchar`` and ``char`` become ``string``."""
    return declared_type if get_max_length(declared_type) is None else "string"


def quoted(identifier: str) -> str:
    """Quote a column, table or database name for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns with their SQL types, and storage layout.

    There are no NOT NULL or uniqueness constraints. If ``dated_by`` names an epoch-millisecond
    column, each batch is partitioned by UTC date so that updates can skip unaffected partitions.
    """

    name: str
    columns: dict[str, str]
    partition_by: list[str] = field(default_factory=list)
    distribute_by: str | None = None
    slices: int | None = None
    dated_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame, **layout) -> TableSpec:
        """Create a table spec from the schema of ``df``."""
        return cls(name, dict(df.dtypes), **layout)

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        return cls(**json.loads(text))

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)

    def distributed(self, key: str, num_buckets: int) -> TableSpec:
        """Return a copy of this spec bucketed by ``key`` into ``num_buckets`` buckets."""
        return replace(self, distribute_by=key, slices=num_buckets)

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @property
    def schema(self) -> str:
        """The schema as a DDL string for DataFrame readers."""
        return ", ".join(
            f"{quoted(n)} {to_dataframe_type(t)}" for n, t in self.columns.items()
        )


TEXT = "varchar(255)"
# Avoid char(1), which would pad an empty string to one space.
LETTER = "varchar(1)"
MEASURE = "decimal(10,5)"

LOG_DATA = TableSpec(
    "log_data",
    {
        "artist": TEXT,
        "auth": TEXT,
        "firstname": TEXT,
        "gender": LETTER,
        "iteminsession": "int",
        "lastname": TEXT,
        "length": "decimal(18,0)",
        "level": TEXT,
        "location": TEXT,
        "method": TEXT,
        "page": TEXT,
        "registration": "bigint",
        "sessionid": "bigint",
        "song": TEXT,
        "status": "int",
        "ts": "bigint",
        "useragent": TEXT,
        "userid": TEXT,
    },
)

SONG_DATA = TableSpec(
    "song_data",
    {
        "song_id": TEXT,
        "num_songs": "int",
        "title": TEXT,
        "artist_name": TEXT,
        "artist_latitude": MEASURE,
        "year": "int",
        "duration": MEASURE,
        "artist_id": TEXT,
        "artist_longitude": MEASURE,
        "artist_location": TEXT,
    },
)

FACT_SONGPLAYS = TableSpec(
    "fact_songplays",
    {
        "songplay_id": TEXT,
        "start_time": "date",
        "user_id": TEXT,
        "level": TEXT,
        "song_id": TEXT,
        "artist_id": TEXT,
        "session_id": "bigint",
        "location": TEXT,
        "user_agent": TEXT,
    },
)

DIM_USERS = TableSpec(
    "dim_users",
    {
        "user_id": TEXT,
        "first_name": TEXT,
        "last_name": TEXT,
        "gender": LETTER,
        "level": TEXT,
    },
)

DIM_SONGS = TableSpec(
    "dim_songs",
    {
        "song_id": TEXT,
        "title": TEXT,
        "artist_id": TEXT,
        "year": "int",
        "duration": MEASURE,
    },
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    {
        "artist_id": TEXT,
        "name": TEXT,
        "location": TEXT,
        "latitude": MEASURE,
        "longitude": MEASURE,
    },
)

DIM_TIME = TableSpec(
    "dim_time",
    {
        "start_time": "date",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
)

STAGING_TABLES = (LOG_DATA, SONG_DATA)
STAR_TABLES = (FACT_SONGPLAYS, DIM_USERS, DIM_SONGS, DIM_ARTISTS, DIM_TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# Star schema ID columns, also used as distribution keys. Key constraints are not enforced.
ID_COLUMNS = {
    FACT_SONGPLAYS.name: "songplay_id",
    DIM_USERS.name: "user_id",
    DIM_SONGS.name: "song_id",
    DIM_ARTISTS.name: "artist_id",
}

# Archive tables for raw input: one row per event line, song file and mapped column, respectively.
EVENT_LINES = TableSpec(
    "event_lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)
SONG_FILES = TableSpec(
    "song_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "body": "string"},
)
LOG_JSON_PATHS = TableSpec(
    "log_json_paths", {"path_no": "bigint", "json_path": "string"}
)
# Corrections submitted for event lines, one row per attempt.
MENDED_LINES = TableSpec(
    "mended_lines",
    {"mend_id": "bigint", **EVENT_LINES.columns, "new_file_name": "string"},
)
