"""Which options each command takes."""

from __future__ import annotations

import argparse
import datetime as dt
import json
from collections.abc import Callable, Sequence

from playmart.cli import commands
from playmart.cli.menu import DELIVERY_CHECKS, REPORTS, STREAMS
from playmart.jobs import get_all_jobs

_WAREHOUSE_OPTIONS = ["warehouse", "database"]
_EVENT_OPTIONS = ["events", "mapping"]
_LOAD_OPTIONS = [
    *_WAREHOUSE_OPTIONS,
    *_EVENT_OPTIONS,
    "songs",
    "compacted",
    "load-id",
    "strict",
    "round-decimals",
]
_OUTPUT_OPTIONS = ["output", "rows"]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A song-play warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable,
        options: Sequence[str],
        optional: Sequence[str] = (),
        names: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(handler=handler)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        for option in optional:
            command.add_argument(
                f"--{option}", **{**_OPTIONS[option], "required": False}
            )
        return command

    add(commands.compact, ["events", "songs", "compacted", "strict", "files"])
    add(
        commands.validate,
        [*_EVENT_OPTIONS, "songs", "check", "set", *_OUTPUT_OPTIONS],
        optional=_WAREHOUSE_OPTIONS,
    )
    add(commands.create_tables, [*_WAREHOUSE_OPTIONS, "slices"])
    add(commands.load, _LOAD_OPTIONS)
    add(commands.refresh, [*_LOAD_OPTIONS, "slices"])
    gate = ["strict", "round-decimals", "slices", "max-null-share", "exempt"]
    add(
        commands.gate,
        [*_WAREHOUSE_OPTIONS, *_EVENT_OPTIONS, "songs", "compacted", *gate],
    )
    add(commands.publish, ["compacted", "mapping", "store"])
    add(commands.load_published, [*_WAREHOUSE_OPTIONS, "store", "strict"])
    add(
        commands.load_fields,
        [*_WAREHOUSE_OPTIONS, "compacted", "table", "fields", "strict"],
    )
    add(commands.load_lines, [*_WAREHOUSE_OPTIONS, *_EVENT_OPTIONS])
    add(
        commands.replay,
        [*_WAREHOUSE_OPTIONS, "mends", "mapping", *_OUTPUT_OPTIONS],
        optional=["table"],
    )
    add(commands.erase, [*_WAREHOUSE_OPTIONS, "users"])
    add(commands.consolidate, [*_WAREHOUSE_OPTIONS, "table"])
    add(commands.unused, [*_WAREHOUSE_OPTIONS, "grace-hours"])
    add(commands.merge, [*_LOAD_OPTIONS, "backfill"])
    add(commands.load_files, [*_WAREHOUSE_OPTIONS, *_EVENT_OPTIONS, *_OUTPUT_OPTIONS])
    add(commands.partition, [*_WAREHOUSE_OPTIONS, *_EVENT_OPTIONS, *_OUTPUT_OPTIONS])
    add(
        commands.distribute, [*_WAREHOUSE_OPTIONS, "slices", *_OUTPUT_OPTIONS]
    ).set_defaults(slices=16)
    add(commands.quality, [*_WAREHOUSE_OPTIONS, "report", "enforce", "exempt"])
    add(
        commands.report,
        [*_WAREHOUSE_OPTIONS, "set", *_OUTPUT_OPTIONS],
        names=sorted(REPORTS),
    )
    feed = ["feed", "raw", "files-per-batch", "every", "state-partitions", "set"]
    add(
        commands.stream,
        [*_WAREHOUSE_OPTIONS, *feed],
        optional=["mapping"],
        names=list(STREAMS),
    )
    add(commands.sql, [*_WAREHOUSE_OPTIONS, *_OUTPUT_OPTIONS]).add_argument("query")
    add(commands.job, ["data", *_OUTPUT_OPTIONS], names=sorted(get_all_jobs()))
    return parser


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, dt.date.fromisoformat(value) if value[:1].isdigit() else value


_OPTIONS = {
    "warehouse": {"required": True, "help": "root folder of the warehouse"},
    "database": {
        "help": "its name in the catalogue; by default derived from the folder"
    },
    "events": {"required": True, "help": "root of the raw event files"},
    "songs": {"required": True, "help": "root of the raw song files"},
    "mapping": {
        "required": True,
        "help": "JSON file that lists a path per log_data column",
    },
    "compacted": {
        "required": True,
        "help": "folder for this delivery's compacted data sets",
    },
    "load-id": {"help": "name of this load; a load that has finished is not repeated"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "files": {
        "type": int,
        "help": "files per compacted data set; by default chosen by size",
    },
    "round-decimals": {
        "action": "store_true",
        "help": "round surplus decimals, not cut them",
    },
    "backfill": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "also match new songs against earlier events",
    },
    "max-null-share": {
        "type": float,
        "default": 0.2,
        "help": "most of a column that may be null",
    },
    "exempt": {
        "nargs": "*",
        "default": [],
        "metavar": "TABLE.COLUMN",
        "help": "may be all null",
    },
    "store": {"required": True, "help": "URI of the published delivery"},
    "table": {"required": True, "help": "name of the table"},
    "fields": {
        "required": True,
        "help": 'JSON file like {"column": ["int", "$.key[0]"]}',
    },
    "mends": {"required": True, "help": "Parquet table of corrected lines"},
    "users": {"required": True, "help": "Parquet table with the column user_id"},
    "grace-hours": {
        "type": float,
        "default": 24,
        "help": "leave out what was in use so lately",
    },
    "slices": {
        "type": int,
        "help": "distribute star tables by their ids in so many slices",
    },
    "check": {
        "choices": list(DELIVERY_CHECKS),
        "default": "load_errors",
        "help": "what to list",
    },
    "enforce": {
        "action": "store_true",
        "help": "exit with an error on empty tables or many nulls",
    },
    "report": {"required": True, "help": "Markdown file to write"},
    "feed": {"required": True, "help": "folder in which the files land"},
    "raw": {
        "action": "store_true",
        "help": "the feed holds raw event files, not Parquet",
    },
    "files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "state-partitions": {
        "type": int,
        "help": "state stores; fixed by a stream's first start",
    },
    "every": {
        "help": "interval such as '1 minute'; by default stop when the feed is drained"
    },
    "data": {"required": True, "help": "folder that holds the input tables as Parquet"},
    "output": {"help": "warehouse folder in which to store the result as a table"},
    "rows": {"type": int, "default": 20, "help": "rows to print"},
    "set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job, as JSON, a word, or a date like 2025-01-13",
    },
}
