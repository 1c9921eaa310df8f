"""Parse raw lines and files into typed staging rows, flagging invalid records.

The parsers keep every row they read and record any validation error in ``reason``:

``file_name``
    the event file name does not split into three date parts
``json``
    the text is not exactly one JSON object in UTF-8
``too_long``
    a string or number exceeds the length limit of the text column named in ``column_name``
``bad_value``
    any other value is invalid for the column named in ``column_name``

Compaction, the batch and streaming loads and the delivery checks all share these validation rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import json_text
from playmart.functions.casts import exact_cast
from playmart.operators.frames import select_with_pushdown_barrier, spread
from playmart.operators.json_values import NUMBER, TEXT, WRONG_TYPE, with_json_values
from playmart.schema import LOG_DATA, SONG_DATA, TableSpec, to_dataframe_type
from playmart.sources.mapping import (
    KeyMapping,
    get_top_level_keys,
    mapping_by_name,
    get_path_steps,
)
from playmart.sources.raw import is_delivered
from playmart.sources.tables import (
    read_event_lines,
    read_event_mapping,
    read_song_files,
)

FILE_DATE_COLUMNS = ["event_year", "event_month", "event_day"]


class RejectedInputError(ValueError):
    """Raised when a strict run encounters an invalid line or file. Nothing is committed."""


def select_events_with_file_date(lines: DataFrame) -> DataFrame:
    """Select the delivered event lines and add their file's date parts as unvalidated strings.

    The date is taken from ``new_file_name`` when a line has one.
    """
    file_name = "substring_index(file_path, '/', -1)"
    if "new_file_name" in lines.columns:
        file_name = f"ifnull(new_file_name, {file_name})"
    date_parts = f"split(replace({file_name}, '-events.json', ''), '-')"
    return spread(lines.filter(is_delivered()), "line_no", "line_text").selectExpr(
        "*",
        *(
            f"get({date_parts}, {i}) AS {column}"
            for i, column in enumerate(FILE_DATE_COLUMNS)
        ),
        f"IF(size({date_parts}) = 3, {_encoding_error_sql('line_text')}, 'file_name') AS reason",
    )


def select_delivered_songs(files: DataFrame) -> DataFrame:
    delivered_df = spread(files.filter(is_delivered()), "file_path")
    return delivered_df.selectExpr("*", f"{_encoding_error_sql('body')} AS reason")


def _encoding_error_sql(column: str) -> str:
    return f"IF(is_valid_utf8({column}), NULL, 'json')"


def extract_columns(
    df: DataFrame,
    json_column: str,
    spec: TableSpec,
    mapping: KeyMapping,
    keep: Sequence[str] = (),
    round_decimals: bool = False,
) -> DataFrame:
    """Parse and validate the ``spec`` columns from ``json_column``, passing through ``keep``.

    An existing ``reason`` in ``df`` takes precedence. If a row has several invalid values, only the
    first in table column order is reported.
    """
    keys = get_top_level_keys(mapping)
    mapped_columns = {
        name: data_type for name, data_type in spec.columns.items() if name in keys
    }
    error_cases = (
        ["WHEN reason IS NOT NULL THEN reason"] if "reason" in df.columns else []
    )
    error_cases.append("WHEN _values IS NULL THEN 'json'")
    field_specs, cast_exprs = [], []
    for i, (name, data_type) in enumerate(mapped_columns.items()):
        is_text = to_dataframe_type(data_type) == "string"
        value = f"_values[{i}]"
        key, *steps = get_path_steps(mapping[name])
        field_specs.append((key, (TEXT if is_text else NUMBER).below(steps)))
        cast_exprs.append(f"{exact_cast(value, data_type, round_decimals)} AS {name}")
        if is_text:
            error_cases.append(f"WHEN {value} = {WRONG_TYPE} THEN 'bad_value {name}'")
        reason = "too_long" if is_text else "bad_value"
        error_cases.append(
            f"WHEN {name} IS NULL AND {value} IS NOT NULL THEN '{reason} {name}'"
        )

    typed_df = with_json_values(df, json_column, field_specs, "_values").selectExpr(
        "*", *cast_exprs
    )
    validated_df = select_with_pushdown_barrier(
        typed_df, *keep, *mapped_columns, f"CASE {' '.join(error_cases)} END AS _fault"
    )
    columns = [
        (
            name
            if name in mapped_columns
            else f"NULL::{to_dataframe_type(data_type)} AS {name}"
        )
        for name, data_type in spec.columns.items()
    ]
    return validated_df.selectExpr(
        *keep,
        *columns,
        "split_part(_fault, ' ', 1) AS reason",
        "nullif(split_part(_fault, ' ', 2), '') AS column_name",
    )


def parse_events(
    lines: DataFrame, mapping: KeyMapping, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate raw event lines, with the same result as compacting and loading them.

    ``keep`` may include columns of ``lines`` and the file date columns.
    """
    mapped_dates = [
        key for key in FILE_DATE_COLUMNS if key in get_top_level_keys(mapping).values()
    ]
    json_expr = (
        json_text.append_members("line_text", mapped_dates)
        if mapped_dates
        else "line_text"
    )
    events = select_events_with_file_date(lines).selectExpr(
        "*", f"{json_expr} AS _json"
    )
    return extract_columns(events, "_json", LOG_DATA, mapping, keep)


def parse_songs(
    files: DataFrame, keep: Sequence[str] = (), round_decimals: bool = False
) -> DataFrame:
    """Parse and validate raw song files, with the same result as compacting and loading them."""
    mapping = mapping_by_name(SONG_DATA)
    return extract_columns(
        select_delivered_songs(files), "body", SONG_DATA, mapping, keep, round_decimals
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows without the validation columns."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "column_name")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection reasons."""
    return parsed_df.filter(F.col("reason").isNotNull())


def read_new_events(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the valid events from the delivery archived in ``data_dir``."""
    mapping = read_event_mapping(spark, data_dir)
    return select_valid_rows(
        parse_events(read_event_lines(spark, data_dir), mapping, keep)
    )


def read_new_songs(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the valid songs from the delivery archived in ``data_dir``."""
    return select_valid_rows(parse_songs(read_song_files(spark, data_dir), keep))
