"""Validation rules for values that match their column's type but may be semantically invalid."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.time import MAX_ABS_EPOCH_MS
from playmart.operators.frames import union_all
from playmart.schema import LOG_DATA, SONG_DATA, quote_sql_string
from playmart.sources.tables import read_staging_by_name

# Table name -> rule name -> SQL predicate that a valid row satisfies.
Rules = Mapping[str, Mapping[str, str]]

STAGING_RULES: Rules = {
    LOG_DATA.name: {
        "known_plan": "level IN ('free', 'paid')",
        "http_status": "status BETWEEN 100 AND 599",
        "item_not_negative": "iteminsession >= 0",
        "length_positive": "length > 0",
        "time_on_calendar": f"ts > {-MAX_ABS_EPOCH_MS} AND ts < {MAX_ABS_EPOCH_MS}",
        "after_sign_up": "ts >= registration",
        "user_matches_auth": "(userid <> '') = (auth = 'Logged In')",
        "request_names_song": "IF(page = 'NextSong', concat(song, artist) IS NOT NULL, NULL)",
    },
    SONG_DATA.name: {
        "one_song": "num_songs = 1",
        "title_not_empty": "title <> ''",
        "artist_not_empty": "artist_name <> ''",
        "duration_positive": "duration > 0",
        "year_unknown_or_plausible": "year = 0 OR year BETWEEN 1860 AND 2100",
        "latitude_on_earth": "artist_latitude BETWEEN -90 AND 90",
        "longitude_on_earth": "artist_longitude BETWEEN -180 AND 180",
        "both_coordinates_or_none": "(artist_latitude IS NULL) = (artist_longitude IS NULL)",
    },
}


def value_rule_check(
    tables: Mapping[str, DataFrame],
    rules: Rules = STAGING_RULES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Count the checked rows and violations for each rule, in one scan per table.

    Rows where the predicate is null are skipped, since the null check covers them. A rule has
    ``passed`` if its violation rate among the checked rows is at most ``tolerance``.
    """

    def check_table(name: str) -> DataFrame:
        count_exprs = ", ".join(
            f"({quote_sql_string(rule)}, count({predicate}), count_if(NOT ({predicate})))"
            for rule, predicate in rules[name].items()
        )
        rule_counts = tables[name].selectExpr(f"array({count_exprs}) AS counts")
        return rule_counts.selectExpr(
            f"{quote_sql_string(name)} AS table_name",
            "inline(counts) AS (rule, checked_rows, broken_rows)",
        )

    results = union_all(map(check_table, rules))
    return results.withColumn(
        "passed", results.broken_rows <= tolerance * results.checked_rows
    )


def run_value_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows with invalid or inconsistent values."""
    return value_rule_check(read_staging_by_name(spark, data_dir))
