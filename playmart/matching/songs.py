"""Find and match logged songs that the fact table drops for lack of an exact catalogue match.

Events are aggregated by song first, so all matching runs on one row per distinct song.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import (
    SONG_KEY,
    rename_to_song_key,
    all_not_null,
    is_play,
    user_id_or_null,
)
from playmart.operators.edit_distance import edit_distance_join
from playmart.operators.frames import union_all
from playmart.operators.ranking import first_per_group
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_staging
from playmart.sources.warehouse import Warehouse

_NORMALIZED_COLUMNS = ["song_form", "artist_form"]


def missing_catalog_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played songs missing from the catalogue, with play statistics and ``artist_known``."""
    play_stats = (
        events.where(is_play() & all_not_null(*SONG_KEY))
        .groupBy(*SONG_KEY)
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct(user_id_or_null()).alias("listeners"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    missing = _filter_unmatched(_with_exact_match(play_stats, songs))
    artists = (
        rename_to_song_key(songs)
        .select("artist")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return salted_join(missing, artists, "artist", "left", costly_left=True).selectExpr(
        *missing.columns, "known IS NOT NULL AS artist_known"
    )


def match_normalized_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find each unmatched song's smallest ``song_id``, ignoring case, spacing and Unicode form."""
    unmatched = materialize(
        _filter_unmatched(_aggregate_logged_songs(events, songs)), "unmatched"
    )
    return _match_by_normalized_names(unmatched, songs)


def match_near_titles(
    events: DataFrame, songs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched song to the same artist's closest title within ``max_edits``.

    Ties go to the smallest title, then to its smallest song id.
    """
    unmatched = materialize(
        _filter_unmatched(_aggregate_logged_songs(events, songs)), "unmatched"
    )
    return _match_by_edit_distance(unmatched, songs, max_edits)


def song_lookup(events: DataFrame, songs: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map every logged song to one ``song_id``, using the strictest strategy that finds a match.

    ``matched_by`` is ``exact``, ``normalized``, ``near_title`` or ``none``. Joining events to this
    lookup table instead of the catalogue neither duplicates nor drops rows.
    """
    logged_songs = materialize(_aggregate_logged_songs(events, songs), "logged-songs")
    unmatched = _filter_unmatched(logged_songs)
    fallbacks = {
        "normalized": _match_by_normalized_names(unmatched, songs),
        "near_title": _match_by_edit_distance(unmatched, songs, max_edits),
        "none": unmatched,
    }
    candidates = union_all(
        df.withColumns({"matched_by": F.lit(strategy), "laxness": F.lit(rank)})
        for rank, (strategy, df) in enumerate(fallbacks.items())
    )
    exact_matches = logged_songs.where("listed").withColumn(
        "matched_by", F.lit("exact")
    )
    matches = union_all(
        [exact_matches, first_per_group(candidates, SONG_KEY, ["laxness"])]
    )
    return matches.select(*SONG_KEY, "song_id", "matched_by", "log_rows")


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Add ``song_form`` and ``artist_form``: NFC-normalized, lowercased, whitespace collapsed.

    Spark has no built-in Unicode normalization, so non-ASCII rows go through a pandas UDF.
    """

    @F.pandas_udf("string")
    def unicode_fold(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    def build_normalized_cols(normalize: Callable[[str], Column]) -> dict[str, Column]:
        cleaned = (
            F.trim(F.regexp_replace(normalize(name), r"[ \t\n\r]+", " "))
            for name in SONG_KEY
        )
        # A nullable join key would make Spark evaluate the UDF again for the inferred null filter.
        return {
            name: F.coalesce(col, F.lit(""))
            for name, col in zip(_NORMALIZED_COLUMNS, cleaned)
        }

    is_ascii = F.expr("octet_length(song || artist) = length(song || artist)")
    non_ascii = df.where(~is_ascii).withColumns(build_normalized_cols(unicode_fold))
    return (
        df.where(is_ascii).withColumns(build_normalized_cols(F.lower)).union(non_ascii)
    )


def _aggregate_logged_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the distinct songs logged on any page, with ``log_rows`` and their exact match."""
    grouped = events.where(all_not_null(*SONG_KEY)).groupBy(*SONG_KEY)
    return _with_exact_match(grouped.agg(F.count("*").alias("log_rows")), songs)


def _with_exact_match(song_stats: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``listed`` and the smallest ``song_id``, both null for songs not in the catalogue."""
    catalogue = (
        rename_to_song_key(songs)
        .groupBy(*SONG_KEY)
        .agg(F.min("song_id").alias("song_id"))
    )
    return song_stats.join(
        catalogue.withColumn("listed", F.lit(True)), SONG_KEY, "left"
    )


def _filter_unmatched(df: DataFrame) -> DataFrame:
    # Avoid an anti join: Catalyst would push it below the aggregation, onto the skewed events.
    return df.where("listed IS NULL").drop("listed", "song_id")


def _match_by_normalized_names(unmatched: DataFrame, songs: DataFrame) -> DataFrame:
    candidates = (
        with_normalized_names(
            rename_to_song_key(songs).where(all_not_null("song_id", *SONG_KEY))
        )
        .groupBy(*_NORMALIZED_COLUMNS)
        .agg(
            F.min("song_id").alias("song_id"),
            F.count_distinct("song_id").alias("candidate_ids"),
        )
    )
    matches = salted_join(
        with_normalized_names(unmatched),
        candidates,
        _NORMALIZED_COLUMNS,
        costly_left=True,
    )
    return matches.select(*SONG_KEY, "song_id", "candidate_ids", "log_rows")


def _match_by_edit_distance(
    unmatched: DataFrame, songs: DataFrame, max_edits: int
) -> DataFrame:
    titles = (
        songs.where(all_not_null("song_id", "title", "artist_name"))
        .groupBy(F.col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    titles = materialize(titles, "titles")
    candidates = edit_distance_join(
        unmatched, titles, ["artist"], "song", "title", max_edits
    )
    closest = first_per_group(candidates, SONG_KEY, ["edits", "title"])
    return closest.select(*SONG_KEY, "song_id", "title", "edits", "log_rows")


def run_missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the played songs that are missing from the catalogue."""
    return missing_catalog_songs(*read_staging(spark, data_dir))


def run_match_normalized_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged songs that differ from the catalogue only in case, spacing or Unicode form."""
    return match_normalized_songs(*read_staging(spark, data_dir))


def run_match_near_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match logged songs whose title differs from the catalogue by a typo."""
    return match_near_titles(*read_staging(spark, data_dir))


def run_song_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table with the best-matching catalogue id for every logged song."""
    return Warehouse.scratch(spark).save(
        "song_lookup", song_lookup(*read_staging(spark, data_dir))
    )
