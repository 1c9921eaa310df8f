"""Artist affinity based on co-occurrence within listening sessions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import all_not_null, is_play
from playmart.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize
from playmart.sources.tables import read_events


def similar_artists(
    events: DataFrame, min_sessions: int = 3, neighbours: int = 10
) -> DataFrame:
    """Return each artist's nearest neighbours by the Jaccard similarity of their sessions.

    Neighbours must share at least ``min_sessions`` sessions. Ties are broken by ascending name.
    """
    pairs = find_frequent_pairs(
        _build_session_artist_baskets(events), min_sessions, nearest=neighbours
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, item, other, other, item) AS (artist, similar_artist)",
        "shared AS shared_sessions",
        "shared / (item_baskets + other_baskets - shared) AS similarity",
    )
    order_by = [F.desc("similarity"), "similar_artist"]
    return top_n_per_group(
        symmetric_pairs, ["artist"], order_by, neighbours, "similar_rank"
    ).select(
        "artist", "similar_rank", "similar_artist", "shared_sessions", "similarity"
    )


def frequent_artist_sets(
    events: DataFrame,
    min_size: int = 2,
    max_size: int = 4,
    min_sessions: int = 10,
    min_support: float = 0.002,
) -> DataFrame:
    """Return the frequent itemsets of artists played in the same session.

    A set must occur in at least ``min_sessions`` sessions and in at least a ``min_support``
    fraction of all sessions.
    """
    if min_size < 2:
        raise ValueError("a set holds at least two artists")
    baskets = _build_session_artist_baskets(events)
    session_count = baskets.select("basket").distinct().count()
    min_count = max(min_sessions, math.ceil(Fraction(str(min_support)) * session_count))
    return (
        find_frequent_itemsets(baskets, min_count, max_size)
        .selectExpr(
            "items AS artists", "size(items) AS set_size", "baskets AS sessions"
        )
        .filter(F.col("set_size") >= min_size)
        .withColumn("support", F.try_divide("sessions", F.lit(session_count)))
    )


def _build_session_artist_baskets(events: DataFrame) -> DataFrame:
    plays = events.filter(is_play() & all_not_null("sessionid", "artist"))
    baskets = plays.selectExpr("sessionid AS basket", "artist AS item").distinct()
    return materialize(baskets, "baskets")


def run_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten nearest neighbours by session co-occurrence."""
    return similar_artists(read_events(spark, data_dir))


def run_frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four artists often played in the same session, to seed playlists."""
    return frequent_artist_sets(read_events(spark, data_dir))
