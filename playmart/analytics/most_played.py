"""Most played songs, the warehouse's main star schema query.

Dimension ids are not unique, so a direct join fans out each play by the number of catalogue rows
for its song and for its artist. To avoid building that join, each table is pre-aggregated by its
own keys and the counts are multiplied.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics.catalogue import count_catalogue_entries, with_request_counts
from playmart.functions.events import all_not_null
from playmart.operators.frames import fits_broadcast
from playmart.operators.skew import salted_join
from playmart.plans.star import dim_artists, dim_songs
from playmart.session import materialize
from playmart.sources.tables import read_staging

_ID_COLUMNS = ["song_id", "artist_id"]


@dataclass(frozen=True)
class _DimensionLabels:
    """A dimension's row counts (``copies``) per ``id`` and ``label`` (title or artist name)."""

    rows: DataFrame
    id: str
    label: str

    @classmethod
    def of(
        cls, dimension: DataFrame, id_column: str, label_column: str
    ) -> _DimensionLabels:
        grouped = dimension.filter(all_not_null(id_column)).groupBy(
            id_column, label_column
        )
        return cls(grouped.agg(F.count("*").alias("copies")), id_column, label_column)

    def materialized(self) -> _DimensionLabels:
        return replace(self, rows=materialize(self.rows, "labels"))

    def per_id(self, agg_expr: str) -> DataFrame:
        return self.rows.groupBy(self.id).agg(F.expr(agg_expr))


def most_played_songs(
    fact: DataFrame,
    song_rows: DataFrame,
    artist_rows: DataFrame,
    limit: int = 10,
    max_labels: int = 64,
) -> DataFrame:
    """Return the top ``limit`` (``title``, artist ``name``) pairs by row count in the star join.

    Ties are broken by ascending title, then name, nulls last. Use ``song_play_counts`` for counts
    without join fan-out. ``max_labels`` only affects the plan: if any id has more titles or names
    than that, extra pruning steps avoid generating every pair.
    """
    plays = (
        fact.filter(all_not_null(*_ID_COLUMNS))
        .groupBy(*_ID_COLUMNS)
        .agg(F.count("*").alias("plays"))
    )
    return _get_top_pairs(plays, song_rows, artist_rows, limit, max_labels)


def most_played_in_staging(
    events: DataFrame, songs: DataFrame, limit: int = 10, max_labels: int = 64
) -> DataFrame:
    """Compute ``most_played_songs`` from the staging tables without building the fact table."""
    entries = count_catalogue_entries(
        songs.filter(all_not_null(*_ID_COLUMNS)), *_ID_COLUMNS
    )
    plays = with_request_counts(entries, events).selectExpr(
        *_ID_COLUMNS, "count * copies AS plays"
    )
    return _get_top_pairs(
        plays, dim_songs(songs), dim_artists(songs), limit, max_labels
    )


def _get_top_pairs(
    plays: DataFrame,
    song_rows: DataFrame,
    artist_rows: DataFrame,
    limit: int,
    max_labels: int,
) -> DataFrame:
    titles = _DimensionLabels.of(song_rows, "song_id", "title")
    names = _DimensionLabels.of(artist_rows, "artist_id", "name")
    if not fits_broadcast(song_rows):
        # Materialize the labels because both the cardinality check and the joins read them.
        titles = titles.materialized()
        names = names.materialized()
    label_counts = titles.per_id("count(*) AS labels").union(
        names.per_id("count(*) AS labels")
    )
    if label_counts.filter(F.col("labels") > max_labels).isEmpty():
        pairs = _join_labels(plays, titles, names)
    else:
        pairs = _join_pruned_labels(plays, titles, names, limit)
    return (
        pairs.groupBy("title", "name")
        .agg(F.sum("plays").alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("title"), F.asc_nulls_last("name"))
        .limit(limit)
    )


def _join_labels(
    plays: DataFrame, first_dim: _DimensionLabels, second_dim: _DimensionLabels
) -> DataFrame:
    """Resolve both ids to their labels, aggregating plays between the two joins."""
    partial_counts = (
        salted_join(plays, first_dim.rows, first_dim.id, costly_left=True)
        .groupBy(first_dim.label, second_dim.id)
        .agg(F.expr("sum(plays * copies) AS plays"))
    )
    joined = salted_join(
        partial_counts, second_dim.rows, second_dim.id, costly_left=True
    )
    return joined.selectExpr("title", "name", "plays * copies AS plays")


def _join_pruned_labels(
    plays: DataFrame, titles: _DimensionLabels, names: _DimensionLabels, limit: int
) -> DataFrame:
    """Apply ``_join_labels`` after pruning labels that cannot reach the top ``limit``.

    Used when ids have very many labels. Each row joins first on the id with fewer remaining labels,
    so a high-fan-out id is expanded last, after its plays have been aggregated.
    """
    plays = materialize(
        plays.groupBy(*_ID_COLUMNS).agg(F.sum("plays").alias("plays")), "plays"
    )
    titles = titles.materialized()
    names = names.materialized()
    title_bounds = _bounds(plays, titles, names)
    name_bounds = _bounds(plays, names, titles)
    threshold = max(
        _get_top_k_lower_bound(title_bounds, limit),
        _get_top_k_lower_bound(name_bounds, limit),
    )
    titles = _prune_labels(titles, title_bounds, threshold)
    names = _prune_labels(names, name_bounds, threshold)

    plays = salted_join(plays, titles.per_id("count(*) AS titles"), titles.id)
    plays = materialize(
        salted_join(plays, names.per_id("count(*) AS names"), names.id), "plays"
    )
    titles_first = _join_labels(plays.filter("titles <= names"), titles, names)
    return titles_first.union(
        _join_labels(plays.filter("titles > names"), names, titles)
    )


def _bounds(
    plays: DataFrame, target_dim: _DimensionLabels, other_dim: _DimensionLabels
) -> DataFrame:
    """Compute bounds on each ``target_dim`` label's highest count with any ``other_dim`` label.

    The label is wrapped in a struct to make it a null-safe join key.
    """
    id_bounds = (
        salted_join(plays, other_dim.per_id("max(copies) AS heaviest"), other_dim.id)
        .groupBy(target_dim.id)
        .agg(
            F.expr("max(plays * heaviest) AS best"),
            F.expr("sum(plays * heaviest) AS summed"),
        )
    )
    label_bounds = (
        salted_join(target_dim.rows, id_bounds, target_dim.id)
        .groupBy(F.struct(target_dim.label).alias("wrapped"))
        .agg(
            F.expr("max(copies * best) AS at_least"),
            F.expr("sum(copies * summed) AS at_most"),
        )
    )
    return materialize(label_bounds, "bounds")


def _get_top_k_lower_bound(bounds: DataFrame, limit: int) -> int:
    """Return a count that at least ``limit`` pairs are guaranteed to reach, or 0 if unknown."""
    top_rows = bounds.orderBy(F.desc("at_least")).take(limit)
    return top_rows[-1].at_least if len(top_rows) == limit > 0 else 0


def _prune_labels(
    labels: _DimensionLabels, bounds: DataFrame, threshold: int
) -> _DimensionLabels:
    keyed_labels = labels.rows.withColumn("wrapped", F.struct(labels.label))
    candidates = bounds.filter(F.col("at_most") >= threshold)
    candidate_labels = salted_join(keyed_labels, candidates, "wrapped", "semi")
    return replace(labels, rows=candidate_labels.drop("wrapped")).materialized()


def run_most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played songs by row count in the star join."""
    return most_played_in_staging(*read_staging(spark, data_dir))
