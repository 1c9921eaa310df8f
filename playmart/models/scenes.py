"""Community detection on the listener-artist graph, as a substitute for missing genre labels.

Each artist starts in its own community (column ``scene``). Listeners and artists are then
alternately assigned to the community where their edge weight most exceeds the weight expected from
its size, and communities with overlapping listeners are merged. This greedily optimizes bipartite
modularity without generating artist pairs per listener (Barber, "Modularity and community detection
in bipartite networks", 2007), and repeats until modularity stops improving. Weights are integers,
so the result does not depend on row order or partitioning. Each community is labelled with the name
of its seed artist.

The edges are cached twice, partitioned by artist and by listener, with numeric IDs instead of
names. Each iteration shuffles the assignments to the cached edges, so they are never broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import has_user, all_not_null, is_play, user_id_or_null
from playmart.operators.frames import estimate_partition_count
from playmart.operators.graph import placed_sender
from playmart.operators.ranking import with_rank_by_count
from playmart.operators.skew import salted_join
from playmart.session import materialize
from playmart.sources.tables import read_events


def aggregate_artist_listens(events: DataFrame) -> DataFrame:
    """Return one row per user and played artist, with ``weight`` = floor(log2(plays)) + 1."""
    plays = events.filter(is_play() & has_user() & all_not_null("artist"))
    weight = F.expr("length(bin(count(*))) AS weight")
    return materialize(
        plays.groupBy(user_id_or_null(), "artist").agg(weight), "listens"
    )


def detect_artist_communities(listens: DataFrame) -> DataFrame:
    """Return each ``artist``, its community (``scene``) and in-community weight share (``loyalty``)."""
    total_weight = listens.agg(F.sum("weight")).first()[0] or 1
    artists = _assign_node_ids(listens, "artist")
    users = _assign_node_ids(listens, "user_id")
    links = listens.withColumnRenamed("weight", "tie")
    links = salted_join(
        links, artists.toDF("artist", "played", "artist_no"), "artist"
    ).drop("artist")
    users = users.toDF("user_id", "heard", "user_no")
    links = materialize(
        salted_join(links, users, "user_id", costly_left=True).drop("user_id")
    )

    assignments = _optimize_modularity(
        links, artists.selectExpr("id", "weight", "id AS scene"), total_weight
    )
    seed_artists = artists.selectExpr("id AS scene", "artist AS founder")
    named = salted_join(
        assignments.select("id", "scene", "loyalty"), seed_artists, "scene"
    ).join(artists, "id")
    return materialize(
        named.selectExpr("artist", "founder AS scene", "loyalty"), "scenes"
    )


def artist_communities(events: DataFrame) -> DataFrame:
    """Return each played artist's community, named after its artist with the most ``listeners``.

    ``scene`` numbers the communities from 0 by descending ``scene_artists``. ``loyalty`` is the
    share of the artist's listening weight that comes from listeners in the same community.
    """
    listens = aggregate_artist_listens(events)
    artists = listens.groupBy("artist").agg(F.count("*").alias("listeners"))
    artists = materialize(
        artists.join(detect_artist_communities(listens), "artist"), "scenes"
    )
    communities = artists.groupBy("scene").agg(
        F.expr("min_by(artist, (-listeners, artist)) AS scene_name"),
        F.count("*").alias("scene_artists"),
    )
    ranked = materialize(
        with_rank_by_count(communities, [], "scene_artists", "scene_name"), "scenes"
    )
    return salted_join(artists, ranked, "scene").selectExpr(
        "artist",
        "int(place - 1) AS scene",
        "scene_name",
        "scene_artists",
        "listeners",
        "loyalty",
    )


def _assign_node_ids(listens: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` with its total ``weight`` and an ``id`` in key order for tie-breaking."""
    weights = listens.groupBy(key).agg(F.sum("weight").alias("weight")).orderBy(key)
    return materialize(
        weights.withColumn("id", F.monotonically_increasing_id()), "numbers"
    )


def _optimize_modularity(
    links: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Iterate from ``labels`` while modularity improves and return the best artist assignments."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, estimate_partition_count(links.count()))
    by_artist = links.selectExpr(
        "artist_no AS id", "user_no AS target", "heard AS weight", "tie"
    )
    by_user = links.selectExpr(
        "user_no AS id", "artist_no AS target", "played AS weight", "tie"
    )
    best_assignments = None
    best_modularity = -math.inf
    with placed_sender(by_artist, num_partitions) as to_users, placed_sender(
        by_user, num_partitions
    ) as to_artists:
        while True:
            users = _assign_best_community(
                _sum_community_weights(labels, to_users), total_weight
            )
            community_weights = materialize(
                _sum_community_weights(users, to_artists), "ties"
            )
            artists = _assign_best_community(community_weights, total_weight)
            modularity = (
                artists.agg(F.sum(F.col("surplus").cast("decimal(30,6)"))).first()[0]
                or 0
            )
            if modularity <= best_modularity:
                return best_assignments
            best_assignments, best_modularity = artists, modularity
            merged = salted_join(
                artists,
                _find_community_merges(community_weights, users, artists, total_weight),
                "scene",
                "left",
            )
            labels = merged.selectExpr("id", "weight", "nvl(target, scene) AS scene")
            labels = materialize(labels, "scenes")


def _sum_community_weights(
    members: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Sum the edge weight (``tie``) between each community of ``members`` and each adjacent node."""
    sizes = members.groupBy("scene").agg(F.sum("weight").alias("scene_weight"))
    return (
        join_edges(salted_join(members.select("id", "scene"), sizes, "scene", "left"))
        .groupBy(F.col("target").alias("id"), "weight", "scene", "scene_weight")
        .agg(F.sum("tie").alias("tie"))
    )


def _assign_best_community(
    community_weights: DataFrame, total_weight: int
) -> DataFrame:
    """Assign each node to the adjacent community with the highest ``surplus``.

    ``surplus`` is observed minus expected edge weight, and ``weight`` is the node's weighted degree.
    """
    shortfall_sql = f"weight * (scene_weight / {total_weight}) - tie AS shortfall"
    return materialize(
        community_weights.groupBy("id", "weight")
        .agg(F.expr(f"min(struct({shortfall_sql}, scene, tie)) AS best"))
        .selectExpr(
            "id",
            "weight",
            "best.scene",
            "-best.shortfall AS surplus",
            "best.tie / weight AS loyalty",
        ),
        "scenes",
    )


def _find_community_merges(
    community_weights: DataFrame,
    users: DataFrame,
    artists: DataFrame,
    total_weight: int,
) -> DataFrame:
    """Return each community to merge and the ``target`` that gives it the highest modularity gain.

    The lower-weight community merges into the other, and only if that target is not itself being
    merged away. This prevents a chain of merges from collapsing into a single community.
    """
    node_weights = users.selectExpr("scene", "weight AS heard", "0L AS played")
    node_weights = node_weights.union(artists.selectExpr("scene", "0L", "weight"))
    sizes = (
        node_weights.groupBy("scene")
        .sum("heard", "played")
        .toDF("scene", "heard", "played")
    )
    sizes = materialize(sizes, "scene-sizes")

    community_edges = (
        community_weights.selectExpr("id", "scene AS home", "tie AS weight")
        .join(artists.select("id", "scene").hint("merge"), "id")
        .filter("home <> scene")
        .selectExpr("stack(2, home, scene, scene, home) AS (scene, target)", "weight")
        .groupBy("scene", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    target_sizes = sizes.toDF("target", "target_heard", "target_played")
    edges_with_sizes = salted_join(community_edges, sizes, "scene", costly_left=True)
    candidates = materialize(
        salted_join(edges_with_sizes, target_sizes, "target", costly_left=True)
        .selectExpr(
            "*",
            f"weight - heard / {total_weight} * target_played - target_heard / {total_weight} * played AS gain",
            "(heard + played, scene) < (target_heard + target_played, target) AS is_lighter",
        )
        .groupBy("scene")
        .agg(F.max(F.struct("gain", "target", "is_lighter")).alias("best"))
        .filter("best.gain > 0 AND best.is_lighter")
        .select("scene", "best.target"),
        "mergers",
    )
    return salted_join(
        candidates, candidates.selectExpr("scene AS target"), "target", "anti"
    )


def run_artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the played artists into communities based on shared listeners."""
    return artist_communities(read_events(spark, data_dir))
