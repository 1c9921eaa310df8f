"""Connected components, PageRank and node embeddings implemented with joins and aggregations.

State is checkpointed to shared scratch storage every few iterations, which truncates lineage and
lets jobs survive executor loss. No step collects a node's neighbours, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import fits_broadcast, get_shuffle_partitions
from playmart.operators.propagation import propagator
from playmart.operators.skew import SALT, HotKeys, salted_join
from playmart.session import materialize

_CHECKPOINT_INTERVAL = 5
# Sentinel ID for PageRank's virtual node. Real node IDs are never negative, so it cannot collide.
_COMMON = -1
_OWN_SHARE = 0.1


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``(a, b)`` edges to ``root``, the smallest node in its component.

    Roots have no row of their own. The large-star and small-star steps flatten chains of any length
    in a logarithmic number of iterations (Kiveris et al., "Connected Components in MapReduce and
    Beyond", SoCC 2014).
    """
    links = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    links = materialize(links.distinct(), "components")
    while not _is_star_forest(links):
        links = materialize(_large_star(links), "components")
        links = materialize(_small_star(links), "components")
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has no other link."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS loose")
    )
    return node_flags.filter("loose").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to the smallest node that its root points to, if any."""
    parents = (
        links.groupBy("node").agg(F.min("root").alias("onward")).toDF("root", "onward")
    )
    joined = salted_join(links, parents, "root", "left")
    return joined.selectExpr("node", "coalesce(onward, root) AS root")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        salted_join(links, min_roots, "node")
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, keyed by ``id``, over ``(source, target, weight)`` edges.

    Scores start uniform and always sum to 1. Dangling nodes (those without outgoing edges)
    distribute their score evenly across all nodes.

    A score is the sum of incoming edge contributions plus a uniform share of the teleport and
    dangling mass. That share is modelled as a virtual node, so each iteration is a single join and
    sum, with no global aggregate between iterations.
    """
    uniform_share = 1 / (nodes.count() or 1)
    virtual_id = F.lit(_COMMON).cast("bigint")
    transitions = materialize(
        _normalize_edge_weights(edges, "source", damping), "flows"
    )
    from_virtual = transitions.groupBy(virtual_id.alias("source"), "target").agg(
        F.sum("share").alias("share")
    )
    transitions = transitions.unionByName(from_virtual)
    to_virtual = transitions.groupBy("source", virtual_id.alias("target")).agg(
        (-uniform_share * F.sum("share")).alias("share")
    )

    initial_state = nodes.sparkSession.sql(
        f"SELECT {_COMMON}L AS id, {uniform_share!r}D AS value"
    )
    state = initial_state
    with _prepare_edge_join(transitions.unionByName(to_virtual)) as join_edges:
        for iteration in range(1, iterations + 1):
            contributions = join_edges(state).selectExpr(
                "target AS id", "share * value AS value"
            )
            state = (
                contributions.unionByName(initial_state)
                .groupBy("id")
                .agg(F.sum("value").alias("value"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                state = materialize(state, "page-rank")
    score = (
        F.coalesce("value", F.lit(0.0))
        + state.filter(F.col("id") == _COMMON).first().value
    )
    return nodes.join(state, "id", "left").select(*nodes.columns, score.alias("score"))


def node_embeddings(
    nodes: DataFrame, edges: DataFrame, seed: Column, dimensions: int, iterations: int
) -> DataFrame:
    """Add a unit-length embedding ``vector`` to ``nodes``, so that nearby nodes are similar.

    Vectors are initialized with noise hashed from ``seed``. Each iteration moves a vector to the
    weighted mean of its neighbours, ignoring edge direction, and renormalizes it (Rychalska et al.,
    "Cleora", ICONIP 2021). Vectors are mean-centred at each checkpoint to keep them from converging
    to the same value. Both endpoints of every edge must be in ``nodes``.
    """
    undirected_sql = "stack(2, source, target, target, source) AS (source, target)"
    # Self-loops damp oscillation and keep isolated nodes in the result.
    self_loops = nodes.selectExpr(
        "id AS source", "id AS target", f"{_OWN_SHARE}D AS share"
    )
    transitions = _normalize_edge_weights(
        edges.selectExpr(undirected_sql, "weight"), "target", 1 - _OWN_SHARE
    )

    axes = F.sequence(F.lit(1), F.lit(dimensions))
    noise = F.transform(axes, lambda axis: F.xxhash64(seed, axis) / 2.0**63)

    state = _normalize_vectors(nodes.select("id", noise.alias("vector")))
    with propagator(transitions.unionByName(self_loops), dimensions) as propagate:
        for iteration in range(0, iterations, _CHECKPOINT_INTERVAL):
            state = propagate(state, min(_CHECKPOINT_INTERVAL, iterations - iteration))
            state = _centre_vectors(materialize(state, "embeddings"), dimensions)
    return nodes.join(state, "id")


def _centre_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    means = df.selectExpr(
        *(f"coalesce(avg(vector[{axis}]), 0D)" for axis in range(dimensions))
    )
    centred = F.zip_with(
        "vector", F.lit(list(means.first())), lambda value, mean: value - mean
    )
    return _normalize_vectors(df.withColumn("vector", centred))


def _normalize_vectors(df: DataFrame) -> DataFrame:
    """L2-normalize ``vector``; a zero vector becomes the first basis vector."""
    norm_sql = "sqrt(aggregate(vector, 0D, (sum, x) -> sum + x * x))"
    scaled_sql = (
        "transform(vector, (x, i) -> float(IF(norm > 0, x / norm, int(i = 0))))"
    )
    return df.selectExpr(
        "id", f"transform(array({norm_sql}), norm -> {scaled_sql})[0] AS vector"
    )


def _normalize_edge_weights(
    edges: DataFrame, endpoint_col: str, scale: float
) -> DataFrame:
    """Normalize edge weights to sum to ``scale`` per ``endpoint_col`` (``source`` or ``target``)."""
    totals = edges.groupBy(endpoint_col).agg(F.sum("weight").alias("total"))
    share = scale * F.col("weight") / F.col("total")
    return salted_join(edges, totals, endpoint_col).select(
        "source", "target", share.alias("share")
    )


@contextmanager
def _prepare_edge_join(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-``id`` values to their outgoing edges.

    Edges too large to broadcast are salted, partitioned and cached once, so each iteration shuffles
    only the values. Lost cache partitions are recomputed from the materialized edges.
    """
    edges = materialize(edges.withColumnRenamed("source", "id"), "edges")
    if fits_broadcast(edges):
        yield lambda values: values.join(F.broadcast(edges), "id")
        return
    with placed_sender(edges, get_shuffle_partitions(edges)) as join_edges:
        yield join_edges


@contextmanager
def placed_sender(
    edges: DataFrame, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that shuffle-joins values on ``id`` to cached, pre-partitioned ``edges``."""
    hot_keys = HotKeys.probe(edges, ["id"])
    cached_edges = hot_keys.scatter(edges).repartition(tasks, "id", SALT).persist()
    try:
        # Populate the cache first; the planner only uses its partitioning once it is materialized.
        cached_edges.count()
        yield lambda values: cached_edges.join(
            hot_keys.replicate(values).hint("shuffle_hash"), ["id", SALT]
        )
    finally:
        cached_edges.unpersist()
