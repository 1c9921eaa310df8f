"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated first. Each vector then queries the inverted lists it probes.
List members and queries are partitioned into tiles of bounded size, so a skewed list is spread
across many tasks. Within a tile, PQ distance lookups prune most candidates, and the rest are
verified by exact cosine similarity. A tile emits only each vector's link count and one vector from
its connected component, never the full set of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import to_list_array
from playmart.llm.corpus import bounded_sample, read_corpus_table
from playmart.llm.quantiser import Quantiser, fit_quantiser, l2_normalize
from playmart.operators.frames import get_shuffle_partitions, union_all
from playmart.operators.graph import connected_components
from playmart.operators.skew import salted_join
from playmart.session import materialize

_TILE_SIDE = 4096
_QUERY_BATCH_SIZE = 256
_POINTS_PER_LIST = 16
# Allow for rounding error in single-precision distances.
_SIMILARITY_TOLERANCE = 2e-3
_LINKS_SCHEMA = "node long, links long, partner long"


def group_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_size: int = 32_768,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``recall`` is the approximate fraction of pairs found right at the threshold; it is higher for
    more similar pairs. The index is trained on at most ``sample_size`` vectors but contains all n
    of them. It has sqrt(n) inverted lists, capped at ``sample_size / 16``, so increase
    ``sample_size`` beyond a few million vectors.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Duplicate rows are linked to each other.
    ``component_id`` is null only if the component has no non-null id.
    """
    hashed_df = _with_vector_digest(embeddings)
    distinct_df = (
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id"),
        )
        .toDF("digest", "vector", "copies", "first_id")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    link_dfs = [
        _search_similar_vectors(
            distinct_df.filter(F.size("vector") == dim),
            count,
            threshold,
            recall,
            sample_size,
        )
        for dim, count in distinct_df.groupBy(F.size("vector")).count().collect()
    ]
    empty_df = embeddings.sparkSession.createDataFrame([], _LINKS_SCHEMA).limit(0)
    links_df = materialize(union_all([empty_df, *link_dfs]), "findings")

    components_df = connected_components(
        links_df.selectExpr("node AS a", "partner AS b")
    )
    nodes_df = materialize(
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "nvl(links, 0) + copies - 1 AS links",
            "nvl(root, node) AS root",
        )
    )
    component_ids_df = nodes_df.groupBy("root").agg(F.min("first_id").alias("name"))
    labelled_df = materialize(salted_join(nodes_df, component_ids_df, "root"))
    return salted_join(
        hashed_df.select("vec_id", "digest"), labelled_df, "digest", "left"
    ).selectExpr(
        "vec_id",
        "nvl(links, 0) AS n_links",
        "bigint(nvl(name, vec_id)) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def measure_link_recall(
    embeddings: DataFrame, groups: DataFrame, threshold: float = 0.9, every: int = 50
) -> float:
    """Return the fraction of true links found in ``groups``, for ids divisible by ``every``.

    Ground truth is an exact, tiled comparison with all other vectors. Returns 1 if it has no links.
    """

    def count_links(_: int, members: pa.Table, queries: pa.Table) -> dict:
        member_vectors = _to_unit_vectors(members)
        query_vectors = _to_unit_vectors(queries)
        batches = np.array_split(
            query_vectors, -(-len(query_vectors) // _QUERY_BATCH_SIZE)
        )
        return {
            "links": [
                sum(
                    np.count_nonzero(member_vectors @ batch.T >= threshold)
                    for batch in batches
                )
            ]
        }

    is_sampled = F.col("vec_id") % every == 0
    valid_df = _with_vector_digest(embeddings).filter("digest IS NOT NULL")
    valid_df = valid_df.selectExpr(
        "vec_id", "vec_id AS node", "vector", "size(vector) AS list"
    )
    tile_counts_df = _apply_by_tile(
        valid_df, valid_df.filter(is_sampled), count_links, "links long"
    )
    num_true_links = (
        tile_counts_df.agg(F.sum("links")).first()[0] or 0
    ) - valid_df.filter(is_sampled).count()
    return (
        groups.filter(is_sampled).agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def run_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the corpus embeddings into near duplicates at a cosine similarity threshold of 0.9."""
    return group_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def _with_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and a 128-bit ``digest``, null for zero or invalid vectors."""
    is_valid = (
        "exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    digest_expr = f"IF({is_valid}, (xxhash64(vector) AS a, xxhash64(1, vector) AS b), NULL) AS digest"
    return embeddings.selectExpr("vec_id", "embedding AS vector").selectExpr(
        "*", digest_expr
    )


def _search_similar_vectors(
    vectors: DataFrame,
    num_vectors: int,
    threshold: float,
    recall: float,
    sample_size: int,
) -> DataFrame:
    """Index vectors of the same dimension and return the per-tile link counts and partners."""
    sample = bounded_sample(
        vectors.select("vector"), sample_size, F.xxhash64("vector")
    ).toArrow()
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // _POINTS_PER_LIST))
    quantiser = fit_quantiser(
        _to_unit_vectors(sample.sort_by("draw")), num_lists, threshold, recall
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probed_lists, codes, errors = quantiser.encode(
                _to_unit_vectors(pa.table(batch))
            )
            batch = batch.append_column(
                "probed", to_list_array(probed_lists.astype(np.int32))
            )
            batch = batch.append_column(
                "codes", pa.array([row.tobytes() for row in codes])
            )
            yield batch.append_column("error", pa.array(errors))

    input_df = vectors.select("node", "copies", "vector")
    schema = f"{input_df.schema.toDDL()}, probed array<int>, codes binary, error float"
    indexed_df = materialize(input_df.mapInArrow(encode, schema), "index")
    members_df = indexed_df.selectExpr("*", "probed[0] AS list")
    queries_df = indexed_df.selectExpr(
        *input_df.columns, "probed[0] AS home", "explode(probed) AS list"
    )
    return _apply_by_tile(
        members_df,
        queries_df,
        lambda *tile: _find_tile_links(quantiser, threshold, *tile),
        _LINKS_SCHEMA,
    )


def _apply_by_tile(
    members: DataFrame, queries: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Call ``func(list, members, queries)`` per tile, covering each pair in a ``list`` once."""
    combined_df = union_all(
        [
            members.selectExpr("*", "true AS member"),
            queries.selectExpr("*", "false AS member"),
        ]
    )
    # Small enough to broadcast: one row per list, bounded by the quantiser's centroid count.
    grid_sizes_df = combined_df.groupBy("list").agg(
        F.expr(f"ceil(count_if(member) / {_TILE_SIDE}) AS height"),
        F.expr(f"ceil(count_if(NOT member) / {_TILE_SIDE}) AS width"),
    )
    tiled_df = combined_df.join(
        F.broadcast(grid_sizes_df.filter("height * width > 0")), "list"
    ).selectExpr(
        "* EXCEPT (height, width)",
        """explode(IF(
            member,
            transform(sequence(0, width - 1), x -> pmod(xxhash64(node), height) * width + x),
            transform(sequence(0, height - 1), y -> y * width + pmod(xxhash64(node), width))
        )) AS tile""",
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        sides = tile.filter(tile["member"]), tile.filter(pc.invert(tile["member"]))
        return pa.table(
            func(tile["list"][0].as_py(), *sides) if all(map(len, sides)) else {}
        )

    # Use a fixed partition count: tiles need far more compute than their data size suggests.
    repartitioned_df = tiled_df.repartition(
        get_shuffle_partitions(combined_df), "list", "tile"
    )
    return repartitioned_df.groupBy("list", "tile").applyInArrow(process_tile, schema)


def _find_tile_links(
    quantiser: Quantiser,
    threshold: float,
    list_id: int,
    members: pa.Table,
    queries: pa.Table,
) -> dict[str, np.ndarray]:
    """Return each linked vector's link count in this tile and one member of its component."""
    member_vectors = _to_unit_vectors(members)
    probed_lists = _to_matrix(members["probed"])
    nodes, copies, errors = (
        members[name].to_numpy() for name in ("node", "copies", "error")
    )
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
        len(nodes), -1
    )
    # By the triangle inequality, every match is within this distance of the quantised member.
    max_distances = (
        math.sqrt(2 - 2 * threshold) + errors[:, None] + _SIMILARITY_TOLERANCE
    )

    link_counts = np.zeros_like(nodes)
    labels = np.arange(len(nodes))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_unit_vectors(batch)
        query_nodes, query_copies, query_lists = map(
            np.asarray, batch.select(["node", "copies", "home"])
        )
        is_candidate = (
            quantiser.distances(list_id, codes, query_vectors) <= max_distances
        )
        member_indices = np.flatnonzero(
            (is_candidate & (nodes[:, None] != query_nodes)).any(axis=1)
        )

        # If both vectors probe each other's list, count the pair once, from the smaller node id.
        is_mutual = (probed_lists[member_indices, :, None] == query_lists).any(axis=1)
        adjacency = is_candidate[member_indices] & (
            ~is_mutual | (query_nodes < nodes[member_indices, None])
        )
        adjacency &= member_vectors[member_indices] @ query_vectors.T >= threshold
        if adjacency.any():
            link_counts[member_indices] += adjacency @ query_copies
            labels = _merge_components(labels, member_indices, adjacency)
            results.append(
                (
                    query_nodes,
                    copies[member_indices] @ adjacency,
                    nodes[member_indices[adjacency.argmax(axis=0)]],
                )
            )
    results.append((nodes, link_counts, nodes[labels]))
    node_ids, link_counts, partner_ids = map(np.concatenate, zip(*results))
    return {
        "node": node_ids[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "partner": partner_ids[link_counts > 0],
    }


def _merge_components(
    labels: np.ndarray, rows: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Propagate the minimum component label between members linked to the same query."""
    while True:
        query_labels = np.where(adjacency, labels[rows, None], len(labels)).min(axis=0)
        candidate_labels = np.where(adjacency, query_labels, len(labels)).min(axis=1)
        if (candidate_labels >= labels[rows]).all():
            return labels
        label_map = np.arange(len(labels))
        np.minimum.at(label_map, labels[rows], candidate_labels)
        labels = label_map[labels]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    return l2_normalize(_to_matrix(rows["vector"]).astype(float))
