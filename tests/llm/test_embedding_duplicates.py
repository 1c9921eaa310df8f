import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import embedding_duplicates
from playmart.llm.embedding_duplicates import (
    group_embedding_duplicates,
    measure_link_recall,
)
from playmart.llm.quantiser import fit_quantiser, l2_normalize
from tests.llm.support import find_connected_components, with_clashing_columns
from tests.support import to_multiset


def embeddings(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float64()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def rotate_vectors(rng, vectors, cosines):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def exact_cosine_adjacency(vectors):
    unit_vectors = l2_normalize(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_approximate_distances_are_within_quantisation_error():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(2000, 30)))
    quantiser = fit_quantiser(vectors, lists=8, cosine=0.9, recall=0.99)
    probed_lists, codes, errors = quantiser.encode(vectors)
    in_list = probed_lists[:, 0] == 3
    exact_distances = np.linalg.norm(vectors[in_list, None] - vectors[:50], axis=2)
    distance_errors = np.abs(
        quantiser.distances(3, codes[in_list], vectors[:50]) - exact_distances
    )
    assert (
        distance_errors <= errors[in_list, None] + 1e-4
    ).all() and errors.mean() < 0.35


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.88, 0.92, 2000))]
    )
    embeddings_df = embeddings(
        spark, enumerate(vectors * rng.uniform(0.1, 9, (4000, 1)))
    )
    groups_df = group_embedding_duplicates(embeddings_df)
    actual = groups_df.toPandas().sort_values("vec_id").n_links.to_numpy()
    expected = exact_cosine_adjacency(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()
    assert measure_link_recall(embeddings_df, groups_df) == pytest.approx(
        actual[::50].sum() / expected[::50].sum()
    )


def test_tiled_dense_cluster_matches_brute_force(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_TILE_SIDE", 300)
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.normal(size=(600, 16)))
    cluster = rotate_vectors(rng, background[[0] * 700], rng.uniform(0.85, 1, 700))
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:5].repeat(20, axis=0)])
    )
    adjacency = exact_cosine_adjacency(vectors)
    roots = find_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    groups_df = group_embedding_duplicates(
        embeddings(spark, enumerate(vectors)), recall=1
    )
    assert to_multiset(groups_df) == to_multiset(
        (i, adjacency[i].sum(), root, i == root) for i, root in enumerate(roots)
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [2.0]),
    ]
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 22, 23, 24]
    ]
    duplicates = [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows]
    assert to_multiset(
        group_embedding_duplicates(embeddings(spark, rows))
    ) == to_multiset(singletons + duplicates)
    assert group_embedding_duplicates(embeddings(spark, [])).isEmpty()
