"""Test that batched nearest-neighbour queries share computation. All vectors are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from playmart.llm import block_max
from playmart.llm.block_max import BlockMaxIndex

TERMS = 300


def random_unit_vectors(rng, count):
    term_mask = rng.random((count, TERMS)) < np.geomspace(1, 0.001, TERMS)
    dense = term_mask * rng.random(term_mask.shape) * np.geomspace(0.001, 1, TERMS)
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def to_sparse_vectors(dense):
    return [(np.flatnonzero(row), row[row > 0]) for row in dense]


def test_block_checks_are_batched_across_queries():
    rng = np.random.default_rng(0)
    index = BlockMaxIndex(to_sparse_vectors(random_unit_vectors(rng, 4000)), TERMS)
    queries = to_sparse_vectors(random_unit_vectors(rng, 640))
    with patch.object(index, "_contenders", wraps=index._contenders) as block_check_spy:
        results = list(index.nearest_each(queries, 10))
    assert [len(neighbour_ids) for neighbour_ids, _ in results] == [10] * len(queries)
    assert 0 < block_check_spy.call_count < len(queries) / 4


@pytest.mark.parametrize("size", [0, 5, 700, 25_001])
@pytest.mark.parametrize(("postings", "sums"), [(1, 1), (1000, 2**16), (2**22, 2**22)])
def test_search_matches_full_scan_for_any_batch_size(monkeypatch, size, postings, sums):
    monkeypatch.setattr(block_max, "_POSTINGS_AT_ONCE", postings)
    monkeypatch.setattr(block_max, "_SUMS_AT_ONCE", sums)
    rng = np.random.default_rng(size)
    dense = random_unit_vectors(rng, size)
    query_groups = (
        random_unit_vectors(rng, 70),
        np.eye(TERMS)[::13],
        np.zeros((3, TERMS)),
        dense[:3],
    )
    queries = rng.permutation(np.concatenate(query_groups))
    results = BlockMaxIndex(to_sparse_vectors(dense), TERMS).nearest_each(
        to_sparse_vectors(queries), 10
    )
    for (neighbour_ids, similarities), all_similarities in zip(
        results, queries @ dense.T, strict=True
    ):
        expected = np.sort(all_similarities)[::-1][:10]
        np.testing.assert_allclose(similarities, expected[expected > 0], rtol=1e-6)
        np.testing.assert_allclose(
            similarities, all_similarities[neighbour_ids], rtol=1e-6
        )
        assert len(set(neighbour_ids)) == len(neighbour_ids)
