"""Test that the index uses little memory per worker. All texts and toxic terms are synthetic."""

import random
import tracemalloc

import numpy as np
import pytest

from playmart.llm.block_max import BlockMaxIndex
from playmart.llm.term_counts import PackedVectors, pack_term_counts
from playmart.llm.toxicity import fit_toxicity_model, score_toxicity
from playmart.llm.words import split_words
from tests.llm.support import (
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import create_df_from_tuples


def to_sparse_vectors(dense):
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    return [(np.flatnonzero(row), row[row > 0]) for row in dense]


def test_index_uses_less_than_five_bytes_per_posting():
    rng = np.random.default_rng(0)
    term_mask = rng.random((4000, 2000)) < np.geomspace(1, 0.002, 2000)
    vectors = to_sparse_vectors(term_mask * np.geomspace(0.001, 1, 2000))
    tracemalloc.start()
    index = BlockMaxIndex(vectors, terms=2000)
    allocated_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated_bytes < 5 * term_mask.sum()
    assert index.nearest(vectors[7], 1)[0] == [7]


def test_search_is_exact_despite_weight_quantisation_and_pruning():
    rng = np.random.default_rng(1)

    def generate_vectors(count, density):
        term_mask = rng.random((count, 400)) < np.geomspace(density, 0.001, 400)
        term_mask[np.arange(count), rng.integers(400, size=count)] = True
        return term_mask * np.exp(
            rng.normal(size=term_mask.shape) * rng.uniform(0, 6, (count, 1))
        )

    dense = generate_vectors(3000, 1)
    queries = np.concatenate([generate_vectors(200, 1), generate_vectors(200, 0.02)])
    dense[:300] = queries[0] * rng.uniform(1, 1.001, (300, 400))
    index = BlockMaxIndex(to_sparse_vectors(dense), terms=400)
    for (neighbour_ids, similarities), query in zip(
        index.nearest_each(to_sparse_vectors(queries), 10), queries
    ):
        expected = np.sort(dense @ query)[::-1][:10]
        np.testing.assert_allclose(similarities, expected[expected > 0], rtol=1e-6)
        np.testing.assert_allclose(
            similarities, dense[neighbour_ids] @ query, rtol=1e-6
        )


def test_packing_preserves_large_term_gaps_large_counts_and_empty_texts():
    term_ids = np.array([0, 8191, 16_383, 900_000, 5])
    counts = np.array([1, 7, 1, 70_000, 8])
    packed = pack_term_counts(4, np.array([1, 1, 1, 1, 3]), term_ids, counts)
    vectors = PackedVectors(packed, np.array([0, 4, 0, 1]), np.ones(4), np.ones(10**6))
    sizes, unpacked_term_ids, get_weights = vectors.postings(np.arange(4))
    assert (
        sizes.tolist() == [0, 4, 0, 1]
        and unpacked_term_ids.tolist() == term_ids.tolist()
    )
    assert get_weights(np.arange(5)) == pytest.approx(1 + np.log(counts))


@pytest.mark.parametrize("letters", [128, 129, 70_000])
def test_split_words_preserves_code_points_for_any_alphabet_size(letters):
    code_points = list(range(0x20000, 0x20000 + letters))
    words = split_words([" ".join(map(chr, code_points))] * 2, lambda char: char > " ")
    assert words.letters[words.codes].tolist() == code_points * 2


def test_sharded_index_matches_unsharded_scores_and_evidence(spark):
    rng = random.Random(5)
    texts = [
        f"{random_text(rng, 40)} {'blorf' * (doc_id % 10 == 0)}"
        for doc_id in range(300)
    ]
    texts += [texts[1] + "!" * count for count in range(1, 30)]
    labels_df = create_df_from_tuples(
        spark, "doc_id bigint, toxic int", [(n, int(n % 10 == 0)) for n in range(329)]
    )
    texts += [texts[1] + "?"] * 3 + [
        f"{random_text(rng, 40)} blorf",
        random_text(rng, 2),
    ]
    documents_df = with_clashing_columns(
        create_corpus_df(spark, [*enumerate(texts), *edge_case_rows()])
    )

    unsharded_model = fit_toxicity_model(documents_df, labels_df)
    sharded_model = fit_toxicity_model(documents_df, labels_df, shard_postings=10_000)
    (total_postings,) = (shard.sizes.sum() for shard in unsharded_model.voters.value)
    shard_sizes = [shard.sizes.sum() for shard in sharded_model.voters.value]
    assert max(shard_sizes) <= 10_000 < sum(shard_sizes) == total_postings
    results = [
        score_toxicity(documents_df, model).collect()
        for model in (unsharded_model, sharded_model)
    ]
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))
