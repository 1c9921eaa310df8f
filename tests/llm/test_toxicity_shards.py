"""Test that extra shards add no redundant computation. All texts and toxic terms are synthetic."""

import random

import numpy as np
import pytest

from playmart.llm import toxicity
from playmart.llm.batches import annotate
from playmart.llm.block_max import BlockMaxIndex
from playmart.llm.term_counts import PackedVectors, pack_term_counts
from playmart.llm.words import HashIndex, hash_words, lookup_indices, split_words
from tests.llm.support import create_corpus_df, random_text
from tests.support import create_df_from_tuples


def test_each_text_is_read_once_across_shards(spark, monkeypatch):
    texts_read = spark.sparkContext.accumulator(0)

    def annotate_with_counter(df, schema, batch_fn, *columns):
        def count_and_apply(texts):
            texts_read.add(len(texts))
            return batch_fn(texts)

        return annotate(df, schema, count_and_apply, *columns)

    monkeypatch.setattr(toxicity, "annotate", annotate_with_counter)
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 30)} {'blorf' * (doc_id % 10 == 0)}"
        for doc_id in range(150)
    ]
    documents_df = create_corpus_df(spark, enumerate(texts))
    labels_df = create_df_from_tuples(
        spark, "doc_id bigint, toxic int", [(n, int(n % 10 == 0)) for n in range(90)]
    )
    model = toxicity.fit_toxicity_model(documents_df, labels_df, shard_postings=3000)
    scored_rows = toxicity.score_toxicity(documents_df, model).collect()
    assert len(model.voters.shards) == 3
    assert [len(row.evidence) for row in scored_rows] == [10] * len(texts)
    assert texts_read.value == len(texts)


def test_scores_from_other_shards_prune_candidates_without_changing_top_k():
    rng = np.random.default_rng(0)
    term_mask = rng.random((2100, 400)) < np.geomspace(1, 0.002, 400)
    counts = term_mask * rng.choice(
        [1, 2, 9, 10**6], term_mask.shape, p=[0.7, 0.2, 0.09, 0.01]
    )
    term_ids = np.arange(400) * 50
    weights = np.geomspace(0.001, 1, 20_000)
    dense = term_mask * (1 + np.log(np.maximum(counts, 1))) * weights[term_ids]
    norms = np.linalg.norm(dense, axis=1)
    local_shard, other_shard, dense_queries = np.split(
        dense / norms[:, None], [1000, 2000]
    )

    row_ids, col_ids = local_shard.nonzero()
    packed = pack_term_counts(
        len(local_shard), row_ids, term_ids[col_ids], counts[row_ids, col_ids]
    )
    index = BlockMaxIndex(
        PackedVectors(packed, np.bincount(row_ids), norms, weights), len(weights)
    )
    queries = [(term_ids[row > 0], row[row > 0]) for row in dense_queries]
    other_scores = np.sort(dense_queries @ other_shard.T)[:, -10:]
    pruned_scores = [
        similarities
        for _, similarities in index.nearest_each(queries, 10, other_scores)
    ]
    top_scores = [
        np.sort(np.concatenate(pair))[-10:] for pair in zip(pruned_scores, other_scores)
    ]
    expected = np.sort(dense_queries @ np.concatenate([local_shard, other_shard]).T)[
        :, -10:
    ]
    np.testing.assert_allclose(top_scores, expected, rtol=1e-6)
    unpruned_scores = [
        similarities for _, similarities in index.nearest_each(queries, 10)
    ]
    assert sum(map(len, pruned_scores)) < sum(map(len, unpruned_scores))


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["", " ... "],
        [
            "Ab ab, ABCDEFG abcde",
            "",
            " " * 90 + "Größe İz 漢字" + "!" * 90,
            "xy" * 200 + " z",
        ],
        [
            " ".join(map(chr, range(0x4E00, 0x5000))),
            "".join(map(chr, range(0x4E00, 0x5000))),
        ],
    ],
)
def test_hash_words_matches_split_words_hashes(texts):
    words = split_words(texts, str.isalnum)
    vocabulary = [
        "".join(map(chr, code_points))
        for code_points in np.split(words.letters, words.offsets[1:-1])
    ]
    stems = split_words([vocabulary[code][:5] for code in words.codes], str.isalnum)
    word_counts, *hashes = hash_words(texts, str.isalnum, 5)
    assert word_counts.tolist() == np.diff(words.bounds).tolist()
    for actual, tokens in zip(hashes, [words, stems], strict=True):
        assert (
            actual.tolist()
            == tokens.spelling_hashes().view(np.int64)[tokens.codes].tolist()
        )


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hash_index_lookup_matches_binary_search(size):
    rng = np.random.default_rng(size)
    edge_values = [-(2**63), 2**63 - 1, *range(-50, 50)]
    values = np.concatenate([rng.integers(-(2**63), 2**63 - 1, 8000), edge_values])
    sorted_keys = np.sort(rng.permutation(values)[:size])
    assert (
        HashIndex(sorted_keys).places(values).tolist()
        == lookup_indices(sorted_keys, values).tolist()
    )


def test_document_frequencies_aggregate_across_tasks_and_blocks(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(3000)]
    word_lists = [rng.choices(vocabulary, k=200) for _ in range(60)]
    documents_df = create_corpus_df(
        spark, enumerate([*map(" ".join, word_lists), None])
    ).repartition(3)
    _, hashes, _ = hash_words(vocabulary[:2500], str.isalnum, 5)
    word_sets = list(map(set, word_lists))
    expected = [
        sum(vocabulary[i] in word_set for word_set in word_sets)
        for i in hashes.argsort()
    ]
    assert (
        toxicity._compute_document_frequencies(documents_df, np.sort(hashes)).tolist()
        == expected
    )
