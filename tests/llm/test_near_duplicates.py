import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import similar_sets
from playmart.llm.corpus import read_documents
from playmart.llm.near_duplicates import (
    BottomKIndex,
    drop_near_duplicates,
    group_near_duplicates,
    run_near_duplicates,
)
from playmart.llm.words import shingle_sets
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    shingles,
    cluster_by_jaccard,
    with_clashing_columns,
)
from tests.support import to_multiset


def expected_groups(rows, shingle_size):
    ids, texts = zip(*sorted(rows))
    sets = [shingles(text, shingle_size) for text in texts]
    root_ids = [ids[root] for root in cluster_by_jaccard(sets)]
    return to_multiset(
        (id_, len(shingle_set), root_id, id_ == root_id)
        for id_, shingle_set, root_id in zip(ids, sets, root_ids)
    )


@given(
    st.lists(st.text("aAbÉé😀 \n\x0b\xa0\x00", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed_sets = [set(hashes) for hashes in shingle_sets(texts, shingle_size)[0]]
    raw_sets = [shingles(text, shingle_size) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


def test_sample_groups_match_brute_force(spark, sample_data):
    rows = read_documents(spark, sample_data("sf0.01")).collect()
    assert to_multiset(
        run_near_duplicates(spark, sample_data("sf0.01"))
    ) == expected_groups(rows, 4)


def test_dense_clusters_transitive_chains_and_shared_passages_match_brute_force(
    spark, no_broadcast
):
    rng = random.Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 90)
    chain_words = random_text(rng, 900).split()
    texts = [apply_random_edits(rng, original, rng.randrange(8)) for _ in range(250)]
    texts += [f"{passage} {random_text(rng, rng.randrange(2, 30))}" for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 800, 10)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(150)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert to_multiset(
        group_near_duplicates(create_corpus_df(spark, rows))
    ) == expected_groups(rows, 5)


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark):
    pair_counts = []

    class PairCountingIndex(BottomKIndex):
        def screen(self, pairs_df, sketches_df):
            pair_counts.append(pairs_df.count())
            return super().screen(pairs_df, sketches_df)

    rng = random.Random(2)
    original = random_text(rng, 200)
    docs_df = create_corpus_df(
        spark, ((i, apply_random_edits(rng, original, i % 9)) for i in range(3000))
    )
    keyed_df = docs_df.selectExpr("doc_id AS key", "text")
    groups_df = similar_sets.group_similar(keyed_df, PairCountingIndex(0.8), 5, 0.8)
    assert groups_df.filter("first = 0").count() >= 3000 * 5 // 9
    assert sum(pair_counts) < 5 * 3000


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    rows = edge_case_rows()
    rows.append((None, rows[4][1].upper(), "en", "a"))
    docs_df = with_clashing_columns(create_corpus_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(set(rows[:-1]))
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert group_near_duplicates(create_corpus_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(create_corpus_df(spark, []), threshold=0)
