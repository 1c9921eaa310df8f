"""Test that comparing spans finds the same matches as comparing every window. Texts are synthetic."""

import random

from playmart.llm import embedded_passages as search
from playmart.llm.corpus import document_key
from tests.support import to_multiset, create_df_from_tuples


def stretches(spark, texts, window_size):
    docs_df = create_df_from_tuples(
        spark, "doc_id bigint, text string", enumerate(map(" ".join, texts))
    )
    docs_df = docs_df.select(document_key().alias("document"), "text")
    anchored_df = docs_df.join(
        search.find_repeated_anchors(docs_df, window_size), "document"
    )
    passages_df = search.find_embedded_passages(anchored_df, window_size)
    return to_multiset(
        passages_df.select("document.doc_id", "start", "end", "words", "kept_doc_id")
    )


def test_long_duplicates_require_few_window_comparisons(spark, monkeypatch):
    materialized_dfs = {}
    materialize = search.materialize
    monkeypatch.setattr(
        search,
        "materialize",
        lambda df, name: materialized_dfs.setdefault(name, materialize(df)),
    )
    passage = [f"{i:04d}" for i in range(2000)]
    actual = stretches(spark, [["a", *passage, "b"], ["c", *passage, "d"]], 50)
    assert actual == to_multiset([(1, 2, 10_001, 2000, 0)])
    assert materialized_dfs["windows"].count() < 500


def test_edited_copy_does_not_inflate_window_count_for_exact_duplicates(
    spark, monkeypatch
):
    materialized_dfs = {}
    materialize = search.materialize
    monkeypatch.setattr(
        search,
        "materialize",
        lambda df, name: materialized_dfs.setdefault(name, materialize(df)),
    )
    passage = [f"{i:04d}" for i in range(600)]
    edited_passage = ["edit" if i % 40 == 0 else word for i, word in enumerate(passage)]
    actual = stretches(spark, [passage] * 30 + [edited_passage], 50)
    assert actual == to_multiset([(doc_id, 0, 2999, 600, 0) for doc_id in range(1, 30)])
    assert materialized_dfs["windows"].count() < 2 * len(passage)


def test_passages_in_repetitive_texts_match_brute_force(spark):
    rng, window_size = random.Random(0), 9
    fragments = [rng.choices("abcdefgh", k=rng.randint(1, 30)) for _ in range(40)] + [
        ["a"] * 12
    ]
    texts = [
        sum(rng.choices(fragments, k=rng.randint(0, 3)), []) * 2 for _ in range(60)
    ]
    first_occurrences, expected = {}, []
    for doc_id, words in enumerate(texts):
        spans = []
        for pos in range(len(words) - window_size + 1):
            first_seen = first_occurrences.setdefault(
                tuple(words[pos : pos + window_size]), (doc_id, pos)
            )
            if first_seen == (doc_id, pos):
                continue
            if spans and pos <= spans[-1][1]:
                spans[-1][1] = pos + window_size
            else:
                spans.append([pos, pos + window_size, first_seen[0]])
        expected += [
            (doc_id, 2 * start, 2 * end - 1, end - start, kept_id)
            for start, end, kept_id in spans
        ]
    assert stretches(spark, texts, window_size) == to_multiset(expected)
