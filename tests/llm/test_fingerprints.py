import random

import numpy as np
import pytest

from playmart.llm.__main__ import main
from playmart.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    compute_digests,
    fingerprint,
    fit_entropy_ranks,
    likeness,
    compute_window_entropies,
)
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return fit_entropy_ranks(create_corpus_df(spark, edge_case_rows()))


def test_sliding_window_entropy_matches_brute_force():
    data = np.frombuffer(
        bytes(32) + random_text(random.Random(0), 60, "de").encode(), np.uint8
    )
    distributions = (
        np.unique_counts(data[i : i + 32]).counts / 32 for i in range(len(data) - 31)
    )
    expected = [-200 * (probs @ np.log2(probs)) for probs in distributions]
    assert compute_window_entropies(data) == pytest.approx(expected, abs=1.1)


def test_digest_is_independent_of_other_texts_in_batch(ranks):
    rng = random.Random(1)
    texts = [
        random_text(rng, num_words, "ru") for num_words in (0, 1, 3, 5, 40, 2000)
    ] + ["a" * 500]
    assert compute_digests(texts, ranks) == [
        compute_digests([text], ranks)[0] for text in texts
    ]
    assert len(set(compute_digests(texts, ranks))) == len(texts)


@pytest.mark.parametrize("words", [300, 8000])
def test_similarity_tracks_overlap_regardless_of_position(ranks, words):
    rng = random.Random(words)
    text = random_text(rng, words)
    other_text = random_text(rng, words)
    for overlap in (0, 0.3, 0.7, 1):
        split_index = int(overlap * len(text))
        left, right = compute_digests(
            [text, other_text[split_index:] + text[:split_index]], ranks
        )
        assert (
            likeness(left, right)
            == likeness(right, left)
            == pytest.approx(overlap, abs=0.13)
        )


def test_handles_edge_case_rows_and_empty_input(spark, ranks):
    docs_df = with_clashing_columns(create_corpus_df(spark, edge_case_rows()))
    fingerprints_df = fingerprint(docs_df, ranks)
    pairs = {(row.text or "", row.fingerprint) for row in fingerprints_df.collect()}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert_columns_preserved(fingerprints_df, replaced=["fingerprint"])

    with_blank_df = docs_df.selectExpr("text", "'' AS blank")
    for row in compare_texts(with_blank_df, ["blank"], ranks).collect():
        assert row.near_blank == (0 if row.text else 1)
    empty_df = create_corpus_df(spark, [])
    assert fingerprint(empty_df, fit_entropy_ranks(empty_df)).isEmpty()


def test_compares_crawls_by_stored_fingerprints(spark, ranks):
    rng = random.Random(2)
    page = random_text(rng, 400)
    other_page = random_text(rng, 400)
    crawls = {
        "old": [(1, page), (2, page), (3, page), (4, None), (5, page)],
        "new": [
            (1, page),
            (2, page[:1400] + other_page[1400:]),
            (3, other_page),
            (4, ""),
            (6, page),
        ],
    }
    old_df, new_df = (
        fingerprint(create_corpus_df(spark, rows), ranks).selectExpr(
            "doc_id", f"fingerprint AS {name}"
        )
        for name, rows in crawls.items()
    )
    comparison_df = compare_fingerprints(
        old_df.join(new_df, "doc_id", "full"), "old", "new"
    )
    actual = dict(comparison_df.select("doc_id", "likeness").collect())
    assert actual == {
        1: 1,
        2: pytest.approx(0.5, abs=0.13),
        3: 0,
        4: 1,
        5: None,
        6: None,
    }


def test_cli_writes_one_fingerprint_per_document(spark, sample_data, tmp_path):
    main(
        [
            "fingerprints",
            "--data",
            sample_data("sf0.001"),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    docs_df = spark.read.parquet(f"{sample_data('sf0.001')}/documents.parquet")
    assert spark.read.parquet(f"{tmp_path}/out").dropna().count() == docs_df.count()
