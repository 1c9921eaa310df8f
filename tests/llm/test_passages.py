import itertools
import random

import numpy as np
import pytest

from playmart.llm.corpus import read_documents
from playmart.llm.passages import (
    MinHashBandIndex,
    remove_repeated_passages,
    run_passage_removal,
)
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


def test_band_collision_rate_matches_tuned_probability():
    band_index = MinHashBandIndex.tuned(threshold=0.8, recall=0.995, hashes=32)
    values = np.random.default_rng(0).integers(-(2**63), 2**63, (4000, 50))
    left = band_index.sketch(list(values[:, :45]))
    right = band_index.sketch(list(values[:, 5:]))
    collision_rate = (np.array(left) == np.array(right)).any(axis=1).mean()
    assert band_index.collision_chance(0.8) >= 0.995
    assert collision_rate == pytest.approx(band_index.collision_chance(0.8), abs=0.003)
    with pytest.raises(ValueError, match="cannot reach"):
        MinHashBandIndex.tuned(0.8, 0.999, hashes=2)


def test_passage_removal_matches_brute_force_on_sample(spark, sample_data):
    documents = sorted(read_documents(spark, sample_data("sf0.01")).collect())
    lines = [
        (doc_id, line)
        for doc_id, text in documents
        for line in text.split("\n")
        if line.split()
    ]
    cluster_ids = cluster_by_jaccard([shingles(line, 5) for _, line in lines])
    words_by_doc = {doc_id: [] for doc_id, _ in documents}
    removed_positions = set()
    runs = itertools.groupby(
        enumerate(lines), lambda item: (item[1][0], cluster_ids[item[0]] < item[0])
    )
    for (doc_id, is_duplicate), run in runs:
        words = [word for _, (_, line) in run for word in line.split()]
        if is_duplicate and len(words) >= 50:
            removed_positions.update(
                (doc_id, len(words_by_doc[doc_id]) + pos) for pos in range(len(words))
            )
        words_by_doc[doc_id] += words

    def get_remaining_words():
        return {
            doc_id: [
                word
                for pos, word in enumerate(words)
                if (doc_id, pos) not in removed_positions
            ]
            for doc_id, words in words_by_doc.items()
        }

    seen_windows = set()
    after_line_dedup = get_remaining_words()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            window = " ".join(words[start : start + 50]).encode().lower()
            if window in seen_windows:
                removed_positions.update(
                    (doc_id, pos) for pos in range(start, start + 50)
                )
            seen_windows.add(window)
    expected = get_remaining_words()

    cleaned_rows = sorted(run_passage_removal(spark, sample_data("sf0.01")).collect())
    assert (
        {row.doc_id: row.text.split() for row in cleaned_rows}
        == expected
        != after_line_dedup
    )
    for before, after in zip(documents, cleaned_rows):
        assert len(before.text.split()) - len(after.text.split()) == after.removed_words


def test_keeps_first_occurrences_short_repeats_and_edge_case_rows(spark, no_broadcast):
    rng = random.Random(3)
    long_line = random_text(rng, 120)
    short_line = random_text(rng, 12)
    paragraphs = "\n\n".join(random_text(rng, 20) for _ in range(3))
    a, b, c, d = (random_text(rng, 70) for _ in range(4))
    cases = [
        (f"{a}\n{long_line}\n{paragraphs}\n{short_line}", None),
        (f"{b}\n{apply_random_edits(rng, long_line, 1)}\n{c}", f"{b}\n{c}"),
        (f"{paragraphs.upper()}\nend", "end"),
        (f"{short_line}\n{d}\nagain\n{d}", f"{short_line}\n{d}\nagain\n"),
        (
            f"😀 {c} {a} 😀 {' '.join(b.split()[:49])}",
            f"😀  😀 {' '.join(b.split()[:49])}",
        ),
        *[(long_line, "")] * 40,
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)] + edge_case_rows()
    documents_df = with_clashing_columns(create_corpus_df(spark, rows))
    cleaned_df = remove_repeated_passages(documents_df)

    expected = [
        (doc_id, text if cleaned is None else cleaned)
        for doc_id, (text, cleaned) in enumerate(cases)
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        expected + [row[:2] for row in edge_case_rows()]
    )
    assert cleaned_df.filter("doc_id = 1").first().kept_in == [0]
    assert_columns_preserved(cleaned_df)


def test_removes_passage_that_starts_and_ends_mid_line(spark):
    rng = random.Random(4)
    head = random_text(rng, 20)
    middle = random_text(rng, 60)
    tail = random_text(rng, 30)
    a, b, c, d, e, f = (random_text(rng, 40) for _ in range(6))
    passage = f"{head}\n{middle}\n{tail}"
    texts = [
        f"{a} {passage} {b}",
        f"😀 {c} {passage} {d}",
        f"{e} {head}\n{middle}\n{f}",
    ]
    cleaned_df = remove_repeated_passages(
        create_corpus_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    assert cleaned_df.select(
        "removed_words", "removed_passages", "kept_in", "text"
    ).collect() == [
        (0, 0, [], texts[0]),
        (110, 1, [0], f"😀 {c}  {d}"),
        (80, 1, [0], f"{e} \n{f}"),
    ]


def test_empty_corpus_returns_empty_result(spark):
    empty_df = create_corpus_df(spark, [])
    assert remove_repeated_passages(empty_df).isEmpty()
