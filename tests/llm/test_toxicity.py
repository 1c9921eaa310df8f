"""These tests use nonsense words as placeholders for toxic terms."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import toxicity
from playmart.llm.block_max import BlockMaxIndex
from playmart.llm.corpus import held_out, read_corpus_table
from playmart.llm.toxicity import fit_toxicity_model, run_toxicity, score_toxicity
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df_from_tuples


def extract_stems(text):
    return {word[:5] for word in re.findall(r"\w+", (text or "").lower())}


def test_index_search_matches_full_scan():
    rng = np.random.default_rng(0)
    dense = rng.random((1500, 40)) * (rng.random((1500, 40)) < 0.08)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[100:], terms=40)
    for query, row in zip(vectors[:100], dense):
        neighbour_ids, similarities = index.nearest(query, 7)
        assert similarities == pytest.approx(np.sort(dense[100:] @ row)[::-1][:7])
        assert (
            similarities == pytest.approx(dense[100:][neighbour_ids] @ row)
            and len(set(neighbour_ids)) == 7
        )


def test_similarity_includes_low_weight_common_terms():
    rng = np.random.default_rng(1)
    dense = rng.random((2100, 300)) * (
        rng.random((2100, 300)) < np.geomspace(1, 0.001, 300)
    )
    dense *= np.geomspace(0.0001, 1, 300)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(vectors[100:], terms=300)
    for query, row in zip(vectors[:100], dense):
        for k in (7, 2000):
            neighbour_ids, similarities = index.nearest(query, k)
            np.testing.assert_allclose(
                similarities, np.sort(dense[100:] @ row)[::-1][:k], rtol=1e-6
            )
            np.testing.assert_allclose(
                similarities, dense[100:][neighbour_ids] @ row, rtol=1e-6
            )


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_data):
    labels_df = read_corpus_table(spark, sample_data("sf0.1"), "labels")
    scored_df = run_toxicity(spark, sample_data("sf0.1"))
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out_pdf.toxic.sum()
        and true_positives >= 0.9 * held_out_pdf.predicted.sum()
    )
    for _, group in held_out_pdf.groupby("predicted"):
        assert group.score.mean() == pytest.approx(group.toxic.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    data_dir = sample_data("sf0.01")
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_corpus_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(run_toxicity(spark, str(tmp_path))) == to_multiset(
        run_toxicity(spark, data_dir)
    )


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(spark):
    rng = random.Random(7)
    benign_text = random_text(rng, 80, "de")
    toxic_texts = [
        f"{random_text(rng, rng.randrange(10, 200))} Blorf!" for _ in range(25)
    ]
    toxic_texts += [
        f"{apply_random_edits(rng, benign_text, 2)} blorf" for _ in range(30)
    ]
    texts = toxic_texts + [random_text(rng, rng.randrange(10, 200)) for _ in range(400)]
    documents_df = with_clashing_columns(
        create_corpus_df(spark, [*enumerate(texts), *edge_case_rows()])
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels += [(0, 1), (None, 1), (-1, 0), (-5, None), (-4, 7), (10**6, 1)]
    model = fit_toxicity_model(
        documents_df, create_df_from_tuples(spark, "doc_id bigint, toxic int", labels)
    )

    query_df = create_corpus_df(
        spark,
        [(1, f"{random_text(rng, 900)} BLORF"), (2, benign_text), *edge_case_rows()],
    )
    scored_df = score_toxicity(with_clashing_columns(query_df), model)
    (flagged_row,) = scored_df.where("predicted = 1").collect()
    assert flagged_row.doc_id == 1 and {
        example.toxic for example in flagged_row.evidence
    } == {1}
    benign_rows = scored_df.where("score BETWEEN 0 AND 0.01").collect()
    assert len(benign_rows) == query_df.count() - 1
    training_stems = extract_stems(" ".join(texts))
    assert all(
        bool(row.evidence) == bool(extract_stems(row.text) & training_stems)
        for row in benign_rows
    )
    assert_columns_preserved(scored_df, replaced=["score", "evidence"])


def fit_model(spark, toxic_texts, benign_texts):
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts) + len(benign_texts))
    ]
    documents_df = create_corpus_df(spark, enumerate(toxic_texts + benign_texts))
    return fit_toxicity_model(
        documents_df, create_df_from_tuples(spark, "doc_id bigint, toxic int", labels)
    )


def test_toxic_term_remains_predictive_with_thousands_of_labels(spark):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, rng.randrange(20, 30))} blorf" for _ in range(1530)
    ]
    labelled_benign = toxic_texts[1500:] + [random_text(rng, 25) for _ in range(3000)]
    model = fit_model(spark, toxic_texts[:1500], labelled_benign)
    query_df = create_corpus_df(
        spark,
        enumerate(f"{random_text(rng, 25)} {suffix}" for suffix in ["", "blorf"] * 10),
    )
    assert [
        row.predicted for row in sorted(score_toxicity(query_df, model).collect())
    ] == [0, 1] * 10


def test_predictions_match_labels_on_small_training_set(spark, sample_data):
    labels_df = read_corpus_table(spark, sample_data("sf0.001"), "labels")
    scored_df = run_toxicity(spark, sample_data("sf0.001"))
    rows = scored_df.where("NOT held_out").join(labels_df, "doc_id").collect()
    assert any(row.toxic for row in rows) and all(
        row.predicted == row.toxic for row in rows
    )


def test_flags_duplicates_with_cluster_specific_toxic_terms(spark):
    rng = random.Random(2)
    duplicate_text = f"{random_text(rng, 80)} snarg"
    base_text = random_text(rng, 80)
    toxic_texts = [duplicate_text] * 50 + [
        f"{apply_random_edits(rng, base_text, 1)} glomp" for _ in range(50)
    ]
    toxic_texts += [
        f"{random_text(rng, rng.randrange(10, 200))} blorf" for _ in range(25)
    ]
    model = fit_model(
        spark,
        toxic_texts,
        [random_text(rng, rng.randrange(10, 200)) for _ in range(400)],
    )
    query_df = create_corpus_df(
        spark, enumerate([duplicate_text, f"{base_text} glomp", random_text(rng, 80)])
    )
    rows = sorted(score_toxicity(query_df, model).collect())
    assert [(row.predicted, len(row.evidence)) for row in rows] == [
        (1, 10),
        (1, 10),
        (0, 10),
    ]
    assert tuple(rows[0].evidence[0]) == (0, pytest.approx(1), 1)


def test_calibration_uses_all_examples(spark, monkeypatch):
    losses = []

    def record_loss(loss_fn, initial_params):
        losses.append(
            loss_fn(np.zeros_like(initial_params))[0]
            - initial_params @ initial_params / 2
        )
        return initial_params

    monkeypatch.setattr(toxicity, "minimise", record_loss)
    rng = random.Random(3)
    texts = [random_text(rng, rng.randrange(5, 30)) for _ in range(5000)]
    fit_model(spark, [f"{text} blorf" for text in texts[:2100]], texts[2100:])
    # At a predicted probability of 0.5, each example adds log(2) to the loss.
    assert losses[0] / np.log(2) == pytest.approx(len(texts))


def test_handles_empty_documents_and_labels(spark):
    model = fit_toxicity_model(
        create_corpus_df(spark, []),
        create_df_from_tuples(spark, "doc_id bigint, toxic int", []),
    )
    assert score_toxicity(create_corpus_df(spark, []), model).isEmpty()
    assert (
        score_toxicity(create_corpus_df(spark, [(1, "word")]), model).first().score
        == 0.1
    )
