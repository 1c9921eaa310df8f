"""Test that the model broadcast to executors stays small. All texts are synthetic."""

import pickle
import random

import pytest

from playmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.support import create_df_from_tuples


def test_broadcast_examples_are_smaller_than_raw_text_and_preserve_all_terms(spark):
    rng = random.Random(0)
    vocabulary = [f"{i}word" for i in range(3000)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(100)] + [
        "again " * 300 + "once"
    ]
    documents_df = create_df_from_tuples(
        spark, "doc_id bigint, text string", enumerate([*texts, ""])
    )
    model = fit_toxicity_model(
        documents_df, documents_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
    )
    assert len(pickle.dumps(model.voters.value)) < sum(map(len, texts))

    for row in score_toxicity(documents_df.filter("text <> ''"), model).collect():
        assert row.evidence[0][:2] == (row.doc_id, pytest.approx(1))
