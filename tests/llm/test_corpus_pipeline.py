"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

import random

import pytest

import corpus_pipeline
from playmart.session import materialize
from tests.llm.support import (
    create_corpus_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(8)
    languages = enumerate(["en", "de"] * 30)
    clean_rows = [
        (i, random_text(rng, 150, lang), lang, "ab"[i % 2]) for i, lang in languages
    ]
    dirty_rows = [
        (100, apply_random_edits(rng, clean_rows[0][1], 1), "en", "a"),
        (101, clean_rows[1][1], "de", "b"),
        (102, f"{random_text(rng, 80)} ann@example.org", "en", "b"),
        (103, random_text(rng, 50, "ru"), None, "a"),
    ]
    docs_df = with_clashing_columns(
        create_corpus_df(spark, clean_rows + dirty_rows + edge_case_rows()[:-1])
    )
    input_columns, results = docs_df.columns, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, ""))
        results[stage_name] = docs_df.collect()

    def count_doc_ids(stage_name):
        return to_multiset((row.doc_id,) for row in results[stage_name])

    retained_ids = [(doc_id,) for doc_id in [*range(60), 102, -5, -5, None, -(2**62)]]
    assert count_doc_ids("language_id") == to_multiset(
        [*retained_ids, (100,), (101,), (-5,)]
    )
    assert (
        count_doc_ids("near_dedup") == count_doc_ids("pii") == to_multiset(retained_ids)
    )
    (masked_row,) = set(results["pii"]) - set(results["near_dedup"])
    assert masked_row.text.endswith(" [EMAIL]") and masked_row.n_chars == len(
        masked_row.text
    )
    assert (
        set(results["mixing"]) <= set(results["pii"])
        and count_doc_ids("mixing")[(102,)] == 3
    )
    chunks = [chunk for sequence in results["packing"] for chunk in sequence.pieces]
    assert to_multiset(
        (chunk.doc_id,) for chunk in chunks if chunk.start == 0
    ) == count_doc_ids("mixing")


@pytest.mark.parametrize("rows", [[], [(1, "word", "en", "a")]], ids=["none", "one"])
def test_pipeline_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    create_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(row.n_tokens, len(row.input_ids)) for row in sequences] == [
        (2, 2048)
    ] * len(rows)
