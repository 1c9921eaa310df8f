import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.batches import sizes_to_offsets
from playmart.llm.corpus import held_out, read_corpus_table
from playmart.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
    run_language_id,
    viterbi,
)
from playmart.llm.words import split_words
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (i, random_text(rng, 200, lang), lang)
        for i, lang in enumerate(["en", "de", "ru"] * 10)
    ]
    return fit_language_model(
        with_clashing_columns(create_corpus_df(spark, rows + edge_case_rows()))
    )


def test_viterbi_finds_highest_scoring_path():
    lengths, penalty = [5, 0, 1, 7, 3], 1.5
    offsets = sizes_to_offsets(lengths)
    scores = np.random.default_rng(0).normal(scale=2, size=(sum(lengths), 3))
    actual = viterbi(scores, offsets, penalty)
    for start, end in itertools.pairwise(offsets):

        def score_path(path, emissions=scores[start:end]):
            return sum(
                row[state] for row, state in zip(emissions, path)
            ) - penalty * sum(a != b for a, b in itertools.pairwise(path))

        paths = itertools.product(range(3), repeat=end - start)
        assert tuple(actual[start:end]) == max(paths, key=score_path)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs_df = read_corpus_table(spark, sample_data("sf0.01"), "documents")
    predictions_df = run_language_id(spark, sample_data("sf0.01"))
    held_out_pdf = predictions_df.where("held_out").join(docs_df, "doc_id").toPandas()
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    )
    assert held_out_pdf.score.between(0, 1).all()

    mislabelled_df = docs_df.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(run_language_id(spark, str(tmp_path))) == to_multiset(
        predictions_df
    )


def test_multilingual_text_is_labelled_per_span(spark, model):
    rng = random.Random(5)
    parts = [
        ("en", random_text(rng, 60)),
        ("de", random_text(rng, 25, "de")),
        ("ru", random_text(rng, 1, "ru")),
    ]
    text = " 😀 ".join(part for _, part in parts)
    row = identify_languages(create_corpus_df(spark, [(1, text)]), model).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "en" and 0.6 < row.score < 0.8


@pytest.mark.parametrize("penalty", [0.5, 3, 20])
def test_spans_match_word_level_viterbi(spark, sample_data, penalty):
    docs_df = read_corpus_table(spark, sample_data("sf0.001"), "documents")
    model = fit_language_model(docs_df)
    rng = random.Random(7)
    word_lists = [re.findall("[a-z]+", row.text) for row in docs_df.collect()] + [
        ["語"] * 9
    ]
    texts = [
        " ".join(
            word
            for doc_words in rng.choices(word_lists, k=30)
            for word in doc_words[: rng.randrange(12)]
        )
        for _ in range(200)
    ]
    words = split_words(texts, str.isalpha)
    scores = model.word_scores(words)[0][words.codes].astype(float)
    scores[words.bounds[:-1]] += model.priors
    path = viterbi(scores, words.bounds, penalty)

    for row in identify_languages(
        create_corpus_df(spark, enumerate(texts)), model, penalty
    ).collect():
        runs = itertools.groupby(range(*words.bounds[row.doc_id :][:2]), key=path.item)
        expected = [
            (words.starts[next(run)], model.languages[state]) for state, run in runs
        ]
        assert [(span.start, span.lang) for span in row.spans] == expected


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    docs_df = with_clashing_columns(
        create_corpus_df(spark, [*edge_case_rows(), (1, "日本語"), (2, "́")])
    )
    result_df = identify_languages(docs_df, model)
    rows = result_df.collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert (
            row.score == 0
            if row.lang_pred == "und" or row.doc_id == 1
            else 0 < row.score <= 1
        )
    assert_columns_preserved(result_df, replaced=["score", "spans"])

    identified_df = keep_identified(docs_df, model)
    assert identified_df.columns == docs_df.columns
    assert to_multiset(identified_df.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in rows if row.score >= 0.5
    )


def test_untrained_model_predicts_undetermined_and_drops_no_rows(spark):
    untrained_model = fit_language_model(create_corpus_df(spark, []))
    docs_df = create_corpus_df(spark, [(1, "word")])
    assert identify_languages(docs_df, untrained_model).first().lang_pred == "und"
    assert keep_identified(docs_df, untrained_model).count() == 1
    assert identify_languages(create_corpus_df(spark, []), untrained_model).isEmpty()
