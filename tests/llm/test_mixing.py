import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.corpus import read_documents
from playmart.llm.mixing import (
    allocate_capped_targets,
    cycling_weights,
    mix_sources,
    plan_mix,
    run_source_mix,
    allocate_shard_quotas,
    word_count,
)
from tests.llm.support import (
    assert_columns_preserved,
    create_corpus_df,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import to_multiset


def test_redistributes_shortfall_from_capped_sources():
    assert allocate_capped_targets([1, 10, 100, 100], [3, 3, 1, 2], 213, 3) == [
        3,
        30,
        60,
        120,
    ]
    assert allocate_capped_targets([0, 5, 5], [1, 0, 1], 100, 3) == [0, 0, 15]


def test_shard_quotas_sum_exactly_and_match_random_shuffle_variance():
    quotas = np.array([30_000, 10_000, 0, 7])
    num_shards = 201
    offsets, counts = np.stack(
        [allocate_shard_quotas(quotas, i, num_shards, 0) for i in range(num_shards)],
        axis=1,
    )
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 2
    assert counts[:, 0].var() == pytest.approx(199 * 0.75 * 0.25, rel=0.3)


def test_sampled_source_sizes_approximate_targets(spark, sample_data):
    texts = dict(read_documents(spark, sample_data("sf0.01")).collect())
    mix_pdf = run_source_mix(spark, sample_data("sf0.01")).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    sources_pdf = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    weights = np.arange(len(sources_pdf)) % 3 + 1
    assert list(sources_pdf.target) == pytest.approx(
        weights / weights.sum() * mix_pdf["size"].sum()
    )
    assert list(sources_pdf.taken) == pytest.approx(list(sources_pdf.target), rel=0.01)


def test_skewed_sources_mix_evenly_regardless_of_partitioning(spark, no_broadcast):
    rng = random.Random(6)
    source_names = (
        ["hot"] * 4000
        + ["mid"] * 1500
        + [None] * 500
        + ["tiny"] * 20
        + ["unwanted"] * 50
    )
    rows = [
        (i, "w " * rng.randrange(1, 60), None, name)
        for i, name in enumerate(source_names)
    ]
    docs_df = create_corpus_df(spark, rows)
    plan_df = plan_mix(docs_df, {"hot": 1, "mid": 2, None: 1, "tiny": 1}, word_count())
    mixed_df = mix_sources(docs_df, plan_df, word_count(), shards=5, block_documents=4)
    sampled_rows = mixed_df.withColumns(
        {"words": word_count(), "task": F.spark_partition_id()}
    ).collect()

    for source, size, target in plan_df.select(
        "source", "source_size", "target"
    ).collect():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert abs(sum(row.words for row in source_rows) - target) <= 30
        assert all(
            abs(n - target / size) < 1
            for n in Counter(row.doc_id for row in source_rows).values()
        )
    assert sum(row.source == "tiny" for row in sampled_rows) == 3 * 20
    assert all(row.task == row.shard for row in sampled_rows)
    for shard in range(5):
        sources = [row.source for row in sampled_rows if row.shard == shard]
        assert sources.count("mid") / len(sources) == pytest.approx(0.5, abs=0.12)
        assert len(set(sources[:30])) >= 3

    remixed_df = mix_sources(
        docs_df.repartition(3), plan_df, word_count(), shards=5, block_documents=4
    )
    assert remixed_df.collect() == mixed_df.collect()


def test_meets_target_regardless_of_long_document_position(spark):
    sizes = [500, *[10] * 40]
    rows = [(i, "w " * sizes[i % 41], None, f"s{i // 41}") for i in range(41 * 12)]
    docs_df = create_corpus_df(spark, rows)
    plan_df = plan_mix(
        docs_df, lambda sources: dict.fromkeys(sources, 1), word_count(), share=2 / 3
    )
    totals_df = (
        mix_sources(docs_df, plan_df, word_count())
        .groupBy("source")
        .agg(F.sum(word_count()))
    )
    assert [num_words for _, num_words in totals_df.collect()] == [600] * 12


@pytest.mark.parametrize("doc_id", [None, 7])
def test_documents_with_same_id_and_length_are_distributed_across_shards(spark, doc_id):
    docs_df = create_corpus_df(
        spark, [(doc_id, f"text {i}", None, "a") for i in range(2000)]
    )
    plan_df = plan_mix(docs_df, {"a": 1}, word_count(), share=0.5)
    sampled_rows = mix_sources(
        docs_df, plan_df, word_count(), shards=4, block_documents=4
    ).collect()
    assert len(sampled_rows) == len({row.text for row in sampled_rows}) == 1000
    assert max(Counter(row.shard for row in sampled_rows).values()) < 350


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_clashing_columns(create_corpus_df(spark, edge_case_rows()))
    plan_df = plan_mix(docs_df, cycling_weights, word_count(), share=3)
    assert [row.source for row in plan_df.collect()] == ["", "a", "b", None]
    mixed_df = mix_sources(docs_df, plan_df, word_count())
    eligible_rows = [row for row in edge_case_rows() if row[3] != ""]
    assert to_multiset(
        mixed_df.select("doc_id", "text", "lang", "source")
    ) == to_multiset(3 * eligible_rows)
    assert_columns_preserved(mixed_df, replaced=["shard", "epoch"])

    empty_df = create_corpus_df(spark, [])
    plan_df = plan_mix(empty_df, cycling_weights, word_count())
    assert mix_sources(empty_df, plan_df, word_count()).isEmpty()
