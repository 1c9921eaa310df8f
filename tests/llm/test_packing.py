import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import packing
from playmart.llm.corpus import read_documents
from playmart.llm.cutting_stock import count_bins, plan_bin_packing
from playmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
    run_packing,
)
from playmart.llm.running_totals import with_total_before
from playmart.llm.tokens import Encoder, default_tokenizer_file
from tests.llm.support import create_corpus_df, edge_case_rows, with_clashing_columns
from tests.support import to_multiset


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_path = str(Path(default_tokenizer_file()).with_name(name))
    texts = ["", " ", "It'S 12 ΟΔΟΣ é ́x\x1fy   a<|endoftext|>b", "İ  it's\r\n😀"]
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    actual = Encoder(tokenizer_path, np.dtype("<u4"))(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=40))
def test_bin_packing_plan_meets_demand_exactly(counts):
    plan = plan_bin_packing(np.array([0, *counts]))
    packed_counts = Counter()
    for sizes, num_bins in plan:
        assert num_bins > 0 and sum(sizes) <= len(counts)
        for size in sizes:
            packed_counts[size] += num_bins
    assert [packed_counts[size + 1] for size in range(len(counts))] == counts


def test_bin_packing_uses_fewer_bins_than_first_fit_decreasing():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = [6000, 6000, 6000, 12000]
    # First-fit decreasing needs 11,000 bins for these sizes.
    assert count_bins(plan_bin_packing(demand)) == 9000


def test_sample_chunks_cover_every_token_once_with_little_padding(
    spark, sample_data, ids_of
):
    token_ids = {
        doc_id: ids_of(text)
        for doc_id, text in read_documents(spark, sample_data("sf0.01")).collect()
    }
    chunks = run_packing(spark, sample_data("sf0.01")).collect()
    covered_tokens = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        chunk_tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.ids_crc32) == (
            covered_tokens[chunk.doc_id],
            zlib.crc32(chunk_tokens),
        )
        covered_tokens[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert covered_tokens == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("length, id_bytes", [(2048, 2), (300, 4)])
def test_edge_case_rows_round_trip(spark, no_broadcast, ids_of, length, id_bytes):
    docs_df = with_clashing_columns(create_corpus_df(spark, edge_case_rows()))
    chunks_df = tokenize_and_chunk(docs_df, sequence_length=length, id_bytes=id_bytes)
    actual = []
    for sequence in assemble_sequences(
        assign_chunks_to_sequences(chunks_df, length), length, pad_id=-1
    ).collect():
        assert sequence.input_ids[sequence.n_tokens :] == [-1] * (
            length - sequence.n_tokens
        )
        for offset, doc_id, start, size in sequence.pieces:
            actual.append((doc_id, start, sequence.input_ids[offset : offset + size]))
    tokenized_docs = [(row[0], ids_of(row[1])) for row in edge_case_rows()]
    assert to_multiset(actual) == to_multiset(
        (doc_id, start, ids[start : start + length])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), length)
    )


def test_many_identical_chunks_are_ranked_across_multiple_buckets(spark, monkeypatch):
    bucket_sizes = Counter()

    def record_bucket_sizes(df, *args):
        bucket_sizes.update(row.chunk for row in df.select("chunk").collect())
        return with_total_before(df, *args)

    monkeypatch.setattr(packing, "with_total_before", record_bucket_sizes)
    chunks_df = spark.range(0, 16_000, 1, 8).selectExpr(
        "7L AS doc_id", "0L AS start", "1L AS length"
    )
    assignments_df = assign_chunks_to_sequences(chunks_df, sequence_length=16).select(
        "sequence_id", "offset"
    )
    assert to_multiset(assignments_df) == to_multiset(
        divmod(pos, 16) for pos in range(16_000)
    )
    assert max(bucket_sizes.values()) <= 8_000


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        assign_chunks_to_sequences(tokenize_and_chunk(create_corpus_df(spark, [])))
    ).isEmpty()
