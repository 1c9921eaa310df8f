"""Pack tokenised documents into training sequences with little padding.

A document is only split if it exceeds the sequence length. The histogram of chunk lengths feeds a
cutting-stock program, whose patterns specify which lengths share a sequence and how often. Each
chunk is then ranked within its length class, and that rank alone determines its slot in a pattern.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.batches import Texts, annotate, sizes_to_offsets, to_list_array
from playmart.llm.corpus import read_documents
from playmart.llm.cutting_stock import Plan, plan_bin_packing
from playmart.llm.running_totals import with_total_before
from playmart.llm.tokens import Encoder, default_tokenizer_file
from playmart.operators.skew import SALT, HotKeys
from playmart.session import materialize

SEQUENCE_LENGTH = 2048


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split into chunks of up to ``sequence_length`` ids.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, encoded as
    little-endian unsigned integers of ``id_bytes`` bytes (2 is enough for a vocabulary of 65,536).
    A null or empty text produces only ``eos_id``. Duplicate rows, as in a multi-epoch mix, each
    produce their own chunks.
    """
    id_dtype = np.dtype(f"<u{id_bytes}")
    encode = Encoder(tokenizer_file or default_tokenizer_file(), id_dtype)
    eos_bytes = np.array(eos_id, id_dtype).tobytes()

    def split_into_chunks(ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // id_bytes
        for start in range(0, n_tokens, sequence_length):
            length = min(sequence_length, n_tokens - start)
            yield start, length, n_tokens, ids[
                start * id_bytes : (start + length) * id_bytes
            ]

    def tokenize_batch(texts: Texts) -> tuple:
        return ([list(split_into_chunks(ids + eos_bytes)) for ids in encode(texts)],)

    schema = (
        "pieces array<struct<start:long, length:long, doc_tokens:long, ids:binary>>"
    )
    chunked_df = annotate(
        documents.select("doc_id", "text"), schema, tokenize_batch, "text"
    )
    return chunked_df.select("doc_id", F.inline("pieces"))


def assign_chunks_to_sequences(
    chunks_df: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    length_classes: int = 256,
) -> DataFrame:
    """Add contiguous, zero-based ``sequence_id`` and ``offset`` to chunks that each fit a sequence.

    ``chunks_df`` requires ``doc_id``, ``start`` and ``length``; other columns pass through. Lengths
    are rounded up into ``length_classes`` bins for planning, which bounds the linear program and
    wastes half a bin width per chunk. Chunks within a class are ranked by a hash of their values,
    so results are deterministic and adjacent input rows are spread apart. Physical location only
    affects the rank of a chunk with too many identical copies for one task.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    n_classes = min(length_classes, sequence_length)
    length_class = F.expr(f"(piece.length * {n_classes} - 1) div {sequence_length} + 1")
    binned_df = chunks_df.withColumns(
        {"grade": length_class, "draw": F.xxhash64("piece")}
    )
    binned_df = _salt_hot_chunks(materialize(binned_df, "pieces"))

    demand = np.zeros(n_classes + 1, np.int64)
    for class_id, count in binned_df.groupBy("grade").count().collect():
        demand[class_id] = count
    bucketed_df = binned_df.withColumn(
        "chunk", F.pmod("draw", F.lit(math.isqrt(demand.max()) + 1))
    )
    ranked_df = with_total_before(bucketed_df, "grade", "chunk", ["draw"], F.lit(1))

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("grade"), "before"
    )
    offset = F.sum("piece.length").over(sequence_window) - F.col("piece.length")
    assigned_df = ranked_df.withColumn(
        "sequence_id", _sequence_id_column(plan_bin_packing(demand), demand)
    )
    return assigned_df.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    assigned_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``input_ids`` and the unpadded length ``n_tokens``.

    A trainer can use the ``pieces`` column to mask attention between documents.
    """

    def pad_sequences(packed_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = np.full((len(packed_ids), sequence_length), pad_id, np.int32)
        for row, ids, length in zip(rows, packed_ids.to_pylist(), lengths.to_pylist()):
            row[:length] = np.frombuffer(ids, f"<u{len(ids) // length}")
        return to_list_array(rows)

    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, start, length, ids))) AS parts"
    )
    packed_ids = F.expr(
        "aggregate(parts.ids, binary(''), (all, ids) -> concat(all, ids))"
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
            F.arrow_udf(pad_sequences, "array<int>")(packed_ids, "n_tokens").alias(
                "input_ids"
            ),
        )
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's sequence assignment, with a checksum in place of its token ids."""
    chunks_df = tokenize_and_chunk(read_documents(spark, data_dir))
    columns = ["doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"]
    return assign_chunks_to_sequences(chunks_df.selectExpr(*columns))


def _salt_hot_chunks(chunks_df: DataFrame) -> DataFrame:
    """Salt ``draw`` for heavily duplicated chunks, such as those produced by all-null rows."""
    hot_keys = HotKeys.probe(chunks_df, ["draw"])
    if not hot_keys:
        return chunks_df
    salted_df = hot_keys.scatter(chunks_df).withColumn(
        "draw", F.col("draw").bitwiseXOR(F.col(SALT))
    )
    return materialize(salted_df.drop(SALT), "pieces")


def _sequence_id_column(plan: Plan, demand: np.ndarray) -> Column:
    """Map a chunk's length class (``grade``) and rank within it (``before``) to a sequence id.

    Chunks are ordered globally by length class. Each slot of a pattern takes the next contiguous
    range of its class: one chunk for each sequence that uses the pattern.
    """
    class_offsets = sizes_to_offsets(demand)
    next_offsets = class_offsets.copy()
    slot_ranges = []
    n_sequences = 0
    for pattern, count in plan:
        for class_id in pattern:
            slot_ranges.append((next_offsets[class_id], n_sequences))
            next_offsets[class_id] += count
        n_sequences += count
    range_starts, first_sequence_ids = (
        np.array(sorted(slot_ranges), np.int64).reshape(-1, 2).T
    )

    def lookup_sequence_ids(class_ids: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = class_offsets[class_ids.to_numpy()] + ranks.to_numpy()
        range_ids = np.searchsorted(range_starts, positions, "right") - 1
        return pa.array(
            first_sequence_ids[range_ids] + positions - range_starts[range_ids]
        )

    return F.arrow_udf(lookup_sequence_ids, "long")("grade", "before")
