"""Mix sources by target weight into shards that are each a random sample of the mix.

Each source's documents are hashed into blocks. Its target becomes an exact block quota: all blocks
for each full epoch, and the first few for the remainder. A binary tree over the shards splits the
quotas with one multivariate hypergeometric draw per node, which distributes blocks as a global
shuffle would. Each shard computes its quota by traversing the tree from the root, takes its range
of each source's permuted blocks, and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.batches import columns_except, concat_ranges
from playmart.llm.corpus import document_key, read_documents
from playmart.llm.running_totals import with_total_before
from playmart.operators.frames import get_shuffle_partitions
from playmart.session import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The plan has one row per source and is broadcast to every task.
_MAX_SOURCES = 100_000


def cycling_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3, 1, ... to the sources in order."""
    return {source: i % 3 + 1 for i, source in enumerate(sources)}


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: sizes[i] / positive_weights[i]):
        uncapped_target = remaining_words * positive_weights[i] / remaining_weight
        targets[i] = min(uncapped_target, Fraction(max_epochs * sizes[i]))
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Return ``number``, ``documents``, ``source_size`` and ``target`` for each ``source``.

    The targets sum to ``share`` of the total size, unless every source reaches ``max_epochs``.
    ``weights`` is a mapping, or a callable that builds one from the sources, sorted by code point
    with null last. Null is treated as a regular source, and a source with no weight has target 0.
    """
    totals_df = documents.groupBy("source").agg(
        F.count("*"), F.coalesce(F.sum(size), F.lit(0))
    )
    rows = sorted(
        totals_df.take(_MAX_SOURCES + 1), key=lambda row: (row[0] is None, row[0])
    )
    if len(rows) > _MAX_SOURCES:
        raise ValueError(f"source holds more than {_MAX_SOURCES} different values")
    sources = [row[0] for row in rows]
    sizes = [row[2] for row in rows]
    weights = weights(sources) if callable(weights) else weights
    source_weights = [weights.get(source, 0) for source in sources]
    targets = allocate_capped_targets(
        sizes, source_weights, share * sum(sizes), max_epochs
    )
    columns = {
        "number": pa.array(range(len(rows)), pa.int64()),
        "source": pa.array(sources, pa.string()),
        "documents": pa.array([row[1] for row in rows], pa.int64()),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
    }
    return documents.sparkSession.createDataFrame(pa.table(columns))


def allocate_shard_quotas(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the per-source quotas allocated to all preceding shards and to this shard.

    Each tree node is seeded by its shard range, so all shards under it compute the same split.
    """
    low = 0
    high = shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        n_left = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left)
        if shard < middle:
            high, quotas = middle, left_quotas
        else:
            low = middle
            quotas = quotas - left_quotas
            offsets = offsets + left_quotas
    return offsets, quotas


def mix_sources(
    documents: DataFrame,
    plan: DataFrame,
    size: Column,
    shards: int | None = None,
    block_documents: int = 64,
    seed: int = 0,
    key: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``shard`` and ``epoch``.

    Rows are partitioned by shard and randomly ordered within it. A document appears once per full
    epoch of its source, and at most once more. Documents are never split, so a source misses its
    target by at most half a document, and usually by a few words. A source with no words produces
    no rows. The result is deterministic regardless of input partitioning. The mix must have fewer
    than 10^9 blocks; increase ``block_documents`` to stay under that limit.

    Documents are identified by ``key``, which defaults to id and text so that those with null or
    duplicate ids spread across all blocks. Duplicate rows are included or excluded together.
    """
    shards = shards or get_shuffle_partitions(documents)
    plan = plan.selectExpr(
        "source AS planned",
        "number",
        f"ceil(documents / {block_documents}) AS blocks",
        "floor(target / greatest(source_size, 1)) AS epochs",
        "bigint(round(target - epochs * source_size)) AS rest",
    )
    bucketed_df = (
        documents.select(
            F.struct(*columns_except(documents, "shard", "epoch")).alias("row"),
            "source",
            F.xxhash64(F.lit(seed), document_key() if key is None else key).alias(
                "draw"
            ),
            F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        )
        .join(F.broadcast(plan), F.expr("source <=> planned"))
        .withColumn("block", F.pmod("draw", "blocks"))
    )
    metadata_df = materialize(
        bucketed_df.select("number", "block", "draw", "size", "blocks", "rest"),
        "census",
    )
    boundary_df = materialize(_sample_boundary_blocks(metadata_df), "edge-blocks")
    quotas = plan.join(boundary_df, "number", "left").orderBy("number")
    quotas = quotas.selectExpr(
        "blocks", "epochs * blocks + nvl(block + 1, 0)"
    ).collect()
    assignments_df = _assign_blocks_to_shards(
        documents.sparkSession, np.array(quotas, np.int64), shards, seed
    )

    return (
        bucketed_df.join(
            assignments_df.join(boundary_df, ["number", "block"], "left"),
            ["number", "block"],
        )
        .filter("epoch < epochs OR chosen IS NULL OR array_contains(chosen, draw)")
        .select("row", "shard", "epoch", F.xxhash64("draw", "epoch").alias("place"))
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "place")
        .select("row.*", "shard", "epoch")
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix and report each document's sampled word count and shards."""
    documents = read_documents(spark, data_dir, "source")
    sizes_df = documents.select(
        document_key().alias("document"), "source", word_count().alias("size")
    )
    sizes_df = materialize(sizes_df, "sizes")
    plan = plan_mix(sizes_df, cycling_weights, F.col("size"))
    mixed_df = mix_sources(
        sizes_df, plan, F.col("size"), shards=64, key=F.col("document")
    )

    key = F.struct("document", "source", "size").alias("key")
    usage_df = mixed_df.groupBy(key).agg(
        F.expr("sort_array(collect_set(struct(epoch, shard))) AS uses")
    )
    return (
        sizes_df.select(key)
        .join(usage_df, "key", "left")
        .join(F.broadcast(plan), F.expr("key.source <=> source"))
        .withColumn("copies", F.expr("nvl(array_size(uses), 0)"))
        .selectExpr(
            "key.document.doc_id",
            "key.size",
            "source_size",
            "target",
            "key.size * copies AS taken",
            "source",
            "copies",
            "concat_ws(',', cast(uses.shard AS array<string>)) AS shards",
        )
    )


def _sample_boundary_blocks(metadata_df: DataFrame) -> DataFrame:
    """Return the ``block`` where each source's partial epoch ends and the hashes ``chosen`` in it.

    The block's documents are selected first-fit in random order. A long document late in the order
    can leave a large gap, so a second pass starts with the smallest unselected document, and the
    closer fit is kept. One more document is added if that brings the total closer to the target.
    """
    sizes_df = metadata_df.groupBy("number", "block", "blocks", "rest").agg(
        F.sum("size").alias("words")
    )
    sizes_df = sizes_df.withColumn("chunk", F.expr("block div ceil(sqrt(blocks))"))
    boundary_df = (
        with_total_before(sizes_df, "number", "chunk", ["block"], F.col("words"))
        .filter("before < rest AND rest <= before + words")
        .selectExpr("number", "block", "rest - before AS room")
    )
    first_fit = """aggregate(
        {},
        struct(room, cast(array() AS array<long>) AS draws),
        (state, one) -> IF(
            one.size > state.room,
            state,
            struct(state.room - one.size AS room, state.draws || array(one.draw) AS draws)))"""
    unselected = "filter(members, member -> NOT array_contains(fit.draws, member.draw))"
    smallest_unselected = F.expr(
        f"array_min(transform({unselected}, m -> (m.size, m.draw)))"
    )
    retry_order = (
        "array_distinct(filter(members, member -> member.draw = next.draw) || members)"
    )
    return (
        metadata_df.join(boundary_df, ["number", "block"])
        .groupBy("number", "block", "room", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("number", "block", "room")
        .agg(F.expr("sort_array(collect_list(struct(draw, size))) AS members"))
        .withColumn("fit", F.expr(first_fit.format("members")))
        .withColumn("next", smallest_unselected)
        .withColumn("refit", F.expr(first_fit.format(retry_order)))
        .withColumn("fit", F.expr("IF(refit.room < fit.room, refit, fit)"))
        .withColumn("next", smallest_unselected)
        .selectExpr(
            "number",
            "block",
            "IF(next.size < 2 * fit.room, fit.draws || array(next.draw), fit.draws) AS chosen",
        )
    )


def _assign_blocks_to_shards(
    spark: SparkSession, table: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Build ``(shard, number, epoch, block)`` rows from each source's block count and quota."""
    block_counts, quotas = table.reshape(-1, 2).T.copy()

    def permute_slot(source_id: int, slot: int) -> int:
        """Map a slot to a block using a stride coprime to the number of blocks in its epoch."""
        epoch, position = divmod(slot, int(block_counts[source_id]))
        n_blocks = int(
            min(
                block_counts[source_id],
                quotas[source_id] - epoch * block_counts[source_id],
            )
        )
        stride, offset = divmod(hash((seed, source_id, epoch)) % n_blocks**2, n_blocks)
        while math.gcd(stride, n_blocks) != 1:
            stride += 1
        return (stride * position + offset) % n_blocks

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = allocate_shard_quotas(quotas, shard, shards, seed)
            source_ids = np.repeat(np.arange(len(counts)), counts)
            slots = concat_ranges(offsets, counts)
            columns = {
                "shard": np.full(len(slots), shard, np.int32),
                "number": source_ids,
                "epoch": slots // block_counts[source_ids],
                "block": np.fromiter(
                    map(permute_slot, source_ids.tolist(), slots.tolist()), np.int64
                ),
            }
            yield pa.record_batch(columns)

    shard_ids_df = spark.range(shards if quotas.any() else 0)
    return shard_ids_df.mapInArrow(
        assign_blocks, "shard int, number long, epoch long, block long"
    )
