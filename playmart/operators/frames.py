"""DataFrame helpers for unions, size estimation and repartitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

# Minimum stored bytes that justify a task of expensive per-row work, and bytes per scan partition.
_MIN_PARTITION_BYTES = 256 * 2**10
_SCAN_PARTITION_BYTES = 16 * 2**20
_COPIES_PER_BLOCK = 10_000
# Rows that a task can sort or group in a few hundred megabytes, even for full event records.
_ROWS_PER_TASK = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def select_with_pushdown_barrier(df: DataFrame, *exprs: str) -> DataFrame:
    """Apply ``selectExpr`` so that downstream filters do not recompute expensive expressions.

    Catalyst pushes a filter below a projection by inlining the expressions it references. It does
    not push such a filter below a generator, so the columns are passed through one.
    """
    return df.selectExpr(*exprs).selectExpr("inline(array(struct(*)))")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a scan is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(row_count: int) -> int:
    return math.ceil(row_count / _ROWS_PER_TASK)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str, ranged: bool = False
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``.

    AQE sizes partitions by compressed bytes, which are a poor predictor of task memory. It is only
    allowed to choose the partition count when one task per core is enough.
    """
    num_partitions = estimate_partition_count(row_count)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    repartition = df.repartitionByRange if ranged else df.repartition
    return (
        repartition(num_partitions, *keys)
        if num_partitions > min(parallelism, get_shuffle_partitions(df))
        else repartition(*keys)
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input too small for its scan to use all cores, before expensive per-row work.

    Large inputs and streaming DataFrames are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _MIN_PARTITION_BYTES, parallelism)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < parallelism * _SCAN_PARTITION_BYTES
        else df
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in blocks, so a single row can be expanded by multiple tasks.
    """
    blocks = df.selectExpr(
        "*", f"explode(sequence(1, {count_col}, {_COPIES_PER_BLOCK})) AS _first"
    )
    block_end = f"least(_first + {_COPIES_PER_BLOCK - 1}, {count_col})"
    # Use a fixed partition count, or AQE would coalesce blocks due to their small input size.
    return blocks.repartition(get_shuffle_partitions(df), *blocks.columns).selectExpr(
        f"* EXCEPT ({count_col}, _first)",
        f"explode(sequence(_first, {block_end})) AS {index_col}",
    )
