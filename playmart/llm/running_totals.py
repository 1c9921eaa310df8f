"""Running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(
    df: DataFrame,
    group_col: str,
    chunk_col: str,
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the running total of ``amount`` per group, excluding the current row.

    Rows are ordered by ``chunk_col`` and then by ``order_cols``. Each chunk is sorted and summed
    separately, then offset by the totals of the preceding chunks, so no single task has to process
    all the rows of a group.
    """

    def sum_preceding(value: Column, window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    chunk_offsets = (
        df.groupBy(group_col, chunk_col)
        .agg(F.sum(amount).alias("before"))
        .withColumn(
            "before",
            sum_preceding(
                F.col("before"), Window.partitionBy(group_col).orderBy(chunk_col)
            ),
        )
    )
    chunk_running_total = sum_preceding(
        amount, Window.partitionBy(group_col, chunk_col).orderBy(*order_cols)
    )
    return df.join(chunk_offsets, [group_col, chunk_col]).withColumn(
        "before", F.col("before") + chunk_running_total
    )
