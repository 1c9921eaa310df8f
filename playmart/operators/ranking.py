"""Top-N selection and row ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.sequences import Timeline

_TIE_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each map task applies the
    limit before the shuffle, so a skewed group is never sent to a single task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, sorted by ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, name_col: str
) -> DataFrame:
    """Add ``place``, each row's 1-based rank by descending ``count_col``, for groups of any size.

    Ties are ordered by a hash of ``name_col``, which splits the long tail into even buckets.
    """
    bucket = (
        F.pmod(F.xxhash64(name_col), _TIE_BUCKETS) - F.col(count_col) * _TIE_BUCKETS
    )
    return Timeline(keys, [name_col], bucket).with_running_sum(df, "place", F.lit(1))
