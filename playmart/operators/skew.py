"""Hot key detection, and skew-aware joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import (
    get_broadcast_threshold,
    fits_broadcast,
    repartition_by_row_count,
    get_shuffle_partitions,
)
from playmart.session import materialize

SALT = "_salt"
_RIGHT_SALT = "_right_salt"
_SKEW_SAMPLE_FRACTION = 0.02
# Keys with fewer sampled rows than this are too small to cause a straggler task.
_MIN_SAMPLED_ROWS = 20
_POPULARITY_SAMPLE_FRACTION = 0.1
# Estimated broadcast size per popular key, and the maximum number of right-side rows it may match.
_BYTES_PER_POPULAR_KEY = 64
_MAX_JOIN_FANOUT = 4


@dataclass(frozen=True)
class HotKeys:
    """Hot keys, identified by hash, and the number of salt buckets for each.

    These only affect partitioning: results are the same whichever keys are listed. ``row_count`` is
    the total row count estimated from the sample.
    """

    keys: Sequence[str]
    ways_by_hash: dict[int, int]
    salt: str = SALT
    row_count: int = 0

    @classmethod
    def probe(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Sample ``df`` to find keys with more rows than half an average shuffle partition."""
        key_hashes = df.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(
            F.xxhash64(*keys).alias("key")
        )
        # The rollup's grand total sorts first, ahead of the most frequent keys.
        key_counts = (
            key_hashes.rollup("key")
            .count()
            .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        )
        num_partitions = get_shuffle_partitions(df)
        # At most 2 * num_partitions keys can exceed the threshold.
        top_counts = key_counts.take(2 * num_partitions + 1)
        salt_counts = {
            key: math.ceil(2 * num_partitions * count / top_counts[0]["count"])
            for key, count in top_counts[1:]
            if count >= _MIN_SAMPLED_ROWS
        }
        row_count = (
            round(top_counts[0]["count"] / _SKEW_SAMPLE_FRACTION) if top_counts else 0
        )
        return cls(
            keys,
            {key: n for key, n in salt_counts.items() if n > 1},
            row_count=row_count,
        )

    def __bool__(self) -> bool:
        return bool(self.ways_by_hash)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.ways_by_hash))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's salt buckets.

        The salt is derived from the row's values and input partition ID. This spreads even duplicate
        rows, and keeps the assignment deterministic when a task is retried after executor loss.
        """
        salt_hash = F.hash(*df.columns).cast("bigint") + F.spark_partition_id()
        return df.withColumn(self.salt, F.pmod(salt_hash, self._ways()).cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self._ways() - 1))
        )

    def _ways(self) -> Column:
        if not self:
            return F.lit(1)
        entries = ", ".join(
            f"{key}L, {num_salts}" for key, num_salts in self.ways_by_hash.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({entries})")[F.xxhash64(*self.keys)]
        ).otherwise(1)


def repartition_and_aggregate(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by at least ``keys``, over partitions of bounded size.

    Intended for high-cardinality groupings, where map-side aggregation saves little and holds a
    whole file split in memory. Only hot keys and small inputs still use map-side aggregation.
    """
    if fits_broadcast(df):
        return aggregate(df)
    hot_keys = HotKeys.probe(df, keys)
    non_hot_agg = aggregate(
        repartition_by_row_count(
            df.filter(~hot_keys.is_hot()), hot_keys.row_count, *keys
        )
    )
    return (
        non_hot_agg.unionByName(aggregate(df.filter(hot_keys.is_hot())))
        if hot_keys
        else non_hot_agg
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    costly_left: bool = False,
    hot_right: bool = False,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting join keys that are skewed in ``left``.

    No salting is needed if either side is small enough to broadcast. Otherwise ``left`` is sampled
    eagerly to detect hot keys. Their rows are salted across several partitions, and only the
    matching rows in ``right`` are replicated for each salt.

    With ``costly_left``, ``left`` is materialized before any sampling to avoid recomputing it.
    With ``hot_right``, an inner join also salts keys that are hot in ``right``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join is inner, left, semi or anti, not {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, join_keys, how)
    if costly_left:
        left = materialize(left, "join-side")
    left_hot_keys = HotKeys.probe(left, join_keys)
    probe_right = hot_right and how == "inner"
    right_hot_keys = probe_right and replace(
        HotKeys.probe(right, join_keys), salt=_RIGHT_SALT
    )
    salt_columns = [
        hot_keys.salt for hot_keys in (left_hot_keys, right_hot_keys) if hot_keys
    ]
    if left_hot_keys:
        left = left_hot_keys.scatter(left)
        right = left_hot_keys.replicate(right)
    if right_hot_keys:
        left = right_hot_keys.replicate(left)
        right = right_hot_keys.scatter(right)
    return left.join(right, [*join_keys, *salt_columns], how).drop(*salt_columns)


def lookup_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Inner join a large ``left`` in which many rows match a small subset of ``right``.

    If ``right`` is too large to broadcast, its rows for the most popular keys are still broadcast,
    up to the session's threshold. Only the ``left`` rows with other keys are shuffled. The choice of
    popular keys does not affect the result. ``left`` is scanned several times.
    """
    max_broadcast_keys = get_broadcast_threshold(left) // _BYTES_PER_POPULAR_KEY
    if max_broadcast_keys < 1 or fits_broadcast(right) or fits_broadcast(left):
        return salted_join(left, right, join_keys, hot_right=True)
    key_hash = F.xxhash64(*join_keys)
    left_counts = (
        left.sample(_POPULARITY_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("_popular"))
        .count()
    )
    right_counts = right.groupBy(key_hash.alias("_popular")).count()
    top_keys = (
        left_counts.filter("count > 1")
        .join(
            right_counts.filter(F.col("count") > _MAX_JOIN_FANOUT), "_popular", "anti"
        )
        .orderBy(F.desc("count"), "_popular")
        .limit(max_broadcast_keys)
    )
    popular_keys = F.broadcast(materialize(top_keys.select("_popular"), "popular-keys"))
    is_popular = key_hash == F.col("_popular")
    popular_right = materialize(
        right.join(popular_keys, is_popular, "semi"), "partners"
    )
    remainder_df = salted_join(
        left.join(popular_keys, is_popular, "anti"), right, join_keys, hot_right=True
    )
    return left.join(F.broadcast(popular_right), join_keys).unionByName(remainder_df)
