"""Partition pruning and data skipping filters for small incremental updates to large tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import DAY_MS, HOUR_MS, period_index
from playmart.operators.frames import fits_broadcast
from playmart.operators.skew import repartition_and_aggregate

DAY_PARTITION_COLUMN = "epoch_day"
_MAX_DAY_RANGES = 16
# Timestamps are clamped to this many days (about 270 years) on either side of the epoch.
_MAX_EPOCH_DAY = 100_000


def to_epoch_day(ts: str = "ts") -> Column:
    """Convert epoch milliseconds to a UTC epoch day, clamped to the supported range."""
    limit_ms = _MAX_EPOCH_DAY * DAY_MS
    return period_index(
        DAY_MS,
        f"IF({ts} < {-limit_ms}, {-limit_ms}, IF({ts} > {limit_ms}, {limit_ms}, {ts}))",
    )


@dataclass(frozen=True)
class DayRanges:
    """A bounded set of UTC epoch-day ranges that covers a DataFrame's timestamps."""

    spans: list[tuple[int, int]]
    has_timeless_rows: bool

    @classmethod
    def of(cls, df: DataFrame) -> DayRanges:
        """Build the day ranges that cover the ``ts`` column of ``df``."""
        days = {day for (day,) in df.select(to_epoch_day()).distinct().collect()}
        return cls(_build_day_ranges(sorted(days - {None})), None in days)

    def near(
        self, start: str, end: str | None = None, before_ms: int = 0, after_ms: int = 0
    ) -> Column:
        """Return a predicate for stored rows that may overlap these days, padded by the margins.

        Each row is a timestamp in column ``start``, or an interval from ``start`` to ``end``. Null
        timestamps match if the source DataFrame had any. The predicate uses a few simple ranges, so
        it can be checked against Parquet statistics. It allows false positives but no false negatives.
        """
        predicates = [f"{start} IS NULL"] if self.has_timeless_rows else []
        for first_day, last_day in self.spans:
            lower_ms = first_day * DAY_MS - before_ms
            upper_ms = (last_day + 1) * DAY_MS + after_ms
            lower_sql = (
                f"{end or start} >= {lower_ms}"
                if first_day > -_MAX_EPOCH_DAY
                else "true"
            )
            upper_sql = f"{start} < {upper_ms}" if last_day < _MAX_EPOCH_DAY else "true"
            predicates.append(f"({lower_sql} AND {upper_sql})")
        return F.expr(" OR ".join(predicates) or "false")

    def rows_near(self, stored_df: DataFrame, margin_ms: int = 0) -> DataFrame:
        """Filter a stored table to rows whose ``ts`` may be within ``margin_ms`` of these days.

        Files in other day partitions are never opened. The rest rely on statistics for skipping.
        """
        partition_value = f"regexp_extract(_metadata.file_path, '/{DAY_PARTITION_COLUMN}=([^/]*)/[^/]*$')"
        day_start = f"try_cast({partition_value} AS bigint) * {DAY_MS}"
        partition_filter = self.near(
            day_start, f"{day_start} + {DAY_MS - 1}", margin_ms, margin_ms
        )
        pruned_df = stored_df.filter(
            partition_filter | F.expr(f"{partition_value} = ''")
        )
        return pruned_df.filter(
            self.near("ts", before_ms=margin_ms, after_ms=margin_ms)
        )


def prefilter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to rows that may match a row of ``keys_df`` on all key columns.

    A small key set is broadcast to drop non-matching rows before any shuffle. If it is too large to
    broadcast, ``stored_df`` is returned unfiltered.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    hashes_df = keys_df.select(key_hash.alias("_digest"))
    if not fits_broadcast(hashes_df):
        return stored_df
    return stored_df.join(hashes_df.distinct(), key_hash == F.col("_digest"), "semi")


def find_duplicate_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, dated: bool = False
) -> DataFrame:
    """Return the stored rows that may duplicate an incoming row, based on ``ts``.

    Set ``dated`` when ``stored_df`` is a direct scan of a table partitioned by day.
    """
    day_ranges = DayRanges.of(incoming_df)
    pruned_df = (
        day_ranges.rows_near(stored_df)
        if dated
        else stored_df.filter(day_ranges.near("ts"))
    )
    return prefilter_by_keys(pruned_df, incoming_df.select("ts"))


def deduplicate_new_events(
    incoming_df: DataFrame, stored_df: DataFrame, dated: bool = False
) -> DataFrame:
    """Return the distinct incoming events that are not already stored, comparing all columns."""

    def deduplicate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*df.drop("_seen").columns)
        return (
            grouped.agg(F.bool_or("_seen").alias("_seen"))
            .filter("NOT _seen")
            .drop("_seen")
        )

    candidates = find_duplicate_candidates(stored_df, incoming_df, dated).withColumn(
        "_seen", F.lit(True)
    )
    return aggregate_duplicates(
        incoming_df.withColumn("_seen", F.lit(False)).unionByName(candidates),
        deduplicate,
    )


def aggregate_duplicates(
    events: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, which groups duplicate events by the columns it receives.

    Events are partitioned by session and hour. Such events share most of their string values, so
    they compress much better when co-located than when hash-partitioned on all columns.
    """
    keyed_df = events.withColumn(
        "_stretch", F.expr(f"xxhash64(sessionid, ts div {HOUR_MS})")
    )
    return repartition_and_aggregate(keyed_df, ["_stretch"], aggregate_fn).drop(
        "_stretch"
    )


def _build_day_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Cover sorted days with a bounded number of ranges by splitting at the widest gaps."""
    if not days:
        return []
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
        if next_day - prev_day > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    )
    starts = [days[0]] + [next_day for _, next_day in widest_gaps]
    ends = [prev_day for prev_day, _ in widest_gaps] + [days[-1]]
    return list(zip(starts, ends))
