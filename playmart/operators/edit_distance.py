"""An exact edit-distance join that avoids all-pairs comparison within each blocking key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import fits_broadcast, union_all
from playmart.operators.skew import salted_join
from playmart.session import materialize

# A segment is a hot key if it occurs in more than this many right-side strings.
_CROWD = 32


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal ``block`` keys and strings at most ``max_edits`` apart.

    The result has the columns of both sides plus ``edits``, the Levenshtein distance in code points.
    """
    candidates = generate_candidate_pairs(
        left, right, block, left_col, right_col, int(max_edits)
    )
    distance = F.levenshtein(left_col, right_col, int(max_edits))
    return candidates.withColumn("edits", distance).filter("edits >= 0").distinct()


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    left_col: str,
    right_col: str,
    k: int,
) -> DataFrame:
    """Return a superset of the row pairs within edit distance ``k``, possibly with duplicates.

    Each right string is split into ``k + 1`` segments, so ``k`` edits leave at least one unchanged.
    That segment appears near the same position in the left string, so an equi-join on segments
    finds every match (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).

    A segment shared by many strings, such as a common suffix, is not selective. It is removed from
    both strings instead, which does not increase their edit distance, and the remainders are
    matched in the same way.
    """
    left_df = left.withColumns({"_key": F.xxhash64(*block), "_rest": F.col(left_col)})
    right_df = right.withColumns(
        {"_key": F.xxhash64(*block), "_rest": F.col(right_col)}
    )
    # Some unchanged segment has at most `index` edits before it and `k - index` after it. This
    # bounds its shift for a given `length_diff` (left length minus right length).
    alignments = [
        (length_diff, index, shift)
        for length_diff in range(-k, k + 1)
        for index in range(k + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= k - index
    ]
    candidate_dfs = []
    while True:
        probes = _explode_segment_keys(left_df, alignments, k)
        segments = _explode_segment_keys(
            right_df, [(0, index, 0) for index in range(k + 1)], k
        )
        # Remainders of at most `k` characters are all within `k` edits of each other.
        counts = segments.filter(F.length("_rest") > k).groupBy("_key").count()
        hot_keys = materialize(
            counts.filter(F.col("count") > _CROWD).select("_key"), "crowded"
        )
        rare_segments = salted_join(segments, hot_keys, "_key", "anti").drop("_rest")
        if not fits_broadcast(rare_segments):
            # Size estimates ignore exploded rows, so the planner could underestimate the probes.
            rare_segments = rare_segments.hint("merge")
        candidate_dfs.append(
            salted_join(probes.drop("_rest"), rare_segments, [*block, "_key"]).drop(
                "_key"
            )
        )
        if hot_keys.isEmpty():
            return union_all(candidate_dfs)
        left_df = materialize(
            salted_join(probes, hot_keys, "_key", "semi").distinct(), "probes"
        )
        probe_keys = left_df.select("_key").distinct()
        right_df = materialize(
            salted_join(segments, probe_keys, "_key", "semi"), "segments"
        )


def _explode_segment_keys(
    rows: DataFrame, alignments: list[tuple[int, int, int]], k: int
) -> DataFrame:
    """Emit a row per alignment, hashing its segment into ``_key`` and removing it from ``_rest``."""
    start = f"(_length * _no div {k + 1})"
    size = f"(_length * (_no + 1) div {k + 1} - {start})"
    position = f"{start} + _shift + 1"
    alignments_sql = ", ".join(map(str, alignments))
    return (
        rows.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (_longer, _no, _shift)"
        )
        .withColumn("_length", F.expr("length(_rest) - _longer"))
        .filter(f"_length >= 0 AND {position} >= 1")
        .withColumn(
            "_key",
            F.expr(f"xxhash64(_key, _length, _no, substr(_rest, {position}, {size}))"),
        )
        .withColumn("_rest", F.expr(f"overlay(_rest, '', {position}, {size})"))
        .select(*rows.columns)
    )
