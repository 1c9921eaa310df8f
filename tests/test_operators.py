"""Test the skew-resistant operators against brute-force results on small, heavily skewed data."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playmart.functions.time import DAY_MS
from playmart.operators import edit_distance
from playmart.operators.cooccurrence import find_frequent_pairs, find_frequent_itemsets
from playmart.operators.edit_distance import (
    generate_candidate_pairs,
    edit_distance_join,
)
from playmart.operators.frames import repeat_rows
from playmart.operators.graph import connected_components
from playmart.operators.pruning import DayRanges, prefilter_by_keys
from playmart.operators.skew import SALT, HotKeys, salted_join
from tests.support import to_multiset, session_settings, create_df_from_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(30_000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, skewed, how):
    right_df = create_df_from_tuples(
        spark, "key bigint, label string", [(7, "a"), (7, "b"), (4, "c"), (None, "d")]
    )
    assert to_multiset(salted_join(skewed, right_df, "key", how)) == to_multiset(
        skewed.join(right_df, "key", how)
    )


def test_salting_splits_only_hot_keys(skewed):
    hot_keys = HotKeys.probe(skewed, ["key"])
    bucket_counts = hot_keys.scatter(skewed).groupBy("key", SALT).count().collect()
    assert len(hot_keys.ways_by_hash) == 2
    assert max(row["count"] for row in bucket_counts) <= 30_000 / 8


def test_salting_splits_single_partition_deterministically(spark):
    df = spark.range(12_000, numPartitions=1).withColumn("key", F.lit(7))
    hot_keys = HotKeys.probe(df, ["key"])
    (num_salts,) = hot_keys.ways_by_hash.values()
    salted_rows = to_multiset(hot_keys.scatter(df))
    assert {salt for _, _, salt in salted_rows} == set(range(num_salts))
    assert (
        to_multiset(hot_keys.scatter(df.sortWithinPartitions(F.desc("id"))))
        == salted_rows
    )


def test_right_side_hot_key_is_spread_across_partitions(spark, no_broadcast, skewed):
    left_df = create_df_from_tuples(spark, "key bigint", [(7,), (4,)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(left_df, skewed, "key", hot_right=True)
        assert (
            joined_df.filter("key = 7")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 3
        )
    assert to_multiset(joined_df) == to_multiset(left_df.join(skewed, "key"))


def test_repeat_rows_across_block_boundaries(spark):
    counts = {"a": 1, "b": 10_000, "c": 20_001}
    repeated_df = repeat_rows(
        create_df_from_tuples(spark, "key string, n bigint", counts.items()), "n", "no"
    )
    assert to_multiset(repeated_df) == to_multiset(
        (key, i + 1) for key, n in counts.items() for i in range(n)
    )


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, max_edits):
    monkeypatch.setattr(edit_distance, "_CROWD", 2)
    rng = random.Random(max_edits)

    def random_word():
        return "".join(rng.choices("ab🎵", k=rng.randrange(10)))

    left_rows, right_rows = (
        {(rng.randrange(2), random_word()) for _ in range(300)} for _ in range(2)
    )
    joined_df = edit_distance_join(
        create_df_from_tuples(spark, "block int, l string", left_rows),
        create_df_from_tuples(spark, "block int, r string", right_rows),
        ["block"],
        "l",
        "r",
        max_edits,
    )
    pairs = [
        (block, a, b, levenshtein(a, b))
        for block, a in left_rows
        for right_block, b in right_rows
        if block == right_block
    ]
    expected = [pair for pair in pairs if pair[3] <= max_edits]
    assert to_multiset(joined_df.select("block", "l", "r", "edits")) == to_multiset(
        expected
    )


def test_common_suffix_does_not_cause_all_pairs_comparison(spark):
    def create_titles_df(column_name, start_id):
        title_expr = f"left(md5(string(id)), 12) || ' (Album Version)' AS {column_name}"
        return spark.range(start_id, start_id + 20_000).selectExpr(
            "0 AS block", title_expr
        )

    join_args = (
        create_titles_df("l", 0),
        create_titles_df("r", 19_990),
        ["block"],
        "l",
        "r",
        2,
    )
    assert 10 <= generate_candidate_pairs(*join_args).count() < 50 * 20_000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(1000), 1000)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        (1000 + i, 1001 + i) for i in range(300)
    ]
    edges += [(2500, leaf) for leaf in range(2000, 3000)]
    edges += [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert to_multiset(
        connected_components(create_df_from_tuples(spark, "a int, b int", edges))
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets and four that contain nearly every item."""
    rng = random.Random(9)
    sizes = [28, 27, 26, 25] + [rng.randint(1, 7) for _ in range(120)]
    return [sorted(rng.sample([f"i{n:02}" for n in range(30)], size)) for size in sizes]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_df_from_tuples(spark, "basket bigint, item string", rows)


@pytest.mark.parametrize(
    "min_shared, block_size", [(1, 4), (3, 4), (8, 4), (3, 2), (5, 20)]
)
def test_pair_counts_are_exact_when_large_baskets_are_masked_or_tiled(
    spark, baskets, min_shared, block_size
):
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    item_counts = Counter(itertools.chain(*baskets))
    actual = find_frequent_pairs(
        create_basket_items_df(spark, baskets), min_shared, block_size
    ).collect()
    assert to_multiset(
        (*sorted([row.item, row.other]), row.shared) for row in actual
    ) == to_multiset(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert all(
        (r.item_baskets, r.other_baskets) == (item_counts[r.item], item_counts[r.other])
        for r in actual
    )


def get_nearest_neighbors(pairs_df, k):
    neighbors = defaultdict(list)
    for row in pairs_df.collect():
        jaccard = row.shared / (row.item_baskets + row.other_baskets - row.shared)
        neighbors[row.item].append((-jaccard, row.other))
        neighbors[row.other].append((-jaccard, row.item))
    return {item: sorted(candidates)[:k] for item, candidates in neighbors.items()}


def test_pair_pruning_preserves_nearest_neighbors(spark, baskets):
    basket_items_df = create_basket_items_df(spark, baskets[:20])
    all_pairs_df = find_frequent_pairs(basket_items_df, 3, 8)
    pruned_df = find_frequent_pairs(basket_items_df, 3, 8, nearest=2)
    assert get_nearest_neighbors(pruned_df, 2) == get_nearest_neighbors(all_pairs_df, 2)
    assert pruned_df.count() < all_pairs_df.count()


def test_pair_count_is_bounded_for_identical_large_baskets(spark):
    basket_items_df = spark.range(150_000).selectExpr(
        "id % 3 AS basket", "id div 3 AS item"
    )
    pairs_df = find_frequent_pairs(basket_items_df, 3, nearest=10)
    assert (
        pairs_df.count()
        == pairs_df.filter("least(item, other) < 11").count()
        == 11 * 50_000 - 66
    )


def test_frequent_itemsets_match_brute_force(spark, baskets):
    counts = defaultdict(int)
    for basket, size in itertools.product(baskets, (2, 3, 4, 5)):
        for itemset in itertools.combinations(basket, size):
            counts[itemset] += 1
    expected = [(itemset, count) for itemset, count in counts.items() if count >= 5]
    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4, 5}
    assert to_multiset(
        find_frequent_itemsets(create_basket_items_df(spark, baskets), 5, max_size=5)
    ) == to_multiset(expected)


def test_pruning_keeps_all_batch_days_and_skips_largest_gaps(spark):
    days = [-1, *range(100, 200, 2), 1000]
    batch_df = create_df_from_tuples(
        spark, "ts bigint", [(day * DAY_MS + 5,) for day in days] + [(None,)]
    )
    stored_df = create_df_from_tuples(
        spark, "ts bigint", [(day * DAY_MS,) for day in range(-5, 1100)] + [(None,)]
    )
    matched_rows = stored_df.filter(DayRanges.of(batch_df).near("ts")).collect()
    matched_days = {ts if ts is None else ts // DAY_MS for (ts,) in matched_rows}
    assert {None, *days} <= matched_days <= {None, -1, *range(100, 199), 1000}


def test_pruning_keeps_extreme_timestamps_without_enumerating_them(spark):
    extreme_timestamps = [
        -(2**63),
        -(10**17),
        *range(10**18, 10**18 + 1000 * DAY_MS, 2 * DAY_MS),
        2**63 - 1,
    ]
    batch_df = create_df_from_tuples(
        spark, "ts bigint", [(ts,) for ts in extreme_timestamps]
    )
    day_ranges = DayRanges.of(batch_df)
    assert len(day_ranges.spans) == 2
    stored_df = batch_df.union(create_df_from_tuples(spark, "ts bigint", [(0,)]))
    assert to_multiset(
        stored_df.filter(day_ranges.near("ts", before_ms=5, after_ms=5))
    ) == to_multiset(batch_df)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, request):
    stored_df = create_df_from_tuples(
        spark, "key int, value int", [(1, 1), (1, 1), (2, 2), (None, 3)]
    )
    keys_df = create_df_from_tuples(spark, "key int", [(1,), (1,), (None,)])
    assert to_multiset(prefilter_by_keys(stored_df, keys_df)) == to_multiset(
        [(1, 1), (1, 1), (None, 3)]
    )
    request.getfixturevalue("no_broadcast")
    assert to_multiset(prefilter_by_keys(stored_df, keys_df)) == to_multiset(stored_df)
