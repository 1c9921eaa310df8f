"""Exact co-occurrence counts for frequent item pairs and larger itemsets.

The input is a DataFrame of distinct ``(basket, item)`` rows, which is scanned several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.frames import get_shuffle_partitions, union_all
from playmart.operators.ranking import top_n_per_group
from playmart.operators.skew import salted_join
from playmart.session import materialize

_MASK_BITS = 63
_LARGE_BASKET_THRESHOLD = 256


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    block_size: int = 256,
    nearest: int | None = None,
) -> DataFrame:
    """Return the distinct unordered item pairs that share at least ``min_support`` baskets.

    Output columns are ``item``, ``other``, ``shared``, and the per-item basket counts
    ``item_baskets`` and ``other_baskets``. Three optimizations limit the quadratic cost of very
    large baskets while keeping the result exact:

    * Items in fewer than ``min_support`` baskets are dropped first.
    * The largest baskets are counted with bitmasks instead of pair by pair. Each item has one bit
      per large basket, so ANDing two masks gives the ones a pair shares. A frequent pair can be
      found in its smallest basket, where both items are in ``min_support - 1`` larger ones, so
      masked baskets keep only such items. The very largest keep none (prefix filtering: Chaudhuri
      et al., ICDE 2006).
    * Baskets that are still large are split into blocks of about ``block_size`` items. Block pairs
      are distributed across tasks, which aggregate map-side before the shuffle.

    If ``nearest`` is set, pairs outside the top ``nearest`` of both items, ranked by Jaccard
    similarity and then by name, may be omitted. When a pair shares only masked baskets, its
    similarity depends only on the two masks and basket counts. The top ``nearest + 1`` items of
    each mask therefore outrank its other items for every partner, so masked baskets can skip pairs
    in which neither item is top-ranked.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    oversized = materialize(
        basket_sizes.filter(F.col("count") > block_size), "large-baskets"
    )
    largest = [
        row.basket
        for row in oversized.orderBy(F.desc("count"), "basket").take(_MASK_BITS)
    ]
    with_bits = basket_items.withColumn("bit", _basket_bitmask(largest))
    items = materialize(
        with_bits.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or("bit").alias("mask"))
        .filter(F.col("baskets") >= min_support)
        .withColumn("id", F.monotonically_increasing_id()),
        "items",
    )

    with_sizes = salted_join(with_bits, oversized, "basket", "left")
    if len(largest) < min(min_support, _MASK_BITS):
        cooccurrences = _pair_within_blocks(
            _split_into_blocks(with_sizes, items, min_support, block_size, None)
        )
    else:
        blocks = materialize(
            _split_into_blocks(with_sizes, items, min_support, block_size, nearest),
            "blocks",
        )
        cooccurrences = _pair_within_blocks(blocks).unionByName(
            _pair_across_blocks(blocks)
        )
    pair_counts = materialize(
        _count_shared_baskets(cooccurrences).filter(F.col("shared") >= min_support),
        "pairs",
    )

    left_items = items.selectExpr("id", "item", "baskets AS item_baskets")
    right_items = items.selectExpr(
        "id AS other_id", "item AS other", "baskets AS other_baskets"
    )
    pairs = salted_join(
        salted_join(pair_counts, left_items, "id"),
        right_items,
        "other_id",
        costly_left=True,
    )
    return pairs.drop("id", "other_id")


def _split_into_blocks(
    basket_items: DataFrame,
    items: DataFrame,
    min_support: int,
    block_size: int,
    nearest: int | None,
) -> DataFrame:
    """Split each basket into numbered blocks, with top-ranked items in the first ``leading``."""
    num_buckets = F.expr(f"coalesce(ceil(count / {block_size:d}), 1)")
    num_leading = num_buckets
    num_blocks = num_buckets
    is_trailing = F.lit(False)
    if nearest is not None:
        eligible = items.filter(F.bit_count("mask") >= min_support)
        top_items = top_n_per_group(
            eligible, ["mask"], ["baskets", "item"], nearest + 1, "rank"
        )
        top_items = materialize(top_items.select("id", "rank"), "leaders")
        items = materialize(items.join(top_items, "id", "left"), "items")
        is_masked = F.col("bit") != 0
        max_leading = top_items.count() // block_size + 1
        num_leading = F.when(
            is_masked, F.least(num_buckets, F.lit(max_leading))
        ).otherwise(num_buckets)
        num_blocks = F.when(is_masked, num_leading + num_buckets).otherwise(num_buckets)
        is_trailing = is_masked & F.isnull("rank")
    item_hash = F.xxhash64("id")
    block_id = F.when(
        is_trailing, num_leading + F.pmod(item_hash, num_buckets)
    ).otherwise(F.pmod(item_hash, num_leading))
    return (
        salted_join(basket_items, items, "item")
        .filter(f"bit = 0 OR bit_count(mask & (bit - 1)) >= {min_support - 1:d}")
        .withColumns({"leading": num_leading, "blocks": num_blocks, "block": block_id})
        .groupBy("basket", "bit", "leading", "blocks", "block")
        .agg(F.collect_list(F.struct("id", "mask")).alias("items"))
    )


def _count_shared_baskets(cooccurrences: DataFrame) -> DataFrame:
    """Count each pair's shared baskets as its unmasked co-occurrences plus its common mask bits."""
    return (
        cooccurrences.groupBy(
            F.least("one.id", "two.id").alias("id"),
            F.greatest("one.id", "two.id").alias("other_id"),
            F.expr("bit_count(one.mask & two.mask) AS masked"),
        )
        .agg(F.expr("count_if(bit = 0) AS unmasked"))
        .selectExpr("id", "other_id", "masked + unmasked AS shared")
    )


def _basket_bitmask(baskets: list) -> Column:
    """Return a distinct bit for each of ``baskets``, and 0 for any other basket."""
    if not baskets:
        return F.lit(0)
    position = F.array_position(F.lit(baskets), F.col("basket")).cast("int")
    return F.get(F.lit([0] + [1 << shift for shift in range(len(baskets))]), position)


def _pair_within_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each item of a leading block (``one``) with each earlier item in that block (``two``)."""
    return (
        blocks.filter("block < `leading`")
        .selectExpr("bit", "items", "posexplode(items) AS (place, one)")
        .selectExpr("bit", "one", "explode(slice(items, 1, place)) AS two")
    )


def _pair_across_blocks(blocks: DataFrame) -> DataFrame:
    """Pair each item of a leading block (``one``) with each item in the later blocks (``two``)."""
    join_keys = ["basket", "low", "high"]
    num_partitions = get_shuffle_partitions(blocks)
    low_blocks = blocks.filter("block < least(`leading`, blocks - 1)").selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "bit",
        "items",
    )
    high_blocks = blocks.filter("block > 0").selectExpr(
        "basket",
        "explode(sequence(0, least(`leading`, block) - 1)) AS low",
        "block AS high",
        "items AS others",
    )
    # Use a fixed partition count, or AQE would coalesce block pairs due to their small input size.
    return (
        low_blocks.repartition(num_partitions, *join_keys)
        .join(
            high_blocks.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .selectExpr("bit", "explode(items) AS one", "others")
        .selectExpr("bit", "one", "explode(others) AS two")
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that occur in at least ``min_support`` baskets.

    Output columns are the sorted ``items`` and their support count, ``baskets``.

    Itemsets are extended one item at a time, in item order. A basket containing a frequent itemset
    keeps only the later items that are frequent extensions of it, which avoids enumerating all of
    the basket's subsets. Unlike MLlib's FP-growth, the search stops at ``max_size``.
    """
    pairs = find_frequent_pairs(basket_items, min_support).selectExpr(
        "array(least(item, other)) AS prefix",
        "greatest(item, other) AS item",
        "shared AS count",
    )
    levels = [materialize(pairs, "sets")]
    frequent_items = (
        levels[0].selectExpr("explode(array_append(prefix, item)) AS item").distinct()
    )
    # Only frequent items are collected, so each array has at most (rows / min_support) elements.
    baskets = materialize(
        salted_join(basket_items, frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("later"))
        .selectExpr("slice(later, 1, 0) AS prefix", "later"),
        "baskets",
    )
    # Distribute a large basket's itemsets across partitions by their first item.
    is_large = F.size("later") > _LARGE_BASKET_THRESHOLD
    large_basket_prefixes = _extend_prefixes(
        baskets.filter(is_large), leave=2
    ).repartition(get_shuffle_partitions(basket_items), "later")
    prefixes = _extend_prefixes(baskets.filter(~is_large), leave=2).union(
        large_basket_prefixes
    )
    for _ in range(3, max_size + 1):
        extensions = (
            levels[-1].groupBy("prefix").agg(F.collect_list("item").alias("extensions"))
        )
        projected_baskets = salted_join(
            prefixes,
            extensions.filter("size(extensions) > 1"),
            "prefix",
            costly_left=True,
        ).selectExpr(
            "prefix", "sort_array(array_intersect(extensions, later)) AS later"
        )
        candidates = _extend_prefixes(projected_baskets, leave=1).selectExpr(
            "prefix", "explode(later) AS item"
        )
        counts = candidates.groupBy("prefix", "item").count()
        levels.append(materialize(counts.filter(F.col("count") >= min_support), "sets"))
        prefixes = _extend_prefixes(projected_baskets, leave=2)
    itemsets = union_all(levels).selectExpr(
        "array_append(prefix, item) AS items", "count AS baskets"
    )
    return itemsets.filter(F.size("items") <= max_size)


def _extend_prefixes(baskets: DataFrame, leave: int) -> DataFrame:
    """Emit an extended prefix for each ``later`` item that has at least ``leave`` items after it."""
    candidates_sql = f"slice(later, 1, greatest(size(later) - {leave}, 0))"
    return baskets.selectExpr(
        "*", f"posexplode({candidates_sql}) AS (place, item)"
    ).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(later, place + 2, size(later)) AS later",
    )
