"""Clustering of texts by shingle set similarity, avoiding all-pairs comparison in large clusters.

Identical sets are deduplicated first, so exact duplicates add no comparisons. An index then assigns
each set to buckets so that similar sets share at least one. Small buckets are compared pairwise.

A large bucket holds either a big cluster of near-duplicates or texts that only share a passage.
Exact overlap bounds distinguish the two. Members are first compared with the most representative
ones, which connects nearly all of a cluster in linear time. Members still disconnected are then
compared with every candidate the bounds allow, so no edge between components is missed.

Every edge is verified using the Jaccard similarity of the full sets.
"""

from __future__ import annotations

from fractions import Fraction
from hashlib import blake2b
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.batches import Texts, annotate, to_list_array
from playmart.llm.words import shingle_sets
from playmart.operators.graph import connected_components
from playmart.operators.skew import salted_join
from playmart.session import materialize

_SMALL_BUCKET_SIZE = 12
_PARITY_WORDS = 16


class CandidateIndex(Protocol):
    """An index that selects candidate pairs of sets for exact comparison."""

    def sketch(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        """Compute a short sketch of 64-bit integers for each sorted set."""

    def postings(self, sketches: DataFrame) -> DataFrame:
        """Map ``(node, n_shingles, sketch)`` rows to ``(bucket, node)`` postings."""

    def screen(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Drop the node pairs ``(a, b)`` that their sketches rule out."""


def group_similar(
    texts: DataFrame,
    index: CandidateIndex,
    shingle_words: int,
    threshold: float,
    few: bool = False,
) -> DataFrame:
    """Cluster ``(key, text)`` rows, returning ``key``, ``n_words``, ``n_shingles`` and ``first``.

    ``first`` is the smallest key in the row's connected component, where edges connect sets with a
    Jaccard similarity of at least ``threshold``. A text without words has no edges.

    Set ``few`` if the input is small enough to broadcast its keys. Only texts that share a bucket
    are then shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    sketches = materialize(_compute_sketches(texts, index, shingle_words), "sketches")
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "sets",
    )
    postings = materialize(
        filter_shared_buckets(index.postings(distinct_sets)), "buckets"
    )
    candidates = postings.groupBy("node").agg(
        (F.max("size") > _SMALL_BUCKET_SIZE).alias("crowded")
    )
    nodes = distinct_sets.select("key", "node", "sketch")
    if few:
        candidates = materialize(F.broadcast(candidates).join(nodes, "node"), "wanted")
        texts = texts.join(F.broadcast(candidates.select("key")), "key", "semi")
    else:
        candidates = candidates.join(nodes, "node")
    sets = materialize(
        _build_shingle_sets(texts, candidates, shingle_words), "shingles"
    )
    prefixes = _build_prefix_index(sets.filter("crowded"), min_jaccard)

    def find_edges(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(index.screen(pairs, sets), sets, min_jaccard)

    small_buckets = postings.filter(F.col("size") <= _SMALL_BUCKET_SIZE).select(
        "bucket", "node"
    )
    direct_pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter("a < b")
    )
    centre_pairs = prefixes.filter("node <> centre").select("node", "centre")
    roots = connected_components(
        find_edges(direct_pairs.drop("bucket").union(centre_pairs).distinct())
    )
    remaining_pairs = materialize(
        _find_cross_component_pairs(prefixes, roots, min_jaccard).distinct(), "pairs"
    )
    if not remaining_pairs.isEmpty():
        roots = connected_components(
            find_edges(remaining_pairs).union(roots.select("node", "root"))
        )

    min_keys = materialize(_get_component_min_keys(distinct_sets, roots), "groups")
    return salted_join(sketches.drop("sketch"), min_keys, "digest", "left").selectExpr(
        "key", "n_words", "n_shingles", "nvl(first, key) AS first"
    )


def filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings whose ``bucket`` has more than one member, and add the bucket's ``size``."""
    sizes = (
        postings.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return salted_join(postings, materialize(sizes, "bucket-sizes"), "bucket")


def join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add each pair's ``column`` values as ``left`` and ``right``, handling skew on key ``b``."""
    pairs_with_left = pairs.join(
        nodes.selectExpr("node AS a", f"{column} AS left"), "a"
    )
    right_values = nodes.selectExpr("node AS b", f"{column} AS right")
    return salted_join(pairs_with_left, right_values, "b", costly_left=True)


def _compute_sketches(
    texts: DataFrame, index: CandidateIndex, shingle_words: int
) -> DataFrame:
    sketch = index.sketch

    def sketch_batch(batch: Texts) -> tuple:
        sets, word_counts = shingle_sets(batch, shingle_words)
        digests = [blake2b(values, digest_size=16).digest() for values in sets]
        return word_counts, list(map(len, sets)), digests, to_list_array(sketch(sets))

    schema = "n_words bigint, n_shingles bigint, digest binary, sketch array<bigint>"
    return annotate(texts, schema, sketch_batch, "text").drop("text")


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute each candidate's ``shingles`` and ``parities``, where each shingle flips one bit."""
    num_bits = 64 * _PARITY_WORDS

    def shingle_batch(batch: Texts) -> tuple:
        sets, _ = shingle_sets(batch, shingle_words)
        parity_bits = np.array(
            [
                np.bincount(values % num_bits, minlength=num_bits) % 2 > 0
                for values in sets
            ]
        )
        return to_list_array(sets), to_list_array(
            np.packbits(parity_bits, axis=1).view(np.int64)
        )

    candidate_texts = texts.join(candidates.hint("shuffle_hash"), "key").dropDuplicates(
        ["node"]
    )
    schema = "shingles array<bigint>, parities array<bigint>"
    return annotate(candidate_texts, schema, shingle_batch, "text").drop("key", "text")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets reach ``min_jaccard``, given their overlap and summed sizes."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= total_size * min_jaccard.numerator
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    overlap = F.expr("bigint(size(array_intersect(left, right)))")
    is_similar = _meets_jaccard_threshold(
        overlap, F.expr("bigint(size(left)) + size(right)"), min_jaccard
    )
    return join_pair_values(pairs, sets, "shingles").filter(is_similar).select("a", "b")


def _build_prefix_index(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Index each set's ``outline`` by its prefix: the rare shingles where an overlap could begin.

    With shingles ordered from rare to common, the overlap of two sets is bounded by the suffix
    length (``rest``) of each, counted from their first shared shingle (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", WWW 2008). ``centre`` is the posting list member
    with the smallest fraction of rarer shingles, or null if the set cannot be similar to it.
    """
    frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    entries = materialize(
        filter_shared_buckets(sets.selectExpr("node", "explode(shingles) AS bucket"))
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .join(
            sets.selectExpr("node", "bigint(size(shingles)) AS n", "parities"), "node"
        )
        .filter(
            F.col("rest") * min_jaccard.denominator
            >= F.col("n") * min_jaccard.numerator
        )
        .selectExpr("bucket", "node", "struct(n, rest, parities) AS outline"),
        "prefixes",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.expr("max(struct(outline.rest / outline.n, node, outline)) AS centre"),
        F.min("outline.n").alias("least_n"),
    )
    may_match_centre = _is_candidate_pair(
        F.col("outline"), F.col("centre.outline"), min_jaccard
    )
    return materialize(
        salted_join(entries, bucket_stats, "bucket")
        .filter(
            _meets_jaccard_threshold(
                F.col("outline.rest"), F.expr("outline.n + least_n"), min_jaccard
            )
        )
        .select(
            *entries.columns,
            F.when(may_match_centre, F.col("centre.node")).alias("centre"),
        ),
        "prefixes",
    )


def _is_candidate_pair(left: Column, right: Column, min_jaccard: Fraction) -> Column:
    """Check whether two ``outline`` structs pass the positional and parity filters.

    Each differing parity bit implies at least one shingle that the sets do not share.
    """
    hamming_distance = sum(
        F.bit_count(left.parities[word].bitwiseXOR(right.parities[word]))
        for word in range(_PARITY_WORDS)
    )
    total_size = left.n + right.n
    passes_positional_filter = _meets_jaccard_threshold(
        F.least(left.rest, right.rest), total_size, min_jaccard
    )
    return passes_positional_filter & _meets_jaccard_threshold(
        total_size - hamming_distance, 2 * total_size, min_jaccard
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, roots: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Find unconnected candidate pairs without self-joining a bucket's largest component."""
    with_roots = prefixes.join(roots, "node", "left")
    with_roots = materialize(
        with_roots.selectExpr("bucket", "node", "outline", "nvl(root, node) AS root")
    )
    largest_components = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(count, root)).root AS main"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    entries = materialize(
        salted_join(with_roots, largest_components, "bucket"), "prefixes"
    )
    other_component_entries = entries.filter("root <> main").selectExpr(
        "bucket", "node AS b", "root AS other_root", "outline AS other_outline"
    )
    return (
        salted_join(entries, other_component_entries, "bucket")
        .filter("root = main OR root < other_root")
        .filter(
            _is_candidate_pair(F.col("outline"), F.col("other_outline"), min_jaccard)
        )
        .selectExpr("node AS a", "b")
    )


def _get_component_min_keys(distinct_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each ``digest`` with duplicates or edges to ``first``, its component's smallest key."""
    node_roots = roots.select("node", "root").union(
        roots.select("root", "root").distinct()
    )
    component_members = materialize(
        distinct_sets.join(node_roots, "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("digest", "key", "nvl(root, node) AS root"),
        "groups",
    )
    min_keys = component_members.groupBy("root").agg(F.min("key").alias("first"))
    return salted_join(component_members, min_keys, "root").select("digest", "first")
