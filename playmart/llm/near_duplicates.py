"""Near-duplicate document detection using bottom-k sketches of word shingles.

A sketch holds the ``k`` smallest hashes of a document's shingles under a single hash function. The
``k`` smallest hashes across two sketches are a uniform sample of the union of the two sets, so the
fraction present in both estimates the Jaccard similarity (Broder, "On the Resemblance and
Containment of Documents", 1997).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import document_key, read_documents
from playmart.llm.similar_sets import (
    group_similar,
    filter_shared_buckets,
    join_pair_values,
)
from playmart.session import materialize, materialize_steps


@dataclass(frozen=True)
class BottomKIndex:
    """Inverted index of sketch hashes. ``risk`` bounds the false negative probability per pair."""

    threshold: float
    k: int = 64
    risk: float = 1e-6

    @property
    def sketch(self) -> Callable[[list[np.ndarray]], list[np.ndarray]]:
        k = self.k
        return lambda shingle_sets: [hashes[:k] for hashes in shingle_sets]

    def postings(self, sketches: DataFrame) -> DataFrame:
        """Index each set by its rarer hashes only (prefix filtering).

        Sketches that must share ``n`` hashes still share one without their ``n - 1`` most frequent.
        This keeps most documents out of the long posting lists produced by common passages.
        """
        hashes_df = sketches.select(
            "node", "n_shingles", F.explode("sketch").alias("bucket")
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
        ranked_df = filter_shared_buckets(hashes_df).withColumn(
            "place", F.row_number().over(frequency_window)
        )
        rare_hashes_df = ranked_df.filter(
            F.col("place") >= self._needed(F.col("n_shingles"))
        )
        return materialize(rare_hashes_df.select("bucket", "node"), "postings")

    def screen(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Keep candidate pairs that meet the minimum overlap within the sketch of their union."""
        union_sketch = F.slice(F.sort_array(F.array_union("left", "right")), 1, self.k)
        overlap = F.size(
            F.array_intersect(union_sketch, F.array_intersect("left", "right"))
        )
        joined_df = join_pair_values(pairs, sketches, "sketch")
        return joined_df.filter(overlap >= self._needed(F.size(union_sketch))).select(
            "a", "b"
        )

    def _needed(self, sample_size: Column) -> Column:
        """Return the minimum overlap required in a sample of the union of two sets.

        Similar sets fall below it with probability at most ``risk``.
        """
        p, k = self.threshold, self.k
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        min_overlap = sum(probability <= self.risk for probability in binomial_cdf)
        return F.least(F.lit(min_overlap), F.floor(sample_size * p))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Null, empty and blank texts are never linked. Null ids sort last. Rows with the same id but
    different texts are distinct documents, and duplicate rows get the same result.
    """
    return _compute_groups(documents, shingle_words, threshold, sketch_size).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
) -> DataFrame:
    """Return the original rows that ``group_near_duplicates`` keeps, one per document key."""
    representatives_df = _compute_groups(
        documents, shingle_words, threshold, sketch_size
    ).filter("key = first")
    keys_df = representatives_df.select("key").hint("shuffle_hash")
    rows_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return rows_df.dropDuplicates(["key"]).join(keys_df, "key", "semi").select("row.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return group_near_duplicates(read_documents(spark, data_dir), shingle_words=4)


def _compute_groups(
    documents: DataFrame, shingle_words: int, threshold: float, k: int
) -> DataFrame:
    texts_df = documents.select(document_key().alias("key"), "text")
    return materialize_steps(
        documents.sparkSession,
        lambda: group_similar(
            texts_df, BottomKIndex(threshold, k), shingle_words, threshold
        ),
        "near-duplicates",
    )
