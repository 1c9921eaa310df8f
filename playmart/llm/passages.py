"""Passage-level deduplication across a corpus, using MinHash LSH on paragraphs.

A paragraph is a line plus any preceding blank lines. Paragraphs that collide in an LSH band are
compared exactly, and matches form connected components. The first paragraph of each component is
always kept, so no content is lost from the corpus as a whole. A second search over the full texts
finds passages that start or end mid-paragraph. Passages found by either search are removed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.batches import sizes_to_offsets, columns_except
from playmart.llm.corpus import document_key, read_documents
from playmart.llm.embedded_passages import find_embedded_passages, find_repeated_anchors
from playmart.llm.similar_sets import group_similar
from playmart.llm.words import GOLDEN_GAMMA, mix64
from playmart.session import materialize_steps

_PARAGRAPH_PATTERN = r"\s*+[^\n]++\n?|\s++"
_OUTPUT_COLUMNS = ("text", "removed_words", "removed_passages", "kept_in")


@dataclass(frozen=True)
class MinHashBandIndex:
    """LSH index of ``bands`` bands with ``rows`` MinHashes each. Sets collide if a band matches."""

    rows: int
    bands: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, hashes: int) -> MinHashBandIndex:
        """Return the most selective index that reaches ``recall`` within ``hashes`` MinHashes."""
        for rows in range(hashes, 0, -1):
            for bands in range(1, hashes // rows + 1):
                if cls(rows, bands).collision_chance(threshold) >= recall:
                    return cls(rows, bands)
        raise ValueError(
            f"{hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def sketch(self, sets: list[np.ndarray]) -> list[np.ndarray]:
        offsets = sizes_to_offsets(map(len, sets))
        non_empty = np.flatnonzero(np.diff(offsets))
        values = np.concatenate(sets).view(np.uint64)
        # The values are already hashed, so odd multipliers give good enough permutations.
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            | 1
        )
        band_hashes = np.zeros((len(sets), self.bands), np.uint64)
        for i, multiplier in enumerate(multipliers):
            band = non_empty, i % self.bands
            band_hashes[band] = mix64(
                band_hashes[band]
                + np.minimum.reduceat(values * multiplier, offsets[non_empty])
            )
        return list(band_hashes.view(np.int64))

    def postings(self, sketches: DataFrame) -> DataFrame:
        return sketches.select(F.explode("sketch").alias("bucket"), "node")

    def screen(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return all pairs, since paragraphs are short enough to verify every collision exactly."""
        return pairs


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.995,
    hashes: int = 32,
) -> DataFrame:
    """Remove passages from ``text`` that also occur earlier in the corpus, keeping every row.

    Occurrences are ordered by document id (nulls last), then by position in the document. A passage
    has at least ``min_words`` words, so isolated short boilerplate lines are kept. It is either a
    run of paragraphs that each have an earlier near-duplicate, or any span repeated verbatim. Two
    paragraphs with similarity ``threshold`` collide with probability ``recall``, and more similar
    ones with higher probability.

    Adds the counts ``removed_words`` and ``removed_passages``, and ``kept_in``, the ids of the
    documents that retain those passages. Texts without duplicates, including nulls, are unchanged.
    A fully duplicated text becomes empty. Rows with the same id and text are treated as one
    document and get the same result.
    """
    spark = documents.sparkSession
    index = MinHashBandIndex.tuned(threshold, recall, hashes)
    passthrough = F.struct(*columns_except(documents, *_OUTPUT_COLUMNS)).alias("row")
    rows = documents.select(document_key().alias("document"), "text", passthrough)
    texts = rows.drop("row")

    def materialize_by_document(
        name: str, find_passages: Callable[[], DataFrame]
    ) -> DataFrame:
        def aggregate_passages() -> DataFrame:
            passages = find_passages()
            entries = F.collect_list(F.struct(*columns_except(passages, "document")))
            return passages.groupBy("document").agg(F.sort_array(entries).alias(name))

        return materialize_steps(spark, aggregate_passages, name).hint("shuffle_hash")

    runs = materialize_by_document(
        "runs",
        lambda: _find_repeated_runs(texts, index, shingle_words, threshold, min_words),
    )
    anchors = materialize_steps(
        spark, lambda: find_repeated_anchors(texts, min_words), "anchors"
    )
    anchored_texts = texts.join(
        anchors.hint("shuffle_hash"), "document"
    ).dropDuplicates(["document"])
    embedded_passages = materialize_by_document(
        "pasted", lambda: find_embedded_passages(anchored_texts, min_words)
    )

    retained_segments_sql = """zip_with(
        array(0L) || cuts.end,
        cuts.start || array(length(text)),
        (low, high) -> substr(text, int(low) + 1, int(high - low)))"""
    word_count_sql = r"regexp_count(substr(text, int(cut.start) + 1, int(cut.end - cut.start)), r'\S+')"
    return (
        rows.join(runs, "document", "left")
        .join(embedded_passages, "document", "left")
        .select("row", "text", _merge_removal_spans().alias("cuts"))
        .selectExpr(
            "row",
            f"IF(size(cuts) = 0, text, array_join({retained_segments_sql}, '')) AS text",
            f"aggregate(cuts, 0L, (sum, cut) -> sum + {word_count_sql}) AS removed_words",
            "size(cuts) AS removed_passages",
            "array_distinct(flatten(cuts.kept_in)) AS kept_in",
        )
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def run_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and remove duplicate passages, keeping the first occurrence of each."""
    return remove_repeated_passages(read_documents(spark, data_dir))


def _find_repeated_runs(
    texts: DataFrame,
    index: MinHashBandIndex,
    shingle_words: int,
    threshold: float,
    min_words: int,
) -> DataFrame:
    """Find long runs of duplicate paragraphs per ``document``, spanning ``first`` to ``last``."""
    paragraphs = texts.select(
        "document", F.posexplode(_split_paragraphs()).alias("place", "text")
    )
    keyed_paragraphs = paragraphs.select(
        F.struct("document", "place").alias("key"), "text"
    )
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy("document").orderBy("place")
    )
    return (
        group_similar(keyed_paragraphs, index, shingle_words, threshold)
        .filter("key <> first")
        .selectExpr("key.*", "n_words", "first.document.doc_id AS kept_doc_id")
        .distinct()
        .withColumn("run", run_id)
        .groupBy("document", "run")
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.sum("n_words").alias("words"),
            F.max_by("kept_doc_id", F.struct("n_words", "place")).alias("kept_doc_id"),
        )
        .filter(F.col("words") >= min_words)
        .drop("run")
    )


def _merge_removal_spans() -> Column:
    """Merge a text's ``runs`` and ``pasted`` passages into sorted, non-overlapping spans."""

    def make_span(start: Column, end: Column, kept_in: Column) -> Column:
        start, end = start.cast("long"), end.cast("long")
        return F.struct(
            start.alias("start"), end.alias("end"), kept_in.alias("kept_in")
        )

    def runs_to_spans(paragraphs: Column) -> Column:
        def run_to_span(run: Column) -> Column:
            prefixes = (
                F.slice(paragraphs, 1, count)
                for count in (run["first"], run["last"] + 1)
            )
            start, end = (F.length(F.array_join(prefix, "")) for prefix in prefixes)
            return make_span(start, end, F.array(run["kept_doc_id"]))

        return F.transform("runs", run_to_span)

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        end = F.greatest(last["end"], span["end"])
        kept_in = F.concat(last.kept_in, span.kept_in)
        merged = F.array_append(
            F.slice(acc, 1, F.size(acc) - 1), make_span(last.start, end, kept_in)
        )
        return (
            F.when(span["end"] <= last["end"], acc)
            .when(span["start"] < last["end"], merged)
            .otherwise(F.array_append(acc, span))
        )

    def preserve_newline(span: Column) -> Column:
        """Exclude the trailing newline from a span that starts mid-line."""
        prev_char, last_char = (
            F.substr("text", span[field].cast("int"), F.lit(1))
            for field in ("start", "end")
        )
        keep_newline = (span["start"] > 0) & (prev_char != "\n") & (last_char == "\n")
        return span.withField("end", span["end"] - keep_newline.cast("long"))

    def compare_spans(a: Column, b: Column) -> Column:
        return (
            2 * F.signum(a["start"] - b["start"]) + F.signum(b["end"] - a["end"])
        ).cast("int")

    # Wrap the paragraphs in a single-element array so the text is split once, not once per run.
    run_spans = F.when(
        F.isnotnull("runs"), F.transform(F.array(_split_paragraphs()), runs_to_spans)[0]
    )
    embedded_spans = F.transform(
        "pasted",
        lambda passage: make_span(
            passage.start, passage.end, F.array(passage.kept_doc_id)
        ),
    )
    spans = F.flatten(F.array_compact(F.array(run_spans, embedded_spans)))
    empty_array = F.slice(spans, 1, 0)
    return F.transform(
        F.aggregate(F.array_sort(spans, compare_spans), empty_array, merge_span),
        preserve_newline,
    )


def _split_paragraphs() -> Column:
    """Split ``text`` losslessly into paragraphs, each with at most one non-blank line."""
    return F.regexp_extract_all("text", F.lit(_PARAGRAPH_PATTERN), 0)
