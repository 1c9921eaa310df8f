"""Detect passages duplicated verbatim inside otherwise different paragraphs.

Paragraph-level similarity cannot find these duplicates. Instead, each sliding window of words gets
an anchor: the minimum hash of its shorter n-grams. Adjacent windows usually share an anchor, so a
corpus has few of them (Schleimer et al., "Winnowing", SIGMOD 2003). Identical windows have the same
anchor, so only windows with a repeated anchor need to be compared.

The windows around one occurrence of an anchor form a span. Among identical spans, only the earliest
can contain a window's first occurrence, so only its windows are compared, and just the first one if
all of the anchor's spans are identical. Later spans are complete duplicates. Consecutive duplicate
spans, as in a long copied passage, share one window lookup to locate the retained occurrence.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.batches import Texts, annotate, concat_ranges
from playmart.llm.words import (
    TokenizedTexts,
    rolling_hashes,
    sliding_minimum,
    split_on_whitespace,
)
from playmart.operators.skew import salted_join
from playmart.session import materialize


def find_repeated_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each document's ``anchors`` that occur more than once in ``(document, text)`` rows.

    ``leading`` lists the anchors where the document has a span found in no earlier document.
    ``varied`` lists the leading anchors whose spans are not all identical.
    """

    def extract_spans(batch: Texts) -> tuple:
        words, window_starts, hashes, anchors, is_span_start = _compute_windows(
            batch, window_size
        )
        span_starts = np.flatnonzero(is_span_start)
        fields = [anchors[span_starts], np.add.reduceat(hashes, span_starts)]
        spans = pa.StructArray.from_arrays(fields, ["bucket", "content"])
        return (
            pa.ListArray.from_arrays(
                np.searchsorted(window_starts[span_starts], words.bounds), spans
            ),
        )

    schema = "spans array<struct<bucket:long, content:long>>"
    anchored_df = annotate(texts, schema, extract_spans, "text").drop("text")
    spans_df = materialize(anchored_df, "anchors").select("document", F.inline("spans"))
    repeated_anchors_df = (
        spans_df.groupBy("bucket")
        .agg(
            F.count("*").alias("size"), F.expr("min(content) < max(content) AS varies")
        )
        .filter("size > 1")
    )
    postings_df = salted_join(
        spans_df,
        materialize(repeated_anchors_df.drop("size"), "shared-anchors"),
        "bucket",
    )
    postings_df = materialize(postings_df, "shared-spans")
    first_occurrences_df = postings_df.groupBy("bucket", "content", "varies").agg(
        F.min("document").alias("first")
    )
    leading_anchors_df = first_occurrences_df.groupBy(
        F.col("first").alias("document")
    ).agg(
        F.collect_set("bucket").alias("leading"),
        F.collect_set(F.when(F.col("varies"), F.col("bucket"))).alias("varied"),
    )
    document_anchors_df = postings_df.groupBy("document").agg(
        F.collect_set("bucket").alias("anchors")
    )
    return document_anchors_df.join(leading_anchors_df, "document", "left")


def find_embedded_passages(anchored_df: DataFrame, window_size: int) -> DataFrame:
    """Find passages whose windows all occur earlier, in texts joined to ``find_repeated_anchors``.

    Output columns: ``document``, ``start``, ``end``, ``words``, and ``kept_doc_id``, the document
    that retains the start of the passage.
    """

    def extract_candidate_windows(batch: Texts, *lists: Texts) -> tuple:
        words, window_starts, hashes, anchors, is_span_start = _compute_windows(
            batch, window_size
        )
        span_starts = np.flatnonzero(is_span_start)
        text_indices = (
            np.searchsorted(words.bounds, window_starts[span_starts], "right") - 1
        )
        is_shared, is_leading, is_varied = (
            _is_anchor_listed(text_indices, anchors[span_starts], column)
            for column in lists
        )
        span_keys = zip(
            text_indices.tolist(), np.add.reduceat(hashes, span_starts).tolist()
        )
        first_seen = {}
        is_first = np.array(
            [first_seen.setdefault(key, i) == i for i, key in enumerate(span_keys)],
            bool,
        )
        is_leading = is_leading & is_first
        is_varied = is_varied & is_first
        is_duplicate = is_shared & ~is_leading
        is_continuation = np.zeros(len(span_starts), bool)
        is_continuation[1:] = (
            is_duplicate[1:]
            & is_duplicate[:-1]
            & (text_indices[1:] == text_indices[:-1])
        )
        span_starts, is_shared, is_varied = (
            span_starts[~is_continuation],
            is_shared[~is_continuation],
            is_varied[~is_continuation],
        )
        span_sizes = np.diff(span_starts, append=len(is_span_start))
        candidate_counts = np.where(is_varied, span_sizes, is_shared)
        candidate_indices = concat_ranges(span_starts, candidate_counts)
        # ``extra_counts`` (the ``more`` field) counts the additional windows a candidate represents.
        window_starts = window_starts[candidate_indices]
        extra_counts = np.repeat(span_sizes - candidate_counts, candidate_counts)
        last_word_indices = window_starts + extra_counts + window_size - 1
        end_offsets = (
            words.starts[last_word_indices]
            + np.diff(words.offsets)[words.codes[last_word_indices]]
        )
        fields = [
            hashes[candidate_indices],
            window_starts,
            extra_counts,
            words.starts[window_starts],
            end_offsets,
        ]
        candidates = pa.StructArray.from_arrays(
            fields, ["bucket", "place", "more", "start", "end"]
        )
        return (
            pa.ListArray.from_arrays(
                np.searchsorted(window_starts, words.bounds), candidates
            ),
        )

    schema = "windows array<struct<bucket:long, place:long, more:long, start:long, end:long>>"
    json_columns = {name: F.to_json(name) for name in ("anchors", "leading", "varied")}
    windows_df = annotate(
        anchored_df.withColumns(json_columns),
        schema,
        extract_candidate_windows,
        "text",
        *json_columns,
    )
    windows_df = materialize(
        windows_df.select("document", F.inline("windows")), "windows"
    )
    first_occurrences_df = (
        windows_df.groupBy("bucket")
        .agg(
            F.min(F.struct("document", "start")).alias("first"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )

    window_spec = Window.partitionBy("document").orderBy("place")
    last_window_start = F.col("place") + F.col("more")
    is_passage_start = F.coalesce(
        F.col("place") - F.lag(last_window_start).over(window_spec) > window_size,
        F.lit(True),
    )
    return (
        salted_join(windows_df, first_occurrences_df, "bucket")
        .filter("struct(document, start) > first")
        .withColumn("stretch", F.count_if(is_passage_start).over(window_spec))
        .groupBy("document", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(last_window_start) - F.min("place") + window_size).alias("words"),
            F.min_by("first.document.doc_id", "place").alias("kept_doc_id"),
        )
        .drop("stretch")
    )


def _is_anchor_listed(
    text_indices: np.ndarray, anchors: np.ndarray, lists: Texts
) -> np.ndarray:
    """Return a mask of the anchors that appear in their text's JSON anchor list."""
    anchor_sets = [set(json.loads(anchors_json or "[]")) for anchors_json in lists]
    pairs = zip(text_indices.tolist(), anchors.tolist())
    return np.array(
        [anchor in anchor_sets[text_index] for text_index, anchor in pairs], bool
    )


def _runs_per_window(window_size: int) -> int:
    return window_size - window_size // 3


def _compute_windows(
    texts: Texts, window_size: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the words and each window's first word index, hash, anchor and span-start flag."""
    words = split_on_whitespace(texts)
    ngrams_per_window = _runs_per_window(window_size)
    word_hashes = np.pad(words.spelling_hashes()[words.codes], (0, window_size))
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    ngram_hashes = rolling_hashes(word_hashes, window_size - ngrams_per_window + 1)
    anchors = sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
    # A span also ends when its anchor leaves the window, so a span never has duplicate windows.
    is_span_start = np.isin(window_starts, words.bounds)
    is_span_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[window_starts] == anchors
    )[:-1]
    return (
        words,
        window_starts,
        rolling_hashes(word_hashes, window_size)[window_starts],
        anchors,
        is_span_start,
    )
