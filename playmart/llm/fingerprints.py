"""Similarity digests that store a text's statistically improbable features in Bloom filters.

Each byte window is ranked by how rare its entropy is in the corpus. A window is selected as a
feature if it is the rarest in enough of the neighbourhoods containing it, so a passage yields the
same features regardless of its offset. Similarity measures how far the bit overlap between two
digests exceeds chance (Roussev, "Data Fingerprinting with Similarity Digests", 2010).
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from playmart.llm.batches import (
    Texts,
    annotate,
    sizes_to_offsets,
    concat_ranges,
    aggregate_partitions,
)
from playmart.llm.corpus import read_documents
from playmart.llm.words import mix64, sliding_minimum

_WINDOW_BYTES = 32
_ENTROPY_CLASSES = 1001
# Windows below this entropy class are runs of a few characters: rare, but uninformative.
_MIN_ENTROPY = 300
# A feature must be the rarest window in at least this many runs of _WINDOW_BYTES adjacent windows.
_POPULARITY_THRESHOLD = 8
_FILTER_BITS = 2048
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
# An overlap is significant if it exceeds chance by more than this many standard deviations.
_SIGNIFICANCE = 4


def fit_entropy_ranks(documents: DataFrame) -> np.ndarray:
    """Rank entropy classes by their frequency across all windows in the corpus, rarest first."""

    def count_entropies(batches: Iterator[list[Texts]]) -> Iterator[tuple]:
        counts = np.zeros(_ENTROPY_CLASSES, np.int64)
        for (texts,) in batches:
            data, starts, window_counts = _concat_padded_texts(texts)
            entropies = compute_window_entropies(data)[
                concat_ranges(starts, window_counts)
            ]
            counts += np.bincount(entropies, minlength=_ENTROPY_CLASSES)
        yield np.arange(_ENTROPY_CLASSES), counts

    counts = np.zeros(_ENTROPY_CLASSES)
    totals_df = (
        aggregate_partitions(documents, "entropy long, n long", count_entropies, "text")
        .groupBy("entropy")
        .sum("n")
    )
    for entropy, count in totals_df.collect():
        counts[entropy] = count
    counts[:_MIN_ENTROPY] = np.inf
    return counts.argsort(kind="stable").argsort()


def fingerprint(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Add ``fingerprint``, the Base64-encoded Bloom filters of ``text`` (about 256 bytes per 4 kB).

    Given the same ``ranks``, identical texts have identical fingerprints. A text shorter than one
    window, including null or empty text, is treated as a single feature.
    """
    return annotate(
        documents,
        "fingerprint string",
        lambda texts: [_encode_base64(compute_digests(texts, ranks))],
        "text",
    )


def compare_texts(
    rows: DataFrame, other_columns: Sequence[str], ranks: np.ndarray
) -> DataFrame:
    """Fingerprint ``text`` and compare it with each of ``other_columns`` in a single pass.

    Adds ``fingerprint``, ``<other>_fingerprint``, and their ``likeness`` score as ``near_<other>``.
    """

    def compare_batch(texts: Texts, *other_texts: Texts) -> list:
        digests = compute_digests(texts, ranks)
        columns = [_encode_base64(digests)]
        for other_digests in (compute_digests(column, ranks) for column in other_texts):
            columns += [
                _encode_base64(other_digests),
                list(map(likeness, digests, other_digests)),
            ]
        return columns

    extra_fields = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in other_columns
    )
    return annotate(
        rows, f"fingerprint string{extra_fields}", compare_batch, "text", *other_columns
    )


def compare_fingerprints(rows: DataFrame, one: str, other: str) -> DataFrame:
    """Add a ``likeness`` score for two stored fingerprint columns computed with the same ranks.

    The source text is not required, so two crawls can be joined on id to measure how much each page
    changed. The score is null if either fingerprint is missing, e.g. after an outer join.
    """

    def compare_pair(*fingerprints: str) -> float | None:
        return (
            likeness(*map(base64.b64decode, fingerprints))
            if all(fingerprints)
            else None
        )

    return annotate(
        rows,
        "likeness double",
        lambda *columns: [[*map(compare_pair, *columns)]],
        one,
        other,
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of every document in the corpus."""
    documents = read_documents(spark, data_dir)
    return fingerprint(documents, fit_entropy_ranks(documents)).drop("text")


def compute_digests(texts: Texts, ranks: np.ndarray) -> list[bytes]:
    """Build a sequence of Bloom filters for each text, deduplicating features within the text."""
    data, starts, window_counts = _concat_padded_texts(texts)
    positions = _select_features(
        ranks[compute_window_entropies(data)], starts, window_counts
    )
    hashes = np.zeros(len(positions), np.uint64)
    for chunk in sliding_window_view(data, _WINDOW_BYTES)[positions].view("<u8").T:
        hashes = mix64(hashes + chunk + 1)
    text_indices = np.searchsorted(starts, positions, "right") - 1
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    feature_counts = np.bincount(text_indices[unique_indices])

    filter_offsets = sizes_to_offsets(-(-feature_counts // _FEATURES_PER_FILTER))
    filter_indices = (
        concat_ranges(filter_offsets[:-1] * _FEATURES_PER_FILTER, feature_counts)
        // _FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    packed = np.packbits(bits, axis=1)
    return [packed[start:end].tobytes() for start, end in pairwise(filter_offsets)]


def likeness(one: bytes, other: bytes) -> float:
    """Return the containment, from 0 to 1, of the digest with fewer set bits in the other.

    Each filter's overlap is normalised between chance (0) and a full match (1). Its features may
    span two consecutive filters of the other digest, so it is scored by the highest sum of two
    adjacent overlaps.
    """
    if one == other:
        return 1.0
    digests = [
        np.frombuffer(data, (np.uint64, _FILTER_BITS // 64)) for data in (one, other)
    ]
    digests_with_counts = [
        (digest, np.bitwise_count(digest).sum(axis=1, dtype=float))
        for digest in digests
    ]
    (small_digest, small_bit_counts), (large_digest, large_bit_counts) = sorted(
        digests_with_counts, key=lambda pair: (pair[1].sum(), pair[0].tobytes())
    )
    density = large_bit_counts / _FILTER_BITS
    matched_bits = 0.0
    for bloom_filter, bit_count in zip(small_digest, small_bit_counts):
        excess_overlap = (
            np.bitwise_count(large_digest & bloom_filter).sum(axis=1)
            - bit_count * density
        )
        is_significant = excess_overlap > _SIGNIFICANCE * np.sqrt(
            bit_count * density * (1 - density)
        )
        overlaps = np.append(is_significant * excess_overlap / (1 - density), 0)
        matched_bits += min(bit_count, (overlaps[:-1] + overlaps[1:]).max())
    return float(matched_bits / small_bit_counts.sum())


def compute_window_entropies(data: np.ndarray) -> np.ndarray:
    """Return the window entropy (0 to 1000) at each offset. The first window must be all zeros.

    Sliding by one byte changes two counts, so the sum of ``count * log(count)`` is a running total.
    Integer arithmetic avoids rounding drift, so the result does not depend on preceding bytes.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, _WINDOW_BYTES):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    counts = np.arange(_WINDOW_BYTES + 1)
    terms = np.rint(1024 * counts * np.log2(np.maximum(counts, 1))).astype(np.int32)
    term_deltas = np.diff(terms)
    entropy_deltas = term_deltas.take(
        matches_after[:-_WINDOW_BYTES]
    ) - term_deltas.take(matches_before[_WINDOW_BYTES:])
    entropies = np.zeros(len(entropy_deltas) + 1, np.int32)
    np.cumsum(entropy_deltas, out=entropies[1:])
    return entropies * (_ENTROPY_CLASSES - 1) // terms[-1]


def _concat_padded_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, zero-padded bytes and each text's start offset and window count."""
    padding = bytes(_WINDOW_BYTES)
    encoded = [text.encode().ljust(_WINDOW_BYTES, b"\0") for text in texts]
    sizes = np.array([len(text) for text in encoded])
    data = np.frombuffer(padding.join([b"", *encoded, b""]), np.uint8)
    return (
        data,
        sizes_to_offsets(sizes + _WINDOW_BYTES)[:-1] + _WINDOW_BYTES,
        sizes - _WINDOW_BYTES + 1,
    )


def _select_features(
    ranks: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Return the offsets of windows meeting the popularity threshold. Ties go to the leftmost."""
    positions = concat_ranges(starts, window_counts)
    sentinel = _ENTROPY_CLASSES << 40
    rank_keys = np.full(len(ranks), sentinel)
    rank_keys[positions] = ranks[positions] << 40 | positions
    rank_keys = sliding_minimum(rank_keys, _WINDOW_BYTES)
    run_bounds = np.flatnonzero(np.diff(rank_keys, prepend=-1, append=-1) != 0)
    selected_keys = rank_keys[
        run_bounds[:-1][np.diff(run_bounds) >= _POPULARITY_THRESHOLD]
    ]
    return selected_keys[selected_keys != sentinel] % 2**40


def _encode_base64(digests: list[bytes]) -> list[str]:
    return [base64.b64encode(digest).decode() for digest in digests]
