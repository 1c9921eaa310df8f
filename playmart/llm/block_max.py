"""Exact nearest-neighbour search over sparse unit vectors, using a block-max inverted index.

Most postings are "light": low weights of common terms. A search accumulates scores from the other,
"heavy" postings, and the norm of a vector's light postings bounds their contribution to its cosine
similarity. Vectors are partitioned into blocks, and blocks whose maximum score cannot reach the
top k are pruned (following Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max
Indexes", SIGIR 2011). While too many candidates remain, the light postings of the query's
highest-weighted terms are accumulated as well.

Posting lists store quantised weights: four bytes per heavy posting and two per light posting. The
bounds account for quantisation error, and candidates are rescored from the original vectors.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa

from playmart.llm.batches import sizes_to_offsets, concat_ranges

# A sparse vector: distinct term IDs and their positive weights.
Vector = tuple[np.ndarray, np.ndarray]

_BLOCK_SIZE = 32
_QUERY_BATCH_SIZE = 64
_VECTOR_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 512
_SUMS_AT_ONCE = 2**19
# Roughly how many postings fit in the CPU cache alongside the score accumulators.
_POSTINGS_AT_ONCE = 2**16
# The light-posting thresholds affect only performance, not results.
_LIGHT_WEIGHT = 0.03
_LIGHT_NORM = 0.08
_COMMON_TERM_FRACTION = 0.008
_PROBE_SAMPLE_SIZE = 4096
# Defer query terms below this weight if their combined norm is below this limit (performance only).
_TAIL_WEIGHT = 0.002
_TAIL_NORM = 0.015
# Defer tail terms only if that skips more than this fraction of the query's heavy postings.
_TAIL_FRACTION = 0.8
# A non-common term is frequent (_FAMILIAR) if at least this many sampled vectors contain it. Each
# vector's lowest-weight postings of frequent terms are left unindexed, up to this norm.
_FREQUENT_TERM_DOC_FREQ = 4
_UNINDEXED_NORM = 0.002
_RARE, _FAMILIAR = -1, -2
# Heavy postings are fetched in bundles of this size. Entries from adjacent lists get zero weight.
_BUNDLE_SIZE = 8
# Rescoring this many candidates per neighbour is cheaper than scanning the light postings.
_FEW = 16
# Minimum number of block groups whose maxima determine the top-k score threshold.
_NUM_GROUPS = 256
# A light posting packs its vector's offset within a segment and its quantisation level.
_SEGMENT_SIZE = 2**9
_NUM_QUANTISATION_LEVELS = 2**7
_QUANTISATION_RATIO = 1.06
_QUANTISATION_LEVELS = (
    _LIGHT_WEIGHT / _QUANTISATION_RATIO ** (np.arange(_NUM_QUANTISATION_LEVELS) + 0.5)
).astype(np.float32)
# Light postings below this weight are not indexed, so the bounds assume any vector may have them.
_MIN_QUANTISED_WEIGHT = float(_QUANTISATION_LEVELS[-1])


class VectorStore(Protocol):
    """Vectors addressed by sequential ID, independent of storage format."""

    def __len__(self) -> int: ...

    def parts(self, vector_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the postings of the given vectors, split into the same parts on every call.

        Each part holds the posting count per vector, the concatenated terms, and a weight lookup
        function that maps ascending posting indices to float32 weights.
        """


class BlockMaxIndex:
    def __init__(self, vectors: VectorStore | Sequence[Vector], terms: int):
        """Build the index. Search is fastest if each vector's terms are ordered common to rare."""
        self._vectors = (
            _ListVectorStore(vectors) if isinstance(vectors, Sequence) else vectors
        )
        self._owner_mask = 2 ** len(vectors).bit_length() - 1
        self._query_places = np.zeros(terms, np.int32)
        self._rows = self._probe_terms(terms)
        # Each column is a block. Padding slots have a NaN norm, so they never become candidates.
        self._norms = np.full(
            (_BLOCK_SIZE, -(-len(vectors) // _BLOCK_SIZE)),
            np.nan,
            np.float32,
            order="F",
        )
        # Return freed memory to the OS before the next build step allocates more.
        release_memory = pa.system_memory_pool().release_unused
        release_memory()
        heavy_layout = self._file_light(terms)
        release_memory()
        self._file_heavy(*heavy_layout)
        release_memory()
        self._greatest_norms = np.fmax.reduce(self._norms)

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and cosines of the top ``k`` vectors sharing a term, breaking ties by ID."""
        return next(self.nearest_each([query], k))

    def nearest_each(
        self, queries: Sequence[Vector], k: int, prior_scores: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield the ``nearest`` result for each query. Batching is faster than separate calls.

        ``prior_scores`` has one row per query of cosines found by other searches. A vector may be
        omitted if it falls outside the top ``k`` once those scores are included.
        """
        prior_scores = (
            np.zeros((len(queries), 0)) if prior_scores is None else prior_scores
        )
        for batch, batch_priors in zip(
            *(_iter_chunks(rows, _QUERY_BATCH_SIZE) for rows in (queries, prior_scores))
        ):
            candidates = list(self._narrow_down(batch, k, batch_priors))
            sizes = list(map(len, candidates))
            vector_ids = np.concatenate(candidates)
            query_ids = np.arange(len(batch)).repeat(sizes)
            cosines = self._cosines(batch, query_ids, vector_ids)
            order = np.lexsort([vector_ids, -cosines, query_ids])
            result_counts = np.minimum(
                np.bincount(query_ids[cosines > 0], minlength=len(batch)), k
            )
            for start, count in zip(
                sizes_to_offsets(sizes).tolist(), result_counts.tolist()
            ):
                top_k = order[start : start + count]
                yield vector_ids[top_k], cosines[top_k]

    def _probe_terms(self, terms: int) -> np.ndarray:
        """Map common terms to light-posting rows, others to a class. Terms past the end are rare."""
        num_vectors = len(self._vectors)
        doc_freqs = np.zeros(terms + 1, np.int64)
        sample_ids = np.arange(0, num_vectors, num_vectors // _PROBE_SAMPLE_SIZE + 1)
        for vector_ids in _iter_chunks(sample_ids, _VECTOR_BATCH_SIZE):
            for _, part_terms, _ in self._vectors.parts(vector_ids):
                np.add.at(doc_freqs, part_terms, 1)
        rows = np.where(doc_freqs >= _FREQUENT_TERM_DOC_FREQ, _FAMILIAR, _RARE)
        common_terms = np.flatnonzero(
            doc_freqs > max(len(sample_ids) * _COMMON_TERM_FRACTION, 1)
        )
        rows[common_terms] = np.arange(len(common_terms))
        return rows[: np.flatnonzero(rows != _RARE).max(initial=0) + 2].astype(np.int32)

    def _file_light(self, num_terms: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Index the light postings. Return heavy-posting bitmaps per part and counts per term."""
        segments = list(_iter_chunks(np.arange(len(self._vectors))))
        num_common = np.count_nonzero(self._rows >= 0)
        self._light_bounds, self._unlisted = (
            np.zeros((num_common + 1, len(segments)), np.int32),
            0.0,
        )
        light_buffer = bytearray()
        heavy_bitmaps = []
        heavy_counts = np.zeros(num_terms, np.int32)
        num_postings = 0
        for segment, vector_ids in enumerate(segments):
            parts = list(self._vectors.parts(vector_ids))
            min_sq_weights = _UNINDEXED_NORM**2 / np.maximum(
                sum(lengths for lengths, _, _ in parts), 1
            )
            light_sq_norms, unindexed_sq_norms = np.zeros((2, len(vector_ids)))
            light_postings = [(np.empty(0, np.int32), np.empty(0, np.uint16))]
            for lengths, terms, get_weights in parts:
                weights = get_weights(np.arange(len(terms)))
                rows = self._rows.take(terms, mode="clip")
                light_indices, counts = _find_set_flags(
                    (rows >= 0) & (weights < _LIGHT_WEIGHT), lengths
                )
                light_indices, counts = _select_within_norm_budget(
                    light_indices, counts, weights, light_sq_norms
                )
                light_postings.append(
                    _select_light_postings(
                        rows.take(light_indices), weights.take(light_indices), counts
                    )
                )

                min_weights = np.sqrt(min_sq_weights).astype(np.float32).repeat(lengths)
                unindexed, counts = _find_set_flags(
                    (rows == _FAMILIAR) & (weights < min_weights), lengths
                )
                unindexed_sq_norms += _sum_runs(
                    np.square(weights[unindexed], dtype=float), counts
                )
                is_heavy = np.ones(len(terms), bool)
                is_heavy[light_indices] = is_heavy[unindexed] = False
                heavy_bitmaps.append(np.packbits(is_heavy))
                np.add.at(heavy_counts, terms[is_heavy], np.int32(1))
                num_postings += len(terms)
            self._norms.flat[vector_ids] = np.sqrt(light_sq_norms)
            self._unlisted = max(self._unlisted, math.sqrt(unindexed_sq_norms.max()))

            rows, entries = map(np.concatenate, zip(*light_postings))
            rows = rows.astype(np.min_scalar_type(num_common))
            bounds = sizes_to_offsets(np.bincount(rows, minlength=num_common))
            self._light_bounds[:, segment] = len(light_buffer) // 2 + bounds
            light_buffer += entries.take(np.argsort(rows, kind="stable")).tobytes()
        self._light = np.frombuffer(light_buffer, np.uint16)
        self._light_sizes = np.diff(self._light_bounds.sum(axis=1))
        self._mean_size = (num_postings + 1) / (len(self._vectors) + 1)
        return heavy_bitmaps, heavy_counts

    def _file_heavy(
        self, heavy_bitmaps: list[np.ndarray], heavy_counts: np.ndarray
    ) -> None:
        """Index the heavy postings, packing each vector ID into the low bits of its weight."""
        # Each list's end offset is a write cursor that advances from the start of the list.
        bounds = np.pad(np.cumsum(heavy_counts, dtype=np.int32), (2, 0))
        self._heavy_bounds, ends = bounds[:-1], bounds[1:]
        self._bundles = np.zeros(
            (bounds[-1] // _BUNDLE_SIZE + 1, _BUNDLE_SIZE), np.int32
        )
        entries = self._bundles.reshape(-1)
        segments = _iter_chunks(np.arange(len(self._vectors)))
        parts = (
            (vector_ids, *part)
            for vector_ids in segments
            for part in self._vectors.parts(vector_ids)
        )
        for (vector_ids, lengths, terms, get_weights), bitmap in zip(
            parts, heavy_bitmaps, strict=True
        ):
            heavy_indices, counts = _find_set_flags(
                np.unpackbits(bitmap).view(bool), lengths
            )
            packed = get_weights(heavy_indices).view(
                np.int32
            ) & ~self._owner_mask | vector_ids.repeat(counts)
            keys = np.sort(terms.take(heavy_indices) << 32 | packed)
            terms = keys >> 32
            run_starts = np.flatnonzero(np.diff(terms, prepend=-1) != 0)
            terms, run_lengths = terms.take(run_starts), np.diff(
                run_starts, append=len(terms)
            )
            starts = ends.take(terms)
            entries[concat_ranges(starts, run_lengths)], ends[terms] = (
                keys.astype(np.int32),
                starts + run_lengths,
            )

    def _narrow_down(
        self, queries: Sequence[Vector], k: int, prior_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's candidate vector IDs, a superset of its ``k`` nearest neighbours."""
        terms, weights = map(np.concatenate, zip(*queries))
        sizes = np.array([len(query_terms) for query_terms, _ in queries])
        bounds = sizes_to_offsets(sizes)
        starts = self._heavy_bounds.take(terms)
        lengths = self._heavy_bounds[1:].take(terms) - starts
        # A few dominant terms are often enough to select candidates, so defer the tail terms.
        sq_weights = weights**2
        is_tail = weights < _TAIL_WEIGHT
        tail_norms = np.sqrt(_sum_runs(sq_weights * is_tail, sizes))
        worth_deferring = _sum_runs(
            lengths * is_tail, sizes
        ) > _TAIL_FRACTION * _sum_runs(lengths, sizes)
        tail_norms[(tail_norms >= _TAIL_NORM) | ~worth_deferring] = 0
        is_tail &= (tail_norms > 0).repeat(sizes)

        weights, rows = weights.astype(np.float32), self._rows.take(terms, mode="clip")
        query_norms = np.sqrt(_sum_runs(sq_weights * ((rows >= 0) & ~is_tail), sizes))
        max_residuals = self._unlisted * np.sqrt(
            _sum_runs(sq_weights * (rows == _FAMILIAR), sizes)
        )
        # Multiplicative error bound on a score, from weight quantisation and summation round-off.
        errors = (1 + (self._owner_mask + 1) * 2.0**-23) * (1 + (sizes + 64) * 2.0**-22)

        def get_posting_lists(indices: np.ndarray) -> _WeightedPostingLists:
            selected = (values.take(indices) for values in (starts, lengths, weights))
            return _WeightedPostingLists(self._bundles, self._owner_mask, *selected)

        (scan_indices,) = ((lengths > 0) & ~is_tail).nonzero()
        for query_ids, scores, block_maxima in self._add_up(
            get_posting_lists(scan_indices), scan_indices.searchsorted(bounds).tolist()
        ):
            slack = (
                query_norms[query_ids],
                max_residuals[query_ids] + tail_norms[query_ids],
                errors[query_ids],
            )
            candidates = self._contenders(
                scores, block_maxima, *slack, k, prior_scores[query_ids], most=_FEW * k
            )
            for query_id, query_scores, vector_ids in zip(
                query_ids, scores, candidates
            ):
                if vector_ids is None:
                    query_scores, (start, end) = (
                        query_scores.reshape(-1),
                        bounds[query_id : query_id + 2],
                    )
                    if tail_norms[query_id]:
                        tail_indices = start + np.flatnonzero(is_tail[start:end])
                        get_posting_lists(tail_indices).add_to(
                            query_scores, 0, len(tail_indices)
                        )
                    max_residual = max_residuals[query_id]
                    error = errors[query_id]
                    query_priors = prior_scores[query_id]
                    vector_ids = self._look_closer(
                        query_scores,
                        rows[start:end],
                        weights[start:end],
                        max_residual,
                        error,
                        k,
                        query_priors,
                    )
                yield vector_ids

    def _add_up(
        self, lists: _WeightedPostingLists, bounds: list[int]
    ) -> Iterator[tuple]:
        """Yield query IDs, scores and block maxima in batches. Each batch overwrites the buffers."""
        num_queries = len(bounds) - 1
        batch_size = min(_SUMS_AT_ONCE // (self._norms.size + 1) + 1, num_queries)
        scores = np.empty((batch_size, *self._norms.shape), np.float32)
        flat_scores = scores.reshape(batch_size, self._norms.size)
        block_maxima = np.empty_like(scores[:, 0])
        for query_ids in _iter_chunks(np.arange(num_queries), batch_size):
            for i, query_id in enumerate(query_ids.tolist()):
                flat_scores[i] = 0
                lists.add_to(flat_scores[i], bounds[query_id], bounds[query_id + 1])
                np.maximum.reduce(scores[i], out=block_maxima[i])
            yield query_ids, scores[: len(query_ids)], block_maxima[: len(query_ids)]

    def _look_closer(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        max_residual: float,
        error: float,
        k: int,
        prior_scores: np.ndarray,
    ) -> np.ndarray:
        """Prune candidates by adding light postings while that is cheaper than exact rescoring."""

        def find_candidates(
            query_norm: float, max_residual: float, error: float, most: float
        ) -> np.ndarray | None:
            blocks = scores.reshape(1, *self._norms.shape)
            slack = np.array([[query_norm], [max_residual], [error]])
            return self._contenders(
                blocks, blocks.max(axis=1), *slack, k, prior_scores[None], most
            )[0]

        rows, weights, quantised_error = (
            rows[rows >= 0],
            weights[rows >= 0],
            error * _QUANTISATION_RATIO**0.5,
        )
        costs = (
            self._light_sizes[rows] + self._light_bounds.shape[1]
        ) / self._mean_size
        order = np.argsort(-(weights**2) / costs)
        while len(order):
            gains = np.cumsum(np.square(weights[order], dtype=float))
            count = gains.searchsorted(0.6 * gains[-1]) + 1
            batch, order = order[:count], order[count:]
            vector_ids = find_candidates(
                math.sqrt(gains[-1]), max_residual, error, _FEW * k + costs[batch].sum()
            )
            if vector_ids is not None:
                return vector_ids
            self._add_light(scores, rows[batch], weights[batch])
            max_residual, error = (
                max_residual + _MIN_QUANTISED_WEIGHT * float(weights[batch].sum()),
                quantised_error,
            )
        return find_candidates(0, max_residual, error, math.inf)

    def _add_light(
        self, scores: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> None:
        for batch_rows, batch_weights in zip(
            _iter_chunks(rows, 16), _iter_chunks(weights, 16)
        ):
            starts = self._light_bounds[batch_rows].ravel()
            ends = self._light_bounds[batch_rows + 1].ravel()
            entries = self._light.take(concat_ranges(starts, ends - starts))
            segment_starts = np.tile(
                np.arange(0, len(self._vectors), _SEGMENT_SIZE), len(batch_rows)
            )
            products = batch_weights.repeat(
                self._light_sizes[batch_rows]
            ) * _QUANTISATION_LEVELS.take(entries // _SEGMENT_SIZE)
            np.add.at(
                scores,
                segment_starts.repeat(ends - starts) + (entries & _SEGMENT_SIZE - 1),
                products,
            )

    def _contenders(
        self,
        scores: np.ndarray,
        block_maxima: np.ndarray,
        query_norms: np.ndarray,
        max_residuals: np.ndarray,
        errors: np.ndarray,
        k: int,
        prior_scores: np.ndarray,
        most: float,
    ) -> list[np.ndarray | None]:
        """Return each query's top-``k`` candidates, or None if there are likely more than ``most``.

        Scores omit the light postings of terms with ``query_norms``, plus up to ``max_residuals``.
        """
        num_queries, num_blocks = block_maxima.shape
        prior_scores = prior_scores * errors[:, None]
        group_size = max(num_blocks // max(_NUM_GROUPS, k * k), 1)
        groups = block_maxima[:, : num_blocks - num_blocks % group_size].reshape(
            num_queries, group_size, num_blocks // group_size
        )
        kth_scores = _kth_largest(groups.max(axis=1), prior_scores, k)
        for query_id in (kth_scores == 0).nonzero()[0]:
            kth_scores[query_id] = _kth_largest(
                scores[query_id][scores[query_id] > 0], prior_scores[query_id], k
            )
        thresholds = (kth_scores / errors**2 - max_residuals).astype(np.float32)[
            :, None
        ]
        query_norms = query_norms.astype(np.float32)[:, None]

        should_scan = block_maxima + query_norms * self._greatest_norms > thresholds
        exceeds_limit = should_scan.sum(axis=1) > 2 * most
        should_scan[exceeds_limit] = False
        query_ids, block_ids = np.divmod(should_scan.ravel().nonzero()[0], num_blocks)
        upper_bounds = (
            scores[query_ids, :, block_ids]
            + query_norms[query_ids] * self._norms.T[block_ids]
        )
        pair_indices, slots = np.divmod(
            (upper_bounds > thresholds[query_ids]).ravel().nonzero()[0], _BLOCK_SIZE
        )
        vector_ids = slots * num_blocks + block_ids.take(pair_indices)
        spans = pairwise(
            query_ids.take(pair_indices)
            .searchsorted(np.arange(num_queries + 1))
            .tolist()
        )
        return [
            None if exceeded or end - start > most else vector_ids[start:end]
            for (start, end), exceeded in zip(spans, exceeds_limit.tolist())
        ]

    def _cosines(
        self, queries: Sequence[Vector], query_ids: np.ndarray, vector_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine similarity of each (query ID, vector ID) pair."""
        cosines = np.zeros(len(vector_ids))
        bounds = 1 + sizes_to_offsets(len(query_terms) for query_terms, _ in queries)
        weights = np.concatenate(
            [[0], *(query_weights for _, query_weights in queries)]
        )
        # A narrower dtype keeps more of the lookup table in the CPU cache.
        lookup = self._query_places.view(
            np.uint16 if len(weights) <= 2**16 else np.int32
        )
        all_indices = np.arange(len(weights), dtype=lookup.dtype)
        bounds = bounds.tolist()
        for batch_start in range(0, len(vector_ids), _PAIR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
            parts = [
                (
                    sizes_to_offsets(sizes),
                    terms,
                    get_weights,
                    np.empty(len(terms), lookup.dtype),
                )
                for sizes, terms, get_weights in self._vectors.parts(vector_ids[batch])
            ]
            start = 0
            ends = {
                query_id: end
                for end, query_id in enumerate(query_ids[batch].tolist(), 1)
            }
            for query_id, end in ends.items():
                query_terms, _ = queries[query_id]
                lookup[query_terms] = all_indices[
                    bounds[query_id] : bounds[query_id + 1]
                ]
                for offsets, terms, _, weight_indices in parts:
                    span = slice(offsets.item(start), offsets.item(end))
                    lookup.take(terms[span], out=weight_indices[span], mode="wrap")
                lookup[query_terms], start = 0, end
            for offsets, _, get_weights, weight_indices in parts:
                (matches,) = (weight_indices > 0).nonzero()
                offsets = matches.searchsorted(offsets)
                products = weights.take(
                    weight_indices.take(matches, mode="wrap"), mode="wrap"
                )
                products *= get_weights(matches)
                cosines[batch] += _sum_runs(products, offsets[1:] - offsets[:-1])
        return cosines


class _WeightedPostingLists:
    """Heavy posting lists, each paired with the query weight that scales its postings.

    Postings are fetched in chunks, and one chunk can serve several consecutive queries.
    """

    def __init__(
        self,
        bundles: np.ndarray,
        id_mask: int,
        starts: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
    ):
        self._bundles = bundles
        self._mask = id_mask
        self._fetched = range(0)
        self._before = starts & _BUNDLE_SIZE - 1
        self._after = -(starts + lengths) & _BUNDLE_SIZE - 1
        self._amounts = ((self._before + lengths + self._after) // _BUNDLE_SIZE).astype(
            np.intp
        )
        bounds = sizes_to_offsets(self._amounts)
        self._edges = memoryview(bounds * _BUNDLE_SIZE)
        self._shifts = starts // _BUNDLE_SIZE - bounds[:-1]
        # The bundle padding between two consecutive lists forms a single zero-weight run.
        self._repeats = np.zeros(2 * len(starts) + 1, np.intp)
        self._repeats[1::2], self._repeats[2:-1:2] = (
            lengths,
            self._after[:-1] + self._before[1:],
        )
        self._factors = np.zeros(len(self._repeats), np.float32)
        self._factors[1::2] = weights

    def add_to(self, scores: np.ndarray, start: int, end: int) -> None:
        while start < end:
            if start not in self._fetched:
                self._fetch(start)
            stop = min(end, self._fetched.stop)
            chunk_offset = self._edges[self._fetched.start]
            span = slice(
                self._edges[start] - chunk_offset, self._edges[stop] - chunk_offset
            )
            np.add.at(scores, self._owners[span], self._products[span])
            start = stop

    def _fetch(self, a: int) -> None:
        b = bisect_left(
            self._edges, self._edges[a] + _POSTINGS_AT_ONCE, a, len(self._amounts)
        )
        self._fetched, self._owners, self._products = range(a, b), None, None
        bundle_indices = self._shifts[a:b].repeat(self._amounts[a:b])
        bundle_indices += np.arange(
            self._edges[a] // _BUNDLE_SIZE, self._edges[b] // _BUNDLE_SIZE
        )
        entries = self._bundles.take(bundle_indices, axis=0, mode="wrap").reshape(-1)
        repeats = self._repeats[2 * a : 2 * b + 1].copy()
        repeats[0], repeats[-1] = self._before[a], self._after[b - 1]
        self._products = self._factors[2 * a : 2 * b + 1].repeat(repeats)
        self._products *= entries.view(np.float32)
        entries &= self._mask
        self._owners = entries.astype(np.intp)


@dataclass(frozen=True)
class _ListVectorStore:
    vectors: Sequence[Vector]

    def __len__(self) -> int:
        return len(self.vectors)

    def parts(self, vector_ids: np.ndarray) -> Iterator[tuple]:
        terms, weights = zip(*(self.vectors[vector_id] for vector_id in vector_ids))
        sizes = np.array(list(map(len, terms)))
        weights = np.concatenate(weights, dtype=np.float32)
        yield sizes, np.concatenate(terms, dtype=np.int64), weights.take


def _find_set_flags(
    flags: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the set flags and the number of set flags in each run."""
    (indices,) = flags.nonzero()
    return indices, np.diff(indices.searchsorted(sizes_to_offsets(run_lengths)))


def _select_within_norm_budget(
    indices: np.ndarray, counts: np.ndarray, weights: np.ndarray, sq_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each vector's first postings within ``_LIGHT_NORM``; update ``sq_norms`` in place."""
    prefix_sums = np.pad(
        np.cumsum(np.square(weights.take(indices), dtype=float)), (1, 0)
    )
    starts = sizes_to_offsets(counts)[:-1]
    ends = (
        prefix_sums.searchsorted(
            prefix_sums[starts] + _LIGHT_NORM**2 - sq_norms, "right"
        )
        - 1
    )
    counts = np.clip(ends - starts, 0, counts)
    indices = indices.take(concat_ranges(starts, counts))
    sq_norms += _sum_runs(np.square(weights.take(indices), dtype=float), counts)
    return indices, counts


def _select_light_postings(
    rows: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return rows and packed entries of a segment's light postings that meet the minimum weight."""
    is_indexed = weights >= _MIN_QUANTISED_WEIGHT
    vector_offsets = np.arange(len(counts), dtype=np.uint16).repeat(counts)
    levels = np.log(_LIGHT_WEIGHT / weights[is_indexed]) / math.log(_QUANTISATION_RATIO)
    return (
        rows[is_indexed],
        levels.astype(np.uint16) * _SEGMENT_SIZE + vector_offsets[is_indexed],
    )


def _sum_runs(values: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(run_lengths))
    is_nonempty = run_lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (run_lengths.cumsum() - run_lengths)[is_nonempty]
    )
    return sums


def _iter_chunks(values: Sequence, size: int = _SEGMENT_SIZE) -> Iterator[Sequence]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _kth_largest(scores: np.ndarray, other_scores: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest value of both arrays along the last axis, or 0 if there are too few."""
    values = np.concatenate([scores, other_scores], axis=-1, dtype=np.float32)
    if values.shape[-1] < k:
        return np.zeros(values.shape[:-1], np.float32)
    values.partition(-k)
    return values[..., -k]
