"""Lossless storage of TF-IDF vectors as term counts of two or three bytes each.

A text's term ids are sorted and delta-encoded, with one 16-bit entry holding each delta and count.
If either overflows, the entry is 0 and both values are appended at full width after the entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playmart.llm.batches import sizes_to_offsets, concat_ranges

_COUNT_BITS = 3
_TEXT_BATCH_SIZE = 128
_CODEC = pa.Codec("zstd", 1)
_SUBLINEAR_TF_TABLE = np.append(0, 1 + np.log(np.arange(1, 256)))


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Return the sublinear term frequency ``1 + log(count)``, or 0 for a count of 0."""
    factors = _SUBLINEAR_TF_TABLE.take(counts, mode="clip")
    (large,) = (counts >= len(_SUBLINEAR_TF_TABLE)).nonzero()
    factors[large] = 1 + np.log(counts[large], dtype=float)
    return factors


def pack_term_counts(
    num_texts: int, text_ids: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> list[bytes]:
    """Encode and compress each text's term counts. Input must be sorted by text, then by term."""
    deltas = np.where(np.diff(text_ids, prepend=-1), terms, np.diff(terms, prepend=0))
    overflow = np.flatnonzero(deltas >> 16 - _COUNT_BITS | counts >> _COUNT_BITS)
    entries = (deltas << _COUNT_BITS | counts).astype("<u2")
    entries[overflow] = 0
    wide_entries = np.stack([deltas[overflow], counts[overflow]], axis=1).astype("<u4")
    bounds = np.searchsorted(text_ids, np.arange(num_texts + 1))
    return [
        _compress(entries[start:end].tobytes() + wide_entries[low:high].tobytes())
        for (start, end), (low, high) in zip(
            pairwise(bounds), pairwise(overflow.searchsorted(bounds))
        )
    ]


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + _CODEC.compress(data, asbytes=True)


def _decompress(data: bytes) -> bytes:
    return _CODEC.decompress(data[4:], int.from_bytes(data[:4], "little"), asbytes=True)


def unpack_term_counts(
    packed: Sequence[bytes], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed texts with ``sizes`` terms each into flat arrays of term ids and counts."""
    buffers = list(zip(map(_decompress, packed), sizes.tolist()))
    entries = np.frombuffer(
        b"".join([buffer[: 2 * size] for buffer, size in buffers]), "<u2"
    )
    wide_entries = np.frombuffer(
        b"".join([buffer[2 * size :] for buffer, size in buffers]), "<u4"
    )
    (overflow,) = (entries == 0).nonzero()
    deltas = (entries >> _COUNT_BITS).astype(np.int64)
    counts = (entries & 2**_COUNT_BITS - 1).astype(np.int64)
    deltas[overflow], counts[overflow] = wide_entries[::2], wide_entries[1::2]

    # Subtract the previous text's last term id so that the cumulative sum resets for each text.
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return deltas.cumsum(), counts


class PackedVectors:
    """Unit TF-IDF vectors of packed texts with ``sizes`` terms each and L2 norms ``norms``.

    Reads far outnumber writes, so each term and its count are stored decompressed, in the
    narrowest integer type that fits both.
    """

    def __init__(
        self,
        packed: list[bytes],
        sizes: np.ndarray,
        norms: np.ndarray,
        weights: np.ndarray,
    ):
        """Consume ``packed`` in place, so that no text is held in memory twice."""
        self._sizes = sizes
        self._norms = norms
        self._weights = weights
        layouts = (16, 16 - _COUNT_BITS), (32, len(weights).bit_length()), (64, 32)
        self._tiers = [
            _PostingTier(bits, term_bits, len(sizes)) for bits, term_bits in layouts
        ]
        packed.reverse()
        for start in range(0, len(sizes), _TEXT_BATCH_SIZE):
            batch_sizes = sizes[start : start + _TEXT_BATCH_SIZE]
            remaining = batch_sizes, *unpack_term_counts(
                [packed.pop() for _ in batch_sizes], batch_sizes
            )
            for tier in self._tiers:
                remaining = tier.keep(*remaining)
        self._short = self._weighed(np.arange(2**16), self._tiers[0].term_bits)

    def __len__(self) -> int:
        return len(self._sizes)

    def postings(self, text_ids: np.ndarray) -> tuple:
        sizes = self._sizes.take(text_ids)
        starts = sizes_to_offsets(sizes)[:-1]
        entries = np.empty(sizes.sum(), np.int64)
        for tier in self._tiers:
            tier_sizes, tier_entries = tier.read(text_ids)
            counts, terms = np.divmod(tier_entries.astype(np.int64), 2**tier.term_bits)
            entries[concat_ranges(starts, tier_sizes)] = counts << 32 | terms
            starts += tier_sizes
        return self._decoded(text_ids, sizes, entries, 32)

    def parts(self, text_ids: np.ndarray) -> Iterator[tuple]:
        for tier in self._tiers:
            sizes, entries = tier.read(text_ids)
            if len(entries):
                yield self._decoded(text_ids, sizes, entries, tier.term_bits)

    def _decoded(
        self,
        text_ids: np.ndarray,
        sizes: np.ndarray,
        entries: np.ndarray,
        term_bits: int,
    ) -> tuple:
        terms = (entries & 2**term_bits - 1).astype(np.int64)

        def compute_weights(indices: np.ndarray) -> np.ndarray:
            if len(indices) == len(entries):
                selected, selected_sizes = entries, sizes
            else:
                selected = entries.take(indices)
                selected_sizes = indices.searchsorted(sizes.cumsum())
                selected_sizes[1:] -= selected_sizes[:-1]
            weights = (
                self._short.take(selected)
                if selected.itemsize == 2
                else self._weighed(selected, term_bits)
            )
            weights /= self._norms.take(text_ids).repeat(selected_sizes)
            return weights.astype(np.float32)

        return sizes, terms, compute_weights

    def _weighed(self, entries: np.ndarray, term_bits: int) -> np.ndarray:
        weights = self._weights.take(entries & 2**term_bits - 1, mode="clip")
        return sublinear_tf(entries >> term_bits) * weights


class _PostingTier:
    """Per-text storage for postings that fit in ``bits`` bits, with the term id in the low bits."""

    def __init__(self, bits: int, term_bits: int, texts: int):
        self._type = np.dtype(f"u{bits // 8}")
        self.term_bits = term_bits
        self._count_bits = bits - term_bits
        self._entries = bytearray()
        self._bounds = np.zeros(texts + 1, np.int64)
        self._texts = 0

    def keep(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple:
        """Append the batch's postings that fit this tier. Return the rest in the input format."""
        fits = (terms < 2**self.term_bits) & (counts < 2**self._count_bits)
        (overflow,), bounds = (~fits).nonzero(), sizes_to_offsets(sizes)
        overflow_bounds = overflow.searchsorted(bounds)
        start = self._texts
        self._texts += len(sizes)
        offsets = (bounds - overflow_bounds) * self._type.itemsize
        self._bounds[start : self._texts + 1] = len(self._entries) + offsets
        self._entries += (
            (counts << self.term_bits | terms).astype(self._type)[fits].tobytes()
        )
        return np.diff(overflow_bounds), terms.take(overflow), counts.take(overflow)

    def read(self, text_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds.take(text_ids)
        ends = self._bounds[1:].take(text_ids)
        non_empty = starts < ends
        entries = memoryview(self._entries)
        spans = zip(starts[non_empty].tolist(), ends[non_empty].tolist())
        buffer = b"".join([entries[start:end] for start, end in spans])
        return (ends - starts) // self._type.itemsize, np.frombuffer(buffer, self._type)
