"""Tokenize a batch of texts into words and word shingles, as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from playmart.llm.batches import Texts, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_PRECOMPUTED_POSITIONS = 24


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """``argsort`` for 64-bit integers, several times faster if they differ in their high bits."""
    index_mask = 2 ** len(values).bit_length() - 1
    approx_order = np.sort(values & ~index_mask | np.arange(len(values))) & index_mask
    return approx_order.take(np.argsort(values.take(approx_order), kind="stable"))


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_keys, values, "right") - 1
    return (
        np.where(sorted_keys[indices] == values, indices, -1)
        if len(sorted_keys)
        else indices
    )


class HashIndex:
    """``lookup_indices`` for uniformly distributed 64-bit hashes, bucketed by their high bits."""

    def __init__(self, sorted_keys: np.ndarray):
        self._known = sorted_keys
        self._shift = 64 - max(len(sorted_keys).bit_length(), 1)
        self._starts = np.zeros(2 ** (64 - self._shift) + 1, np.int32)
        np.add.at(self._starts[1:], self._slots(sorted_keys), np.int32(1))
        np.cumsum(self._starts, out=self._starts)

    def places(self, values: np.ndarray) -> np.ndarray:
        if not len(self._known):
            return np.full(len(values), -1)
        indices = self._starts.take(self._slots(values)).astype(np.intp)
        (misses,) = (self._known.take(indices, mode="clip") != values).nonzero()
        values = values.take(misses)
        probes = indices.take(misses) + 1
        probes += self._known.take(probes, mode="clip") < values
        probed_keys = self._known.take(probes, mode="clip")
        (unresolved,) = (probed_keys < values).nonzero()
        probes[probed_keys != values] = -1
        probes[unresolved] = lookup_indices(self._known, values[unresolved])
        indices[misses] = probes
        return indices

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values >> self._shift) + len(self._starts) // 2


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.

    Words are dictionary-encoded, so that expensive work runs once per distinct word. Code ``c``
    maps to the code points ``letters[offsets[c]:offsets[c + 1]]``.
    """

    bounds: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spelling_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that depends only on its characters."""
        return np.add.reduceat(self.letter_hashes(), self.offsets[:-1])

    def letter_hashes(self) -> np.ndarray:
        """Hash each character with its position. These sum to the hash of a word or prefix."""
        sizes = np.diff(self.offsets)
        return _hash_characters(concat_ranges(np.ones_like(sizes), sizes), self.letters)


def _hash_characters(positions: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return mix64(positions.view(np.uint64) << 21 | code_points)


def lower_case(character: str) -> str:
    return character.lower()[0]


def split_words(
    texts: Texts, kind: Callable[[str], int], fold: Callable[[str], str] = lower_case
) -> TokenizedTexts:
    """Split texts into runs of one character ``kind``. Kind 0 delimits and must include newline."""
    alphabet, symbols = _encode_characters("\n".join([*texts, ""]))
    kinds = _translate_symbols(
        symbols, np.array([kind(character) for character in alphabet], np.uint8)
    )
    edges = np.flatnonzero(kinds != np.roll(kinds, 1))
    start_edges = np.flatnonzero(kinds.take(edges) != 0)
    starts = edges.take(start_edges)
    ends = edges[1:].take(start_edges)

    # Dictionary encoding is fastest with the fewest bytes per character that the alphabet allows.
    folded, folded_ids = np.unique(
        [ord(fold(character)) for character in alphabet], return_inverse=True
    )
    letters = _translate_symbols(symbols, folded_ids.astype(symbols.dtype)).take(
        np.flatnonzero(kinds != 0)
    )
    buffers = [
        None,
        *map(
            pa.py_buffer, [letters.itemsize * sizes_to_offsets(ends - starts), letters]
        ),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    _, offsets, dictionary_data = encoded.dictionary.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)
        // letters.itemsize
    )
    dictionary_data = np.frombuffer(dictionary_data or b"", letters.dtype, offsets[-1])

    text_starts = sizes_to_offsets(len(text) + 1 for text in texts)
    bounds = np.searchsorted(starts, text_starts)
    return TokenizedTexts(
        bounds=bounds,
        starts=starts - np.repeat(text_starts[:-1], np.diff(bounds)),
        codes=encoded.indices.to_numpy().astype(np.intp),
        letters=folded.astype(np.uint32).take(dictionary_data),
        offsets=offsets,
    )


def hash_words(
    texts: Texts, is_letter: Callable[[str], bool], prefix_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, and the signed hashes of each word and of its prefix.

    Produces the same words and hashes as ``split_words``, without the cost of dictionary encoding.
    """
    alphabet, symbols = _encode_characters("\n".join([*texts, ""]))
    in_word = _translate_symbols(
        symbols, np.array(list(map(is_letter, alphabet)), np.uint8)
    )
    starts, ends = (
        np.flatnonzero(in_word != np.roll(in_word, 1)).reshape(-1, 2).T.copy()
    )
    folded = np.array([ord(lower_case(character)) for character in alphabet], np.uint32)

    # Sort by length so that the words long enough to reach a position form a trailing slice.
    lengths = np.minimum(ends - starts, _PRECOMPUTED_POSITIONS + 1).astype(np.uint8)
    order = np.argsort(lengths, kind="stable")
    offsets = np.cumsum(
        np.bincount(lengths, minlength=_PRECOMPUTED_POSITIONS + 1)
    ).tolist()
    sorted_starts = starts.take(order)
    totals = np.zeros(len(starts), np.uint64)
    table = _hash_characters(np.arange(1, _PRECOMPUTED_POSITIONS + 1)[:, None], folded)
    word_hashes, prefix_hashes = np.zeros((2, len(starts)), np.uint64)
    for position, (offset, hashes) in enumerate(zip(offsets, table)):
        totals[offset:] += hashes.take(symbols[position:].take(sorted_starts[offset:]))
        if position + 1 == min(prefix_length, _PRECOMPUTED_POSITIONS):
            prefix_hashes[order] = totals
    word_hashes[order] = totals

    long_words = order[offsets[_PRECOMPUTED_POSITIONS] :]
    excess = ends[long_words] - starts[long_words] - _PRECOMPUTED_POSITIONS
    word_ids = long_words.repeat(excess)
    positions = concat_ranges(np.full_like(excess, _PRECOMPUTED_POSITIONS), excess)
    tail_hashes = _hash_characters(
        positions + 1, folded[symbols[starts[word_ids] + positions]]
    )
    np.add.at(word_hashes, word_ids, tail_hashes)
    np.add.at(prefix_hashes, word_ids, tail_hashes * (positions < prefix_length))

    sizes = np.diff(
        starts.searchsorted(sizes_to_offsets(len(text) + 1 for text in texts))
    )
    return sizes, word_hashes.view(np.int64), prefix_hashes.view(np.int64)


def _encode_characters(text: str) -> tuple[list[str], np.ndarray]:
    """Return an alphabet of ASCII plus the text's other characters, and the text as indices into it."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    non_ascii_indices = np.flatnonzero(code_points > 127)
    non_ascii = code_points.take(non_ascii_indices)
    seen = np.zeros(non_ascii.max(initial=127) + 1, bool)
    seen[:128] = seen[non_ascii] = True
    present = np.flatnonzero(seen)
    lookup = np.zeros(len(seen), np.min_scalar_type(len(present) - 1))
    lookup[present] = np.arange(len(present))
    symbols = code_points.astype(lookup.dtype)
    symbols[non_ascii_indices] = lookup.take(non_ascii)
    return list(map(chr, present.tolist())), symbols


def _translate_symbols(symbols: np.ndarray, table: np.ndarray) -> np.ndarray:
    if symbols.itemsize > 1:
        return table.take(symbols)
    return np.frombuffer(
        symbols.tobytes().translate(table.tobytes().ljust(256)), np.uint8
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point through ``func``, calling it once per distinct character."""
    lookup = np.zeros(code_points.max(initial=0) + 1, dtype)
    lookup[code_points] = 1
    present = np.flatnonzero(lookup)
    lookup[present] = [func(chr(point)) for point in present]
    return lookup.take(code_points)


def split_on_whitespace(texts: Texts) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return split_words(
        texts,
        kind=lambda character: character not in " \t\n\v\f\r",
        fold=lambda character: character.lower() if character.isascii() else character,
    )


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed polynomial hash of each window of ``size`` values, using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
    inverses = np.cumprod(
        np.full(len(hashes) - size + 1, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    prefix_sums = np.pad(np.cumsum(hashes * powers), (1, 0))
    return mix64((prefix_sums[size:] - prefix_sums[:-size]) * inverses).view(np.int64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def shingle_sets(texts: Texts, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes, and its word count.

    A text with fewer than ``size`` words forms a single shingle. A text without words has none.
    """
    words = split_on_whitespace(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = words.bounds[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + size * len(texts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.spelling_hashes()[words.codes]

    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    hashes = rolling_hashes(padded, size)[concat_ranges(starts, shingle_counts)]
    bounds = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[bounds[:-1][shingle_counts > 0]] = True
    distinct = hashes[is_first]
    return [
        distinct[a:b] for a, b in pairwise(sizes_to_offsets(is_first)[bounds].tolist())
    ], word_counts
