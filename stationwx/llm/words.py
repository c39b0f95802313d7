"""64-bit hashes of words and n-grams, vectorized over the UTF-8 bytes of a whole batch."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stationwx.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACE = ord(" ")


def make_translation_table(separators: bytes) -> bytes:
    """Build a byte table that lowercases A-Z and maps an ASCII character class to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


SPLIT_ON_WHITESPACE = make_translation_table(rb"[\x20\x09-\x0D]")
SPLIT_ON_PUNCTUATION = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def generate_seeds(count: int) -> np.ndarray:
    """Generate ``count`` deterministic pseudorandom seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    Attributes:
        data: The concatenated bytes, normalized with a table from :func:`make_translation_table`.
        starts, sizes: The byte offset and length of each word in ``data``.
        offsets: Text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        raw = RaggedArray.from_binary(texts)
        # Pad the end so that an eight-byte read at the start of any word stays in bounds.
        joined = b" ".join([b"", *(raw[row] for row in range(len(raw))), b" " * 8])
        data = np.frombuffer(joined.translate(translation_table), np.uint8)
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        offsets = np.searchsorted(starts, raw.offsets + np.arange(len(raw) + 1))
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    def hashes(self) -> RaggedArray:
        """Hash each text's words in order, eight bytes at a time."""
        state = mix64(self._eight_bytes(self.starts, self.sizes))
        long_words = np.flatnonzero(self.sizes > 8)
        extra_lanes = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_lanes)
        byte_offsets = 8 * concat_ranges(1, extra_lanes)
        lanes = self._eight_bytes(
            self.starts[word_indices] + byte_offsets,
            self.sizes[word_indices] - byte_offsets,
        )
        lanes = mix64(mix64(lanes) + byte_offsets.view(np.uint64))
        state[long_words] += np.add.reduceat(
            lanes, lengths_to_offsets(extra_lanes)[:-1]
        )
        return RaggedArray(mix64(state + self.sizes.view(np.uint64)), self.offsets)

    def stem_hashes(self, size: int) -> RaggedArray:
        """Hash the first ``size`` bytes (at most eight) of each word.

        Words of up to ``size`` bytes get the same hash as in :meth:`hashes`.
        """
        state = mix64(self._eight_bytes(self.starts, np.minimum(self.sizes, size)))
        return RaggedArray(
            mix64(state + np.minimum(self.sizes, size + 1).view(np.uint64)),
            self.offsets,
        )

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given positions."""
        sizes = self.sizes[positions]
        word_bytes = self.data[concat_ranges(self.starts[positions], sizes)]
        return RaggedArray(word_bytes, lengths_to_offsets(sizes)).to_binary()

    def _eight_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` consecutive words."""
    count = max(len(words) - width + 1, 0)
    state = np.zeros(count, np.uint64)
    for offset in range(width):
        state *= _GOLDEN_GAMMA
        state += words[offset : offset + count]
    return mix64(state)


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each text's ``width``-word shingles in order. A shorter text with any words yields one."""
    lengths = words.lengths
    widths = np.minimum(lengths, width)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    result = RaggedArray(np.empty(counts.sum(), np.uint64), lengths_to_offsets(counts))
    full_rows = np.flatnonzero(widths == width)
    ngrams = hash_ngrams(words.values, width)[
        concat_ranges(words.offsets[full_rows], counts[full_rows])
    ]
    result.values[concat_ranges(result.offsets[full_rows], counts[full_rows])] = ngrams
    for short_width in range(1, width):
        rows = np.flatnonzero(widths == short_width)
        result.values[result.offsets[rows]] = hash_ngrams(
            words.take(rows).values, short_width
        )[::short_width]
    return result


class HashIndex:
    """An index over a fixed set of hashes. A bitmap rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        bits = (16 * len(self.keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the hashes found in the set, and their indices in ``keys``."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.searchsorted(self.keys, hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
