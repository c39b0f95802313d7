"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token ID is split into chunks, least significant bits first. Level 0 stores the first chunk of
every ID, level 1 the second chunk of the IDs that have one, and so on. Each level's continuation
bitmap flags the entries that have another chunk, and an entry's rank (the number of set bits before
it) is its index in the next level. A rank directory answers rank queries in constant time, allowing
random access to any token without decoding its neighbours.

A file is a sequence of little-endian sections, each padded to a multiple of eight bytes:

1. ``MAGIC``.
2. int64: the document count, the count of leading documents with a null key, and the level count.
3. int64: the document keys, then each document's start offset and the total token count.
4. For each level: the int64 chunk width in bits and entry count; one plane of packed nibbles for
   every four bits of width; and, except for the last level, the bitmap in 512-bit blocks and the
   int64 number of set bits before each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from stationwx.llm.paged import PagedFile, Section
from stationwx.llm.ragged import RaggedArray, lengths_to_offsets
from stationwx.llm.tokenizing import ID_DTYPE

MAGIC = b"TOKDAC01"

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64
_BITS_PER_FLAG = 1 + 64 / _BLOCK_BITS


def serialize_token_file(keys: pa.Array, ids: RaggedArray) -> Iterator[bytes]:
    """Yield the serialized token file for the given documents. Null keys must come first."""
    widths = optimal_chunk_widths(ids.values)
    yield MAGIC
    yield _pack_int64([len(keys), keys.null_count, len(widths)])
    yield _pack_int64(keys.fill_null(0).to_numpy())
    yield _pack_int64(ids.offsets)
    remaining = ids.values
    for level, width in enumerate(widths, 1):
        yield _pack_int64([width, len(remaining)])
        for shift in range(0, width, 4):
            nibbles = _padded((remaining >> shift).astype(np.uint8) & 15, 16)
            yield (nibbles[::2] | nibbles[1::2] << 4).tobytes()
        if level < len(widths):
            has_next = remaining >= 1 << width
            bitmap = np.packbits(_padded(has_next, _BLOCK_BITS), bitorder="little")
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1)
            )
            yield bitmap.tobytes()
            yield _pack_int64(lengths_to_offsets(popcounts.astype(np.int64))[:-1])
            remaining = remaining.compress(has_next) >> width


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths, in multiples of four bits, that minimise the encoded size."""
    max_bits = 4 * max(1, -(-int(ids.max(initial=0)).bit_length() // 4))
    splits = range(4, max_bits, 4)
    entries = {0: len(ids)} | {bit: np.count_nonzero(ids >= 1 << bit) for bit in splits}

    def encoded_size(levels: list[tuple[int, int]]) -> float:
        return sum(
            entries[lo] * (hi - lo + _BITS_PER_FLAG * (hi < max_bits))
            for lo, hi in levels
        )

    subsets = (
        subset
        for count in range(len(splits) + 1)
        for subset in combinations(splits, count)
    )
    best = min(
        (list(pairwise((0, *subset, max_bits))) for subset in subsets), key=encoded_size
    )
    return [high - low for low, high in best]


def _pack_int64(values) -> bytes:
    return np.asarray(values, "<i8").tobytes()


def _padded(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


@dataclass(frozen=True)
class _Level:
    width: int
    entries: int
    planes: list[Section]
    bitmap: Section
    directory: Section

    def all_chunks(self) -> np.ndarray:
        chunks = np.zeros(self.entries, ID_DTYPE)
        for plane in map(Section.whole, reversed(self.planes)):
            chunks <<= 4
            chunks |= np.stack([plane & 15, plane >> 4], axis=1).ravel()[: self.entries]
        return chunks

    def chunks(self, indices: np.ndarray) -> np.ndarray:
        nibbles = (
            plane[indices >> 1] >> 4 * (indices & 1) & 15 for plane in self.planes
        )
        return sum(nibble << 4 * i for i, nibble in enumerate(nibbles))

    def continues(self, indices: np.ndarray) -> np.ndarray:
        return self.bitmap[indices >> 6] >> (indices & 63).astype(np.uint64) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set continuation bits before each index."""
        block, bit = np.divmod(indices, _BLOCK_BITS)
        words = self.bitmap[_BLOCK_WORDS * block[:, None] + np.arange(_BLOCK_WORDS)]
        n_bits = (
            (bit[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(0, 64).astype(np.uint64)
        )
        masked = np.where(
            n_bits == 64, words, words & ((np.uint64(1) << n_bits % 64) - 1)
        )
        return self.directory[block] + np.bitwise_count(masked).sum(
            axis=1, dtype=np.int64
        )


class TokenFile:
    """Random-access token reader over an open file or bytes.

    Looking up a token reads only a few pages, regardless of file size.

    Attributes:
        pages: Cache of the pages fetched so far.
    """

    def __init__(self, source: pa.NativeFile | bytes):
        self.pages = PagedFile(
            pa.BufferReader(source) if isinstance(source, bytes) else source
        )
        offset = 0

        def next_section(dtype: str, count: int) -> Section:
            nonlocal offset
            section = Section(self.pages, dtype, count, offset)
            offset = section.end + -section.end % 8
            return section

        if next_section("u1", len(MAGIC)).whole().tobytes() != MAGIC:
            raise ValueError("Not a token file")
        n_docs, self._unnamed, n_levels = next_section("<i8", 3).whole().tolist()
        self._keys, self._offsets = next_section("<i8", n_docs), next_section(
            "<i8", n_docs + 1
        )
        self._levels = []
        for level in range(1, n_levels + 1):
            width, entries = next_section("<i8", 2).whole().tolist()
            planes = [next_section("u1", -(-entries // 2)) for _ in range(width // 4)]
            blocks = -(-entries // _BLOCK_BITS) if level < n_levels else 0
            bitmap, ranks = next_section("<u8", blocks * _BLOCK_WORDS), next_section(
                "<i8", blocks
            )
            self._levels.append(_Level(width, entries, planes, bitmap, ranks))

    def __len__(self) -> int:
        return self._levels[0].entries

    @property
    def keys(self) -> pa.Array:
        """Document keys in ascending order."""
        return pa.array(
            self._keys.whole(), mask=np.arange(len(self._keys)) < self._unnamed
        )

    def ids_at(self, positions) -> np.ndarray:
        """Return the token IDs at the given positions, using one lookup per level."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("A position lies outside the file")
        ids = np.zeros(len(indices), np.int64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            ids[pending] |= level.chunks(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.continues(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return ids

    def documents(self) -> RaggedArray:
        """Decode the token IDs of all documents. Sequential decoding needs no rank queries."""
        self.pages.fetch(slice(None))
        ids = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            high_bits = ids << level.width
            ids = level.all_chunks()
            has_next = np.unpackbits(
                level.bitmap.whole().view(np.uint8), bitorder="little"
            )
            ids[np.flatnonzero(has_next.view(bool))] |= high_bits
        return RaggedArray(ids, self._offsets.whole())
