"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype=np.uint8) -> RaggedArray:
        """View a string or binary array as rows of ``dtype`` values. Nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype) -> RaggedArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group values by their row indices, which must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at the given flat positions."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slice(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray, dtype=None) -> np.ndarray:
        """Return the per-row sums of ``weights``, which must be aligned with ``values``."""
        totals = np.zeros(len(self), dtype or weights.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            weights, self.offsets[nonempty_rows], dtype=totals.dtype
        )
        return totals

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        rows = RaggedArray(self.values.copy(), self.offsets)
        for row in np.flatnonzero(self.lengths > 1):
            rows[row].sort()
        is_first = np.ones(len(rows.values) + 1, bool)
        is_first[1:-1] = rows.values[1:] != rows.values[:-1]
        is_first[self.offsets] = True
        return rows.where(is_first[:-1])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)
