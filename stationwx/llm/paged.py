"""File-backed arrays that lazily fetch only the pages being accessed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PAGE_BYTES = 16 << 10


class PagedFile:
    """A file loaded on demand using range reads, which all file systems and object stores support.

    Attributes:
        fetched_bytes: Total number of bytes read so far.
    """

    def __init__(self, source: pa.NativeFile):
        self._source, self.fetched_bytes = source, 0
        self.data = np.empty(source.size(), np.uint8)
        self._missing = np.ones(-(-len(self.data) // PAGE_BYTES), bool)

    def fetch(self, pages: np.ndarray | slice) -> None:
        """Load the requested pages that are not yet cached, with one read per contiguous range."""
        fetch_mask = np.zeros_like(self._missing)
        fetch_mask[pages] = self._missing[pages]
        range_bounds = PAGE_BYTES * np.flatnonzero(
            np.diff(fetch_mask, prepend=False, append=False)
        )
        for start, end in range_bounds.clip(max=len(self.data)).reshape(-1, 2).tolist():
            self.data[start:end] = np.frombuffer(
                self._source.read_at(end - start, start), np.uint8
            )
            self.fetched_bytes += end - start
        self._missing &= ~fetch_mask


class Section:
    """An array of ``count`` numbers, aligned to their item size so that none spans two pages."""

    def __init__(self, file: PagedFile, dtype: str, count: int, start: int):
        self._file, self._start = file, start
        self._values = np.frombuffer(file.data, dtype, count, start)
        self.end = start + self._values.nbytes

    def __len__(self) -> int:
        return len(self._values)

    def __getitem__(self, indices: np.ndarray | int) -> np.ndarray:
        self._file.fetch((self._start + indices * self._values.itemsize) // PAGE_BYTES)
        return self._values[indices]

    def whole(self) -> np.ndarray:
        self._file.fetch(slice(self._start // PAGE_BYTES, -(-self.end // PAGE_BYTES)))
        return self._values
