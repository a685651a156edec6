"""Ragged arrays: variable-length rows in a flat NumPy array, laid out like Arrow strings and lists."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row i is `values[offsets[i]:offsets[i + 1]]`. The offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: type = np.uint8) -> RaggedArray:
        """Create a view of an Arrow string or binary array. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            values.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize
        )

    @classmethod
    def of_lists(cls, array: pa.Array, null: int) -> RaggedArray:
        """Convert numeric Arrow lists. Null lists become empty; `null` fills null elements."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(array.flatten().fill_null(null).to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def head(self, n_rows: int) -> RaggedArray:
        return RaggedArray(
            self.values[: self.offsets[n_rows]], self.offsets[: n_rows + 1]
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive `group_offsets` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> RaggedArray:
        result = RaggedArray(self.values.copy(), self.offsets)
        for row in np.flatnonzero(self.lengths > 1):
            result[row].sort()
        return result

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def to_binary(self) -> pa.Array:
        buffers = map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values))
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def concat_ragged(arrays: list[RaggedArray]) -> RaggedArray:
    """Concatenate ragged arrays, preserving row order."""
    values = np.concatenate([array.values for array in arrays])
    return RaggedArray.of_lengths(
        values, np.concatenate([array.lengths for array in arrays])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most `max_size`. A larger row gets its own batch."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
