"""Ragged arrays backed by flat NumPy values and offsets, with conversion to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def chunk_row_ranges(
    offsets: np.ndarray, max_size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges limited by `max_size` and `max_rows`.

    A row larger than `max_size` gets its own range.
    """
    start = 0
    while start < len(offsets) - 1:
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield start, end
        start = end


class RaggedArray(NamedTuple):
    """Variable-length rows covering all `values`. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """View an Arrow string or binary array as rows of `dtype`. It must not contain nulls."""
        _, offsets, data = (large_array := array.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        """Build a ragged array by copying Python lists of numbers."""
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets(list(map(len, rows))),
        )

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Build a ragged array by copying the given slices of `values`."""
        offsets = lengths_to_offsets(lengths)
        source_indices = np.repeat(starts - offsets[:-1], lengths)
        source_indices += np.arange(offsets[-1])
        return cls(values[source_indices], offsets)

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays, in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        return RaggedArray.of_slices(
            self.values, starts, self.offsets[indices + 1] - starts
        )

    def merged(self, row_offsets: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive `row_offsets` into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def as_bytes(self, dtype: DTypeLike = np.uint8) -> pa.Array:
        """Convert to an Arrow binary array, encoding each row's values as `dtype`."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    def as_lists(self, dtype: DTypeLike) -> pa.Array:
        """Convert to an Arrow list array with one list of `dtype` per row."""
        values = self.values.astype(dtype, copy=False)
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)
