"""Ragged arrays: variable-length rows in flat NumPy arrays, for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_indices(values, value_set) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_rows(cls, rows: list[np.ndarray]) -> RaggedArray:
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of a string or binary array that has no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in that order."""
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_uint32_bytes(self) -> pa.BinaryArray:
        """Serialize each row as little-endian unsigned 32-bit integers."""
        data = self.values.astype("<u4").view(np.uint8)
        return RaggedArray(data, 4 * self.bounds).to_binary().cast(pa.binary())
