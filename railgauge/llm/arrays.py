"""NumPy views of Arrow batches for vectorized processing of words and ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> RaggedArray:
        """Interpret each value of a binary or string column as a row of ``dtype`` elements."""
        column = to_contiguous_array(column).cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return RaggedArray.from_sizes(
            self.values.take(concat_ranges(starts, sizes)), sizes
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate the rows of this array and ``other``."""
        offsets = np.concatenate([self.offsets[:-1], other.offsets + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def merged(self, boundaries: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive boundaries into a single row."""
        return RaggedArray(self.values, self.offsets[boundaries])

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one value per row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_varints(values: np.ndarray) -> RaggedArray:
    """Encode non-negative integers as LEB128 varints: seven bits per byte, low bits first."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | 0x80
        remaining = np.flatnonzero(values > 0x7F)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] &= 0x7F
    return RaggedArray(data, offsets)


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by `to_varints` into integers."""
    has_continuation = data > 0x7F
    positions = np.flatnonzero(~has_continuation)
    values = data[positions].astype(np.int64)
    indices = np.arange(len(positions))
    while len(indices):
        remaining = np.flatnonzero(has_continuation[positions - 1])
        indices = indices[remaining]
        positions = positions[remaining] - 1
        values[indices] = values[indices] << 7 | data[positions] & 0x7F
    return values


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a batch or table column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    target_bytes: int,
    row_cost: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``target_bytes`` of ``column``.

    Each row adds ``row_cost`` bytes of overhead, which also bounds the row count of a slice.
    """
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_cost
        )
        n_slices = max(1, round(offsets[-1] / target_bytes))
        for start, end in pairwise(
            find_run_boundaries(offsets[:-1] * n_slices // max(offsets[-1], 1))
        ):
            yield batch.slice(start, end - start)
    release_buffers()


def release_buffers() -> None:
    """Release unused Arrow memory at the end of a task, so idle Spark workers do not retain it."""
    pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
