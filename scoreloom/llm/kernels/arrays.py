"""Utilities for ragged arrays (flat values plus offsets), which tasks use to store texts, words and token ids."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD = 64
_ROWS_PER_COPY = 1 << 14


class Ragged(NamedTuple):
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`, and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
    ) -> "Ragged":
        """Reinterpret the bytes of a string or binary column as `dtype` values. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def concatenate(cls, parts: list["Ragged"]) -> "Ragged":
        offsets = np.zeros(sum(part.n_rows for part in parts) + 1, np.int64)
        row = 0
        for part in parts:
            np.add(
                part.offsets[1:],
                offsets[row],
                out=offsets[row + 1 : row + 1 + part.n_rows],
            )
            row += part.n_rows
        return cls(np.concatenate([part.values for part in parts]), offsets)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Gather the given rows, copying in batches because the gather indices use more memory than the values."""
        offsets = lengths_to_offsets(self.offsets[1:][rows] - self.offsets[rows])
        values = np.empty(offsets[-1], self.values.dtype)
        for start in range(0, len(rows), _ROWS_PER_COPY):
            bounds = offsets[start : start + _ROWS_PER_COPY + 1]
            indices = concat_ranges(
                self.offsets[rows[start : start + _ROWS_PER_COPY]], np.diff(bounds)
            )
            values[bounds[0] : bounds[-1]] = self.values.take(indices)
        return Ragged(values, offsets)

    def slices(self, max_values: int) -> Iterator["Ragged"]:
        """Yield consecutive slices of whole rows with at most `max_values` values. A longer row is yielded alone."""
        start = 0
        while start < self.n_rows:
            stop = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_values, "right")
                - 1,
            )
            offsets = self.offsets[start : stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = stop

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each `(start, length)` pair."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    return np.flatnonzero(np.append(run_start_mask(*columns), True))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    Where possible, each key and its index are packed into one int64, which is several times faster to sort.
    """
    index_bits = len(keys).bit_length()
    if keys.itemsize <= 2 or int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or `len(sorted_values)` if it is missing."""
    indices = np.searchsorted(sorted_values, keys)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != keys] = len(sorted_values)
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    column = values if isinstance(values, pa.Array) else pa.array(values)
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def value_counts_per_row(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within that row."""
    values = rows.values.copy()
    for start, stop in pairwise(rows.offsets.tolist()):
        values[start:stop].sort()
    is_run_start = np.append(run_start_mask(values), True)
    is_run_start[rows.offsets] = True
    run_bounds = np.flatnonzero(is_run_start)
    return Ragged(
        values[run_bounds[:-1]], np.searchsorted(run_bounds, rows.offsets)
    ), np.diff(run_bounds)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about `target_bytes` of a binary column each, regardless of Spark's batching."""
    buffered, current_group, total_bytes = [], 0, 0
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(
            Ragged.of_binary(batch[column]).lengths + _ROW_OVERHEAD
        )
        group_ids = offsets[:-1] // target_bytes
        total_bytes = offsets[-1]
        for start, stop in pairwise(run_offsets(group_ids)):
            if group_ids[start] != current_group:
                yield pa.Table.from_batches(buffered)
                buffered, current_group = [], group_ids[start]
            buffered.append(batch.slice(start, stop - start))
    if buffered:
        yield pa.Table.from_batches(buffered)
