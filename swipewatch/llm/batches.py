"""Vectorised helpers for processing text in Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_BASE = 0x9E3779B97F4A7C15


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their n + 1 offsets, treating nulls as empty."""
    filled = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `size` bytes plus one value per batch."""
    for batch in batches:
        if batch.num_rows:
            lengths = (
                pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            )
            starts = np.flatnonzero(
                np.diff((lengths.cumsum() - lengths) // size, prepend=-1)
            )
            for start, end in pairwise([*starts, batch.num_rows]):
                yield batch.slice(start, end - start)
                # Workers are reused and would otherwise retain their peak memory between tasks.
                pa.default_memory_pool().release_unused()


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def find_range_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the last bound at or before each position. `bounds` must be sorted."""
    return np.searchsorted(bounds, positions, "right") - 1


class RollingHash:
    """64-bit polynomial hash of every fixed-length substring in up to `capacity` bytes."""

    def __init__(self, length: int, capacity: int) -> None:
        self._length = length
        self._powers = np.full(capacity + 1, HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            capacity, pow(HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def __call__(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[self._length :] - prefix_sums[: -self._length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
