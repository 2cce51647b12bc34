"""Hashing, ragged range and run-length utilities for NumPy and Arrow arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Texts are processed in slices of about this size to bound Python worker memory.
SLICE_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIXERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` values that begin at each `starts[i]`."""
    offsets = counts_to_offsets(counts) * step
    values = np.repeat(starts - offsets[:-1], counts)
    values += np.arange(0, offsets[-1], step)
    return values


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    array = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    offsets = np.frombuffer(
        array.buffers()[1], np.int64, len(array) + 1, array.offset * 8
    )
    return (
        np.frombuffer(array.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a buffer into an Arrow array of binary values with the given byte sizes."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes)),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow array of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def lists_to_numpy(lists: pa.Array) -> list[np.ndarray]:
    """Return each numeric list as a NumPy view."""
    values = lists.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of up to `SLICE_BYTES` of `column`, plus at most one extra row."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, length in zip(*runs(byte_offsets // SLICE_BYTES), strict=True):
            yield batch.slice(start, length)


class RangeHasher:
    """Polynomial rolling hash that uses prefix sums to hash any range of an array in constant time."""

    LOW_BITS = 12

    def __init__(self, symbols: np.ndarray):
        self._sums = _powers(GOLDEN, len(symbols) + 1)
        np.multiply(self._sums[1:], symbols, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._low = _powers(pow(GOLDEN, -1, 2**64), 1 << self.LOW_BITS)
        self._high = _powers(
            pow(GOLDEN, -len(self._low), 2**64), (len(symbols) >> self.LOW_BITS) + 1
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._low[starts & (len(self._low) - 1)]
        hashes *= self._high[starts >> self.LOW_BITS]
        return mix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)
