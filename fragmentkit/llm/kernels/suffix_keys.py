"""Fixed-width suffix sort keys based on the difference cover {1, 2} modulo 3 (DC3).

A suffix is *sampled* if its offset in its string is 1 or 2 modulo 3. Any two suffixes can be shifted by the same
0, 1 or 2 positions so that both are sampled. They are then compared by their leading symbols, the ranks of those two
samples, and the few trailing symbols that the ranks do not cover.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from fragmentkit.llm.kernels.arrays import flatten_bytes, concat_ranges

# The shift that moves both suffixes to sampled positions, indexed by their offsets modulo 3.
COMMON_SHIFT = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])


def sample_counts(lengths: np.ndarray) -> np.ndarray:
    """Count each string's complete triples starting from offset 1 and from offset 2, interleaving the results."""
    return np.maximum((lengths[:, None] - [1, 2]) // 3, 0).ravel()


def window_counts(lengths: np.ndarray, depth: int) -> np.ndarray:
    """Count the suffixes of each string that have at least `depth` symbols."""
    return np.maximum(lengths - depth + 1, 0)


def sample_depth(depth: int) -> int:
    """Return the number of triples that fit in `depth` symbols after any shift."""
    return (depth - 2) // 3


def rows_to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to byte strings that NumPy compares lexicographically."""
    return np.ascontiguousarray(rows).reshape(-1).view(f"S{rows.shape[1]}")


def encode_sortable_bytes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Encode numbers as rows of `width` big-endian bytes, preserving their sort order."""
    return numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


@dataclass(frozen=True)
class PrefixKeys:
    """Sort keys containing the first `depth` symbols of each suffix, optionally for sampled suffixes only."""

    symbol_bytes: int
    depth: int
    sampled_only: bool = False

    @property
    def width(self) -> int:
        return self.symbol_bytes * self.depth

    def build(
        self, strings: pa.Table, selection: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        data, starts, lengths = _flatten_symbols(strings, self.symbol_bytes)
        if self.sampled_only:
            positions = concat_ranges(
                (starts[:, None] + [1, 2]).ravel(), sample_counts(lengths), 3
            )
        else:
            positions = concat_ranges(starts, window_counts(lengths, self.depth))
        return _windows(data, positions[selection] * self.symbol_bytes, self.width)

    def count(self, lengths: np.ndarray) -> int:
        return int(
            (
                sample_counts(lengths)
                if self.sampled_only
                else window_counts(lengths, self.depth)
            ).sum()
        )

    def byte_order(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the keys bytewise, returning the sort indices and the sorted keys."""
        return _sort_rows(keys, _leading_bits(keys))

    def order(self, keys: np.ndarray) -> np.ndarray:
        return self.byte_order(keys)[0]

    def adjacent_equal(self, sorted_keys: np.ndarray) -> np.ndarray:
        strings = rows_to_byte_strings(sorted_keys)
        return strings[1:] == strings[:-1]

    def range_of(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each key's range partition: the number of `bounds` at or below it. `keys` must be sorted bytewise."""
        return _steps(
            np.searchsorted(rows_to_byte_strings(keys), rows_to_byte_strings(bounds)),
            len(keys),
        )


@dataclass(frozen=True)
class DifferenceCoverKeys:
    """Sort keys that order suffixes by their first `depth` symbols, built from strings and their sample `ranks`.

    A key contains the offset modulo 3, two symbols, the ranks at shifts 0 to 2 (one of them unused), and the tail.
    """

    symbol_bytes: int
    depth: int
    rank_bytes: int

    @property
    def width(self) -> int:
        return (
            self._rank_at(3)
            + (self.depth - 3 * sample_depth(self.depth)) * self.symbol_bytes
        )

    def build(
        self, strings: pa.Table, selection: slice | np.ndarray = slice(None)
    ) -> np.ndarray:
        symbol_bytes = self.symbol_bytes
        rank_depth = sample_depth(self.depth)
        data, starts, lengths = _flatten_symbols(strings, symbol_bytes)
        ranks = np.zeros(len(data) // symbol_bytes, f"V{self.rank_bytes}")
        sample_idx = concat_ranges(
            (starts[:, None] + [1, 2]).ravel(),
            window_counts(sample_counts(lengths), rank_depth),
            3,
        )
        ranks[sample_idx] = flatten_bytes(strings["ranks"])[0].view(ranks.dtype)

        counts = window_counts(lengths, self.depth)
        positions = concat_ranges(starts, counts)[selection]
        keys = np.empty((len(positions), self.width), np.uint8)
        head_end = self._rank_at(0)
        tail_start = self._rank_at(3)
        keys[:, 0] = (positions - np.repeat(starts, counts)[selection]) % 3
        keys[:, 1:head_end] = _windows(data, positions * symbol_bytes, 2 * symbol_bytes)
        keys[:, head_end:tail_start] = _windows(
            ranks.view(np.uint8), positions * self.rank_bytes, tail_start - head_end
        )
        keys[:, tail_start:] = _windows(
            data, (positions + 3 * rank_depth) * symbol_bytes, self.width - tail_start
        )
        return keys

    def count(self, lengths: np.ndarray) -> int:
        return int(window_counts(lengths, self.depth).sum())

    def byte_order(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the keys bytewise (by residue, then by suffix), returning the sort indices and the sorted keys.

        Presorting sampled suffixes by their rank, and others by their first symbol and next rank, nearly sorts them.
        """
        rank, next_rank = (
            _leading_bits(keys[:, self._rank_at(shift) : self._rank_at(shift + 1)])
            for shift in (0, 1)
        )
        unsampled_key = (
            _leading_bits(keys[:, 1 : 1 + self.symbol_bytes])
            | next_rank >> 8 * self.symbol_bytes
        )
        return _sort_rows(
            keys,
            keys[:, 0].astype(np.uint64) << 62
            | np.where(keys[:, 0], rank, unsampled_key) >> 2,
        )

    def order(self, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes within each residue class, then merge the three sorted runs pairwise."""
        residue_order, sorted_keys = self.byte_order(keys)
        runs = self._residues(sorted_keys)
        positions = [np.arange(len(run)) for run in runs]
        for a, b in combinations(range(3), 2):
            shift = COMMON_SHIFT[a, b]
            num_smaller = np.searchsorted(
                self._comparable(runs[b], shift), self._comparable(runs[a], shift)
            )
            positions[a] += num_smaller
            positions[b] += _steps(num_smaller, len(runs[b]))
        merged = np.empty_like(residue_order)
        merged[np.concatenate(positions)] = residue_order
        return merged

    def adjacent_equal(self, sorted_keys: np.ndarray) -> np.ndarray:
        shifts = COMMON_SHIFT[sorted_keys[1:, 0], sorted_keys[:-1, 0]]
        fields = pairwise([1, *map(self._rank_at, range(4)), self.width])
        head_eq, *ranks_eq, tail_eq = (
            part[1:] == part[:-1]
            for part in (rows_to_byte_strings(sorted_keys[:, a:b]) for a, b in fields)
        )
        return head_eq & tail_eq & np.choose(shifts, ranks_eq)

    def range_of(self, keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each key's range partition: the number of `bounds` at or below it. `keys` must be sorted bytewise."""
        partition_ids = []
        for residue, run in enumerate(self._residues(keys)):
            shifts = COMMON_SHIFT[residue, bounds[:, 0]]
            split_points = np.zeros(len(bounds), np.int64)
            for shift in np.unique(shifts):
                bound_keys = self._comparable(bounds[shifts == shift], shift)
                split_points[shifts == shift] = np.searchsorted(
                    self._comparable(run, shift), bound_keys
                )
            partition_ids.append(_steps(split_points, len(run)))
        return np.concatenate(partition_ids)

    def _rank_at(self, shift: int) -> int:
        return 1 + 2 * self.symbol_bytes + shift * self.rank_bytes

    def _comparable(self, keys: np.ndarray, shift: int) -> np.ndarray:
        rank = keys[:, self._rank_at(shift) : self._rank_at(shift + 1)]
        return rows_to_byte_strings(
            np.hstack(
                [keys[:, 1 : self._rank_at(0)], rank, keys[:, self._rank_at(3) :]]
            )
        )

    @staticmethod
    def _residues(keys: np.ndarray) -> list[np.ndarray]:
        return np.split(keys, np.searchsorted(keys[:, 0], [1, 2]))


def _flatten_symbols(
    strings: pa.Table, symbol_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings, plus each string's start offset and length in symbols."""
    data, offsets = flatten_bytes(strings["symbols"])
    return data, offsets[:-1] // symbol_bytes, np.diff(offsets) // symbol_bytes


def _windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    if not len(starts):
        return np.zeros((0, width), np.uint8)
    sliding_windows = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))
    return sliding_windows[starts].view(np.uint8).reshape(-1, width)


def _leading_bits(rows: np.ndarray) -> np.ndarray:
    """Read the first eight bytes of each row, zero-padded, as a big-endian integer."""
    padded = np.zeros((len(rows), 8), np.uint8)
    padded[:, : rows.shape[1]] = rows[:, :8]
    return padded.view(">u8").ravel().astype(np.uint64)


def _sort_rows(
    rows: np.ndarray, presort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows bytewise, returning the sort indices and the sorted rows.

    Integers sort several times faster than strings, and good `presort_keys` leave little work for the string sort.
    """
    index_bits = len(rows).bit_length()
    packed = np.sort(
        presort_keys >> index_bits << index_bits | np.arange(len(rows), dtype=np.uint64)
    )
    presort_order = (packed & ((1 << index_bits) - 1)).view(np.int64)
    rows = rows.take(presort_order, axis=0)
    final_order = np.argsort(rows_to_byte_strings(rows), kind="stable")
    return presort_order[final_order], rows.take(final_order, axis=0)


def _steps(split_points: np.ndarray, length: int) -> np.ndarray:
    """Count the split points at or before each index in `range(length)`."""
    return np.cumsum(np.bincount(split_points, minlength=length + 1)[:length])
