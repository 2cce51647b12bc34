"""A minimizer-based prefilter, with no false negatives, for text that may be part of a long repeated substring.

Among every `gap` consecutive offsets, the one whose next few bytes have the minimum hash is an anchor, and its
fingerprint covers the next `reach` bytes. Both copies of a repeat select the same anchors within it, so a window can
only be duplicated where consecutive anchors with duplicate fingerprints are at most `gap` apart.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fragmentkit.llm.kernels.arrays import (
    GOLDEN,
    RangeHasher,
    segment_ids,
    runs,
    concat_ranges,
)

SLAB = 1 << 16
# Candidate ranges with more windows are split, so that a very large duplicated document is spread across many tasks.
STRETCH_WINDOWS = 1 << 15


class Anchors(NamedTuple):
    """Sorted anchor offsets, the start of the last minimizer window that selects each, and their fingerprints."""

    at: np.ndarray
    last_pick: np.ndarray
    prints: np.ndarray


@dataclass(frozen=True)
class RepeatPrefilter:
    window: int

    @property
    def gap(self) -> int:
        return max(self.window // 4, 1)

    @property
    def reach(self) -> int:
        return max(self.window // 2, 1)

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Return the anchors of the texts in `data`, which are delimited by `offsets`."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        next_bytes = np.ndarray(len(data), "<u8", padded, strides=(1,))
        byte_mask = (1 << 8 * min(self.reach, 8)) - 1
        minimizers = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(data) - self.gap + 1, SLAB):
            min_hashes = (
                ((next_bytes[start : start + SLAB + self.gap - 1] & byte_mask) * GOLDEN)
                >> 32
                << 32
            )
            min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
            width = 1
            while step := min(width, self.gap - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            run_starts, run_lengths = runs(min_hashes)
            minimizers.append(
                start
                + np.stack(
                    [
                        min_hashes[run_starts].astype(np.uint32),
                        run_starts + run_lengths - 1,
                    ]
                )
            )
        positions, last_window = np.hstack(minimizers)
        in_bounds = positions + self.reach <= np.repeat(
            offsets[1:], np.diff(np.searchsorted(positions, offsets))
        )
        mask = in_bounds & (np.diff(positions, append=-1) != 0)
        return Anchors(
            positions[mask],
            last_window[mask],
            RangeHasher(data)(positions[mask], positions[mask] + self.reach),
        )

    def stretches(
        self, anchors: Anchors, is_duplicate: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte ranges that cover each candidate window exactly once, with each range's first fingerprint.

        A range starts a fixed distance before its first anchor, so that copies of a passage stay aligned.
        """
        positions, last_window, fingerprints = (
            column[is_duplicate] for column in anchors
        )
        if not len(positions):
            return positions, positions, fingerprints
        text_idx = np.searchsorted(offsets, positions, side="right") - 1
        breaks = np.flatnonzero(
            (np.diff(positions) > self.gap) | (np.diff(text_idx) > 0)
        )
        first = np.append(0, breaks + 1)
        last = np.append(breaks, len(positions) - 1)
        starts = np.maximum(positions[first] - self.gap + 1, offsets[text_idx[first]])
        ends = np.minimum(
            last_window[last] + self.reach + self.gap - 1, offsets[text_idx[first] + 1]
        )

        chunk_counts = np.maximum(
            (ends - starts - self.window) // STRETCH_WINDOWS + 1, 0
        )
        range_idx = segment_ids(chunk_counts)
        starts = concat_ranges(starts, chunk_counts, STRETCH_WINDOWS)
        ends = np.minimum(ends[range_idx], starts + STRETCH_WINDOWS + self.window - 1)
        return (
            starts,
            ends,
            fingerprints[
                np.minimum(np.searchsorted(positions, starts), last[range_idx])
            ],
        )
