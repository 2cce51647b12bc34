"""Candidate filters and exact verification for matching strings within a small edit distance."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from fragmentkit.llm.kernels.arrays import (
    RangeHasher,
    mix64,
    segment_ids,
    concat_ranges,
)

SKETCH_WORDS = 4
# An edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


@dataclass(frozen=True)
class EditThreshold:
    """Match threshold allowing one edit per `chars_per_edit` characters of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 20

    def __post_init__(self):
        if self.max_edits < 0 or self.chars_per_edit < 2:
            raise ValueError(
                f"max_edits must be at least 0 and chars_per_edit at least 2, got {self}"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(self.max_edits, length // self.chars_per_edit)

    def matches(self, a: str, b: str) -> bool:
        return is_within_edit_distance(a, b, int(self.edits(min(len(a), len(b)))))

    def segment_keys(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the blocking keys, each key's line index, and whether the key is an indexed segment of that line.

        A line that allows k edits is indexed by k + 1 evenly sized segments, at least one of which is unchanged in a
        match. Each line probes for the segments of every length that a shorter match can have. Segment i only needs
        to be probed at positions with at most i edits before it and at most k - i edits after it.
        """
        hasher = RangeHasher(characters)
        lengths = np.diff(offsets)
        keys, line_idx, is_indexed = [], [], []
        for length_diff in range(self.max_edits + 1):
            for segment in range(self.max_edits + 1):
                lines = np.flatnonzero(
                    self.edits(lengths - length_diff) >= max(length_diff, segment, 1)
                )
                length = lengths[lines] - length_diff
                edits = self.edits(length)
                start = segment * length // (edits + 1)
                end = (segment + 1) * length // (edits + 1)
                segment_tag = mix64(length * (self.max_edits + 1) + segment)
                for shift in range(-segment, segment + 1):
                    is_valid = (
                        (abs(length_diff - shift) <= edits - segment)
                        & (start + shift >= 0)
                        & (end + shift <= length + length_diff)
                    )
                    origin = offsets[lines[is_valid]] + shift
                    keys.append(
                        hasher(origin + start[is_valid], origin + end[is_valid])
                        ^ segment_tag[is_valid]
                    )
                    line_idx.append(lines[is_valid])
                    is_indexed.append(np.full(len(origin), length_diff == shift == 0))
        return (
            np.concatenate(keys),
            np.concatenate(line_idx),
            np.concatenate(is_indexed),
        )


def build_bigram_sketches(
    characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Build a sketch of `SKETCH_WORDS` 64-bit words per non-empty line, toggling one bit for each character bigram."""
    positions = concat_ranges(starts, lengths - 1)
    num_bits = 64 * SKETCH_WORDS
    bit_idx = (
        mix64(characters[positions].astype(np.uint64) << 32 | characters[positions + 1])
        % num_bits
    ).astype(np.int64)
    sketches = np.zeros(len(starts) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        sketches,
        segment_ids(lengths - 1) * SKETCH_WORDS + (bit_idx >> 6),
        1 << (bit_idx & 63),
    )
    return sketches.reshape(-1, SKETCH_WORDS)


def is_within_edit_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most `limit`.

    Uses Hyyrö's banded variant of Myers' bit-vector algorithm. The bit vectors hold the vertical deltas of the
    2 * limit + 1 cells around the diagonal and shift down one row per column. The distance is tracked along the
    diagonal that ends in the last cell, where it never decreases.
    """
    b, a = sorted((a, b), key=len)
    prefix_length = bisect_left(
        range(len(b)), True, key=lambda i: a[: i + 1] != b[: i + 1]
    )
    a, b = a[prefix_length:], b[prefix_length:]
    distance = len(a) - len(b)
    high_bit = 1 << 2 * limit
    final_diagonal = 1 << min(limit + distance, 2 * limit)
    band_mask = 2 * high_bit - 1
    vert_pos = band_mask >> limit << limit
    vert_neg = 0
    char_masks = {}
    for column in range(-limit, len(b)):
        if distance > limit:
            break
        if column + limit < len(a):
            bits, last_column = char_masks.get(a[column + limit], (0, column))
            char_masks[a[column + limit]] = (
                bits >> column - last_column | high_bit,
                column,
            )
        if column >= 0:
            bits, last_column = char_masks.get(b[column], (0, column))
            match_mask = bits >> column - last_column
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
            ) & band_mask
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = diag_zero & vert_pos
            vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
            vert_neg = diag_zero >> 1 & horiz_pos
            distance += not diag_zero & final_diagonal
    return distance <= limit
