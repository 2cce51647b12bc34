"""Binary fuse filters (Graf and Lemire, 2022): static approximate sets of 64-bit keys at just over a byte per key."""

import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np

from fragmentkit.llm.kernels.arrays import GOLDEN, mix64

HEADER_FORMAT = "<III"


@dataclass(frozen=True)
class FuseFilter:
    """Membership filter with no false negatives and a false positive rate of 1/256.

    Each key maps to one slot in each of three adjacent segments, and the XOR of those slots is its fingerprint.
    """

    seed: int
    segment_bits: int
    segments: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and space overhead follow the paper's parameters for 3-wise filters.
        segment_bits = min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        for seed in itertools.count():
            num_segments = max(math.ceil(capacity / 2**segment_bits) - 2, 1) + seed // 4
            candidate = cls(
                seed,
                segment_bits,
                num_segments,
                np.zeros((num_segments + 2) << segment_bits, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> "FuseFilter":
        return cls(
            *struct.unpack_from(HEADER_FORMAT, data),
            np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        )

    def to_bytes(self) -> bytes:
        return (
            struct.pack(HEADER_FORMAT, self.seed, self.segment_bits, self.segments)
            + self.slots.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slot_idx, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_idx], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + self.seed * GOLDEN % 2**64)
        probe_idx = np.arange(3, dtype=np.uint64)
        segments = (((hashes >> 32) * self.segments) >> 32)[:, None] + probe_idx
        slot_offsets = (mix64(hashes)[:, None] >> probe_idx * 20) & (
            (1 << self.segment_bits) - 1
        )
        return ((segments << self.segment_bits) + slot_offsets).astype(
            np.int64
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots, then assign those slots in reverse order. Return False if any keys remain."""
        slot_idx, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_idx.ravel(), minlength=len(self.slots))
        key_idx_sums = np.zeros(len(self.slots), np.int64)
        np.add.at(key_idx_sums, slot_idx.ravel(), np.repeat(np.arange(len(keys)), 3))

        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_idx = np.unique(key_idx_sums[singletons], return_index=True)
            layers.append((peeled, singletons[first_idx]))
            updated_slots = slot_idx[peeled].ravel()
            np.subtract.at(key_counts, updated_slots, 1)
            np.subtract.at(key_idx_sums, updated_slots, np.repeat(peeled, 3))
            singletons = updated_slots[key_counts[updated_slots] == 1]
        for peeled, target_slots in reversed(layers):
            self.slots[target_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.slots[slot_idx[peeled]], axis=1
            )
        return not key_counts.any()
