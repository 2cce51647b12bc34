"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity helpers."""

import numpy as np

from fragmentkit.llm.kernels.arrays import mix64

# Number of elements sampled per batch, chosen so that the working set fits in the CPU cache.
SLAB = 128


class WeightedMinHash:
    """Weighted MinHash: each sample of two sets matches with probability equal to their weighted Jaccard similarity."""

    def __init__(self, num_samples: int):
        self._multipliers = (mix64(np.arange(1, 5 * num_samples + 1)) | 1).reshape(
            5, num_samples, 1
        )

    def __call__(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set of well-mixed 64-bit elements with positive weights."""
        rows = np.arange(self._multipliers.shape[1])
        min_log_value = np.full(len(rows), np.inf)
        signature = np.zeros(len(rows), np.uint64)
        for start in range(0, len(elements), SLAB):
            batch = elements[start : start + SLAB]
            log_weights = np.log(weights[start : start + SLAB])
            uniform = (
                ((self._multipliers * batch) >> 41).astype(np.int32).astype(np.float32)
            )
            uniform += 0.5
            uniform *= 2.0**-23
            # The negative log of the product of two uniform samples follows Gamma(2, 1).
            rate = -np.log(uniform[0] * uniform[1])
            cost = -np.log(uniform[2] * uniform[3])
            shift = uniform[4]
            step = np.floor(log_weights / rate + shift)
            log_value = np.log(cost) - rate * (step - shift + 1)

            min_idx = log_value.argmin(axis=1)
            is_new_min = log_value[rows, min_idx] < min_log_value
            min_log_value[is_new_min] = log_value[rows, min_idx][is_new_min]
            signature[is_new_min] = (
                batch[min_idx] + step[rows, min_idx].astype(np.int64).view(np.uint64)
            )[is_new_min]
        return signature


def weighted_intersection(
    a: np.ndarray, a_weights: np.ndarray, b: np.ndarray, b_weights: np.ndarray
) -> float:
    """Sum the minimum weight of each element in both sets. The sets must be non-empty and sorted ascending."""
    b_idx = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return float(
        np.minimum(a_weights, b_weights[b_idx])[b[b_idx] == a].sum(dtype=np.float64)
    )
