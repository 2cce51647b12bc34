"""Balanced sampling by the cube method (Deville and Tillé, 2004), balancing token and document totals."""

import numpy as np

# Inclusion probabilities within this tolerance of 0 or 1 are rounded and treated as decided.
PROBABILITY_TOLERANCE = 1e-9
# In the landing phase, an error of one document costs as much as this fraction of the mean tokens per document.
DOCUMENT_COUNT_PENALTY = 0.05


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but `max_undecided` units (at least two), preserving both totals and each unit's expected value.

    Each step picks a direction in the null space of the two totals and moves along it until some unit reaches 0 or 1.
    The sign is drawn so that the expected change is zero. The direction moves the largest undecided unit and spreads
    the compensation over the others, so large units are decided first and small ones are left for the landing phase.
    """
    probs = probs.copy()
    units = np.argsort(-sizes, kind="stable")
    while len(units := units[is_undecided(probs[units])]) > max_undecided:
        current = probs[units]
        direction = _balanced_direction(sizes[units], current * (1 - current))
        with np.errstate(divide="ignore"):
            pos_step = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min()
            neg_step = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min()
        updated = current + direction * (
            pos_step if rng.random() * (pos_step + neg_step) < neg_step else -neg_step
        )
        probs[units] = np.where(
            np.minimum(updated, 1 - updated) < PROBABILITY_TOLERANCE,
            updated > 0.5,
            updated,
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the few remaining units by exhaustively searching for the rounding that best preserves the totals."""
    probs, units = probs.copy(), np.flatnonzero(is_undecided(probs))
    if len(units):
        roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
        errors = roundings - probs[units]
        token_error = np.abs((errors * sizes[units]).sum(axis=1)) / max(sizes.mean(), 1)
        probs[units] = roundings[
            np.argmin(token_error + DOCUMENT_COUNT_PENALTY * np.abs(errors.sum(axis=1)))
        ]
    return probs


def _balanced_direction(sizes: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return a direction that moves the first unit and compensates with the others, weighted by their `variances`.

    Requires at least three units, sorted by descending size.
    """
    weights = variances[1:] / variances[1:].sum()
    if sizes[1] == sizes[-1]:
        # Units of equal size can only compensate for another unit of that size.
        return np.concatenate([[0, 1], -weights[1:] / weights[1:].sum()])
    deviations = sizes - sizes[-1] - (weights * (sizes[1:] - sizes[-1])).sum()
    return np.concatenate(
        [
            [1],
            -weights
            * (
                1
                + deviations[0] * deviations[1:] / (weights * deviations[1:] ** 2).sum()
            ),
        ]
    )
