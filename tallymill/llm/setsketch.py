"""SetSketch: mergeable, locality-sensitive registers (Ertl, "SetSketch: Filling the Gap between MinHash and
HyperLogLog", 2021).

Every element generates exponentially spaced points, each assigned to a random register. A register stores the
minimum point ``x`` over all elements, quantized to ``floor(1 - log_b(x))``. The sketch of a union is therefore the
register-wise maximum, and the probability that two sets agree in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np

from tallymill.functions.arrays import GOLDEN_RATIO, splitmix64, parent_indices

N_REGISTERS = 256
REGISTER_TYPE = np.dtype("<u2")

# With this base and rate, 16 bits cover sets of 1 to 10**18 elements.
_BASE, _RATE = 1.001, 20.0
_SETS_PER_BATCH = 64
_EPSILON = 1e-9


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes delimited by ``offsets``. Empty sets get all zeros."""
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), REGISTER_TYPE)
    for start in range(0, len(registers), _SETS_PER_BATCH):
        batch_offsets = offsets[start : start + _SETS_PER_BATCH + 1]
        points = _smallest_points(
            elements[batch_offsets[0] : batch_offsets[-1]], batch_offsets
        ) / (_RATE * N_REGISTERS)
        levels = np.floor(1 - np.log(points) / math.log(_BASE))
        registers[start : start + _SETS_PER_BATCH] = levels.clip(
            0, np.iinfo(REGISTER_TYPE).max
        )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


def registers_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``threshold``."""
    widths = range(1, N_REGISTERS + 1)
    return max(
        (n for n in widths if (1 - threshold**n) ** (N_REGISTERS // n) <= miss_rate),
        default=1,
    )


class JointEstimate:
    """Estimates Jaccard similarity from pairs of sketches and their set cardinalities.

    Besides the fraction of equal registers, it uses which side is greater where registers differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._n_greater = (left > right).sum(axis=1, dtype=np.int16).astype(float)
        self._n_less = (left < right).sum(axis=1, dtype=np.int16).astype(float)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._right_share = 1 - self._left_share

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood similarity estimate, which has a closed form for a base this close to 1."""
        u, v = self._left_share, self._right_share
        left_term = u**2 * (N_REGISTERS - self._n_greater)
        right_term = v**2 * (N_REGISTERS - self._n_less)
        root = np.sqrt(
            (left_term - right_term) ** 2
            + 4 * self._n_greater * self._n_less * (u * v) ** 2
        )
        return (left_term + right_term - root) / (2 * N_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the counts of greater, smaller and equal registers."""
        p_greater = _prob_register_greater(
            self._left_share - self._right_share * similarity
        )
        p_less = _prob_register_greater(
            self._right_share - self._left_share * similarity
        )
        counts = (
            self._n_greater,
            self._n_less,
            N_REGISTERS - self._n_greater - self._n_less,
        )
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip(counts, (p_greater, p_less, 1 - p_greater - p_less))
        )

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Flag pairs that may reach ``threshold``, using a likelihood-ratio test.

        The false negative rate for pairs at ``threshold`` is below ``miss_rate``.
        """
        estimate = self.similarity()
        size_ratio = self._left_share / self._right_share
        is_plausible = self.log_likelihood(threshold) - self.log_likelihood(
            estimate
        ) >= math.log(miss_rate)
        passes_size_filter = (
            np.minimum(size_ratio, 1 / size_ratio) >= threshold - _EPSILON
        )
        return passes_size_filter & ((estimate >= threshold) | is_plausible)


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to it."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)


def _smallest_points(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum point for each set and register.

    An element's points are increasing, so sampling stops once it can no longer lower any minimum in its set.
    """
    min_points = np.full((len(offsets) - 1, N_REGISTERS), np.inf)
    set_idx = parent_indices(offsets)
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 2, dtype=np.uint64
        ) + np.uint64(1)
        bits = splitmix64(elements + draws[:, None] * GOLDEN_RATIO)
        gaps = -np.log(((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
        points = last_points + gaps.cumsum(axis=0)
        register_idx = set_idx * N_REGISTERS + (bits.view(np.int64) & N_REGISTERS - 1)
        np.minimum.at(min_points.ravel(), register_idx.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1, active]
    return min_points
