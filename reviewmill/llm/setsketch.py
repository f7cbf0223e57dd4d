"""SetSketch (Ertl 2021): a MinHash variant that quantizes minima to exponentially spaced levels.

Each element draws an exponentially distributed value per register. A register stores the negative
logarithm of its minimum value, rounded down to a 16-bit level. Sketches are merged by element-wise
maximum, and the fraction of matching registers approximates the Jaccard similarity of two sets.
"""

from collections.abc import Sequence

import numpy as np

from reviewmill.llm.hashing import mixed

NUM_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# Ratio between adjacent levels and exponential distribution rate, per the paper's 16-bit settings.
BASE = 1.001
RATE = 20.0
# A pair is pruned only if its estimate is this many standard errors below the threshold.
LOG_LIKELIHOOD_MARGIN = 5.0
# Maximum false negative rate: the probability that a pair at the threshold matches in no LSH band.
MISS_PROBABILITY = 1e-5
# Likelihood search grid, as fractions of the maximum similarity possible for the two set sizes.
JACCARD_GRID = np.linspace(0.0, 1.0, 101)


def compute_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per set of hashes. An empty set produces all zeros.

    Each element's values are drawn in ascending order as the arrivals of a Poisson process, and
    each arrival is assigned to a random register. Drawing stops once the value exceeds all of the
    set's register minima, so most elements of a large set need only one draw.
    """
    elements = np.concatenate(sets)
    rows = np.arange(len(sets)).repeat([len(hashes) for hashes in sets])
    minima = np.full((len(sets), NUM_REGISTERS), np.inf)
    last_values = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draw_indices = np.arange(num_draws, num_draws + 1 + num_draws // 2)
        random_bits = mixed(elements, draw_indices[:, None])
        increments = np.log(((random_bits >> 11).view(np.int64) + 0.5) / 2**53) / -(
            RATE * NUM_REGISTERS
        )
        values = last_values + increments.cumsum(axis=0)
        flat_indices = rows * NUM_REGISTERS + (
            random_bits & np.uint64(NUM_REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), values.ravel())
        active = np.flatnonzero(values[-1] < minima.max(axis=1)[rows])
        elements = elements[active]
        rows = rows[active]
        last_values = values[-1, active]
        num_draws += len(draw_indices)
    levels = np.floor(1 - np.log(minima) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches, one per row, into the sketch of the union of their sets."""
    return sketches.max(axis=0)


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that satisfy ``MISS_PROBABILITY`` at ``threshold``."""

    def false_negative_rate(width: int) -> float:
        return (1 - threshold**width) ** (NUM_REGISTERS // width)

    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (width for width in widths if false_negative_rate(width) <= MISS_PROBABILITY),
        default=1,
    )


class JointEstimate:
    """Maximum likelihood estimate of the Jaccard similarity between one set and several others.

    Uses both set sizes and the counts of greater, smaller and equal registers, which is more
    accurate than counting equal registers alone.
    """

    def __init__(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
        self._smaller = (sketch < other_sketches).sum(axis=1, keepdims=True)
        self._own_share = (size / (size + other_sizes))[:, None]
        self._ceiling = np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
        log_likelihoods = self._log_likelihood(self._ceiling[:, None] * JACCARD_GRID)
        self._peak = log_likelihoods.max(axis=1)
        self.similarity = self._ceiling * JACCARD_GRID[log_likelihoods.argmax(axis=1)]

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity could be at least ``threshold``.

        A pair is ruled out by either its set sizes or a likelihood-ratio test.
        """
        deviance = 2 * (self._peak - self._log_likelihood(threshold)[:, 0])
        is_plausible = (self.similarity >= threshold) | (
            deviance <= LOG_LIKELIHOOD_MARGIN**2
        )
        return is_plausible & (self._ceiling >= threshold)

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def exceedance_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_greater = exceedance_probability(self._own_share)
        p_smaller = exceedance_probability(1 - self._own_share)
        return (
            self._greater * np.log(p_greater)
            + self._smaller * np.log(p_smaller)
            + (NUM_REGISTERS - self._greater - self._smaller)
            * np.log1p(-p_greater - p_smaller)
        )
