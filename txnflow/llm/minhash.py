"""MinHash signatures and Bayesian pruning of candidate pairs (BayesLSH).

The probability that two texts share a MinHash value equals their Jaccard similarity. Signatures are
compared incrementally: after each step, the match count gives a posterior for the similarity, and a
pair is pruned once it is very unlikely to reach the threshold. See Satuluri and Parthasarathy,
"Bayesian Locality Sensitive Hashing for Fast Similarity Search" (VLDB 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from txnflow.llm.ragged import RaggedArray, iter_batch_slices
from txnflow.llm.shingles import GOLDEN_GAMMA, mix64

# Each band packs four 16-bit MinHash values into one 64-bit integer.
VALUES_PER_BAND = 4
BANDS_PER_STEP = 8

_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching at Jaccard similarity >= `threshold` on `shingle_words`-word shingles.

    `tolerance` bounds both the probability that a pair exactly at the threshold shares no band and
    the posterior probability that a pruned pair actually meets the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def bands(self) -> int:
        miss_prob = max(1 - self.threshold**VALUES_PER_BAND, self.tolerance)
        return BANDS_PER_STEP * math.ceil(
            math.log(self.tolerance, miss_prob) / BANDS_PER_STEP
        )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute one row of MinHash bands per set of shingle hashes. Empty sets get all zeros."""
        seeds = np.arange(1, self.bands * VALUES_PER_BAND + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        min_hashes = np.zeros((len(shingle_sets), len(multipliers)), np.uint32)
        nonempty_rows = np.flatnonzero(shingle_sets.lengths)
        for batch in iter_batch_slices(
            shingle_sets.lengths[nonempty_rows], _CACHED_SHINGLES
        ):
            batch_sets = shingle_sets.take(nonempty_rows[batch])
            # Each odd multiplier permutes the odd integers. The lowest bit carries no information.
            odd_hashes, starts = (
                batch_sets.values.astype(np.uint32) | 1,
                batch_sets.offsets[:-1],
            )
            minima = [
                np.minimum.reduceat(odd_hashes * multiplier, starts)
                for multiplier in multipliers
            ]
            min_hashes[nonempty_rows[batch]] = np.column_stack(minima)
        return (min_hashes >> 1).astype(np.uint16).view(np.int64)

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches among `num_compared` values that a pair needs to be kept.

        With a uniform prior and m matches, the posterior probability of meeting the threshold is
        the binomial CDF at m for `num_compared` + 1 trials with success probability `threshold`.
        """
        if self.threshold == 1:
            return num_compared
        matches = np.arange(num_compared + 1)
        log_binom = np.append(
            0, np.cumsum(np.log((num_compared + 1 - matches) / (matches + 1)))
        )[:-1]
        misses = num_compared + 1 - matches
        log_prob = matches * math.log(self.threshold) + misses * math.log1p(
            -self.threshold
        )
        posterior = np.cumsum(np.exp(log_binom + log_prob))
        return min(num_compared, int(np.searchsorted(posterior, self.tolerance)))

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the columns of `pairs` (two row indices each) that pass every pruning step."""
        values = signatures.view(np.uint16)
        step = BANDS_PER_STEP * VALUES_PER_BAND
        matches = np.zeros(pairs.shape[1], np.int32)
        for num_compared in range(step, values.shape[1] + 1, step):
            chunk = values[:, num_compared - step : num_compared]
            matches += (chunk[pairs[0]] == chunk[pairs[1]]).sum(1, dtype=np.int32)
            keep_mask = matches >= self.least_matches(num_compared)
            pairs = pairs[:, keep_mask]
            matches = matches[keep_mask]
        return pairs
