"""Shingle sets, MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012): a pair's signatures are compared
one batch at a time, and the pair is dropped as soon as the posterior probability that it meets
the similarity threshold is negligible. The remaining pairs are compared exactly.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebook.llm.texts import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    mix_hashes,
    segment_sums,
)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, with text ``i`` at ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of distinct ``width``-word shingles, after ASCII lowercasing.

        A text with fewer than ``width`` words is a single shingle. A text with no words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        # Pad each text so that a short one fills a window without overlapping the next text.
        starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
        padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        values = rolling_hashes(padded, width)[concat_ranges(starts, counts)]
        offsets = lengths_to_offsets(counts)

        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values), bool)
        is_first_occurrence[1:] = values[1:] != values[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return cls(
            lengths_to_offsets(is_first_occurrence)[offsets],
            values[is_first_occurrence],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> list[np.ndarray]:
        """Return two 64-bit checksums per set, which together identify the set."""
        hash_arrays = (self.values, mix_hashes(self.values))
        return [
            segment_sums(hashes, self.offsets).view(np.int64) for hashes in hash_arrays
        ]

    def minima(self, num_hashes: int, family: int) -> np.ndarray:
        """Return each set's MinHash values for ``num_hashes`` hash functions from ``family``."""
        seeds = np.arange(1, num_hashes + 1, dtype=np.uint64) + np.uint64(family << 32)
        multipliers = mix_hashes(mix_hashes(seeds)).astype(np.uint32) | np.uint32(1)
        high_bits = (self.values >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        is_nonempty = self.sizes > 0
        starts = self.offsets[:-1][is_nonempty]
        products = np.empty_like(high_bits)
        minima_by_hash = np.empty((num_hashes, len(starts)), np.uint32)
        for row, multiplier in zip(minima_by_hash, multipliers):
            np.minimum.reduceat(
                np.multiply(high_bits, multiplier, out=products), starts, out=row
            )
        minima = np.zeros((len(is_nonempty), num_hashes), np.uint32)
        minima[is_nonempty] = minima_by_hash.T
        return minima


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, false-negative budget and LSH settings for near-duplicate detection.

    Half of ``miss_probability`` bounds the probability that a pair at the threshold shares no
    band. The other half is split across the batches, and bounds the posterior probability that a
    pair pruned after any batch actually meets the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-5
    band_rows: int = 5
    batches: int = 8
    batch_hashes: int = 32

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, free of floating-point rounding error."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies the miss probability."""
        log_no_collision = math.log1p(-(self.threshold**self.band_rows))
        return math.ceil(math.log(self.miss_probability / 2) / log_no_collision)

    def band_keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        minima = shingle_sets.minima(self.bands * self.band_rows, family=0)
        keys = mix_hashes(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix_hashes(keys + minima[:, row :: self.band_rows])
        return keys.view(np.int64)

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return MinHash signatures truncated to 16 bits per hash, indexed by set and batch.

        These use a different hash family from the bands, whose matches would bias the posterior.
        An accidental 16-bit collision can only keep a pair, never prune it.
        """
        minima = shingle_sets.minima(
            self.batches * self.batch_hashes, family=1
        ) >> np.uint32(1)
        return minima.astype(np.uint16).reshape(-1, self.batches, self.batch_hashes)

    def required_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches needed to stay a candidate after each batch.

        Under a uniform prior, ``m`` matches of ``n`` give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above ``t`` equals the probability that Binomial(n + 1, t) <= ``m``.
        """
        epsilon = self.miss_probability / 2 / self.batches
        t = self.threshold
        min_matches = []
        for batch in range(1, self.batches + 1):
            trials = batch * self.batch_hashes + 1
            successes = np.arange(trials + 1)
            log_coefficients = np.array(
                [math.log(math.comb(trials, k)) for k in successes]
            )
            pmf = np.exp(
                log_coefficients
                + successes * math.log(t)
                + (trials - successes) * math.log1p(-t)
            )
            min_matches.append(int(np.searchsorted(np.cumsum(pmf), epsilon)))
        return min_matches

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return intersection_sizes * denominator >= union_sizes * numerator


def prune_candidates(
    signatures: np.ndarray, pivot: int, candidates: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the candidates that have enough signature matches with the pivot after every batch."""
    matches = np.zeros(len(candidates), np.int64)
    for batch, cutoff in enumerate(min_matches):
        if not len(candidates):
            break
        matches += (signatures[candidates, batch] == signatures[pivot, batch]).sum(
            axis=1
        )
        candidates = candidates[matches >= cutoff]
        matches = matches[matches >= cutoff]
    return candidates
