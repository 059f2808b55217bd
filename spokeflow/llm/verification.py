"""Verify MinHash near-duplicate candidates with as few exact comparisons as possible.

Signatures are compared one batch of hashes at a time. After each batch, a candidate is pruned if
the posterior probability that it reaches the threshold is negligible. The remaining candidates are
compared on their full shingle sets (BayesLSH-Lite: Satuluri and Parthasarathy, VLDB 2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from spokeflow.llm.minhash import min_bands_required, compute_minhash_signatures
from spokeflow.llm.ragged import Ragged
from spokeflow.llm.texts import split_ascii_lower_words, hash_shingles

# One byte of each MinHash is kept, so a band of eight is one 64-bit key.
_ROWS_PER_BAND = 8
_RANDOM_COLLISION_RATE = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and false-negative bound for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. ``miss_probability`` bounds both the probability that a pair
    at the threshold shares no band, and the posterior probability that a pruned pair was a match.
    """

    percent: int = 85
    shingle_words: int = 5
    miss_probability: float = 1e-6
    hashes_per_batch: int = 64

    def __post_init__(self) -> None:
        # A threshold below 50% would require thousands of eight-hash bands.
        if not 50 <= self.percent <= 100:
            raise ValueError(
                f"the similarity must be 50 to 100 percent, not {self.percent}"
            )

    @cached_property
    def n_bands(self) -> int:
        return min_bands_required(
            self.percent / 100, _ROWS_PER_BAND, self.miss_probability
        )

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """Each batch of hashes, with the cumulative match count a pair needs to avoid pruning."""
        n_hashes = self.n_bands * _ROWS_PER_BAND
        starts = range(0, n_hashes, self.hashes_per_batch)
        ends = [*starts[1:], n_hashes]
        match_rate = 1 - (1 - self.percent / 100) * (1 - _RANDOM_COLLISION_RATE)
        return [
            (
                slice(start, end),
                min_matching_hashes(end, match_rate, self.miss_probability / len(ends)),
            )
            for start, end in zip(starts, ends, strict=True)
        ]

    def sets(self, texts: pa.StringArray) -> Ragged:
        """Return each text's distinct shingles, padding short non-empty texts to one shingle."""
        words = split_ascii_lower_words(texts).hashes()
        n_missing = np.maximum(self.shingle_words - words.sizes, 0) * (words.sizes > 0)
        padded_values = np.insert(
            words.values, np.repeat(words.offsets[1:], n_missing), 0
        )
        padded_words = Ragged.of_sizes(padded_values, words.sizes + n_missing)
        return hash_shingles(padded_words, self.shingle_words).distinct()

    def bands(self, shingles: Ragged) -> np.ndarray:
        """Return a row of LSH band keys per set. Viewed as bytes, it is the set's signature."""
        leading_bytes = (
            compute_minhash_signatures(shingles, self.n_bands * _ROWS_PER_BAND) >> 24
        )
        return leading_bytes.astype(np.uint8).view(np.int64)

    def merge(
        self, shingles: Ragged, bands: np.ndarray, components: np.ndarray, n_left: int
    ) -> np.ndarray:
        """Merge near-duplicate ``components`` in a bounded block, keeping the smallest label.

        The first ``n_left`` texts are compared with the rest, or with each other if there are no
        more. Pairs already in the same component are skipped, so a block of near duplicates costs
        about one comparison per text.
        """
        labels, sizes = components.copy(), shingles.sizes
        encoded = pa.array(shingles.values).dictionary_encode()
        shingles = Ragged(encoded.indices.to_numpy().astype(np.intp), shingles.offsets)
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        for left in range(n_left):
            right_start = n_left if n_left < len(labels) else left + 1
            candidates = right_start + np.flatnonzero(
                labels[right_start:] != labels[left]
            )
            shingle_mask[shingles.row(left)] = True
            for right in self.survivors(bands, left, candidates).tolist():
                if labels[right] == labels[left]:
                    continue
                intersection_size = np.count_nonzero(shingle_mask[shingles.row(right)])
                union_size = sizes[left] + sizes[right] - intersection_size
                if (
                    intersection_size
                    and 100 * intersection_size >= self.percent * union_size
                ):
                    smaller, larger = sorted((labels[left], labels[right]))
                    labels[labels == larger] = smaller
            shingle_mask[shingles.row(left)] = False
        return labels

    def survivors(
        self, bands: np.ndarray, text_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the unpruned ``candidates`` that share a band with the text, best match first."""
        candidates = candidates[(bands[candidates] == bands[text_index]).any(axis=1)]
        signatures = bands.view(np.uint8)
        n_matches = np.zeros(len(candidates), np.intp)
        for batch, min_matches in self.batches:
            if not len(candidates):
                break
            n_matches += (
                signatures[candidates, batch] == signatures[text_index, batch]
            ).sum(axis=1)
            keep_mask = n_matches >= min_matches
            candidates = candidates[keep_mask]
            n_matches = n_matches[keep_mask]
        return candidates[np.argsort(-n_matches)]


def min_matching_hashes(n_hashes: int, rate: float, min_posterior: float) -> int:
    """Return the fewest matches for which P(true rate >= ``rate``) reaches ``min_posterior``.

    Under a uniform prior, ``m`` matches give the posterior Beta(m + 1, n - m + 1). Its mass above
    ``rate`` equals the probability of at most ``m`` successes in ``n + 1`` trials at that rate.
    """
    posterior, n_trials = 0.0, n_hashes + 1
    for count in range(n_hashes if rate < 1 else 0):
        log_prob = count * math.log(rate) + (n_trials - count) * math.log1p(-rate)
        posterior += math.exp(math.log(math.comb(n_trials, count)) + log_prob)
        if posterior >= min_posterior:
            return count
    return n_hashes
