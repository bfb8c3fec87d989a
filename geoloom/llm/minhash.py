"""MinHash signatures of word shingles, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012) with a uniform prior.
"""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from geoloom.functions.sampling import DEFAULT_SEED
from geoloom.llm.arrays import sizes_to_offsets, ranges, mix64
from geoloom.llm.text import hash_texts, split_words

# Store only the low bits of each MinHash value. Collisions are rare enough to ignore.
SIGNATURE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are a candidate pair if all ``band_size`` values match in any of the ``bands``. With
    the defaults, the false negative rate at the threshold is three in a million. Values are then
    compared ``step`` at a time, and a pair is pruned as soon as the posterior probability that its
    similarity reaches ``threshold`` falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    bands: int = 32
    band_size: int = 5
    step: int = 32
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError(
                "threshold must be within (0, 1] and tolerance within [0, 1)"
            )
        if min(self.shingle_words, self.bands, self.band_size, self.step) < 1:
            raise ValueError(
                "shingle_words, bands, band_size and step must be positive"
            )

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def stages(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count of each pruning stage."""
        stops = [*range(self.step, self.values, self.step), self.values]
        return [
            (slice(a, b), self.matches_needed(b)) for a, b in zip([0, *stops], stops)
        ]

    def matches_needed(self, n_compared: int) -> int:
        """Return the minimum number of matches in ``n_compared`` values needed to avoid pruning.

        After m matches the similarity follows Beta(m + 1, n_compared - m + 1). Its mass above the
        threshold equals the CDF of Binomial(n_compared + 1, threshold) at m.
        """
        n, p = n_compared + 1, self.threshold
        pmf = (math.comb(n, m) * p**m * (1 - p) ** (n - m) for m in range(n))
        passing_counts = (
            m for m, cdf in enumerate(accumulate(pmf)) if cdf >= self.tolerance
        )
        return next(passing_counts, n_compared)


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles, including duplicates, and each text's offsets.

    Words are lowercased. A text shorter than ``shingle_words``, even if empty, gives one shingle.
    """
    words = split_words(texts)
    offsets = sizes_to_offsets(np.maximum(words.counts, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    word_hashes = hash_texts(pc.utf8_lower(words.vocabulary))
    padded[ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for shift in range(shingle_words):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    counts = np.diff(offsets) - shingle_words + 1
    return hashes[ranges(offsets[:-1], counts)], sizes_to_offsets(counts)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    hashes, offsets = hash_shingles(texts, shingle_words)
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in pairwise(offsets))
    return [row[np.concatenate([[True], row[1:] != row[:-1]])] for row in sorted_hashes]


def jaccard(texts: pa.Array, others: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the exact row-wise Jaccard similarity between ``texts`` and ``others``."""
    others = others.fill_null("").dictionary_encode()
    other_sets = build_shingle_sets(others.dictionary, shingle_words)
    similarities = []
    for shingles, other_idx in zip(
        build_shingle_sets(texts, shingle_words), others.indices.to_numpy()
    ):
        n_shared = len(
            np.intersect1d(shingles, other_sets[other_idx], assume_unique=True)
        )
        similarities.append(
            n_shared / (len(shingles) + len(other_sets[other_idx]) - n_shared)
        )
    return np.array(similarities)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Compute the MinHash signature matrix, with one row per text."""
    seed_offset = (config.seed << 32) % 2**64
    random_values = mix64(seed_offset + np.arange(config.values, dtype=np.uint64))
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    min_hashes = np.empty((config.values, len(offsets) - 1), np.uint32)
    for row, multiplier in zip(min_hashes, random_values.astype(np.uint32) | 1):
        np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), offsets[:-1], out=row
        )
    return min_hashes.T.astype(SIGNATURE_DTYPE, order="C")


def prune_candidate_pairs(
    signatures: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    stages: list[tuple[slice, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs from ``a`` and ``b`` whose signatures pass all pruning ``stages``."""
    matches = np.zeros(len(a), np.int64)
    for stage_slice, min_matches in stages:
        matches += np.count_nonzero(
            signatures[a, stage_slice] == signatures[b, stage_slice], axis=1
        )
        is_candidate = matches >= min_matches
        a = a[is_candidate]
        b = b[is_candidate]
        matches = matches[is_candidate]
    return a, b
