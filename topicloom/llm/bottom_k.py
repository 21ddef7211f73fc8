"""Bottom-k sketches of word shingles (Broder, 1997), computed locally within a task.

A sketch holds a set's ``k`` smallest hashes under a single hash function. Up to the smaller of two
sketches' maxima, their values are a uniform sample of the sets' union, and the fraction present in
both estimates the Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from xxhash import xxh3_64_intdigest

MAX_HASH_VALUE = np.iinfo(np.int64).max
LISTS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of two shingle sets, as a percentage.
        sketch_size: Number of hashes retained per sketch.
        miss_chance: Upper bound on the false-negative probability for a pair at the threshold. It
            falls steeply for more similar pairs, and is zero for sets that fit in their sketches.
        fewest_hits: Minimum number of shared hashes, indexed by union sample size. A near-duplicate
            pair falls below it with probability at most ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sketch_size: int = 128
    miss_chance: float = 1e-9
    fewest_hits: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.sketch_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and min_percent must lie in (0, 100]"
            )
        min_hits = [
            self._hit_floor(sample_size)
            for sample_size in range(2 * self.sketch_size + 1)
        ]
        if min_hits[self.sketch_size] < 1:
            raise ValueError(
                "sketch_size is too small for this min_percent and miss_chance"
            )
        object.__setattr__(self, "fewest_hits", np.array(min_hits))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the word shingles. Lowercasing and whitespace splitting are ASCII-only."""
        words = text.lower().split()
        shifted = (
            words[start:] for start in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)

    def _hit_floor(self, n: int) -> int:
        hit_pct = self.min_percent
        miss_pct = 100 - self.min_percent
        binomial_cdf = 0.0
        for hits in range(n):
            binomial_cdf += (
                math.comb(n, hits) * hit_pct**hits * miss_pct ** (n - hits) / 100**n
            )
            if binomial_cdf > self.miss_chance:
                return hits
        return n


def hash_shingles(shingles: set[bytes]) -> np.ndarray:
    """Return the shingle hashes in ascending order. The first ``k`` form the sketch."""
    hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
    return np.sort(hashes.view(np.int64))


def link_documents(
    texts: Sequence[bytes],
    labels: np.ndarray,
    candidate_mask: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Merge near-duplicates under their smallest label. Each text must have at least one word.

    Candidate pairs are verified on their full shingle sets, highest estimated similarity first.
    Pairs already in the same component are skipped.

    Args:
        labels: Component labels, equal for documents already known to be connected.
        candidate_mask: Matrix selecting the pairs to compare.
    """
    shingle_sets = [config.shingles(text) for text in texts]
    estimates = _estimate_similarities(shingle_sets, config) * candidate_mask
    labels = labels.copy()
    for i, row in enumerate(estimates):
        candidates = np.flatnonzero((row > 0) & (labels != labels[i]))
        for j in candidates[np.argsort(-row[candidates], kind="stable")]:
            pair_labels = labels[i], labels[j]
            if pair_labels[0] != pair_labels[1] and config.links(
                shingle_sets[i], shingle_sets[j]
            ):
                labels[labels == max(pair_labels)] = min(pair_labels)
    return labels


def _estimate_similarities(
    sets: Sequence[set[bytes]], config: SimilarityConfig
) -> np.ndarray:
    """Estimate pairwise Jaccard similarity, returning 0 where the sketches rule out a match."""
    k = config.sketch_size
    min_percent = config.min_percent
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = [hash_shingles(shingles)[:k] for shingles in sets]
    cutoffs = np.where(sizes > k, [sketch[-1] for sketch in sketches], MAX_HASH_VALUE)
    sampled_counts = np.array(
        [np.searchsorted(sketch, cutoffs, "right") for sketch in sketches]
    )
    hits = _count_sketch_overlaps(sketches)
    sample_sizes = sampled_counts + sampled_counts.T - hits

    # Sampled hashes unique to one document cannot be in the intersection, which bounds its size.
    overlap_bounds = sizes[:, None] - (sampled_counts - hits)
    max_overlap = np.minimum(overlap_bounds, overlap_bounds.T)
    can_match = (100 + min_percent) * max_overlap >= min_percent * np.add.outer(
        sizes, sizes
    )
    has_enough_hits = hits >= config.fewest_hits[sample_sizes]
    return np.where(can_match & has_enough_hits, hits / sample_sizes, 0)


def _count_sketch_overlaps(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """Count the hashes shared by each pair of sketches, using an inverted index."""
    doc_ids = np.repeat(np.arange(len(sketches)), [len(sketch) for sketch in sketches])
    _, hash_ids, counts = np.unique(
        np.concatenate(sketches), return_inverse=True, return_counts=True
    )
    is_shared = counts[hash_ids] > 1
    doc_ids = doc_ids[is_shared]
    hash_ids = (np.cumsum(counts > 1) - 1)[hash_ids[is_shared]]
    overlaps = np.zeros((len(sketches), len(sketches)), np.float32)
    for start in range(0, hash_ids.max(initial=-1) + 1, LISTS_PER_PRODUCT):
        in_block = (hash_ids >= start) & (hash_ids < start + LISTS_PER_PRODUCT)
        incidence = np.zeros(
            (len(sketches), hash_ids[in_block].max() - start + 1), np.float32
        )
        incidence[doc_ids[in_block], hash_ids[in_block] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps.astype(np.int64)
