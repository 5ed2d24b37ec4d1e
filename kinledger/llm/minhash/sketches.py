"""Bottom-k sketches and task-local matching of the documents in a block.

A sketch holds the k smallest hashes of a set under a single hash function. The k smallest values of two merged sketches
are a uniform sample of the union of their sets, so the fraction present in both estimates the Jaccard similarity
(Broder, "On the resemblance and containment of documents", 1997).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np

from kinledger.llm.jaccard.components import find_local_components
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.ragged import sizes_to_offsets, get_parent_indices, concat_ranges

# Pairs are compared in batches whose arrays hold roughly this many elements.
_MAX_BATCH_VALUES = 1 << 20


@dataclass(frozen=True)
class SketchRule:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Sketches hold `k` values. `miss_chance` is the maximum allowed probability that they miss a true match.
    """

    threshold: float = 0.85
    shingle_words: int = 5
    k: int = 128
    miss_chance: float = 1e-12

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 0 < self.miss_chance < 0.5
        ):
            raise ValueError(
                "threshold must be in (0, 1], miss_chance in (0, 0.5), and a shingle needs a word"
            )
        if self.least_shared < 1:
            raise ValueError(
                f"{self.k} values are too few to keep the chance of a miss within {self.miss_chance}"
            )

    @cached_property
    def similarity(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def least_shared(self) -> int:
        """Minimum union-sketch overlap of a match, from a binomial tail bound with error of at most `miss_chance`."""
        p, k = self.similarity, self.k
        tails = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k + 1)
        )
        return sum(tail <= self.miss_chance for tail in tails)

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of sketch values that a set of each size must share with a matching set."""
        return np.minimum(
            -(-sizes * self.similarity.numerator // self.similarity.denominator),
            self.least_shared,
        )

    def sketches(self, shingle_sets: ShingleSets) -> ShingleSets:
        sizes = np.minimum(shingle_sets.sizes, self.k)
        return ShingleSets(
            shingle_sets.members[
                concat_ranges(sizes_to_offsets(shingle_sets.sizes)[:-1], sizes)
            ],
            sizes,
        )


class ComparisonBlock:
    """Compares a few hundred shingle sets by passing pairs through three increasingly expensive filters."""

    def __init__(self, shingle_sets: ShingleSets, rule: SketchRule):
        self._sets = shingle_sets
        self._rule = rule
        self._sketches = rule.sketches(shingle_sets)

    def overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that share enough sketch values and whose set sizes allow a match."""
        sizes = self._sets.sizes
        similarity = self._rule.similarity
        min_overlap = self._rule.needed(sizes)
        a, b = np.nonzero(
            self._sketches.overlaps() >= np.maximum.outer(min_overlap, min_overlap)
        )
        smaller = np.minimum(sizes[a], sizes[b])
        larger = np.maximum(sizes[a], sizes[b])
        size_mask = smaller * similarity.denominator >= larger * similarity.numerator
        return a[size_mask], b[size_mask]

    def estimates(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity as the fraction of its union sketch present in both sets."""
        k = self._rule.k
        pad_rank = len(self._sketches.members)
        merged = np.sort(np.hstack([self._ranks[a], self._ranks[b]]), axis=1)
        is_shared = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != pad_rank)
        shared_counts = is_shared.cumsum(axis=1, dtype=np.int32)
        in_union_sketch = np.arange(2, 2 * k + 1, dtype=np.int32) - shared_counts <= k
        union_sizes = (
            self._sketches.sizes[a] + self._sketches.sizes[b] - shared_counts[:, -1]
        )
        return (is_shared & in_union_sketch).sum(axis=1) / np.minimum(union_sizes, k)

    def are_linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check whether each pair's exact Jaccard similarity meets the threshold, using integer arithmetic."""
        overlaps = np.zeros(len(a), np.int64)
        batch_size = max(_MAX_BATCH_VALUES // self._bitmaps.shape[1], 1)
        for chunk in (
            slice(start, start + batch_size) for start in range(0, len(a), batch_size)
        ):
            overlaps[chunk] = np.bitwise_count(
                self._bitmaps[a[chunk]] & self._bitmaps[b[chunk]]
            ).sum(axis=1)
        union_sizes = self._sets.sizes[a] + self._sets.sizes[b] - overlaps
        similarity = self._rule.similarity
        return overlaps * similarity.denominator >= union_sizes * similarity.numerator

    def merged(self, components: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Return each set's component after merging matches. With multiple `sides`, only cross-side pairs are compared.

        Pairs that are already connected are skipped, so a large cluster of near duplicates needs few comparisons per set.
        """
        component_ids, roots = np.unique(components, return_inverse=True)
        a, b = self.overlapping()
        eligible = np.flatnonzero((sides[a] != sides[b]) | (sides == sides[0]).all())
        # Order pairs by diagonal so that the first few already cover every set.
        pairs = np.stack([a, b])[
            :, eligible[np.argsort((b - a)[eligible], kind="stable")]
        ]
        batch_size = len(roots)
        while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
            batch = pairs[:, :batch_size]
            pairs = pairs[:, batch_size:]
            candidates = batch[
                :, self.estimates(*batch) >= self._rule.least_shared / self._rule.k
            ]
            if candidates.size:
                roots = find_local_components(
                    len(component_ids),
                    *roots[candidates[:, self.are_linked(*candidates)]],
                )[roots]
            batch_size = min(2 * batch_size, _MAX_BATCH_VALUES // self._rule.k + 1)
        return component_ids[roots]

    @cached_property
    def _ranks(self) -> np.ndarray:
        """Matrix of value ranks with one row per sketch, padded with a sentinel greater than every rank."""
        values = self._sketches.members
        sizes = self._sketches.sizes
        ranks = np.full((len(sizes), self._rule.k), len(values), np.int32)
        ranks[np.arange(self._rule.k) < sizes[:, None]] = np.unique(
            values, return_inverse=True
        )[1]
        return ranks

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """One bitmap per set, with a bit for each shingle that occurs in more than one set in this block."""
        _, shingle_ids, doc_freqs = np.unique(
            self._sets.members, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        bit_positions = np.cumsum(doc_freqs > 1)
        rows = get_parent_indices(self._sets.sizes)[is_shared]
        bits = bit_positions[shingle_ids[is_shared]]
        bitmaps = np.zeros(
            (len(self._sets.sizes), bit_positions[-1] // 64 + 1), np.uint64
        )
        np.add.at(
            bitmaps.ravel(),
            rows * bitmaps.shape[1] + bits // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        return bitmaps
