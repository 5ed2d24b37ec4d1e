"""In-memory shingle hash sets and intersection counts, for use within a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from kinledger.llm.ragged import (
    sizes_to_offsets,
    from_binary,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
    find_runs,
    to_binary,
)
from kinledger.llm.words import Words, hash_ngrams

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """A ragged array of sets: `members` concatenates each set's sorted 64-bit hashes, and `sizes` holds set sizes."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build a shingle set for each text.

        A text with fewer than `shingle_words` words forms a single shingle, and a text with no words has none.
        """
        words = Words(texts)
        layout, text_starts = words.laid_out(gap=shingle_words)
        sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        hashes = hash_ngrams(layout, range(shingle_words))[
            concat_ranges(text_starts, sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = flag_run_starts(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[distinct_mask], np.diff(sizes_to_offsets(distinct_mask)[offsets])
        )

    @classmethod
    def unpack(cls, column: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        return cls(*from_binary(column, np.uint64))

    def pack(self) -> pa.Array:
        return to_binary(self.members, self.sizes)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two int64 values."""
        spans = pairwise(sizes_to_offsets(self.sizes).tolist())
        digest_bytes = b"".join(
            xxhash.xxh3_128_digest(self.members[start:end]) for start, end in spans
        )
        return np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)

    def take(self, rows: np.ndarray) -> "ShingleSets":
        return ShingleSets(
            self.members[
                concat_ranges(sizes_to_offsets(self.sizes)[rows], self.sizes[rows])
            ],
            self.sizes[rows],
        )

    def compared_with(self, pivots: "ShingleSets") -> tuple[np.ndarray, np.ndarray]:
        """Return each set's intersection and union sizes with a few pivots, using an inverted index of the pivots."""
        order = np.argsort(pivots.members)
        index = pivots.members[order]
        pivot_rows = get_parent_indices(pivots.sizes)[order]
        starts = np.searchsorted(index, self.members)
        hits = np.searchsorted(index, self.members, "right") - starts
        pair_idx = (
            np.repeat(get_parent_indices(self.sizes), hits) * len(pivots.sizes)
            + pivot_rows[concat_ranges(starts, hits)]
        )
        intersection = np.bincount(
            pair_idx, minlength=len(self.sizes) * len(pivots.sizes)
        ).reshape(len(self.sizes), -1)
        return intersection, self.sizes[:, None] + pivots.sizes - intersection

    def overlaps(self) -> np.ndarray:
        """Return pairwise intersection sizes as a strictly upper triangular matrix.

        Rare shingles are counted individually, and the rest by multiplying incidence matrices.
        """
        n_sets = len(self.sizes)
        order = np.argsort(self.members, kind="stable")
        rows = get_parent_indices(self.sizes)[order]
        starts, freqs = find_runs(self.members[order])
        intersection = np.zeros((n_sets, n_sets), np.int64)

        is_rare = freqs <= max(n_sets // 32, 1)
        left = concat_ranges(starts[is_rare], freqs[is_rare] - 1)
        ends = np.repeat((starts + freqs)[is_rare], freqs[is_rare] - 1)
        right = left + 1
        while len(left):
            np.add.at(intersection.ravel(), rows[left] * n_sets + rows[right], 1)
            has_next = right + 1 < ends
            left = left[has_next]
            right = right[has_next] + 1
            ends = ends[has_next]

        starts = starts[~is_rare]
        freqs = freqs[~is_rare]
        chunk_size = _MATRIX_CELLS // n_sets
        for offset in range(0, len(starts), chunk_size):
            sizes = freqs[offset : offset + chunk_size]
            incidence = np.zeros((n_sets, len(sizes)), np.float32)
            incidence[
                rows[concat_ranges(starts[offset : offset + chunk_size], sizes)],
                get_parent_indices(sizes),
            ] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        return np.triu(intersection, 1)
