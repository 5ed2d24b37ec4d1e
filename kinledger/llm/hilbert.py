"""Map documents onto a Hilbert curve so that nearby positions have similar content."""

import numpy as np

from kinledger.llm.ragged import get_parent_indices

_BUCKET_BITS = 9


def compute_curve_positions(
    token_ids: np.ndarray, counts: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Return a Hilbert index for each list of token ids, after feature hashing to a unit vector and random projection."""
    buckets = (token_ids.astype(np.uint32) * np.uint32(0x9E3779B1)) >> (
        32 - _BUCKET_BITS
    )
    flat_indices = (get_parent_indices(counts) << _BUCKET_BITS) + buckets
    frequencies = np.bincount(
        flat_indices, minlength=len(counts) << _BUCKET_BITS
    ).reshape(len(counts), -1)
    vectors = np.sqrt(frequencies / np.maximum(counts, 1)[:, None])
    points = vectors @ np.random.default_rng(seed).standard_normal(
        (1 << _BUCKET_BITS, dimensions)
    )
    bits = min(63 // dimensions, 32)
    grid = ((np.tanh(points / 2) + 1) / 2 * ((1 << bits) - 1)).astype(np.int64)
    return hilbert_index(grid, bits)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `bits`-bit coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        lower_bits = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap = np.where(reflect, 0, (axes[0] ^ axis) & lower_bits)
            axes[0] ^= np.where(reflect, lower_bits, swap)
            axis ^= swap
    index = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
