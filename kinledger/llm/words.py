"""Vectorized tokenization and word hashing for batches of texts within a task."""

import string
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kinledger.llm.ragged import sizes_to_offsets, from_binary, concat_ranges

SPACE = ord(" ")
_LONG_WORD_BYTES = 64


def _build_translation_table(is_delimiter: Callable[[str], bool]) -> bytes:
    return bytes(
        SPACE if is_delimiter(chr(byte)) else byte for byte in range(256)
    ).lower()


# Byte translation tables that lowercase A-Z and map word delimiters to a space.
WHITESPACE_DELIMITED = _build_translation_table(
    lambda character: character in string.whitespace
)
LETTERS_AND_DIGITS = _build_translation_table(
    lambda character: character.isascii() and not character.isalnum()
)
LETTERS = _build_translation_table(
    lambda character: character.isascii() and not character.isalpha()
)


class Words:
    """Tokenized texts, with words stored as byte offsets into one concatenated buffer. Null texts have no words."""

    def __init__(
        self, texts: pa.Array, translation_table: bytes = WHITESPACE_DELIMITED
    ):
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.raw, text_lengths = from_binary(space_terminated, np.uint8)
        self.text_bounds = sizes_to_offsets(text_lengths)
        self.folded = self.raw.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.folded, np.uint8) != SPACE, prepend=False)
        )
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits, eight bytes at a time. Hashes are always odd, reserving zero for padding."""
        chunks = np.ndarray(
            len(self.folded), "<u8", self.folded + bytes(8), strides=(1,)
        )
        byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = mix64(
            mix64(sizes.astype(np.uint64))
            ^ (chunks[self.starts] & byte_masks[np.minimum(sizes, 8)])
        )
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - offset
            chunk = (
                chunks[self.starts[pending_indices] + offset]
                & byte_masks[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.folded[self.starts[index] : self.ends[index]]
            )
        return hashes | 1

    def laid_out(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes padded with `gap` zeros around each text, and each text's start offset."""
        text_starts = self.bounds[:-1] + gap * np.arange(1, len(self.bounds))
        padded_hashes = np.zeros(self.bounds[-1] + gap * len(self.bounds), np.uint64)
        padded_hashes[concat_ranges(text_starts, self.counts)] = self.hashes()
        return padded_hashes, text_starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the n-gram defined by the ascending word `offsets` at every start position where it fits."""
    hashes = np.zeros(max(len(word_hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)
