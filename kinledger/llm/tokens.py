"""Encoding whole texts with a `tokenizers` file, inside a task."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from kinledger.llm.ragged import (
    sizes_to_offsets,
    from_binary,
    flag_run_starts,
    to_binary,
)
from kinledger.llm.words import SPACE

# The UTF-8 bytes with which white space beyond ASCII begins.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)
# The marks that commonly follow a word. Cut off, they no longer make it a new word.
_TRAILING_PUNCTUATION = ".,\n"
_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 4096
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """Gives exactly the tokenizer's ids without added special tokens.

    A plain byte-level tokenizer starts afresh at every space that is followed by a visible character, and at every mark
    that follows a letter. Texts are cut there into words, and each distinct word is encoded once and remembered, which
    is several times faster. Any other tokenizer gets the texts whole.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._id_type = id_type
        added = tokenizer.get_added_tokens_decoder().values()
        splitter = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and all(
                tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet()
            )
            and not any(
                one.lstrip
                or one.rstrip
                or " " in one.content
                or not one.content.isascii()
                for one in added
            )
        )
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[
            [*_WIDE_SPACE_LEADS, *(one.content.encode()[0] for one in added)]
        ] = False
        self._marks = [
            ord(mark)
            for mark in _TRAILING_PUNCTUATION
            if not any(mark in one.content for one in added)
        ]
        ids = range(tokenizer.get_vocab_size())
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(token) or "") for token in ids]
        )
        self._words = self._ids_of_words = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and how many each has. A null text has none."""
        texts = texts.fill_null("")
        if not self._by_word:
            encoded = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        data, sizes = from_binary(texts, np.uint8)
        is_cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE)
        is_cut[spaces] = self._opens_word[data[spaces + 1]]
        for mark in self._marks:
            before = np.flatnonzero(data[1:] == mark)
            is_cut[before + 1] = _IS_LETTER[data[before]]
        is_cut[sizes_to_offsets(sizes)] = True
        cuts = np.flatnonzero(is_cut)
        ids, counts = from_binary(
            self._recalled(to_binary(data, np.diff(cuts))), self._id_type
        )
        return ids, np.diff(
            sizes_to_offsets(counts)[np.searchsorted(cuts, sizes_to_offsets(sizes))]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids_of_words = pa.array([], pa.binary())
        known = len(self._words)
        coded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = coded.dictionary
        if len(self._words) > known:
            self._ids_of_words = pa.concat_arrays(
                [self._ids_of_words, self._encode_words(self._words[known:])]
            )
        return self._ids_of_words.take(coded.indices[known:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that open with a space are encoded many to a call, and told apart by the bytes of their tokens."""
        data, sizes = from_binary(words, np.uint8)
        bounds = sizes_to_offsets(sizes)
        starts = bounds[:-1]
        may_follow = (
            (sizes > 1)
            & (data[starts] == SPACE)
            & self._opens_word[data[starts + (sizes > 1)]]
        )
        calls = np.split(
            data, starts[~may_follow | flag_run_starts(starts // _BYTES_PER_CALL)][1:]
        )
        ids = np.concatenate([self._ids(call.tobytes().decode()) for call in calls])
        return to_binary(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)),
        )
