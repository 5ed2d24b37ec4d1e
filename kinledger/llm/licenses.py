"""Fuzzy matching of short license notices in text.

A notice that allows k edits is split into k + 1 seeds, so any match contains at least one unchanged seed. A single
Aho-Corasick automaton finds all exact seed matches, and bounded edit distance matching then checks only a small window
of words around each.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kinledger.llm.ragged import sizes_to_offsets
from kinledger.llm.words import LETTERS_AND_DIGITS, SPACE, Words
from kinledger.llm.workers import map_text_column

_MATCHES_SCHEMA = "array<struct<label: string, phrase: string, edits: int, word: long, words: int, start: long, end: long>>"


@dataclass(frozen=True)
class Notice:
    """A license label, a phrase of lowercase ASCII words that identifies it, and the maximum edit distance.

    `telling` holds the keywords that distinguish the license from others. Each allows one edit per five characters, so
    abbreviations and versions must match exactly: 'BSL' is a different license, not a misspelling of 'BSD'.
    """

    label: str
    phrase: str
    max_edits: int
    telling: str = ""

    def __post_init__(self):
        if not regex.fullmatch(
            "[a-z0-9]+( [a-z0-9]+)*", self.phrase
        ) or not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words with single spaces, longer than its max_edits"
            )
        if not set(self.telling.split()) <= set(self.phrase.split()):
            raise ValueError(f"{self.telling!r} must be words of {self.phrase!r}")


# Common wordings of license notices.
NOTICES = (
    Notice("agpl", "under the agpl license", 2, "agpl"),
    Notice("agpl-3", "gnu affero general public license", 3, "affero"),
    Notice("all-rights-reserved", "all rights reserved", 2, "reserved"),
    Notice("apache-1", "apache license version 1", 0),
    Notice("apache-2", "apache license version 2", 2, "apache 2"),
    Notice("bsd", "under the bsd license", 2, "bsd"),
    Notice("cc-by", "cc by 4 0", 0),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice(
        "cc-by-nc", "creative commons attribution noncommercial", 3, "noncommercial"
    ),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3, "sharealike"),
    Notice("cc0", "cc0 1 0 universal", 1, "cc0"),
    Notice("epl", "under the epl license", 2, "epl"),
    Notice("gpl", "under the gpl license", 1, "gpl"),
    Notice("gpl-1", "gnu general public license version 1", 3, "1"),
    Notice("gpl-2", "gnu general public license version 2", 3, "2"),
    Notice("gpl-3", "gnu general public license version 3", 3, "3"),
    Notice("isc", "under the isc license", 1, "isc"),
    Notice("lgpl", "gnu lesser general public license", 3, "lesser"),
    Notice("lgpl", "under the lgpl license", 2, "lgpl"),
    Notice("mit", "under the mit license", 2, "mit"),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2, "mozilla"),
    Notice("mpl", "under the mpl license", 0),
)


def find_notices(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add each document's word count (`n_words`) and the `notices` found in its `text`, ordered by position.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased; separators are collapsed to a
    single space. Matches align with word boundaries. Each has its notice's `label` and `phrase`, the edit distance
    (`edits`), the index of its first `word`, its length in `words`, and its half-open character span from `start` to
    `end`. A match is dropped if it overlaps one with fewer edits, so exact matches are always kept and ties are all
    reported.

    Each row is scanned independently of other rows and columns. Null or empty texts have no words or notices, and long
    texts are not truncated. Existing `n_words` and `notices` columns are overwritten, and empty input produces empty
    output.
    """
    scanner = _NoticeScanner(notices, to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA)))
    scan_result = map_text_column(
        documents, scanner.scan, f"struct<n_words: long, notices: {_MATCHES_SCHEMA}>"
    )
    return documents.withColumns(
        {"n_words": scan_result.n_words, "notices": scan_result.notices}
    )


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice], matches_type: pa.DataType):
        if not notices:
            raise ValueError("there must be a notice to look for")
        self._matches_type = matches_type
        self._notices = tuple(notices)
        self._seeds: dict[str, list[tuple[int, int]]] = {}
        for notice_idx, notice in enumerate(notices):
            n_seeds = notice.max_edits + 1
            for start, end in pairwise(
                len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                self._seeds.setdefault(notice.phrase[start:end], []).append(
                    (notice_idx, end)
                )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, LETTERS_AND_DIGITS)
        hits_by_row = [set() for _ in range(len(texts))]
        for row, notice_idx, first_word, window in self._candidates(words):
            if best_match := _find_closest_match(self._notices[notice_idx], window):
                word_offset, n_words, edits = best_match
                hits_by_row[row].add(
                    (first_word + word_offset, n_words, edits, notice_idx)
                )
        continuation_offsets = np.flatnonzero(words.raw >> 6 == 0b10)

        def build_record(
            row: int, first_word: int, n_words: int, edits: int, notice_idx: int
        ) -> tuple:
            byte_offsets = np.array(
                [
                    words.text_bounds[row],
                    words.starts[first_word],
                    words.ends[first_word + n_words - 1],
                ]
            )
            base, start, end = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            notice = self._notices[notice_idx]
            return (
                notice.label,
                notice.phrase,
                edits,
                first_word - words.bounds[row],
                n_words,
                start - base,
                end - base,
            )

        matches = [
            [build_record(row, *match) for match in _resolve_overlapping_matches(hits)]
            for row, hits in enumerate(hits_by_row)
        ]
        return pa.StructArray.from_arrays(
            [words.counts, pa.array(matches, self._matches_type)],
            ["n_words", "notices"],
        )

    def _candidates(self, words: Words) -> set[tuple[int, int, int, str]]:
        """Return the candidate window around each seed match as (row, notice index, first word index, window text)."""
        automaton = ahocorasick.Automaton()
        for seed, seed_refs in self._seeds.items():
            automaton.add_word(seed, seed_refs)
        automaton.make_automaton()
        case_folded = np.frombuffer(words.folded, np.uint8)
        keep_mask = case_folded != SPACE
        keep_mask[words.ends] = True
        normalized = case_folded[keep_mask].tobytes()
        starts = sizes_to_offsets(words.ends - words.starts + 1)

        candidates = set()
        for last_byte, seed_refs in automaton.iter(normalized.decode("latin-1")):
            row = (
                np.searchsorted(
                    words.bounds,
                    np.searchsorted(starts, last_byte, "right") - 1,
                    "right",
                )
                - 1
            )
            for notice_idx, seed_end in seed_refs:
                notice = self._notices[notice_idx]
                phrase_start = last_byte + 1 - seed_end
                # Each edit can insert a UTF-8 character of up to four bytes.
                low = phrase_start - 4 * notice.max_edits
                high = phrase_start + len(notice.phrase) + 4 * notice.max_edits
                first_word = max(np.searchsorted(starts, low), words.bounds[row])
                end_word = min(
                    np.searchsorted(starts, high + 1, "right") - 1,
                    words.bounds[row + 1],
                )
                if first_word < end_word:
                    window = normalized[
                        starts[first_word] : starts[end_word] - 1
                    ].decode(errors="replace")
                    candidates.add((row, notice_idx, first_word, window))
        return candidates


def _find_closest_match(notice: Notice, window: str) -> tuple[int, int, int] | None:
    """Return (word offset, word count, edit distance) for the closest whole-word match in the window, or None."""
    best_match = None
    for edits in range(notice.max_edits, -1, -1):
        match = _fuzzy_search_words(notice.phrase, edits, window)
        if not match:
            break
        has_keywords = all(
            _fuzzy_search_words(word, len(word) // 5, match[0])
            for word in notice.telling.split()
        )
        best_match = (
            (window.count(" ", 0, match.start()), match[0].count(" ") + 1, edits)
            if has_keywords
            else None
        )
    return best_match


def _fuzzy_search_words(phrase: str, max_edits: int, text: str) -> "regex.Match | None":
    return regex.search(f"(?<![^ ])(?:{phrase}){{e<={max_edits}}}(?![^ ])", text)


def _resolve_overlapping_matches(
    matches: set[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a text's matches in order of position, dropping any that overlap a match with fewer edits."""
    min_edits_by_word: dict[int, int] = {}
    for first_word, n_words, edits, _ in matches:
        for word_idx in range(first_word, first_word + n_words):
            min_edits_by_word[word_idx] = min(
                edits, min_edits_by_word.get(word_idx, edits)
            )
    for first_word, n_words, edits, notice_idx in sorted(matches):
        if all(
            min_edits_by_word[word_idx] == edits
            for word_idx in range(first_word, first_word + n_words)
        ):
            yield first_word, n_words, edits, notice_idx
