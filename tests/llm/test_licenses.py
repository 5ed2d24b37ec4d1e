"""Tests for license notice detection. All notices and misspellings are synthetic."""

import random

from kinledger.llm.licenses import Notice, find_notices
from tests.llm.corpus import (
    edit_distance,
    frame,
    keeps_clashing_columns,
    with_clashing_columns,
    with_typos,
    words_of,
)


def extract_notices(row):
    return [
        (notice.label, notice.edits, notice.word, row.text[notice.start : notice.end])
        for notice in row.notices
    ]


def test_reports_spans_and_edits_without_false_positives(spark):
    expected = {
        "Née 😀: released UNDER the\n  MIT-License.": [
            ("mit", 0, 3, "UNDER the\n  MIT-License")
        ],
        "under teh MIT license, CC BY-NC 4.0": [
            ("mit", 2, 0, "under teh MIT license"),
            ("cc-by-nc", 0, 4, "CC BY-NC"),
        ],
        "the Apaché Licence, Version 2.0": [
            ("apache-2", 2, 1, "Apaché Licence, Version 2")
        ],
        "Apache License, Version 1.1": [
            ("apache-1", 0, 0, "Apache License, Version 1")
        ],
        "under the MPL license": [("mpl", 0, 0, "under the MPL license")],
        "cc by nc cc by nc": [
            ("cc-by-nc", 0, 0, "cc by nc"),
            ("cc-by-nc", 0, 3, "cc by nc"),
        ],
        "acc by nc or cc by ncs, and under the": [],
        "mit license": [],
    }
    rows = find_notices(
        frame(spark, list(enumerate(expected)))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    ).collect()
    assert {row.text: extract_notices(row) for row in rows} == expected


def test_license_name_and_version_must_match_exactly(spark):
    expected = {
        f"under the {name} license": set()
        for name in ("BSL", "OSL", "site", "SIL", "MIT0", "ISO")
    }
    expected |= {
        f"under teh {name.upper()} license": {name}
        for name in ("agpl", "lgpl", "epl", "mit", "bsd")
    }
    expected |= {
        f"GNU Generel Public Licence version {n}": {f"gpl-{n}"} for n in (1, 2, 3)
    }
    expected |= {
        "GNU General Public License version 4": set(),
        "Apache License Version 3": set(),
    }
    expected |= {
        "Creative Commons Attribution Non-Commercial": {"cc-by-nc"},
        "Godzilla Public License": set(),
    }
    rows = find_notices(frame(spark, list(enumerate(expected)))).collect()
    assert {
        row.text: {notice.label for notice in row.notices} for row in rows
    } == expected


def test_minimum_edit_distance_matches_brute_force(spark):
    rng = random.Random(1)
    notice = Notice("mit", "under the mit license", 3)
    texts = [
        with_typos(rng, f"so a {notice.phrase} is ok", rng.randrange(9), "tie .é😀")
        for _ in range(300)
    ]
    for row in find_notices(frame(spark, list(enumerate(texts))), [notice]).collect():
        words = words_of(row.text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_edits = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert row.n_words == len(words)
        assert {match.edits for match in row.notices} == (
            {min_edits} if min_edits <= 3 else set()
        ), row.text


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by sa"),
        (3, "..."),
        (3, "..."),
        (4, "word " * 400_000 + "cc by nc"),
    ]
    scanned = (
        find_notices(with_clashing_columns(frame(spark, rows), "notices"))
        .orderBy("doc_id")
        .collect()
    )
    assert keeps_clashing_columns(scanned)
    assert [(row.n_words, extract_notices(row)) for row in scanned] == [
        (3, [("cc-by-sa", 0, 0, "cc by sa")]),
        *[(0, [])] * 4,
        (400_003, [("cc-by-nc", 0, 400_000, "cc by nc")]),
    ]
    assert find_notices(frame(spark, [])).collect() == []
