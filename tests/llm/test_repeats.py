import random
from collections import defaultdict

import pyarrow as pa
import pytest

from kinledger.llm import repeats
from kinledger.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("session", "min_words", "piece_bytes"),
    [("spark", 50, 1 << 20), ("cluster_spark", 50, 300), ("cluster_spark", 5, 40)],
)
def test_matches_brute_force_ngram_deduplication(
    request, monkeypatch, session, min_words, piece_bytes
):
    monkeypatch.setattr(repeats, "SLICE_BYTES", piece_bytes)
    rng = random.Random(min_words)
    passages = [random_words(rng, 3 * min_words) for _ in range(3)] + [
        ["la", "di"] * min_words
    ]

    def sample_excerpt():
        start = rng.randrange(2 * min_words)
        return rng.choice(passages)[start : start + min_words + rng.randrange(-2, 4)]

    texts = [
        sample_excerpt() + random_words(rng, rng.choice([0, 3, 40])) + sample_excerpt()
        for _ in range(60)
    ]
    texts += [
        random_words(rng, 9, 2) + passages[0][: min_words + 3] + random_words(rng, 9, 2)
        for _ in range(90)
    ]
    for period in (1, 1, 2, 3, 7, 8, 9, 20):
        texts.append(
            (random_words(rng, period, 30) * 3 * min_words)[
                : min_words + rng.randrange(3 * period + 1)
            ]
        )
    rng.shuffle(texts)
    ngram_occurrences = defaultdict(list)
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - min_words + 1):
            ngram_occurrences[tuple(words[start : start + min_words])].append(
                (doc_id, start)
            )
    repeated_by_doc = defaultdict(set)
    removed_by_doc = defaultdict(set)
    for first, *duplicates in ngram_occurrences.values():
        for doc_id, start in duplicates:
            removed_by_doc[doc_id].update(range(start, start + min_words))
            repeated_by_doc[first[0]].update(range(first[1], first[1] + min_words))

    documents = frame(
        request.getfixturevalue(session), list(enumerate(map(" ".join, texts)))
    )
    rows = remove_repeated_passages(documents, min_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        removed = removed_by_doc[row.doc_id]
        assert [
            position for span in row.removed_spans for position in range(*span)
        ] == sorted(removed)
        assert row.text.split() == [
            word
            for position, word in enumerate(texts[row.doc_id])
            if position not in removed
        ]
        assert (row.removed_words, row.repeated_words) == (
            len(removed),
            len(removed | repeated_by_doc[row.doc_id]),
        )


def test_large_periodic_texts_keep_only_first_period(spark):
    rows = remove_repeated_passages(
        frame(spark, [(1, "0 " * 10**7), (2, "a b " * 5 * 10**6)])
    ).collect()
    assert sorted(rows) == [
        (1, "0 ", [(1, 10**7)], 10**7 - 1, 10**7),
        (2, "a b ", [(2, 10**7)], 10**7 - 2, 10**7),
    ]


def test_batch_size_is_bounded_for_long_repetitive_text():
    columns = {"doc_id": [1], "text": ["0 " * 2_000_000]}
    assert sum(map(len, repeats._sample_suffixes(50, [pa.record_batch(columns)]))) < 20
    suffix_batch = pa.record_batch(
        columns | {"positions": [list(range(0, 2_000_000, 2))]}
    )
    assert (
        max(batch.nbytes for batch in repeats._add_context_words(50, [suffix_batch]))
        < 32 << 20
    )


def test_handles_edge_case_rows(spark):
    passage = " ".join(f"é{i}a" for i in range(50))
    filler = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, "a"),
        (None, passage),
        (5, f"{filler} {passage}"),
    ]
    rows += [(4, f" Before\n{passage.replace('a', 'A')}\n\nafter ")]
    cleaned = remove_repeated_passages(
        with_clashing_columns(frame(spark, rows), "removed_words")
    ).collect()
    assert len(cleaned) == 6 and keeps_clashing_columns(cleaned)
    assert {
        row.doc_id: (row.text, row.removed_words, row.repeated_words) for row in cleaned
    } == {
        None: (passage, 0, 0),
        1: (None, 0, 0),
        2: ("", 0, 0),
        3: (passage, 0, 50),
        4: (" Before\nafter ", 50, 50),
        5: (f"{filler} ", 50, 50),
    }


def test_handles_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []
