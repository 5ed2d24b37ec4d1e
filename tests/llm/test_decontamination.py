import random
from collections import defaultdict
from itertools import combinations

import pytest

from kinledger.llm import decontamination
from kinledger.llm.decontamination import (
    OverlapRule,
    flag_contamination,
    build_item_classes,
    item_coverage,
)
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
    with_replacements,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("window", "substitutions"), [(8, 0), (8, 1), (13, 2), (20, 3)]
)
def test_seed_masks_tolerate_substitutions_at_any_position(window, substitutions):
    rule = OverlapRule(window, substitutions)
    seeds = [
        {shift + position for position in mask}
        for mask in rule.masks()
        for shift in range(rule.margin + 1)
    ]
    assert max(map(max, seeds)) < window
    assert all(
        any(seed.isdisjoint(mismatches) for seed in seeds)
        for mismatches in combinations(range(window), substitutions)
    )


def find_overlapping_words(words, item):
    size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    return {
        doc_start + offset
        for doc_start in range(len(words) - size + 1)
        for item_start in range(len(item) - size + 1)
        if sum(
            a != b
            for a, b in zip(words[doc_start : doc_start + size], item[item_start:])
        )
        <= max_mismatches
        for offset in range(size)
    }


@pytest.mark.parametrize("crowded_above", [1, 16])
def test_overlaps_match_brute_force(either_spark, monkeypatch, crowded_above):
    monkeypatch.setattr(decontamination, "_CROWDED_ABOVE", crowded_above)
    rng = random.Random(1)
    items = [random_words(rng, size, 300) for size in (4, 5, 8, 12, 13, 14, 20, 30)]
    items += [
        items[1],
        items[-1][:14] + random_words(rng, 6, 300),
        with_replacements(rng, items[-1], 2),
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        passage = with_replacements(rng, item, rng.choice([0, 0, 1, 2, 3, 4]))[
            rng.choice([0, 0, 0, 1, 3]) :
        ]
        prefix, suffix = (
            random_words(rng, rng.choice([0, 2, 9]), 300) for _ in range(2)
        )
        texts.append(prefix + passage + suffix)
    documents = frame(
        either_spark, [(i, " ".join(words)) for i, words in enumerate(texts)]
    )
    benchmark = frame(
        either_spark,
        [(i, " ".join(words)) for i, words in enumerate(items)],
        ITEM_SCHEMA,
    )
    rows = flag_contamination(documents, benchmark).collect()
    assert len(rows) == len(texts) and 30 < sum(row.contaminated for row in rows) < 120
    items_by_class = defaultdict(list)
    for item_class, item_id in build_item_classes(benchmark).collect():
        items_by_class[item_class].append(item_id)
    assert bool(items_by_class) == (crowded_above == 1)
    for row in rows:
        item_spans = [
            (item_id, span)
            for span in row.overlaps
            for item_id in items_by_class.get(span.item_class, [span.item_id])
        ]
        actual = {
            (item_id, position)
            for item_id, span in item_spans
            for position in range(span.start, span.end)
        }
        words = texts[row.doc_id]
        assert actual == {
            (i, position)
            for i, item in enumerate(items)
            for position in find_overlapping_words(words, item)
        }
        assert row.contaminated == bool(actual)


def test_shared_preamble_yields_one_overlap_per_document_and_one_class_row_per_item(
    spark,
):
    rng, count = random.Random(2), 5000
    preamble = random_words(rng, 16)
    datasets = [
        [(n, " ".join(preamble + random_words(rng, 6, 10**12))) for n in range(count)]
        for _ in range(2)
    ]
    benchmark = frame(spark, datasets[1], ITEM_SCHEMA)
    overlaps = (
        flag_contamination(frame(spark, datasets[0]), benchmark)
        .selectExpr("inline(overlaps)")
        .collect()
    )
    ((item_id, start, end, item_class),) = set(overlaps)
    assert len(overlaps) == count and (item_id, start, end) == (0, 0, 18)
    assert sorted(build_item_classes(benchmark).collect()) == [
        (item_class, n) for n in range(count)
    ]


def test_short_items_match_in_full_or_are_reported_as_excluded(spark, caplog):
    documents = frame(spark, [(1, "It is Oslo, they said"), (2, "Oslofjord they say")])
    benchmark = frame(
        spark, [(1, "oslo"), (2, "They said."), (3, "?"), (4, "w " * 13)], ITEM_SCHEMA
    )
    flagged = flag_contamination(documents, benchmark).select(
        "doc_id", "overlaps.item_id"
    )
    assert dict(flagged.collect()) == {1: [1, 2], 2: []}
    rule = OverlapRule(min_item_words=2)
    assert flag_contamination(documents, benchmark, rule).selectExpr(
        "explode(overlaps.item_id)"
    ).collect() == [(2,)]
    assert "1 benchmark items are shorter" in caplog.text
    coverage = sorted(item_coverage(benchmark, rule).collect())
    assert coverage == [
        (1, 1, "excluded"),
        (2, 2, "whole"),
        (3, 0, "empty"),
        (4, 13, "windows"),
    ]


def test_edge_case_rows(spark):
    item = " ".join(f"é{i}" for i in range(15))
    upper_text = item.upper().replace(" ", ",\n ")
    long_text = "filler " * 300_000 + item
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, upper_text),
        (3, upper_text),
        (3, "clean"),
        (4, long_text),
    ]
    documents = with_clashing_columns(frame(spark, rows), "contaminated")
    benchmark = frame(
        spark, [(None, item), (None, item), (1, None), (2, "")], ITEM_SCHEMA
    )
    flagged = flag_contamination(documents, benchmark).collect()
    expected = {
        item: [(None, 0, 15, None)],
        upper_text: [(None, 0, 15, None)],
        long_text: [(None, 300_000, 300_015, None)],
    }
    assert len(flagged) == len(rows) and keeps_clashing_columns(flagged)
    assert all(row.overlaps == expected.get(row.text, []) for row in flagged)


def test_empty_inputs(spark):
    rows = [(1, "a b c d e f g h i")]
    assert (
        flag_contamination(frame(spark, []), frame(spark, rows, ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        not flag_contamination(frame(spark, rows), frame(spark, [], ITEM_SCHEMA))
        .first()
        .contaminated
    )
