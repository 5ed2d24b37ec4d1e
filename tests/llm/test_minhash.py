import random
from fractions import Fraction
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.minhash import dedup
from kinledger.llm.minhash.dedup import drop_minhash_duplicates, find_minhash_groups
from kinledger.llm.minhash.lists import BlockSize
from kinledger.llm.minhash.sketches import ComparisonBlock, SketchRule
from kinledger.llm.ragged import sizes_to_offsets
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
    with_replacements,
)
from tests.llm.similarity import brute_force_groups, make_similar_texts


def expected_groups(texts, percent=85):
    return [
        (id_, size, component, id_ == component)
        for id_, size, component, _ in brute_force_groups(texts, percent)
    ]


@pytest.fixture
def task_sizes(monkeypatch) -> dict[str, list[int]]:
    """Record the document count per task in both passes by patching their functions in `dedup` by name."""
    sizes = {}

    def spy_on(name):
        assign_blocks = getattr(dedup, name)

        def record_task_sizes(*args):
            blocks = assign_blocks(*args)
            sizes[name] = [size for _, size in blocks.groupBy("task").count().collect()]
            return blocks

        monkeypatch.setattr(dedup, name, record_task_sizes)

    spy_on("leader_blocks")
    spy_on("remaining_blocks")
    return sizes


@pytest.mark.parametrize(
    ("session", "percent", "block"),
    [("spark", 85, 256), ("spark", 60, 4), ("cluster_spark", 85, 12)],
)
def test_groups_match_brute_force(request, task_sizes, session, percent, block):
    texts = make_similar_texts(random.Random(percent + block), crowd=100)
    documents = frame(request.getfixturevalue(session), list(enumerate(texts)))
    groups = find_minhash_groups(documents, SketchRule(percent / 100), BlockSize(block))
    assert (
        sorted(groups.collect()) == expected_groups(texts, percent)
        and task_sizes["remaining_blocks"]
    )


def test_large_sets_match_at_threshold_but_not_one_shingle_below(spark):
    rng, texts = random.Random(1), []
    for i in range(60):
        words = random_words(rng, 2004)
        texts += [" ".join(words), " ".join(words[: 1704 - i % 2])]
    groups = find_minhash_groups(frame(spark, list(enumerate(texts))))
    assert {row.doc_id for row in groups.filter("NOT kept").collect()} == set(
        range(1, 120, 4)
    )


def test_large_duplicate_group_and_shared_passage_require_linear_work(
    spark, task_sizes
):
    rng = random.Random(2)
    base_words = random_words(rng, 200)
    passage = random_words(rng, 60)
    texts = [with_replacements(rng, base_words, 1) for _ in range(1500)] + [
        base_words
    ] * 500
    texts += [passage + random_words(rng, 120) for _ in range(1500)]
    groups = find_minhash_groups(
        frame(spark, list(enumerate(map(" ".join, texts)))), size=BlockSize(50)
    )
    assert {row.doc_id for row in groups.filter("kept").collect()} == {
        0,
        *range(2000, 3500),
    }
    assert (
        sum(task_sizes["leader_blocks"]) == 2 * 1501
        and max(task_sizes["leader_blocks"]) < 100
    )
    assert task_sizes["remaining_blocks"] == []


@pytest.mark.parametrize("own_words", [18, 50])
def test_templated_documents_below_threshold_skip_second_pass(
    spark, task_sizes, own_words
):
    template = random_words(random.Random(4), 190)
    texts = [
        template + [f"w{doc_id}x{position}" for position in range(own_words)]
        for doc_id in range(2000)
    ]
    groups = find_minhash_groups(
        frame(spark, list(enumerate(map(" ".join, texts)))), size=BlockSize(50)
    )
    assert groups.filter("NOT kept").isEmpty()
    assert (
        sum(task_sizes["leader_blocks"]) >= 2000
        and task_sizes["remaining_blocks"] == []
    )


def test_finds_near_duplicates_among_templated_documents(either_spark):
    # The template has 170 shingles, so documents sharing only it match iff their suffixes total at most 30 words.
    template = [f"t{position}" for position in range(174)]
    lengths = [40] * 150 + [15, 15, 16, 16, 17, 14]
    texts = [
        template + [f"w{doc_id}x{position}" for position in range(length)]
        for doc_id, length in enumerate(lengths)
    ]
    texts = [" ".join(words) for words in (*texts, texts[7][:-1], texts[90][:-3])]
    groups = find_minhash_groups(
        frame(either_spark, list(enumerate(texts))), size=BlockSize(8)
    ).collect()
    assert sorted(groups) == expected_groups(texts)
    assert {row.doc_id for row in groups if not row.kept} == {
        151,
        152,
        153,
        155,
        156,
        157,
    }


def test_jaccard_estimates_and_verified_links_match_python_sets():
    rule = SketchRule(k=32, miss_chance=1e-6)
    texts = [text for text in make_similar_texts(random.Random(3), 30) if text]
    sets = ShingleSets.of_texts(pa.array(texts), 5)
    python_sets = [
        set(members.tolist())
        for members in np.split(sets.members, sizes_to_offsets(sets.sizes)[1:-1])
    ]
    block = ComparisonBlock(sets, rule)
    pairs = np.array(list(combinations(range(len(texts)), 2))).T
    for a, b, estimate, is_linked in zip(
        *pairs, block.estimates(*pairs), block.are_linked(*pairs), strict=True
    ):
        intersection = python_sets[a] & python_sets[b]
        sample = sorted(python_sets[a] | python_sets[b])[:32]
        assert estimate == len(intersection.intersection(sample)) / len(sample)
        assert is_linked == (
            100 * len(intersection) >= 85 * len(python_sets[a] | python_sets[b])
        )


@pytest.mark.parametrize("union", [140, 400, 2000, 100_000])
def test_filter_false_negative_rate_is_within_bound(union):
    rule, shared = SketchRule(), union * 85 // 100
    false_negatives = sum(
        comb(shared, hits) * comb(union - shared, rule.k - hits)
        for hits in range(rule.least_shared)
    )
    assert (
        Fraction(false_negatives, comb(union, rule.k)) <= rule.miss_chance
        and rule.least_shared > rule.k / 2
    )


def test_rejects_sketch_too_small_for_false_negative_bound():
    with pytest.raises(ValueError, match="too few"):
        SketchRule(k=8)


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(600_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (4, "A"),
        (-5, "a\tB"),
        (None, "a b"),
        (6, "É"),
    ]
    rows += [(7, "é"), (8, long_text), (9, f"{long_text} more")]
    groups = find_minhash_groups(
        with_clashing_columns(frame(spark, rows), "n_shingles", "kept", "node")
    )
    assert groups.orderBy("doc_id").collect() == [
        (None, 1, None, True),
        (-5, 1, -5, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, -5, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 599_996, 8, True),
        (9, 599_997, 8, False),
    ]


def test_keeps_one_document_per_group_with_all_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, None), (None, "a b")]
    deduplicated = (
        drop_minhash_duplicates(with_clashing_columns(frame(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated] == [
        None,
        1,
        3,
        4,
    ] and keeps_clashing_columns(deduplicated)


def test_empty_input(spark):
    assert find_minhash_groups(frame(spark, [])).collect() == []
