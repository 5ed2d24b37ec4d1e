import random

import pytest
from pyspark.sql.functions import col, expr

from kinledger.llm import lines
from kinledger.llm.expressions import banded_edit_distance
from kinledger.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    edit_distance,
    frame,
    keeps_clashing_columns,
    with_clashing_columns,
    with_typos,
)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_full_distance_up_to_limit(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 12, 90])))
        for _ in range(600)
    ]
    pairs = [(text, with_typos(rng, text, rng.randrange(8))) for text in texts]
    distance = banded_edit_distance(col("a"), col("b"), max_edits)
    for a, b, actual in (
        frame(spark, pairs, "a string, b string")
        .withColumn("distance", distance)
        .collect()
    ):
        assert actual == min(edit_distance(a, b), max_edits + 1), (a, b)


def brute_force_line_matches(texts, max_edits):
    def is_near_duplicate(line, other):
        comparable = (
            max(len(line), len(other)) >= 20
            and abs(len(line) - len(other)) <= max_edits
        )
        return comparable and edit_distance(line, other) <= max_edits

    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(texts):
        kept_lines, exact_repeats, near_repeats = [], 0, 0
        for line in doc_lines:
            if line.strip() and line in seen:
                exact_repeats += 1
            elif any(is_near_duplicate(line, other) for other in seen):
                near_repeats += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(kept_lines) - 1,
                exact_repeats,
                near_repeats,
            )
        )
    assert sum(row[4] for row in expected) > 40
    return expected


@pytest.mark.parametrize(("session", "max_edits"), [("spark", 2), ("cluster_spark", 3)])
def test_line_deduplication_matches_brute_force(request, session, max_edits):
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices("abcdé ", k=size))
        for size in (6, 18, 19, 20, 21, 31, 32, 33, 50, 63, 65)
    ]
    base_lines += [base_lines[-1]] * 6
    texts = [
        [with_typos(rng, rng.choice(base_lines), rng.randrange(7)) for _ in range(5)]
        + [" "]
        for _ in range(50)
    ]
    documents = frame(
        request.getfixturevalue(session), list(enumerate(map("\n".join, texts)))
    )
    assert sorted(
        remove_repeated_lines(documents, max_edits).collect()
    ) == brute_force_line_matches(texts, max_edits)


def test_templated_lines_respect_bucket_limit_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_near_repeats = lines._near_repeats
    bucket_sizes = []

    def record_bucket_sizes(probes, *limits):
        bucket_sizes.extend(
            size
            for _, size in probes.filter("rest IS NOT NULL")
            .groupBy("key")
            .count()
            .collect()
        )
        return original_near_repeats(probes, *limits)

    monkeypatch.setattr(lines, "_near_repeats", record_bucket_sizes)
    member_ids = [
        "".join(rng.choices("0156", k=rng.randint(6, 10))) for _ in range(200)
    ]
    texts = [[f"Posted by member {member_id}.", " "] for member_id in member_ids]
    cleaned = remove_repeated_lines(
        frame(spark, list(enumerate(map("\n".join, texts)))), largest_bucket=40
    )
    assert (
        sorted(cleaned.collect()) == brute_force_line_matches(texts, 2)
        and max(bucket_sizes) <= 40
    )


def test_templated_lines_have_bounded_probe_and_candidate_counts(spark, monkeypatch):
    rng = random.Random(5)
    line_count = 8000
    original_near_repeats = lines._near_repeats
    costs = []

    def record_costs(probes, *limits):
        join_condition = expr("entry.key = probe.key") & lines._is_candidate_pair(
            *limits
        )
        candidate_pairs = probes.alias("probe").join(
            probes.filter("indexed").alias("entry"), join_condition
        )
        costs.extend([probes.count(), candidate_pairs.count()])
        return original_near_repeats(probes, *limits)

    monkeypatch.setattr(lines, "_near_repeats", record_costs)
    rows = [
        (n, f"Posted by member {rng.randrange(10**8):08d} in the general forum.")
        for n in range(line_count)
    ]
    assert (
        remove_repeated_lines(frame(spark, rows)).filter("near_repeats = 1").count()
        > 500
    )
    assert costs[0] < 30 * line_count and costs[1] < 10 * line_count


def test_fuzzy_match_requires_one_line_of_minimum_length(spark):
    texts = ["a" * 20, "a" * 19, "b" * 18, "b" * 20, "c" * 19, "c" * 18]
    cleaned = (
        remove_repeated_lines(frame(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.near_repeats for row in cleaned] == [0, 1, 0, 1, 0, 0]


def test_edge_case_rows(spark):
    long_line = "z" * 200_000
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n\t\na"),
        (3, "a\n\n\t\na"),
        (3, "A"),
        (None, "a\na"),
        (4, "a"),
    ]
    rows += [
        (5, long_line),
        (6, long_line[:90_000] + "y" + long_line[90_000:]),
        (7, many_lines),
    ]
    cleaned = remove_repeated_lines(
        with_clashing_columns(frame(spark, rows), "kept_lines")
    ).collect()
    assert len(cleaned) == 8 and keeps_clashing_columns(cleaned)
    assert {
        row.doc_id: (row.text, row.kept_lines, row.exact_repeats, row.near_repeats)
        for row in cleaned
    } == {
        None: ("a\na", 2, 0, 0),
        1: (None, 0, 0, 0),
        2: ("", 0, 0, 0),
        3: ("a\n\n\t", 1, 1, 0),
        4: ("", 0, 1, 0),
        5: (long_line, 1, 0, 0),
        6: ("", 0, 0, 1),
        7: (many_lines, 30_000, 0, 0),
    }


def test_empty_input(spark):
    assert remove_repeated_lines(frame(spark, [])).collect() == []
