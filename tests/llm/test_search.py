import random

import pytest

from kinledger.llm.search import top_inner_products
from tests.llm.corpus import frame, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    top_k = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(map(int.__mul__, query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        )
        top_k += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize(
    ("magnitude", "id_range"), [(2, 1000), (60, 2**63), (2**28, 10**6)]
)
def test_matches_brute_force_with_many_duplicate_vectors(
    cluster_spark, magnitude, id_range
):
    rng = random.Random(magnitude)
    ids = {rng.randrange(-id_range, id_range) for _ in range(500)}
    rows = [
        (
            id_,
            [
                rng.randint(-magnitude, magnitude) if id_ % 3 else magnitude
                for _ in range(4)
            ],
        )
        for id_ in ids
    ]
    queries = [*rows[:30], (id_range - 1, [0] * 4)]
    actual = top_inner_products(
        frame(cluster_spark, queries, VECTORS_SCHEMA),
        frame(cluster_spark, rows, VECTORS_SCHEMA),
        7,
        20,
    )
    assert sorted(actual.collect()) == brute_force_top_k(queries, rows, 7)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 5])]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [0, 9]),
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
    ]
    vectors = with_clashing_columns(frame(spark, rows, VECTORS_SCHEMA), "score")
    assert sorted(
        top_inner_products(vectors, vectors, 20).collect()
    ) == brute_force_top_k(valid_rows, valid_rows, 20)


def test_handles_empty_inputs(spark):
    empty = frame(spark, [], VECTORS_SCHEMA)
    non_empty = frame(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA)
    assert (
        top_inner_products(empty, non_empty, 3).collect()
        == top_inner_products(non_empty, empty, 3).collect()
        == []
    )


def test_raises_only_on_actual_score_overflow(spark):
    rows = [
        (1, [2**62, 2**62]),
        (2, [1, 0]),
        (3, [2**40, -(2**40)]),
        (4, [-1, -1]),
        (5, [0, 0]),
    ]
    actual = top_inner_products(
        frame(spark, rows[:1], VECTORS_SCHEMA), frame(spark, rows, VECTORS_SCHEMA), 3
    )
    assert sorted(actual.collect()) == brute_force_top_k(rows[:1], rows, 3)
    with pytest.raises(Exception, match="score of 1 with 6 is too large"):
        top_inner_products(
            frame(spark, rows[:1], VECTORS_SCHEMA),
            frame(spark, [(6, [1, 1])], VECTORS_SCHEMA),
            3,
        )


def test_job_count_does_not_grow_with_query_block_count(spark):
    rng, job_counts = random.Random(7), []
    vectors = frame(
        spark,
        [(id_, [rng.randint(-9, 9) for _ in range(4)]) for id_ in range(200)],
        VECTORS_SCHEMA,
    )
    for block_queries in (200, 5):
        spark.sparkContext.setJobGroup(
            job_group := f"blocks of {block_queries}", "counting jobs"
        )
        assert top_inner_products(vectors, vectors, 3, block_queries).count() == 600
        job_counts.append(
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] <= job_counts[0] + 1
