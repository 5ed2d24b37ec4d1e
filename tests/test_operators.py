"""Tests comparing the generic operators with brute-force results, with and without heavy-key splitting."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from kinledger.operators import windows
from kinledger.operators.asof import as_of_join
from kinledger.operators.components import connected_components
from kinledger.operators.exclusion import with_not_in
from kinledger.operators.intervals import count_open_per_day, count_overlaps
from kinledger.operators.latest import get_latest_rows, get_latest_rows_with_ties
from kinledger.operators.quantiles import exact_quantile
from kinledger.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    repeat_rows,
    salted_join,
)
from kinledger.operators.summaries import find_duplicate_keys
from kinledger.quality.keys import count_exclusions
from kinledger.sources.literals import literal_frame
from kinledger.sources.scratch import Scratch
from tests.comparison import assert_same_table, rows_of

SCHEMA = "id bigint, key int, time int, value int"


@pytest.fixture(
    params=[(), (1,), (None, 1, 2)], ids=["unsplit", "one_key_split", "null_key_split"]
)
def heavy(request) -> HeavyKeys:
    return HeavyKeys("key", request.param)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    choice = random.Random(5).choice
    return [
        (
            row_id,
            choice([None, 1, 1, 2, 3, 4]),
            choice([None, 0, 1, 2, 5]),
            choice([None, None, -1, 3, 8]),
        )
        for row_id in range(-40, 200)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return literal_frame(spark, rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with a third of its rows on one key, in a session with AQE and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    return session.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id div 3) AS key")


def get_max_partition_fraction(rows, column: str) -> float:
    sizes = [
        row[1]
        for row in rows.groupBy(spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_find_heavy_keys_returns_keys_above_threshold(frame, rows):
    counts = Counter(row[1] for row in rows)
    assert set(find_heavy_keys(frame, "key", 35).values) == {
        key for key, count in counts.items() if count > 35
    }
    assert not find_heavy_keys(frame, "key", len(rows))


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_regular_join(spark, frame, heavy, how):
    lookup_df = literal_frame(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (9, "d"), (None, "e")],
        "key int, label string",
    )
    assert_same_table(
        salted_join(frame, lookup_df, heavy, "id", how),
        frame.join(lookup_df, "key", how),
    )


def test_salted_join_reduces_partition_skew(lopsided):
    lookup_df = lopsided.groupBy("key").agg(F.max("id").alias("last"))
    assert get_max_partition_fraction(lopsided.join(lookup_df, "key"), "last") > 0.33
    assert (
        get_max_partition_fraction(
            salted_join(
                lopsided, lookup_df, find_heavy_keys(lopsided, "key", 500), "id"
            ),
            "last",
        )
        < 0.1
    )


@pytest.mark.parametrize("ids", ["id", "xxhash64(id)", "IF(id = 0, 1000000000000, id)"])
def test_windows_avoid_partition_skew_regardless_of_id_distribution(lopsided, ids):
    df = lopsided.withColumn("id", expr(ids))
    numbered_df = windows.with_windows(
        df, find_heavy_keys(df, "key", 500), ["id"], n=windows.running_sum("1")
    )
    assert get_max_partition_fraction(numbered_df, "n") < 0.1
    assert numbered_df.agg(F.max("n")).first()[0] == 20_000


@pytest.mark.parametrize("within", [[], ["time"]])
def test_windows_match_brute_force(frame, rows, heavy, within):
    result_df = windows.with_windows(
        frame,
        heavy,
        ["time", "id"],
        within,
        so_far=windows.running_sum("value"),
        peak=windows.preceding_max("value"),
        before=windows.previous("value"),
        after=windows.following("value"),
        lowest=windows.group_min("value"),
        total=windows.group_sum("value"),
    )

    def compute_expected_row(row: tuple) -> tuple:
        group = [
            other
            for other in rows
            if other[1] == row[1] and (not within or other[2] == row[2])
        ]
        group.sort(key=lambda other: (-1 if other[2] is None else other[2], other[0]))
        index = group.index(row)
        preceding, current, following = (
            [other[3] for other in part if other[3] is not None]
            for part in (group[:index], [row], group[index + 1 :])
        )
        return (
            *row,
            sum(preceding + current) if preceding + current else None,
            max(preceding, default=None),
            preceding[-1] if preceding else None,
            following[0] if following else None,
            min(preceding + current + following, default=None),
            (
                sum(preceding + current + following)
                if preceding + current + following
                else None
            ),
        )

    assert Counter(rows_of(result_df)) == Counter(map(compute_expected_row, rows))


def test_get_latest_rows_with_and_without_ties(frame, rows, heavy):
    rows_with_time = [row for row in rows if row[2] is not None]
    ties = {
        row
        for row in rows_with_time
        if row[2] == max(other[2] for other in rows_with_time if other[1] == row[1])
    }
    assert Counter(
        rows_of(get_latest_rows_with_ties(frame, heavy, [], "time", "id"))
    ) == Counter(ties)
    latest_rows = {max(tie for tie in ties if tie[1] == row[1]) for row in rows}
    assert Counter(rows_of(get_latest_rows(frame, ["key"], ["time", "id"]))) == Counter(
        latest_rows
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, frame, rows, heavy, forward):
    events = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 4, "c"),
        (1, None, "d"),
        (2, 0, "e"),
        (3, 9, "f"),
        (None, 1, "g"),
    ]
    labels_df = literal_frame(spark, events, "key int, time int, label string")
    result_df = as_of_join(frame, labels_df, heavy, "time", "id", forward)

    def get_expected_label(key, time):
        candidates = [
            e for e in events if None not in (key, time, e[1]) and e[0] == key
        ]
        candidates = [
            e for e in candidates if (e[1] >= time if forward else e[1] <= time)
        ]
        return (
            min(candidates, key=lambda e: abs(e[1] - time))[2] if candidates else None
        )

    assert Counter(rows_of(result_df)) == Counter(
        (*row, get_expected_label(row[1], row[2])) for row in rows
    )


@pytest.mark.parametrize("members", [[], [1, 1, 3], [1, None], [None]], ids=str)
def test_not_in_uses_three_valued_logic(spark, frame, rows, heavy, members):
    def evaluate_not_in(key):
        if not members:
            return True
        if key is not None and key in members:
            return False
        return None if key is None or None in members else True

    result_df = with_not_in(
        frame,
        literal_frame(spark, [(m,) for m in members], "key int"),
        heavy,
        "id",
        "kept",
    )
    assert Counter(rows_of(result_df.select("id", "kept"))) == Counter(
        (row[0], evaluate_not_in(row[1])) for row in rows
    )


def test_exclusion_counts_sum_to_table_row_count(spark):
    def make_keys_df(*values):
        return literal_frame(spark, [(value,) for value in values], "key int")

    exclusion_lists = {
        "plain": make_keys_df(1),
        "with_null": make_keys_df(1, None),
        "empty": make_keys_df(),
    }
    counts_df = count_exclusions(
        {"full": make_keys_df(1, 1, 2, None), "bare": make_keys_df()},
        exclusion_lists,
        "key",
    )
    assert {row[:2]: row[2:] for row in rows_of(counts_df)} == {
        ("plain", "full"): (1, 2, 1),
        ("with_null", "full"): (0, 2, 2),
        ("empty", "full"): (4, 0, 0),
        **{(name, "bare"): (0, 0, 0) for name in exclusion_lists},
    }


def test_overlap_counts_match_pairwise_comparison(spark, heavy):
    randrange = random.Random(2).randrange
    intervals = [
        (n, 1 + randrange(3), start := randrange(12), start + 1 + randrange(3))
        for n in range(150)
    ]
    result_df = count_overlaps(
        literal_frame(spark, intervals, "id int, key int, a int, b int"),
        heavy,
        [],
        "a",
        "b",
        "id",
    )
    expected = [
        (
            key,
            n,
            sum(
                m != n and k == key and a < end and start < b
                for m, k, a, b in intervals
            ),
        )
        for n, key, start, end in intervals
    ]
    assert Counter(rows_of(result_df)) == Counter(expected)


def test_daily_open_counts_skip_gaps_and_include_both_endpoints(spark):
    days = [date(2024, 2, 27) + timedelta(days=n) for n in range(12)]
    intervals = [(1, days[0], days[3]), (1, days[3], days[3]), (1, days[9], days[10])]
    intervals_df = literal_frame(spark, intervals, "k int, a date, b date")
    assert sorted(
        rows_of(count_open_per_day(intervals_df, ["k"], "a", "b").drop("k"))
    ) == [
        (days[0], 1, 1, 0),
        (days[1], 1, 0, 0),
        (days[2], 1, 0, 0),
        (days[3], 2, 1, 2),
        (days[9], 1, 1, 0),
        (days[10], 1, 0, 1),
    ]


@pytest.mark.parametrize("share", [0.0, 0.5, 0.9, 1.0])
def test_exact_quantile_matches_numpy(spark, share):
    randint = random.Random(3).randint
    groups = {
        size: [randint(-40, 40) for _ in range(size)] for size in (1, 2, 3, 10, 501)
    } | {0: [7] * 30}
    values = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [(99, None)]
    result_df = exact_quantile(
        literal_frame(spark, values, "key int, value bigint"),
        ["key"],
        "value",
        share,
        8,
    )
    assert dict(rows_of(result_df)) == pytest.approx(
        {key: np.quantile(group, share) for key, group in groups.items()}
    )


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain_edges = [(n, n + 1) for n in range(2000)]
    hub_edges = [(-1, -n) for n in range(2, 1000)]
    degenerate_edges = [
        (5000, 5000),
        (6000, None),
        (7000, 7001),
        (7001, 7000),
        (7000, 7001),
    ]
    scratch, staged_dfs = Scratch(spark), []

    def stage(rows):
        staged_dfs.append(rows)
        return scratch.stage(rows)

    edges_df = literal_frame(
        spark, chain_edges + hub_edges + degenerate_edges, "a bigint, b bigint"
    )
    labels = rows_of(connected_components(edges_df, stage, hub_edges=900))
    components = [
        sorted(node for node, label in labels if label == component_id)
        for component_id in {label for _, label in labels}
    ]
    assert sorted(components) == [list(range(-999, 0)), list(range(2001)), [7000, 7001]]
    assert len(staged_dfs) < 40


def test_rows_are_repeated_across_block_boundaries(spark):
    counts_df = literal_frame(spark, [(1,), (4,), (5,), (13,)], "times bigint")
    assert Counter(
        row[0] for row in rows_of(repeat_rows(counts_df, col("times"), 4))
    ) == {1: 1, 4: 4, 5: 5, 13: 13}


def test_find_duplicate_keys_reports_single_null_only_with_include_null(spark):
    keys_df = literal_frame(spark, [(1,), (2,), (2,), (None,)], "key int")
    assert rows_of(find_duplicate_keys(keys_df, ["key"])) == [(2, 2)]
    assert rows_of(find_duplicate_keys(keys_df, ["key"], include_null=True)) == [
        (2, 2),
        (None, 1),
    ]
