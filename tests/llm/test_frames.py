from collections import Counter
from unittest.mock import Mock

import pytest

from kinledger.llm import frames
from kinledger.llm.frames import join_stored
from kinledger.llm.queries import (
    benchmark_contamination,
    deduplicated_lines,
    deduplicated_passages,
    near_duplicates,
)
from tests.llm.corpus import frame, with_clashing_columns

ROWS = [(i % 700 if i % 3 else 40, i % 2, f"text {i}") for i in range(2000)] + [
    (None, 0, "")
]
STORED_ROWS = [(i, 0, [i, 1]) for i in range(0, 900, 10)] + [
    (None, 0, []),
    (40, 0, None),
]
# Broadcast limits that select a broadcast join, a Bloom-filtered join and a plain shuffle join, respectively.
BROADCAST, FILTERED, SHUFFLED = 10_000, 200, 0


def make_join_inputs(spark, limit, key_type="long"):
    session = spark.newSession()
    session.conf.set("spark.kinledger.broadcastIds", limit)
    session.conf.set("spark.kinledger.heavyKeyRows", 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = with_clashing_columns(
        frame(session, ROWS, f"doc_id {key_type}, part int, text string"),
        "cell",
        "bits",
    )
    return df, frame(session, STORED_ROWS, "doc_id long, part int, found array<long>")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "spread_by"),
    [(BROADCAST, None), (FILTERED, None), (FILTERED, "text"), (SHUFFLED, "text")],
)
def test_all_join_strategies_match_plain_join(spark, how, limit, spread_by):
    df, stored_df = make_join_inputs(spark, limit)
    join_keys = ["doc_id", "part"]
    actual = join_stored(df, stored_df, join_keys, how, spread_by)
    expected = df.join(stored_df, join_keys, how)
    assert Counter(map(repr, actual.collect())) == Counter(
        map(repr, expected.collect())
    )


def test_int_and_long_join_keys_match(spark):
    df, stored_df = make_join_inputs(spark, FILTERED, key_type="int")
    assert (
        join_stored(df, stored_df, ["doc_id"]).count()
        == df.join(stored_df, "doc_id").count()
    )


@pytest.mark.parametrize(
    ("limit", "is_filtered"), [(BROADCAST, False), (FILTERED, True), (SHUFFLED, False)]
)
def test_uses_bloom_filter_when_only_the_filter_fits_broadcast_limit(
    spark, capsys, limit, is_filtered
):
    join_stored(*make_join_inputs(spark, limit), ["doc_id"]).explain()
    assert ("bit_or" in capsys.readouterr().out) == is_filtered


@pytest.mark.parametrize(
    "job",
    [
        benchmark_contamination,
        deduplicated_lines,
        deduplicated_passages,
        near_duplicates,
    ],
)
def test_bloom_filters_do_not_change_job_results(spark, data_dir, monkeypatch, job):
    input_dir = str(data_dir / "sf0.01")
    session = spark.newSession()
    spy = Mock(wraps=frames._bloom_filter)
    session.conf.set("spark.kinledger.broadcastIds", FILTERED)
    monkeypatch.setattr(frames, "_bloom_filter", spy)
    assert (
        sorted(job(session, input_dir).collect())
        == sorted(job(spark, input_dir).collect())
        and spy.called
    )
