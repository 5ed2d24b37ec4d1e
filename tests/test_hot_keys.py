"""Tests for data skew: a hot key with a third of the rows is spread across partitions without changing results."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from kinledger import jobs
from kinledger.assessments.extracts import with_common_rows
from kinledger.operators.skew import find_heavy_keys, salted_join
from kinledger.plans.run import Run
from kinledger.records.staff import get_distinct_assignments
from tests.comparison import index_by_key, rows_of
from tests.sample_data import report, write_sources


@pytest.fixture(scope="module")
def fixed_spark(spark):
    """Return a session that forces large-table plans. AQE is off because it would coalesce these small partitions."""
    session = spark.newSession()
    session.conf.set("spark.kinledger.smallTableBytes", "0")
    session.conf.set("spark.kinledger.heavyKeyRows", "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salt_count_scales_with_key_frequency(fixed_spark):
    df = fixed_spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN -1 WHEN id < 1051 THEN -2 ELSE id END AS key"
    )
    salt_counts = index_by_key(
        df.withColumn("salts", find_heavy_keys(df, "key", 50).salts(most=48)),
        "key",
        "salts",
    )
    assert (salt_counts[-1], salt_counts[-2], salt_counts[2000]) == (48, 4, 1)


def test_hot_report_version_and_duplicate_assignments_do_not_skew_partitions(
    fixed_spark, tmp_path, monkeypatch
):
    visit_times = {
        "visit_date": date(2024, 5, 1),
        "start_time": "10:00:00",
        "end_time": "11:00:00",
    }
    pairs = (
        [(1, user) for user in range(600)]
        + [(2, 7)] * 600
        + [(version, -version) for version in range(3, 603)]
    )
    source = write_sources(
        tmp_path,
        staff_users=[
            {"user_id": user, "first_name": "U", "last_name": str(user)}
            for user in (5, 7)
        ],
        visit_reports=[report(version, 1, **visit_times) for version in range(1, 603)],
        user_assignments=[
            {"report_version_id": version, "user_id": user} for version, user in pairs
        ],
    )
    max_fractions = []

    def spy_salted_join(*args):
        max_fractions.append(get_max_partition_fraction(salted_join(*args)))
        return salted_join(*args)

    monkeypatch.setattr("kinledger.analytics.compliance.salted_join", spy_salted_join)
    assert index_by_key(
        jobs.supervisor_double_bookings(fixed_spark, source), "report_id", "user_id"
    ) == {1: 7, 2: 7}
    assert (
        max_fractions[0] < 0.25
        and get_max_partition_fraction(
            get_distinct_assignments(Run(fixed_spark, source))
        )
        < 0.25
    )
    supervisors_df = jobs.visit_supervisors(fixed_spark, source).filter(
        "report_id <= 3"
    )
    assert rows_of(supervisors_df) == [(1, 5, "U 5"), (2, 7, "U 7"), (3, None, " ")]


def test_case_with_one_form_and_many_common_rows_does_not_skew_partitions(
    fixed_spark, tmp_path
):
    run = Run(fixed_spark, write_sources(tmp_path))
    common_df = run.stage(
        fixed_spark.range(1800).selectExpr("string(greatest(id, 599)) AS case_id")
    )
    ratings_df = fixed_spark.range(1800).selectExpr(
        "string(id) AS case_id", "string(id) AS form_id"
    )
    joined_df = with_common_rows(run, ratings_df, common_df)
    assert get_max_partition_fraction(joined_df) < 0.25
    assert rows_of(joined_df) == rows_of(common_df.join(ratings_df, "case_id"))
