"""Tests that refresh steps avoid shuffling unnecessary data. All rows are synthetic."""

import pytest

from kinledger.curated.snapshots import (
    contracted_referral_versions,
    scoped_report_versions,
)
from kinledger.plans.run import Run
from kinledger.quality.duplicates import find_duplicate_reports
from kinledger.records.referrals import get_current_referrals
from kinledger.records.reports import get_current_reports
from kinledger.reporting.children import with_first_visits
from kinledger.reporting.visits import visit_details
from kinledger.sources.tables import Sources
from tests.comparison import index_by_key, rows_of
from tests.sample_data import PROVIDER, write_sources
from tests.traffic import shuffling

ROW_COUNT = 8000
# SQL template for an incompressible 2,048-character string, seeded by the substituted expression.
INCOMPRESSIBLE_PAYLOAD_SQL = (
    "concat_ws('', transform(sequence(1, 16), n -> sha2({} || '/' || n, 512)))"
)


@pytest.fixture
def run_over(spark, tmp_path):
    """Return a Run factory with auto-broadcast off. Each given table has `ROW_COUNT` current versions built from SQL."""

    def make_run(spark_conf=None, **column_exprs: list[str]) -> Run:
        session = spark.newSession()
        for name, value in {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            **(spark_conf or {}),
        }.items():
            session.conf.set(name, value)
        ids_df = session.range(0, ROW_COUNT, numPartitions=2)
        tables = {
            name: ids_df.selectExpr("id AS version_id", "true AS is_current", *sql)
            for name, sql in column_exprs.items()
        }
        return Run(
            session, Sources.in_folder(session, write_sources(tmp_path)).replace(tables)
        )

    return make_run


def test_only_reports_with_multiple_current_versions_are_shuffled(run_over):
    run = run_over(
        visit_reports=[
            "greatest(id, 9) AS report_id",
            f"{INCOMPRESSIBLE_PAYLOAD_SQL.format('id')} AS case_number",
        ]
    )
    with run.sharing(), shuffling(run.spark) as shuffle_metrics:
        selected_versions = index_by_key(
            get_current_reports(run), "report_id", "version_id"
        )
    assert selected_versions == {i: i for i in range(9, ROW_COUNT)}
    assert shuffle_metrics.size < 50 * ROW_COUNT


def test_only_referrals_with_multiple_current_versions_are_shuffled(run_over):
    run = run_over(
        service_referrals=[
            "greatest(id, 9) AS referral_id",
            f"{INCOMPRESSIBLE_PAYLOAD_SQL.format('id')} AS safety_explanation",
        ]
    )
    with run.sharing(), shuffling(run.spark) as shuffle_metrics:
        selected_versions = index_by_key(
            get_current_referrals(run), "referral_id", "version_id"
        )
    assert selected_versions == {i: i for i in range(9, ROW_COUNT)}
    assert shuffle_metrics.size < 50 * ROW_COUNT


@pytest.mark.parametrize("heavy_rows", [ROW_COUNT, ROW_COUNT // 10])
def test_referral_columns_are_not_reshuffled_per_visit(run_over, heavy_rows):
    office_expr = (
        f"IF(id < 200, {INCOMPRESSIBLE_PAYLOAD_SQL.format('id')}, NULL) AS office"
    )
    run = run_over(
        {"spark.kinledger.heavyKeyRows": heavy_rows},
        service_referrals=[
            "id AS referral_id",
            f"{PROVIDER} AS org_id",
            "'Ingested' AS form_version",
            office_expr,
        ]
        + [f"{PROVIDER} AS routing_org_id", "office AS service_type"],
        visit_reports=["id AS report_id", "IF(id % 3 = 0, 0, id % 200) AS referral_id"],
    )
    visits_df = visit_details(run)
    with shuffling(run.spark) as shuffle_metrics:
        lengths = rows_of(
            visits_df.selectExpr("report_id", "length(service_type)", "supervisor_name")
        )
    assert sorted(lengths) == [(i, 2048, " ") for i in range(ROW_COUNT)]
    assert shuffle_metrics.size < 400 * ROW_COUNT


def test_duplicate_detection_skips_reports_with_a_unique_visit_slot(run_over):
    slot_exprs = [
        "greatest(id, 1) AS referral_id",
        "DATE '2024-05-01' AS visit_date",
        "'10:00:00' AS start_time",
    ]
    run = run_over(
        visit_reports=[
            "id AS report_id",
            *slot_exprs,
            f"{INCOMPRESSIBLE_PAYLOAD_SQL.format('greatest(id, 1)')} AS report_type",
        ]
    )
    with run.sharing():
        get_current_reports(run)
        with shuffling(run.spark) as shuffle_metrics:
            assert rows_of(find_duplicate_reports(run)) == [(1, 1, 0, 2)]
    assert shuffle_metrics.size < 50 * ROW_COUNT


def test_text_repeated_across_versions_adds_little_shuffle_volume(run_over):
    notes_expr = f"{INCOMPRESSIBLE_PAYLOAD_SQL.format('id % 1000')} AS notes"
    run = run_over(
        service_referrals=[
            "id % 1000 AS referral_id",
            f"{PROVIDER} AS org_id",
            notes_expr,
        ]
    )
    with shuffling(run.spark) as shuffle_metrics:
        ranks = index_by_key(
            run.publish(contracted_referral_versions), "version_id", "version_rank"
        )
    assert ranks == {i: i // 1000 + 1 for i in range(ROW_COUNT)}
    assert shuffle_metrics.size < 1000 * ROW_COUNT


def test_first_visits_shuffle_attendee_names_only_once(run_over):
    attendees_expr = "to_json(array(named_struct('firstName', 'Ana', 'lastName', 'Moss'))) AS attendees"
    run = run_over(
        visit_reports=[
            "id AS report_id",
            "id AS referral_id",
            "'approved' AS state",
            attendees_expr,
        ]
    )
    children_df = run.spark.range(2).selectExpr(
        "id AS referral_id", "'Ana' AS first_name", "'Moss' AS last_name"
    )
    with run.sharing():
        first_visits_df = with_first_visits(run, run.stage(children_df), "left")
        with shuffling(run.spark) as shuffle_metrics:
            assert index_by_key(first_visits_df, "referral_id", "first_report_id") == {
                0: 0,
                1: 1,
            }
    assert shuffle_metrics.rows < 1.5 * ROW_COUNT


def test_reports_are_partitioned_by_month_without_a_shuffle(run_over):
    date_expr = "add_months(DATE '2024-01-15', int(id % 4)) AS visit_date"
    run = run_over(
        visit_reports=[
            "id AS referral_id",
            date_expr,
            f"{INCOMPRESSIBLE_PAYLOAD_SQL.format('id')} AS description",
        ]
    )
    with shuffling(run.spark) as shuffle_metrics:
        assert run.publish(scoped_report_versions).count() == ROW_COUNT
    assert list(run.store.current(scoped_report_versions.name).folders) == [
        f"2024-0{month}" for month in range(1, 5)
    ]
    assert shuffle_metrics.size < 50 * ROW_COUNT
