"""Tests that check physical plans for performance problems that timings on small tables would not reveal."""

import re

import pytest

from kinledger import jobs
from kinledger.curated.snapshots import CURATED_SNAPSHOTS, scoped_report_versions
from kinledger.operators.skew import find_heavy_keys
from kinledger.plans.refresh import REPORTING_DATASETS
from kinledger.plans.run import Run
from kinledger.reporting.billing import BILLING_DATASETS, visit_charges
from kinledger.reporting.children import roster
from kinledger.reporting.incidents import incident_details
from kinledger.reporting.referrals import referral_details
from kinledger.reporting.visits import (
    transport_details,
    visit_details,
    get_visit_referral_attributes,
)
from kinledger.sources.schemas import ROW_IDS
from kinledger.sources.tables import Sources


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def find_exchange_nodes(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if ") Exchange" in node]


@pytest.fixture
def unskewed_run(spark, odd_dir) -> Run:
    """Return a run whose growing tables are passed as DataFrames, so they are treated as large.

    There are no heavy keys, so nothing is staged for skew handling.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sources = Sources.in_folder(session, odd_dir)
    large_tables = {
        table: sources[table] for table in (*ROW_IDS, "staff_users", "user_assignments")
    }
    return Run(session, sources.replace(large_tables))


def test_large_table_plans_avoid_broadcast_cartesian_python_and_single_partition(
    large_table_spark, odd_dir, plan_of
):
    run = Run(large_table_spark, odd_dir)
    for dataset in (*CURATED_SNAPSHOTS, *REPORTING_DATASETS, *BILLING_DATASETS):
        assert not re.findall(
            "Broadcast|Cartesian|Python|SinglePartition", plan_of(dataset(run))
        ), dataset.name


def test_visit_details_scans_and_shuffles_report_payload_once(unskewed_run, plan_of):
    plan = plan_of(visit_details(unskewed_run))
    id_scan, payload_scan = sorted(find_scan_nodes(plan, "visit_reports"), key=len)
    assert "attendees" not in id_scan and "description" not in payload_scan
    assert all(
        "EqualTo(is_current,true)" in scan and "IsNull(deleted_at)" in scan
        for scan in (id_scan, payload_scan)
    )
    assert (
        sum("parent_on_time" in exchange for exchange in find_exchange_nodes(plan)) == 1
    )
    assert (
        len(
            find_scan_nodes(
                plan + plan_of(get_visit_referral_attributes(unskewed_run)),
                "service_referrals",
            )
        )
        <= 3
    )


def test_billing_does_not_shuffle_transport_legs_or_priced_rows(unskewed_run, plan_of):
    with unskewed_run.sharing():
        shuffles = find_exchange_nodes(plan_of(visit_charges(unskewed_run)))
    assert shuffles and not re.findall(r"\b(?:legs|amount_cents)#", "".join(shuffles))


def test_roster_scans_referral_history_once(unskewed_run, plan_of):
    assert len(find_scan_nodes(plan_of(roster(unskewed_run)), "service_referrals")) == 1


def test_heavy_key_detection_runs_only_on_materialized_data(
    large_table_spark, odd_dir, plan_of, monkeypatch
):
    captured_plans = []

    def find_heavy_keys_spy(df, *args):
        captured_plans.append(plan_of(df))
        return find_heavy_keys(df, *args)

    monkeypatch.setattr(
        "kinledger.plans.workspace.find_heavy_keys", find_heavy_keys_spy
    )
    run = Run(large_table_spark, odd_dir)
    for dataset in (transport_details, referral_details, incident_details):
        dataset(run)
    assert captured_plans and not re.findall(
        "from_json|Join|Window", "".join(captured_plans)
    )


def test_answer_rates_do_not_shuffle_json(large_table_spark, odd_dir, plan_of):
    plan = plan_of(jobs.observation_answer_rates(large_table_spark, odd_dir))
    assert find_exchange_nodes(plan) and not any(
        "observations" in exchange for exchange in find_exchange_nodes(plan)
    )


def test_scope_filter_does_not_shuffle_visit_reports(spark, odd_dir, plan_of):
    plan = plan_of(scoped_report_versions(Run(spark, odd_dir)))
    assert find_exchange_nodes(plan) and not any(
        "description" in exchange for exchange in find_exchange_nodes(plan)
    )


def test_observation_flags_deduplicate_versions_and_parse_json_before_shuffle(
    large_table_spark, odd_dir, plan_of
):
    plan = plan_of(jobs.visit_observation_flags(large_table_spark, odd_dir))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert plan.count("from_json(") == 1
    assert not any("observations" in exchange for exchange in find_exchange_nodes(plan))


def test_family_ratings_prune_unused_form_columns(spark, odd_dir, plan_of):
    (scan,) = find_scan_nodes(
        plan_of(jobs.assessment_family_ratings(spark, odd_dir)), "assessment_forms"
    )
    assert (
        "family_functioning" in scan
        and "child_functioning" not in scan
        and "face_sheet" not in scan
    )
