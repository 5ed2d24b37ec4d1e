"""End-to-end tests for failure isolation and restart behavior in the nightly pipeline."""

from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.curated.snapshots import (
    CURATED_SNAPSHOTS,
    scoped_report_versions,
    scoped_stages,
)
from kinledger.lineage import ResultCache, record_reads, watching_reads
from kinledger.plans.attempts import refresh_log
from kinledger.plans.exports import TRANSFER_DATASETS
from kinledger.plans.imports import import_transfer
from kinledger.plans.nightly import build_run_over_snapshots
from kinledger.plans.parallel import JobError, run_in_parallel
from kinledger.plans.replication import ALLOW_LIST
from kinledger.plans.run import DEFAULT_AS_OF, REFRESHED_AT, MissingTargetError, Run
from kinledger.plans.verification import verify_delivery
from kinledger.sources.store import SnapshotStore
from kinledger.sources.tables import Sources
from tests.comparison import assert_same_table, index_by_key
from tests.interruption import stopping_at
from tests.outputs import snapshot_file_stats
from tests.sample_data import report, write_sources

INCIDENT_DATASETS = {
    "incident_billing",
    *(f"incident_report_{suffix}" for suffix in ("detail", "actions", "participant")),
}
BILLING_DATASETS = {"visit_billing", "intake_billing", "incident_billing"}


def with_exports(datasets: set[str]) -> set[str]:
    return datasets | {f"export/{name}" for name in datasets}


def never_read():
    raise AssertionError("a table with an unchanged token was read")


@dataclass
class NightlyRuns:
    """Results of a nightly run on DataFrames whose incident snapshot failed, and of its restart with corrected input."""

    target: Path
    error: JobError
    published_after_failure: set[str]
    files_after_failure: dict
    counts: object
    steps: list

    def outcomes(self, attempt: int, outcome: str) -> set[str]:
        return {
            step.step
            for step in self.steps
            if (step.attempt, step.outcome) == (attempt, outcome)
        }


@pytest.fixture(scope="module")
def nights(spark, odd_dir, tmp_path_factory) -> NightlyRuns:
    target = tmp_path_factory.mktemp("night")
    sources = Sources.in_folder(spark, odd_dir)
    dfs = {table: sources[table] for table in (*ALLOW_LIST, "billing_rates")}
    tokens = dict.fromkeys(ALLOW_LIST, "a")
    duplicated_dfs = {
        "incident_reports": dfs["incident_reports"].union(dfs["incident_reports"])
    }
    with pytest.raises(JobError) as exc_info:
        jobs.nightly_delivery(
            spark,
            sources.replace(dfs | duplicated_dfs, tokens=tokens),
            target_dir=str(target),
        )
    published = {
        dataset.name
        for dataset in TRANSFER_DATASETS
        if SnapshotStore(spark, str(target)).current(dataset.name)
    }
    file_stats = snapshot_file_stats(target)

    unchanged = {
        table: never_read for table in ALLOW_LIST if table != "incident_reports"
    }
    fixed_sources = sources.replace(
        dfs | unchanged, tokens=tokens | {"incident_reports": "b"}
    )
    counts = jobs.nightly_delivery(
        spark, fixed_sources, target_dir=str(target)
    ).toArrow()
    return NightlyRuns(
        target,
        exc_info.value,
        published,
        file_stats,
        counts,
        refresh_log(spark, str(target)).collect(),
    )


def test_failed_snapshot_blocks_only_downstream_steps(nights):
    blocked = {"curated_incident_parties"} | with_exports(INCIDENT_DATASETS)
    assert (
        nights.outcomes(1, "failed") == {"curated_incident_reports"}
        and nights.outcomes(1, "blocked") == blocked
    )
    assert set(nights.error.failures) == {"curated_incident_reports"} | blocked
    assert {step.caused_by for step in nights.steps} == {
        None,
        "curated_incident_reports",
    }
    assert [step.error.split(":")[0] for step in nights.steps if step.error] == [
        "DuplicateKeyError"
    ]
    assert (
        nights.published_after_failure
        == {dataset.name for dataset in TRANSFER_DATASETS} - INCIDENT_DATASETS
    )


def test_partial_failure_exports_unaffected_tables_without_summary(nights):
    exported = {
        path.parts[-3]
        for path in nights.files_after_failure
        if path.parent.name == "_receipts"
    }
    assert exported == nights.published_after_failure
    assert not any(
        "transfer_summary" in path.parts for path in nights.files_after_failure
    )


def test_restart_rebuilds_only_on_failure_or_changed_or_missing_token(nights):
    incident_steps = {
        f"curated_incident_{suffix}" for suffix in ("reports", "parties", "actions")
    }
    incident_steps.add("replica/incident_reports")
    assert nights.outcomes(2, "built") == incident_steps | with_exports(
        INCIDENT_DATASETS | BILLING_DATASETS
    )
    assert nights.outcomes(2, "kept") == nights.outcomes(1, "built") - nights.outcomes(
        2, "built"
    )
    assert len({step.run_id for step in nights.steps}) == 1 and {
        step.as_of for step in nights.steps
    } == {DEFAULT_AS_OF}


def test_restart_preserves_completed_exports(nights):
    file_stats = snapshot_file_stats(nights.target)
    assert nights.files_after_failure.items() <= file_stats.items()
    written = {
        path.parts[-3]
        for path in file_stats.keys() - nights.files_after_failure.keys()
        if "exports" in path.parts
    }
    assert written == INCIDENT_DATASETS | BILLING_DATASETS | {"transfer_summary"}


def test_lineage_includes_transitive_dependencies(nights):
    first_reads, second_reads = (
        {step.step: step.reads for step in nights.steps if step.attempt == attempt}
        for attempt in (1, 2)
    )
    contract_tables = ["org_contracts", "organizations"]
    assert first_reads["export/provider_county_lookup"] == [
        "code_lists",
        *contract_tables,
    ]
    assert first_reads["curated_visit_reports"] == [
        *contract_tables,
        "service_referrals",
        "visit_reports",
    ]
    assert first_reads["export/transport_detail"] == [
        *contract_tables,
        "service_referrals",
        "staff_users",
        "visit_reports",
    ]
    assert all(
        first_reads[step] == second_reads[step] for step in nights.outcomes(2, "kept")
    )


def test_transfer_round_trip_preserves_data_and_types(spark, nights, tmp_path):
    status_df = import_transfer(
        spark, str(nights.target / "exports" / "2025-01-01"), str(tmp_path)
    )
    assert index_by_key(status_df, "table_name", "status") == {
        dataset.name: "loaded" for dataset in TRANSFER_DATASETS
    }
    sender = SnapshotStore(spark, str(nights.target))
    recipient = SnapshotStore(spark, str(tmp_path))
    for dataset in TRANSFER_DATASETS:
        assert_same_table(
            recipient.read(dataset.name), sender.read(dataset.name).drop(REFRESHED_AT)
        )


def test_reused_and_new_exports_match_receipt_checksums(spark, nights):
    status_df = verify_delivery(spark, str(nights.target / "exports" / "2025-01-01"))
    assert index_by_key(status_df, "table_name", "status") == {
        dataset.name: "intact" for dataset in TRANSFER_DATASETS
    }


def test_cli_outputs_refresh_log(spark, nights, tmp_path):
    main(["refresh_log", str(nights.target), "--output", str(tmp_path / "log")])
    assert (
        spark.read.parquet(str(tmp_path / "log")).count() == len(nights.steps) == 2 * 59
    )
    assert refresh_log(spark, str(tmp_path)).count() == 0


def test_nightly_delivery_requires_target_dir(spark, odd_dir):
    with pytest.raises(MissingTargetError):
        jobs.nightly_delivery(spark, odd_dir)


def test_incident_actions_are_joined_only_when_selected(spark, odd_dir, capsys):
    incidents_df = build_run_over_snapshots(Run(spark, odd_dir)).sources[
        "incident_reports"
    ]
    for column, expect_join in (("narrative", False), ("actions", True)):
        incidents_df.select(column).explain()
        assert ("Join" in capsys.readouterr().out) == expect_join


def test_missing_table_or_column_fails_only_dependent_steps(spark, tmp_path):
    sources = Sources.in_folder(spark, write_sources(tmp_path / "in"))
    invalid_tables = {
        "incident_parties": str(tmp_path / "gone"),
        "visit_reports": sources["visit_reports"].drop("state"),
    }
    with pytest.raises(JobError, match="visit_reports lacks state") as exc_info:
        jobs.refresh_curated(
            spark, sources.replace(invalid_tables), target_dir=str(tmp_path / "out")
        )
    assert set(exc_info.value.failures) == {
        "curated_incident_parties",
        "curated_visit_reports",
    }


def test_outputs_are_not_reused_after_as_of_change_or_completed_refresh(
    spark, tmp_path
):
    source = write_sources(tmp_path / "in", visit_reports=[report(10, 1)])
    target = str(tmp_path / "out")
    snapshots = [scoped_report_versions, scoped_stages]
    with stopping_at(scoped_stages.name):
        jobs.refresh_curated(
            spark, source, snapshots, target_dir=target, as_of=datetime(2024, 1, 1)
        )
    for _ in range(2):
        jobs.refresh_curated(spark, source, snapshots, target_dir=target)
    steps_df = refresh_log(spark, target).filter("step = 'curated_visit_reports'")
    assert index_by_key(steps_df, "attempt", "outcome") == {
        1: "built",
        2: "built",
        3: "built",
    }


def test_cache_hit_propagates_dependencies(spark):
    cache = ResultCache()
    cache("result", lambda: record_reads(["first"]))
    with watching_reads() as reads:
        run_in_parallel(
            spark,
            {
                "again": lambda: cache("result", never_read),
                "other": lambda: record_reads(["second"]),
            },
        )
    assert reads == {"first", "second"}
