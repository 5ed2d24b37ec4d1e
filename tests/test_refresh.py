"""Tests for layer-wide publish and export jobs: ordering, timestamps, validation, interruption and resumption."""

import logging
from contextlib import nullcontext
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.assessments.cases import COMMON_COLUMNS
from kinledger.curated.snapshots import (
    CURATED_SNAPSHOTS,
    scoped_report_versions,
    scoped_stages,
)
from kinledger.plans.parallel import JobError
from kinledger.plans.refresh import REPORTING_DATASETS
from kinledger.plans.replication import ALLOW_LIST, get_replica_paths, replicate
from kinledger.plans.run import REFRESHED_AT, DuplicateKeyError, Run
from kinledger.quality.quarantine import (
    JSON_COLUMNS,
    read_valid_rows,
    read_quarantined_rows,
)
from kinledger.sources.store import SnapshotStore
from kinledger.sources.tables import SourceError, Sources
from kinledger.sql_definitions import get_definition
from tests.comparison import assert_same_table, index_by_key, rows_of, run_sql
from tests.interruption import stopping_at
from tests.sample_data import (
    PROVIDER,
    report,
    make_table_df,
    write_sources,
    write_table,
)


def test_replica_matches_source_and_is_readable_by_downstream_jobs(
    spark, odd_dir, tmp_path
):
    first, second = (
        rows_of(jobs.source_replication(spark, odd_dir, target_dir=str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert {folder.name for folder in (tmp_path / "replica").iterdir()} == set(
        ALLOW_LIST
    )
    replica = Sources(spark, get_replica_paths(SnapshotStore(spark, str(tmp_path))))
    for table in ALLOW_LIST:
        assert_same_table(replica[table], Sources.in_folder(spark, odd_dir)[table])
    assert_same_table(
        jobs.referral_milestones(spark, replica),
        jobs.referral_milestones(spark, odd_dir),
    )


def test_replication_copies_nothing_if_a_table_fails_validation(
    spark, odd_dir, tmp_path
):
    sources = Sources.in_folder(spark, odd_dir)
    with pytest.raises(SourceError, match="staff_users"):
        replicate(Run(spark, sources, str(tmp_path)), ["organizations", "staff_users"])
    drifted_sources = sources.replace(
        {"visit_reports": sources["visit_reports"].drop("attendees")}
    )
    with pytest.raises(JobError, match="visit_reports lacks attendees"):
        replicate(Run(spark, drifted_sources, str(tmp_path)))
    assert not list(tmp_path.iterdir())


def test_duplicate_key_blocks_only_the_snapshot_and_its_dependents(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in", incident_reports=[{"incident_id": 5, "referral_id": 1}] * 2
    )
    with pytest.raises(JobError) as exc_info:
        jobs.curated_rebuild(spark, source_dir, target_dir=str(tmp_path / "out"))
    unpublished = {"curated_incident_reports", "curated_incident_parties"}
    assert set(exc_info.value.failures) == unpublished
    assert all(
        isinstance(error, DuplicateKeyError)
        for error in exc_info.value.failures.values()
    )
    store = SnapshotStore(spark, str(tmp_path / "out"))
    assert {
        snapshot.name
        for snapshot in CURATED_SNAPSHOTS
        if not store.current(snapshot.name)
    } == unpublished


def test_incident_actions_table_is_created_empty_before_loading(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        loaded_count = jobs.curated_incident_actions(
            spark, odd_dir, target_dir=str(tmp_path)
        ).count()
    store = SnapshotStore(spark, str(tmp_path))
    name = "curated_incident_actions"
    version_dfs = [store.read(name, version) for version in store.history(name)]
    assert [df.count() for df in version_dfs] == [loaded_count, loaded_count, 0]
    assert version_dfs[0].dtypes == version_dfs[-1].dtypes


def test_every_duplicate_location_id_is_stored(spark, tmp_path, caplog):
    locations = [{"location_id": i % 25} for i in range(50)] + [{"location_id": 99}]
    source_dir = write_sources(
        tmp_path / "in", organizations=[{"org_id": PROVIDER, "locations": locations}]
    )
    store = SnapshotStore(spark, str(tmp_path / "out"))
    with caplog.at_level(logging.WARNING, "kinledger"):
        assert (
            jobs.curated_organization_locations(
                spark, source_dir, target_dir=store.root
            ).count()
            == 51
        )
    assert index_by_key(
        store.read("repeated_location_ids"), "location_id", "row_count"
    ) == dict.fromkeys(range(25), 2)
    assert "location ids repeat" in caplog.text


@pytest.mark.parametrize("was_stopped", [False, True])
def test_refresh_detects_part_file_overwritten_with_same_size(
    spark, tmp_path, was_stopped
):
    part_file = tmp_path / "reports" / "part-0.parquet"
    sources = Sources.in_folder(spark, write_sources(tmp_path / "in"))
    store = SnapshotStore(spark, str(tmp_path / "out"))
    snapshots = [scoped_report_versions, scoped_stages]

    def refresh(state: str) -> None:
        write_table(part_file, "visit_reports", [report(10, 1, state=state)])
        updated_sources = sources.replace({"visit_reports": str(part_file.parent)})
        jobs.refresh_curated(spark, updated_sources, snapshots, target_dir=store.root)

    with stopping_at(scoped_stages.name) if was_stopped else nullcontext():
        refresh("approved")
    size = part_file.stat().st_size
    refresh("rejected")
    assert (
        part_file.stat().st_size == size
        and store.read(scoped_report_versions.name).first().state == "rejected"
    )


def test_resumed_refresh_from_dataframes_reports_all_changes(spark, tmp_path):
    sources = Sources.in_folder(spark, write_sources(tmp_path / "in"))

    def refresh(*reports: dict) -> dict:
        updated_sources = sources.replace(
            {"visit_reports": make_table_df(spark, "visit_reports", list(reports))}
        )
        snapshots = [scoped_report_versions, scoped_stages]
        changes_df = jobs.refresh_curated(
            spark, updated_sources, snapshots, target_dir=str(tmp_path / "out")
        )
        return index_by_key(
            changes_df,
            "snapshot",
            "rows_before",
            "rows_after",
            "keys_added",
            "keys_removed",
        )

    refresh(report(10, 1))
    with stopping_at(scoped_stages.name):
        refresh(report(10, 1), report(20, 1))
    assert refresh(report(10, 1), report(20, 1))[scoped_report_versions.name] == (
        1,
        2,
        1,
        0,
    )
    assert refresh(report(10, 1), report(20, 1))[scoped_report_versions.name] == (
        2,
        2,
        0,
        0,
    )


@pytest.fixture(scope="module")
def reporting_store(spark, odd_dir, tmp_path_factory) -> SnapshotStore:
    """Return the reporting layer's store after an interrupted refresh has been resumed."""
    store = SnapshotStore(spark, str(tmp_path_factory.mktemp("reporting")))
    with stopping_at(
        "child_referral_episode", "visitation_referral_action_log"
    ) as exc_info:
        jobs.reporting_refresh(spark, odd_dir, target_dir=store.root)
    assert set(exc_info.value.failures) == {
        "child_referral_episode",
        "child_removal_episode",
        "child_removal_supervision_level",
        "visitation_referral_action_log",
        "visit_report_detail",
    }
    jobs.reporting_refresh(spark, odd_dir, target_dir=store.root)
    return store


def test_action_log_is_stored_in_sort_order(reporting_store):
    name = "visitation_referral_action_log"
    (snapshot_dir,) = reporting_store.paths(name, reporting_store.current(name))
    events = [
        row
        for part in sorted(Path(snapshot_dir).glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
    sort_keys = [
        (
            -e["referral_id"],
            e["event_date"] or datetime.max.date(),
            e["event_order"] or 99,
        )
        for e in events
    ]
    assert sort_keys == sorted(sort_keys)


def test_export_of_empty_tables_lists_every_dataset(spark, tmp_path):
    summary_df = jobs.reporting_csv_export(
        spark, write_sources(tmp_path / "in", organizations=[]), str(tmp_path / "out")
    )
    assert dict(rows_of(summary_df.drop("exported_at"))) == {
        dataset.name: 0 for dataset in REPORTING_DATASETS
    }


def test_staging_tables_include_case_columns_and_are_never_overwritten(
    spark, odd_dir, tmp_path
):
    with stopping_at("staging/caregiver_advocacy"):
        jobs.assessment_staging_load(
            spark, odd_dir, target_dir=str(tmp_path), run_id="load"
        )
    counts_df = jobs.assessment_staging_load(
        spark, odd_dir, target_dir=str(tmp_path), run_id="load"
    )
    assert_same_table(
        counts_df, run_sql(get_definition("assessment_staging_load"), odd_dir)
    )
    ratings_df = SnapshotStore(spark, str(tmp_path)).read("staging/child_functioning")
    assert {*COMMON_COLUMNS, "rating"} < set(ratings_df.columns)
    with pytest.raises(FileExistsError, match="common"):
        jobs.assessment_staging_load(spark, odd_dir, target_dir=str(tmp_path))


def test_every_row_is_either_valid_or_quarantined(spark, odd_dir, tmp_path):
    problems_df = jobs.json_quarantine(spark, odd_dir, target_dir=str(tmp_path))
    store = SnapshotStore(spark, str(tmp_path))
    for table in JSON_COLUMNS:
        quarantined_df = read_quarantined_rows(store, table).drop("problems")
        assert_same_table(
            read_valid_rows(store, table).unionByName(quarantined_df),
            Sources.in_folder(spark, odd_dir)[table],
        )
        invalid_ids_df = (
            problems_df.filter(problems_df.table_name == table)
            .select("version_id")
            .distinct()
        )
        assert_same_table(quarantined_df.select("version_id"), invalid_ids_df)


def test_cli_runs_a_job(spark, odd_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    output_dir = str(tmp_path / "rows")
    options = [
        "--target-dir",
        store.root,
        "--as-of=2024-05-05T22:00-07:00",
        "--output",
        output_dir,
    ]
    main(["provider_directory", odd_dir, *options])
    assert store.read("provider_directory").first()[REFRESHED_AT] == datetime(
        2024, 5, 6, 5
    )
    assert_same_table(
        spark.read.parquet(output_dir),
        run_sql(get_definition("provider_directory"), odd_dir),
    )


@pytest.mark.parametrize(
    "job",
    [
        "billing_export",
        "provider_directory",
        "curated_rebuild",
        "stream_daily_stage_counts",
        "load_delivery",
    ],
)
def test_cli_requires_target_dir_to_publish(spark, odd_dir, job, capsys):
    with pytest.raises(SystemExit):
        main([job, odd_dir, *["--delivery=1"] * (job == "load_delivery")])
    assert "--target-dir" in capsys.readouterr().err.splitlines()[-1]


def test_cli_reads_from_replica(spark, tmp_path):
    source_dir = write_sources(tmp_path / "in", visit_reports=[report(10, 1)])
    replica_dir = str(tmp_path / "store")
    main(["source_replication", source_dir, "--target-dir", replica_dir])
    write_sources(tmp_path / "in")
    main(
        [
            "referral_visit_counts",
            source_dir,
            "--replica-dir",
            replica_dir,
            "--output",
            str(tmp_path / "rows"),
        ]
    )
    assert index_by_key(
        spark.read.parquet(str(tmp_path / "rows")), "referral_id", "report_count"
    ) == {1: 1}
