"""Tests for snapshot retention: which copies expire, and that the store still works after they are deleted."""

import shutil
from pathlib import Path

import pytest

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.curated.snapshots import scoped_report_versions, scoped_stages
from kinledger.plans.retention import expired_copies, stored_copies
from kinledger.plans.run import MissingTargetError
from kinledger.sources.store import SnapshotStore
from tests.comparison import index_by_key, rows_of
from tests.interruption import stopping_at
from tests.outputs import snapshot_file_stats
from tests.sample_data import report, write_sources

TABLE = "transport_detail"


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    """Return a store where nightly run n wrote n rows. Run 3 was abandoned and run 5 is not yet published."""
    store = SnapshotStore(spark, str(tmp_path / "target"))
    store.define(TABLE, spark.range(0).schema)
    for run_number in range(1, 6):
        draft = store.draft(TABLE, spark.range(run_number), f"night {run_number}")
        if run_number in (1, 2, 4):
            draft.publish()
    return store


def get_retention_states(store: SnapshotStore, keep: int = 1) -> dict:
    return index_by_key(
        stored_copies(store.spark, store.root, keep), "row_count", "state"
    )


def delete_expired(store: SnapshotStore, keep: int = 1) -> None:
    for (path,) in rows_of(
        expired_copies(store.spark, store.root, keep).select("path")
    ):
        shutil.rmtree(path)


def test_only_superseded_and_abandoned_copies_expire(store):
    assert get_retention_states(store, 2) == {
        1: "superseded",
        2: "kept",
        3: "abandoned",
        4: "published",
        None: "in_progress",
    }
    assert get_retention_states(store, 9)[1] == "kept"
    published_df = store.read(TABLE)
    delete_expired(store)
    assert (
        get_retention_states(store, 2) == {4: "published", None: "in_progress"}
        and published_df.count() == 4
    )


def test_listing_is_read_only_and_ignores_data_not_written_by_a_refresh(spark, store):
    root = Path(store.root)
    for unmanaged_dir in (
        f"{TABLE}/data/by hand",
        f"{TABLE}/data/0000000001-mine",
        "exports/2025-01-01/data/x",
    ):
        (root / unmanaged_dir).mkdir(parents=True)
    for run_id in "ab":
        store.publish("latest_referrals", spark.range(7), run_id)
    stats_before = snapshot_file_stats(root)
    expired_df = expired_copies(spark, store.root)
    assert index_by_key(expired_df, "row_count", "layer", "dataset") == dict.fromkeys(
        (1, 2, 3), ("reporting", TABLE)
    )
    assert (
        expired_df.filter("bytes > 0").count() == 3
        and snapshot_file_stats(root) == stats_before
    )


def test_partially_deleted_copy_is_listed_again(spark, store):
    path = index_by_key(expired_copies(spark, store.root), "row_count", "path")[3]
    for part_file in Path(path).glob("part-*"):
        part_file.unlink()
    assert (
        index_by_key(expired_copies(spark, store.root), "path", "row_count")[path] == 0
    )


def test_copies_needed_to_resume_an_interrupted_refresh_are_retained(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "out"))
    snapshots = [scoped_report_versions, scoped_stages]

    def refresh(source_dir: str) -> dict:
        changes_df = jobs.refresh_curated(
            spark, source_dir, snapshots, target_dir=store.root
        )
        return index_by_key(changes_df, "snapshot", "rows_before", "rows_after")[
            scoped_report_versions.name
        ]

    def get_report_copy_states() -> dict:
        return index_by_key(
            stored_copies(spark, store.root).filter("dataset LIKE '%reports'"),
            "row_count",
            "state",
        )

    sources = [
        write_sources(
            tmp_path / str(n), visit_reports=[report(id_, 1) for id_ in range(n)]
        )
        for n in range(3)
    ]
    refresh(sources[0])
    refresh(sources[1])
    with stopping_at(scoped_stages.name):
        refresh(sources[2])
    assert get_report_copy_states() == {0: "superseded", 1: "in_use", 2: "published"}
    delete_expired(store)
    assert refresh(sources[2]) == (1, 2) and get_report_copy_states() == {
        1: "superseded",
        2: "published",
    }


def test_expired_copies_requires_target_dir_and_positive_keep(spark, tmp_path):
    with pytest.raises(MissingTargetError):
        expired_copies(spark, "")
    with pytest.raises(ValueError, match="keep"):
        expired_copies(spark, str(tmp_path), keep=0)
    assert expired_copies(spark, str(tmp_path)).count() == 0


def test_cli_writes_list_of_expired_copies(spark, store, tmp_path):
    main(
        [
            "expired_copies",
            store.root,
            "--keep",
            "2",
            "--output",
            str(tmp_path / "list"),
        ]
    )
    assert index_by_key(
        spark.read.parquet(str(tmp_path / "list")), "row_count", "state"
    ) == {1: "superseded", 3: "abandoned"}
