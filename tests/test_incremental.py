"""Tests that incremental loads are independent of batch order and rewrite only the affected partitions."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from kinledger import jobs
from kinledger.incremental.referrals import LATEST_COLUMNS, LatestReferrals
from kinledger.incremental.tables import partition_by_id_range
from kinledger.incremental.visit_totals import MonthlyVisitTotals
from kinledger.sources.store import SnapshotStore
from tests.comparison import rows_of
from tests.interruption import stopping_at
from tests.sample_data import make_referral, report, make_table_df, write_sources

DELETED_AT = datetime(2024, 6, 1)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path))


def make_shuffled_batches(rows: list[dict], num_batches: int) -> list[list[dict]]:
    shuffled = random.Random(num_batches).sample(rows, len(rows))
    return [shuffled[n::num_batches] for n in range(num_batches)]


def get_latest_active_records(rows: list[dict], key: str) -> list[dict]:
    latest_by_key = {
        row[key]: row
        for row in sorted(rows, key=lambda row: row["version_id"])
        if row[key] is not None
    }
    return [row for row in latest_by_key.values() if not row["deleted_at"]]


def test_merge_keeps_latest_versions_regardless_of_batch_order(
    spark, store, odd_tables
):
    versions = odd_tables["service_referrals"]
    table = LatestReferrals(
        store, partition_by_id_range("referral_id", ids_per_partition=20, partitions=3)
    )
    batches = make_shuffled_batches(versions, 3)
    for batch_id, batch in enumerate([*batches, batches[0], []]):
        table.merge(
            make_table_df(spark, "service_referrals", batch), f"delivery {batch_id}"
        )
    expected = [
        tuple(row[name] for name in LATEST_COLUMNS)
        for row in get_latest_active_records(versions, "referral_id")
    ]
    assert Counter(rows_of(table.read())) == Counter(expected)
    assert (
        table.set_aside().count()
        == sum(row["referral_id"] is None for row in versions)
        > 0
    )


def test_only_newer_version_restores_deleted_referral(spark, store):
    table = LatestReferrals(store)

    def merge_version(version_id: int, **columns) -> list[int]:
        table.merge(
            make_table_df(
                spark, "service_referrals", [make_referral(1, version_id, **columns)]
            ),
            str(version_id),
        )
        return [row.version_id for row in table.read().collect()]

    assert [
        merge_version(2),
        merge_version(1),
        merge_version(5, deleted_at=DELETED_AT),
        merge_version(4),
        merge_version(6),
    ] == [[2], [2], [], [], [6]]


def test_restart_skips_committed_batches_and_unaffected_partitions(spark, store):
    table = LatestReferrals(
        store, partition_by_id_range("referral_id", ids_per_partition=10)
    )
    first_df = make_table_df(
        spark, "service_referrals", [make_referral(1), make_referral(11)]
    )
    second_df = make_table_df(spark, "service_referrals", [make_referral(12)])
    table.merge(first_df, "first")
    with stopping_at("latest_referrals"):
        table.merge(second_df, "second")
    table.merge(first_df, "first")
    table.merge(second_df, "second")
    latest, previous, _definition = store.history("latest_referrals")
    assert (
        latest.folders["0"] == previous.folders["0"]
        and latest.folders["1"] != previous.folders["1"]
    )
    assert table.read().count() == 3


def test_incremental_monthly_totals_match_full_recompute(spark, store, odd_tables):
    totals = MonthlyVisitTotals(
        store, partition_by_id_range("report_id", ids_per_partition=700)
    )
    batches = make_shuffled_batches(odd_tables["visit_reports"], 3)
    for batch_id, batch in enumerate([[], *batches, batches[1]]):
        totals.load(make_table_df(spark, "visit_reports", batch), f"load {batch_id}")

    expected = {}
    for row in get_latest_active_records(odd_tables["visit_reports"], "report_id"):
        if row["visit_date"] and row["referral_id"]:
            report_type = row["report_type"]
            counts = (
                True,
                row["state"] == "approved",
                report_type in ("Parent", "Sibling"),
                report_type == "Missed-no-show",
            )
            expected.setdefault(
                (row["visit_date"].replace(day=1), row["referral_id"]), []
            ).append(counts)
    assert Counter(rows_of(totals.read())) == Counter(
        (*key, *map(sum, zip(*rows))) for key, rows in expected.items()
    )


def test_load_rewrites_only_changed_months_and_recovers_from_interruption(spark, store):
    def make_versions_df(version_offset: int, *reports: tuple):
        rows = [
            report(
                report_id,
                1,
                version_id=version_offset + report_id,
                visit_date=date(2024, month, 9),
                deleted_at=deleted_at,
            )
            for report_id, month, deleted_at in reports
        ]
        return make_table_df(spark, "visit_reports", rows)

    totals = MonthlyVisitTotals(store)
    totals.load(
        make_versions_df(0, (1, 1, None), (2, 2, None), (3, 3, None), (4, 4, None)),
        "first",
    )
    folders_before = store.current("visit_month_totals").folders
    # Report 1 is saved again unchanged, 2 moves to April and 3 is deleted.
    corrections_df = make_versions_df(
        10, (1, 1, None), (2, 4, None), (3, 3, DELETED_AT)
    )
    with stopping_at("visit_month_ledger"):
        totals.load(corrections_df, "second")
    with pytest.raises(RuntimeError, match="repeat it first"):
        totals.load(corrections_df, "third")
    totals.load(corrections_df, "second")

    folders_after = store.current("visit_month_totals").folders
    assert rows_of(totals.read().select("visit_month", "reports")) == [
        (date(2024, 1, 1), 1),
        (date(2024, 4, 1), 2),
    ]
    assert (
        set(folders_after) == {"202401", "202404"}
        and folders_after["202401"] == folders_before["202401"]
    )
    totals.load(corrections_df, "second again")
    assert store.current("visit_month_totals").folders == folders_after


def test_merge_rejects_changed_partitioning(spark, store):
    versions_df = make_table_df(spark, "service_referrals", [make_referral(1)])
    LatestReferrals(store).merge(versions_df, "first")
    with pytest.raises(ValueError, match="is partitioned by"):
        LatestReferrals(
            store, partition_by_id_range("referral_id", ids_per_partition=10)
        ).merge(versions_df, "second")


def test_detects_committed_batch_without_scanning_history(spark, store, monkeypatch):
    table = LatestReferrals(store)
    for batch_id in (1, 2, 3):
        table.merge(
            make_table_df(spark, "service_referrals", [make_referral(batch_id)]),
            f"batch/{batch_id}",
        )
    versions_read, get_version = [], store.version
    monkeypatch.setattr(
        store,
        "version",
        lambda name, number: versions_read.append(number) or get_version(name, number),
    )
    assert [
        table.table.has_absorbed(f"batch/{batch_id}") for batch_id in (1, 3, 4)
    ] == [True, True, False]
    assert set(versions_read) == {4}


def test_delivery_is_logged_once_when_interrupted_between_tables(
    spark, store, tmp_path
):
    def run_delivery(
        delivery_id: int, referrals: list[dict], reports: list[dict]
    ) -> list[tuple]:
        source = write_sources(
            tmp_path / f"in-{delivery_id}",
            service_referrals=referrals,
            visit_reports=reports,
        )
        log_df = jobs.load_delivery(spark, source, delivery_id, target_dir=store.root)
        return [row[2:] for row in rows_of(log_df) if row[0] == delivery_id]

    def make_visit(report_id: int | None, version_id: int, month: int) -> dict:
        return report(
            report_id, 1, version_id=version_id, visit_date=date(2024, month, 9)
        )

    first_batch = [make_referral(1), make_referral(2), make_referral(None, 3)], [
        make_visit(1, 1, 1),
        make_visit(2, 2, 2),
        make_visit(None, 3, 1),
    ]
    assert run_delivery(1, *first_batch) == [(3, 2, 0, 0, 2), (3, 2, 0, 0, 2)]
    second_batch = [
        make_referral(1, 4),
        make_referral(2, 5, deleted_at=DELETED_AT),
        make_referral(6),
    ], [make_visit(1, 4, 2), make_visit(5, 5, 3)]
    with stopping_at("visit_month_ledger"):
        run_delivery(2, *second_batch)
    assert (
        run_delivery(2, *second_batch)
        == run_delivery(2, *second_batch)
        == [(3, 1, 1, 1, 2), (2, 1, 1, 1, 2)]
    )
    assert run_delivery(3, *first_batch) == [(3, 0, 0, 0, 2), (3, 0, 0, 0, 2)]
    assert (
        LatestReferrals(store).set_aside().count()
        == MonthlyVisitTotals(store).set_aside().count()
        == 1
    )
