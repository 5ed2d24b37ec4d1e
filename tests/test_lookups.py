"""Tests for lookups in large snapshots: correctness, partition pruning and data skipping."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.curated.lookups import SEARCHABLE_SNAPSHOTS, look_up
from kinledger.curated.snapshots import scoped_report_versions
from kinledger.sources.store import SnapshotStore
from kinledger.sources.tables import Sources
from tests.comparison import rows_of
from tests.sample_data import report, make_table_df, write_sources

REPORTS, ROWS = "curated_visit_reports", 400_000


def get_lookup_value(row: dict, lookup: str) -> str | None:
    value = row["visit_date" if lookup == "visit_month" else lookup]
    return (
        None
        if value is None
        else str(value)[:7] if lookup == "visit_month" else str(value)
    )


def test_lookup_results_match_stored_rows_and_index_counts(spark, odd_dir, tmp_path):
    lookup_index = (
        jobs.snapshot_lookups(spark, odd_dir, target_dir=str(tmp_path))
        .orderBy("lookup_value")
        .collect()
    )
    for name, snapshot in SEARCHABLE_SNAPSHOTS.items():
        stored_rows = (
            SnapshotStore(spark, str(tmp_path)).read(name).toArrow().to_pylist()
        )
        for lookup in snapshot.layout.lookups():
            entries = [
                entry
                for entry in lookup_index
                if (entry.snapshot, entry.lookup_name) == (name, lookup)
            ]
            assert sum(entry.row_count for entry in entries) == len(stored_rows)
            for entry in (*entries[:2], entries[-1]):
                actual = (
                    look_up(spark, str(tmp_path), name, lookup, entry.lookup_value)
                    .toArrow()
                    .to_pylist()
                )
                expected = [
                    row
                    for row in stored_rows
                    if get_lookup_value(row, lookup) == entry.lookup_value
                ]
                assert (
                    sorted(map(repr, actual)) == sorted(map(repr, expected))
                    and len(actual) == entry.row_count
                )


def test_lookup_reads_latest_refresh_and_returns_no_rows_for_unknown_values(
    spark, tmp_path
):
    target = str(tmp_path / "out")

    def find_report_ids(lookup: str, value) -> list[int]:
        return [
            report_id
            for (report_id,) in rows_of(
                look_up(spark, target, REPORTS, lookup, value).select("report_id")
            )
        ]

    for month, referral_id in ((4, 1), (5, 2)):
        reports = [
            report(10, referral_id, visit_date=date(2024, month, 1)),
            report(20, 3),
        ]
        source = write_sources(tmp_path / "in", visit_reports=reports)
        jobs.refresh_curated(spark, source, [scoped_report_versions], target_dir=target)
    assert (
        find_report_ids("visit_month", "2024-05"),
        find_report_ids("visit_month", None),
        find_report_ids("referral_id", 2),
    ) == ([10], [20], [10])
    assert not any(
        find_report_ids("visit_month", value)
        for value in ("2024-04", "2024-5", "none", "*", "")
    )
    assert not any(
        find_report_ids("referral_id", value)
        for value in (1, None, "x", "2.0", " 2", 10**30)
    )
    with pytest.raises(LookupError, match="no lookup by org_id"):
        find_report_ids("org_id", 1)
    main(
        ["look_up", target, REPORTS, "visit_month", "--output", str(tmp_path / "rows")]
    )
    assert spark.read.parquet(str(tmp_path / "rows")).first().report_id == 20


def test_lookup_supports_unpartitioned_snapshot(spark, tmp_path):
    reports = [report(month, 1, visit_date=date(2024, month, 1)) for month in (4, 5)]
    SnapshotStore(spark, str(tmp_path)).publish(
        REPORTS, make_table_df(spark, "visit_reports", reports), "earlier"
    )
    assert rows_of(
        look_up(spark, str(tmp_path), REPORTS, "visit_month", "2024-05").select(
            "report_id"
        )
    ) == [(5,)]


@pytest.fixture(scope="module")
def large_target(spark, tmp_path_factory) -> str:
    """Build snapshots from unsorted rows covering 20 months, 40 organizations and 20,000 referrals."""
    folder = tmp_path_factory.mktemp("large")
    organizations = [{"org_id": org_id} for org_id in range(40)]
    contracts = [
        {"contract_id": org_id, "org_id": org_id, "contract_owner": 21}
        for org_id in range(40)
    ]
    sources = Sources.in_folder(
        spark,
        write_sources(folder, organizations=organizations, org_contracts=contracts),
    )
    df = spark.range(0, ROWS, numPartitions=2).selectExpr(
        "id AS version_id",
        "id AS stage_id",
        "pmod(xxhash64(id, 1), 20000) AS referral_id",
        "pmod(xxhash64(referral_id), 40) AS org_id",
        "add_months(DATE '2023-01-15', int(pmod(xxhash64(id, 2), 20))) AS visit_date",
    )
    tables = dict.fromkeys(
        ("visit_reports", "service_referrals", "timeline_stages"), df
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        jobs.snapshot_lookups(
            spark, sources.narrowed(tables), target_dir=str(folder / "out")
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    return str(folder / "out")


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows output by the Parquet scan, before Spark's filter."""
    assert df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_month_lookup_prunes_other_partitions(spark, large_target):
    month_df = look_up(spark, large_target, REPORTS, "visit_month", "2023-07")
    assert {file.split("/")[-2] for file in month_df.inputFiles()} == {"part=2023-07"}
    assert (
        count_scanned_rows(month_df.select("version_id"))
        == month_df.count()
        < ROWS / 15
    )


@pytest.mark.parametrize(
    ("snapshot", "key"),
    [
        (name, key)
        for name, dataset in SEARCHABLE_SNAPSHOTS.items()
        for key in dataset.layout.keys
    ],
)
def test_id_lookup_skips_most_rows_in_large_snapshot(
    spark, large_target, snapshot, key
):
    assert (
        count_scanned_rows(look_up(spark, large_target, snapshot, key, 17).select(key))
        < ROWS / 8
    )
