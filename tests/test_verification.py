"""Tests for detecting and repairing corrupt deliveries and restarting after file loss. All corruption is simulated."""

import json
import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.plans.attempts import refresh_log
from kinledger.plans.exports import get_dated_transfer, export_datasets
from kinledger.plans.imports import TransferError
from kinledger.plans.replication import sync_replica
from kinledger.plans.run import Dataset, Run
from kinledger.plans.verification import mend_transfer, verify_delivery
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery
from kinledger.sources.literals import literal_frame
from kinledger.sources.tables import Sources
from tests.comparison import index_by_key, rows_of
from tests.interruption import stopping_at
from tests.outputs import (
    get_current_version_dir,
    snapshot_file_stats,
    read_delivered_outputs,
)
from tests.sample_data import EdgeCaseTableGenerator, report, make_table_df

TABLES = ("provider_county_lookup", "provider_region_lookup")


def overwrite_version_files(version_dir: Path, text: str) -> None:
    """Replace a version's files with a single CSV file, named so that no file system checksum exists for it."""
    shutil.rmtree(version_dir)
    version_dir.mkdir()
    (version_dir / "part-0.csv").write_text(text)


def export_sample_tables(spark, target_dir: Path, rows: int, day: int = 1) -> Path:
    """Publish and export two tables with `rows` sequential rows each, and return the transfer directory."""
    run = Run(spark, Sources.empty(spark), str(target_dir), datetime(2025, 1, day))
    sample_df = spark.range(rows, numPartitions=1).selectExpr(
        "id AS org_id", "id AS county_code", "id AS region_code"
    )
    export_datasets(
        run,
        "export",
        [Dataset(name, lambda _: sample_df) for name in TABLES],
        get_dated_transfer(run, None),
    )
    return target_dir / "exports" / f"2025-01-0{day}"


def test_edge_case_values_have_the_same_checksum_after_round_trip(
    large_table_spark, tmp_path
):
    texts = [
        *EdgeCaseTableGenerator.TEXTS,
        None,
        "",
        '"',
        "\\",
        "two\r\nlines",
        "lone\rreturn",
        " ",
        "x" * 40_000,
    ]
    times = [datetime(2024, 11, 3, 8, 30), datetime(2024, 11, 3, 9, 30, 0, 1), None]
    doubles = [1 / 7, -0.0, float("nan"), float("inf"), None]
    rows = [
        (text, times[n % 3], date(2024, 2, 29), doubles[n % 5], n % 2 == 0)
        for n, text in enumerate(texts)
    ] * 2
    schema = "text string, at timestamp_ntz, day date, share double, is_even boolean"
    source_df = literal_frame(large_table_spark, rows, schema)
    delivery = Delivery(
        large_table_spark, str(tmp_path), Dialect("|", "America/Los_Angeles")
    )
    outputs = {
        "odd": source_df.selectExpr("*", "1.50BD AS amount"),
        "empty": source_df.filter("false"),
    }
    delivery.summarize(
        "counts", {name: delivery.write(name, df) for name, df in outputs.items()}
    )
    results_df = verify_delivery(large_table_spark, str(tmp_path), "counts")
    assert rows_of(results_df) == [
        ("empty", 0, 0, 0, "intact"),
        ("odd", len(rows), len(rows), 0, "intact"),
    ]


def test_verification_classifies_each_type_of_corruption(spark, tmp_path):
    cases = {
        "reordered": ("n,a,b\n2,y,z\n1,x,\n1,x,\n", "intact"),
        "changed_digit": ("n,a,b\n1,x,\n1,x,\n3,y,z\n", "altered"),
        "changed_twins": ("n,a,b\n7,x,\n7,x,\n2,y,z\n", "altered"),
        "moved_null": ("n,a,b\n1,,x\n1,x,\n2,y,z\n", "altered"),
        "null_made_empty": ('n,a,b\n1,x,""\n1,x,\n2,y,z\n', "altered"),
        "cut_between_records": ("n,a,b\n1,x,\n", "count_mismatch"),
        "cut_inside_a_record": ("n,a,b\n1,x,\n1,x,\n2,y", "bad_records"),
        "other_header": ("n,b,a\n1,x,\n1,x,\n2,y,z\n", "bad_records"),
    }
    other_cases = {"lost": "missing", "rotten": "count_mismatch", "older": "counted"}
    df = literal_frame(
        spark,
        [(1, "x", None), (1, "x", None), (2, "y", "z")],
        "n int, a string, b string",
    )
    delivery_dir = tmp_path / "sent"
    delivery = Delivery(spark, str(delivery_dir), Dialect())
    delivery.summarize(
        "transfer_summary",
        {name: delivery.write(name, df) for name in (*cases, *other_cases)},
    )
    for name, (text, _) in cases.items():
        overwrite_version_files(get_current_version_dir(delivery_dir, name), text)
    shutil.rmtree(get_current_version_dir(delivery_dir, "lost"))
    next(get_current_version_dir(delivery_dir, "rotten").glob("part-*")).write_text(
        cases["changed_digit"][0]
    )
    legacy_receipt = delivery_dir / "older" / "_receipts" / "0001.json"
    legacy_receipt.write_text(
        json.dumps(json.loads(legacy_receipt.read_text()) | {"checksum": None})
    )
    legacy_receipt.with_name(".0001.json.crc").unlink()

    stats_before = snapshot_file_stats(delivery_dir)
    main(["verify_delivery", str(delivery_dir), "--output", str(tmp_path / "found")])
    statuses = index_by_key(
        spark.read.parquet(str(tmp_path / "found")), "table_name", "status"
    )
    assert (
        statuses == {name: status for name, (_, status) in cases.items()} | other_cases
    )
    assert snapshot_file_stats(delivery_dir) == stats_before


def test_delivery_without_summary_is_rejected(spark, tmp_path):
    with pytest.raises(TransferError, match="not complete"):
        verify_delivery(spark, str(tmp_path))


def test_repair_restores_only_the_missing_table_from_its_original_snapshot(
    spark, tmp_path
):
    transfer_dir = export_sample_tables(spark, tmp_path, rows=3)
    original_outputs = read_delivered_outputs(transfer_dir)
    intact_stats = snapshot_file_stats(transfer_dir / TABLES[1])
    export_sample_tables(spark, tmp_path, rows=5, day=2)
    shutil.rmtree(get_current_version_dir(transfer_dir, TABLES[0]))
    with stopping_at("transfer_summary"):
        mend_transfer(spark, str(transfer_dir), str(tmp_path))
    for expected in (("missing", True), ("intact", False)):
        outcomes = index_by_key(
            mend_transfer(spark, str(transfer_dir), str(tmp_path)),
            "table_name",
            "status",
            "mended",
        )
        assert outcomes == {TABLES[0]: expected, TABLES[1]: ("intact", False)}
    assert (
        read_delivered_outputs(transfer_dir) == original_outputs
        and snapshot_file_stats(transfer_dir / TABLES[1]) == intact_stats
    )


def test_repair_is_skipped_if_snapshot_is_missing_or_rows_differ(spark, tmp_path):
    transfer_dir = export_sample_tables(spark, tmp_path, rows=3)
    shutil.rmtree(get_current_version_dir(transfer_dir, TABLES[0]))
    shutil.rmtree(tmp_path / TABLES[0] / "data")
    assert (
        mend_transfer(spark, str(transfer_dir), str(tmp_path))
        .filter("mended")
        .isEmpty()
    )
    transfer = Delivery(spark, str(transfer_dir), Dialect())
    receipt = transfer.receipt(TABLES[1])
    assert (
        transfer.write_again(TABLES[1], receipt, transfer.read(receipt).replace(2, 9))
        is None
    )
    assert (
        transfer.receipt(TABLES[1]) == receipt
        and transfer.editions("transfer_summary") == 1
    )


def test_restart_reruns_steps_with_missing_files(spark, tmp_path):
    with stopping_at("transfer_summary"):
        export_sample_tables(spark, tmp_path, rows=3)
    next(
        get_current_version_dir(tmp_path / "exports" / "2025-01-01", TABLES[0]).glob(
            "part-*"
        )
    ).unlink()
    next((tmp_path / TABLES[1] / "data").glob("*/part-*")).unlink()
    assert [
        len(records)
        for records in read_delivered_outputs(
            export_sample_tables(spark, tmp_path, rows=3)
        ).values()
    ] == [3, 3]
    outcomes = index_by_key(
        refresh_log(spark, str(tmp_path)).filter("attempt = 2"), "step", "outcome"
    )
    assert outcomes == {
        TABLES[0]: "kept",
        TABLES[1]: "built",
        **{f"export/{name}": "built" for name in TABLES},
    }


def test_replica_with_missing_files_is_recopied_despite_unchanged_token(
    spark, tmp_path
):
    def sync() -> tuple:
        tables = {
            "visit_reports": make_table_df(spark, "visit_reports", [report(1, 1)])
        }
        return (
            sync_replica(spark, tables, {"visit_reports": "a"}, str(tmp_path))
            .select("outcome", "row_count")
            .first()
        )

    assert [sync(), sync()] == [("copied", 1), ("kept", 1)]
    shutil.rmtree(tmp_path / "replica" / "visit_reports" / "data")
    assert sync() == ("copied", 1)


def test_resumed_extracts_are_logged_and_pass_verification(spark, odd_dir, tmp_path):
    with stopping_at("child_functioning"):
        jobs.assessment_extract(spark, odd_dir, target_dir=str(tmp_path))
    counts = dict(
        rows_of(jobs.assessment_extract(spark, odd_dir, target_dir=str(tmp_path)))
    )
    outcomes = index_by_key(
        refresh_log(spark, str(tmp_path)).filter("attempt = 2"), "step", "outcome"
    )
    assert outcomes == {f"export/{name}": "kept" for name in counts} | {
        "export/child_functioning": "built"
    }
    results_df = verify_delivery(
        spark, str(tmp_path / "exports" / "assessments"), "row_counts_2025-01-01"
    )
    assert index_by_key(results_df, "table_name", "read_rows", "status") == {
        name: (n, "intact") for name, n in counts.items()
    }
