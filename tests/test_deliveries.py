"""Tests for delimited outputs: round trips, receipt-based commits and reader isolation during writes."""

from datetime import date, datetime
from pathlib import Path

import pytest

from kinledger import jobs
from kinledger.plans.parallel import JobError
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame
from kinledger.sources.tables import Sources
from tests.comparison import assert_same_table, index_by_key, rows_of
from tests.interruption import stopping_at
from tests.outputs import (
    get_current_version_dir,
    snapshot_file_stats,
    read_records,
    read_delivered_outputs,
)
from tests.sample_data import EdgeCaseTableGenerator, make_referral, write_sources


@pytest.fixture
def delivery(spark, tmp_path) -> Delivery:
    return Delivery(spark, str(tmp_path), Dialect())


@pytest.fixture
def moved(monkeypatch) -> list[str]:
    """Record the destination path of every rename performed by the driver."""
    original_move, targets = FileSystemClient.move, []
    monkeypatch.setattr(
        FileSystemClient,
        "move",
        lambda fs, src, dst: targets.append(dst) or original_move(fs, src, dst),
    )
    return targets


def sizes(outputs: dict[str, list]) -> dict[str, int]:
    return {name: len(records) for name, records in outputs.items()}


@pytest.mark.parametrize("separator", [",", "|"])
def test_delimited_text_round_trips(large_table_spark, tmp_path, separator):
    texts = [
        *EdgeCaseTableGenerator.TEXTS,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "#hash",
        "lone\rreturn",
        " ",
        "x" * 40_000,
    ]
    dst_overlap_times = [
        datetime(2024, 11, 3, 8, 30),
        datetime(2024, 11, 3, 9, 30, 0, 1),
        None,
    ]
    rows = [
        (text, n, dst_overlap_times[n % 3], date(2024, 2, 29), n / 7)
        for n, text in enumerate(texts)
    ]
    df = literal_frame(
        large_table_spark,
        rows,
        "text string, n int, at timestamp_ntz, day date, share double",
    )
    delivery = Delivery(
        large_table_spark, str(tmp_path), Dialect(separator, "America/Los_Angeles")
    )

    receipt = delivery.write("texts", df, ["n"])
    assert receipt.records == len(texts) and receipt == delivery.receipt("texts")
    assert_same_table(delivery.read(receipt), df)
    records = read_records(get_current_version_dir(tmp_path, "texts"), separator)
    assert [record["text"] for record in records] == [text or "" for text in texts]
    assert [r["at"] for r in records[:2]] == [
        "2024-11-03 01:30:00.000000-07:00",
        "2024-11-03 01:30:00.000001-08:00",
    ]


def test_new_version_preserves_existing_files_and_empty_output_has_header(
    spark, delivery, tmp_path, moved
):
    delivery.summarize(
        "summary", {"numbers": delivery.write("numbers", spark.range(5))}
    )
    stats_before = snapshot_file_stats(tmp_path)
    previous_df = delivery.read(delivery.receipt("numbers"))
    delivery.summarize(
        "summary", {"numbers": delivery.write("numbers", spark.range(0).coalesce(1))}
    )
    assert [
        part.read_text()
        for part in get_current_version_dir(tmp_path, "numbers").glob("part-*")
    ] == ["id\n"]
    assert (
        read_delivered_outputs(tmp_path, "summary") == {"numbers": []}
        and previous_df.count() == 5
    )
    assert stats_before.items() < snapshot_file_stats(tmp_path).items()
    assert {Path(target).parent.name for target in moved} == {"_receipts"}


def test_delivery_is_published_atomically(spark, delivery, tmp_path):
    delivery.summarize(
        "summary", {name: delivery.write(name, spark.range(1)) for name in "ab"}
    )
    receipts = {}
    for name in "ab":
        receipts[name] = delivery.write(name, spark.range(2))
        assert sizes(read_delivered_outputs(tmp_path, "summary")) == {"a": 1, "b": 1}
    delivery.summarize("summary", receipts)
    assert sizes(read_delivered_outputs(tmp_path, "summary")) == {"a": 2, "b": 2}


def test_shared_summary_is_rewritten_only_when_changed(spark, delivery, tmp_path):
    first, second = (
        {name: delivery.write(name, spark.range(size))}
        for name, size in (("a", 1), ("b", 2))
    )
    for receipts in (first, second, first):
        assert list(
            index_by_key(
                delivery.summarize("summary", receipts), "table_name", "row_count"
            )
        ) == list(receipts)
    assert (
        sizes(read_delivered_outputs(tmp_path, "summary")) == {"a": 1, "b": 2}
        and delivery.editions("summary") == 2
    )


def test_failed_write_is_not_committed_and_preserves_previous_version(spark, delivery):
    numbers_df = spark.range(5)
    previous_receipt = None
    for _ in range(2):
        with pytest.raises(Exception, match="broken row"):
            delivery.write(
                "numbers",
                numbers_df.coalesce(1).filter(
                    "assert_true(id < 4, 'broken row') IS NULL"
                ),
            )
        assert delivery.receipt("numbers") == previous_receipt
        assert not previous_receipt or rows_of(
            delivery.read(previous_receipt)
        ) == rows_of(numbers_df)
        previous_receipt = delivery.write("numbers", numbers_df)


def test_concurrent_write_conflict_preserves_first_commit(spark, delivery, monkeypatch):
    original_write = Dialect.write

    def write_after_competing_commit(dialect, *args):
        monkeypatch.setattr(Dialect, "write", original_write)
        delivery.write("numbers", spark.range(2))
        return original_write(dialect, *args)

    monkeypatch.setattr(Dialect, "write", write_after_competing_commit)
    with pytest.raises(FileExistsError):
        delivery.write("numbers", spark.range(1))
    assert delivery.read(delivery.receipt("numbers")).count() == 2


def test_failed_export_publishes_no_summary_and_retry_writes_only_remaining_outputs(
    spark, tmp_path
):
    def make_sources(num_intakes: int) -> Sources:
        referrals = [make_referral(i + 1, intake_hours=1.0) for i in range(num_intakes)]
        return Sources.in_folder(
            spark, write_sources(tmp_path / "in", service_referrals=referrals)
        )

    def run_export(sources: Sources) -> None:
        jobs.billing_export(spark, sources, target_dir=str(tmp_path / "out"))

    export_dir, sources = tmp_path / "out" / "exports" / "2025-01-01", make_sources(1)
    with pytest.raises(JobError, match="incident_billing"):
        run_export(sources.replace({"incident_reports": str(tmp_path / "nowhere")}))
    assert not (export_dir / "transfer_summary").exists()
    intake_stats = snapshot_file_stats(export_dir / "intake_billing")
    run_export(sources)
    assert snapshot_file_stats(export_dir / "intake_billing") == intake_stats

    sources = make_sources(2)
    with stopping_at("incident_billing"):
        run_export(sources)
    assert sizes(read_delivered_outputs(export_dir)) == {
        "visit_billing": 0,
        "intake_billing": 1,
        "incident_billing": 0,
    }
    run_export(sources)
    assert sizes(read_delivered_outputs(export_dir))["intake_billing"] == 2


def test_assessment_extracts_match_reported_row_counts(spark, odd_dir, tmp_path):
    row_counts = dict(rows_of(jobs.assessment_extract(spark, odd_dir, str(tmp_path))))
    extracts = read_delivered_outputs(
        tmp_path / "assessments", "row_counts_2025-01-01", "|"
    )
    assert sizes(extracts) == row_counts
    assert (
        len(
            {
                record["extracted_at"]
                for records in extracts.values()
                for record in records
            }
        )
        == 1
    )
    assert list(extracts["child_functioning"][0])[-2:] == ["comment", "extracted_at"]
    providers = jobs.assessment_providers(spark, odd_dir).collect()
    assert sorted(row["name"] for row in extracts["assessment_providers"]) == sorted(
        p.name or "" for p in providers
    )


def test_extracts_resume_after_interruption_and_are_replaced_after_completed_run(
    spark, odd_dir, tmp_path, moved
):
    extract_dir = tmp_path / "assessments"

    def get_version_counts() -> set[int]:
        return {
            len(list(receipts_dir.glob("[0-9]*")))
            for receipts_dir in extract_dir.glob("[!r]*/_receipts")
        }

    with stopping_at("child_functioning"):
        jobs.assessment_extract(spark, odd_dir, str(tmp_path))
    assert not (extract_dir / "row_counts_2025-01-01").exists()
    for completed_runs in (1, 2):
        jobs.assessment_extract(spark, odd_dir, str(tmp_path))
        assert get_version_counts() == {completed_runs}

    stats_before = snapshot_file_stats(extract_dir)
    jobs.assessment_extract(spark, odd_dir, str(tmp_path), as_of=datetime(2025, 1, 2))
    for day in ("2025-01-01", "2025-01-02"):
        extracts = read_delivered_outputs(extract_dir, f"row_counts_{day}", "|")
        assert {
            record["extracted_at"][:10]
            for records in extracts.values()
            for record in records
        } == {day}
    assert stats_before.items() < snapshot_file_stats(extract_dir).items()
    assert {Path(target).parent.name for target in moved} == {"_receipts"}
