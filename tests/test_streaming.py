"""Tests that streaming results match their SQL definitions despite out-of-order input and mid-batch interruptions."""

import random
from datetime import datetime, timedelta

import pytest

from kinledger.plans.run import Run
from kinledger.sources.tables import Sources
from kinledger.sql_definitions import get_definition
from kinledger.streaming.timeline import AcceptanceDeadlines, DailyStageCounts
from kinledger.streaming.visits import IncidentVisitMatches, LatestVisitReports
from tests.comparison import assert_same_table, rows_of
from tests.sample_data import write_table

STREAMS = {
    "stream_current_visit_reports": (LatestVisitReports, ["visit_reports"]),
    "stream_daily_stage_counts": (DailyStageCounts, ["timeline_stages"]),
    "stream_acceptance_deadlines": (AcceptanceDeadlines, ["timeline_stages"]),
    "stream_incident_visit_matches": (
        IncidentVisitMatches,
        ["visit_reports", "incident_reports"],
    ),
}


def test_batch_replay_is_idempotent(spark, odd_dir, tmp_path):
    job = LatestVisitReports(Run(spark, odd_dir, str(tmp_path)))
    expected_df = job.catch_up()
    job.absorb(job.run.sources["visit_reports"], job.table.last_batch())
    assert_same_table(job.read(), expected_df)


def test_running_stream_updates_deadline_status_as_events_arrive(spark, tmp_path):
    start = datetime(2024, 5, 1)

    def ingest_event(stage_id: int, stage_type: int, hours: float) -> None:
        ts = start + timedelta(hours=hours)
        event = {
            "stage_id": stage_id,
            "referral_id": 1,
            "stage_type": stage_type,
            "created_at": ts,
            "stage_ts": ts,
        }
        write_table(tmp_path / "draft.parquet", "timeline_stages", [event])
        (tmp_path / "draft.parquet").rename(tmp_path / "steps" / f"{stage_id}.parquet")
        query.processAllAvailable()

    def make_job(hours: float) -> AcceptanceDeadlines:
        sources = Sources(spark, {"timeline_stages": str(tmp_path / "steps")})
        return AcceptanceDeadlines(
            Run(spark, sources, str(tmp_path / "store"), start + timedelta(hours=hours))
        )

    def get_statuses(hours: float) -> list[str]:
        return [row[0] for row in rows_of(make_job(hours).read().select("status"))]

    (tmp_path / "steps").mkdir()
    query = make_job(0).start()
    try:
        ingest_event(1, 8, hours=-1)
        assert get_statuses(0) == []
        ingest_event(2, 7, hours=0)
        assert (get_statuses(72), get_statuses(72.001)) == (["waiting"], ["overdue"])
        ingest_event(3, 8, hours=73)
        assert get_statuses(100) == ["late"]
        ingest_event(4, 7, hours=-73)
        assert get_statuses(100) == ["on_time"]
    finally:
        query.stop()


def test_late_row_is_written_incrementally_until_its_partition_is_compacted(
    spark, tmp_path
):
    def ingest_batch(name: str, *days: int) -> list[tuple]:
        base_event = {"referral_id": len(name), "org_id": 1, "stage_type": 8}
        events = [
            base_event | {"stage_id": day, "stage_ts": datetime(2024, 5, day)}
            for day in days
        ]
        write_table(tmp_path / "steps" / f"{name}.parquet", "timeline_stages", events)
        return sorted(
            rows_of(job.catch_up().selectExpr("day(event_date)", "event_count"))
        )

    def count_rows_by_path(table) -> dict[str, int]:
        paths = store.paths(table.name, store.current(table.name))
        return {path: spark.read.parquet(path).count() for path in paths}

    run = Run(
        spark,
        Sources(spark, {"timeline_stages": str(tmp_path / "steps")}),
        str(tmp_path / "store"),
    )
    job = DailyStageCounts(run, most_pieces=2)
    store = run.store
    ingest_batch("month", *range(1, 31))
    counts_before = {
        table: count_rows_by_path(table) for table in (job.facts, job.result)
    }
    assert ingest_batch("late", 9) == [(day, 1 + (day == 9)) for day in range(1, 31)]
    for table, counts in counts_before.items():
        assert counts.items() < count_rows_by_path(table).items() and sorted(
            count_rows_by_path(table).values()
        ) == [1, 30]

    assert ingest_batch("later still", 9) == [
        (day, 1 + 2 * (day == 9)) for day in range(1, 31)
    ]
    assert [list(count_rows_by_path(table).values()) for table in counts_before] == [
        [32],
        [30],
    ]
