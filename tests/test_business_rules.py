"""Tests for business rule edge cases against hand-calculated expected values. All people are fictional."""

import json
from datetime import date, datetime, timedelta

from kinledger import jobs
from tests.comparison import index_by_key, rows_of
from tests.sample_data import (
    DESK,
    EMERGENT_DESK,
    OTHER_PROVIDER,
    PROVIDER,
    make_child,
    parent,
    make_referral,
    report,
    write_sources,
)

MAY = datetime(2024, 5, 1)
MILLISECOND = timedelta(milliseconds=1)


def test_removal_dates_forward_fill_for_standard_and_backfill_for_emergent_referrals(
    spark, tmp_path
):
    def make_child_referral(
        referral_id: int, removal_date: str | None, is_emergent: bool = False
    ) -> dict:
        child = make_child("c", removed=removal_date, outcome="Visit held")
        routing_org_id = EMERGENT_DESK if is_emergent else DESK
        return make_referral(
            referral_id,
            children=[child],
            routing_org_id=routing_org_id,
            start_date=date(2024, 12, referral_id),
        )

    referrals = [
        make_child_referral(1, None),
        make_child_referral(2, None, is_emergent=True),
        make_child_referral(3, "2022-03-03"),
        make_child_referral(4, "unknown"),
        make_child_referral(5, "2020-01-01", is_emergent=True),
        make_child_referral(6, "2023-06-06"),
        make_child_referral(7, "2022-03-03"),
        make_child_referral(8, None),
        make_child_referral(9, None, is_emergent=True),
    ]
    source_dir = write_sources(tmp_path, service_referrals=referrals)
    first_removal = date(2022, 3, 3)
    second_removal = date(2023, 6, 6)
    assert index_by_key(
        jobs.child_removal_date_imputation(spark, source_dir),
        "referral_id",
        "removal_date",
        "is_imputed",
    ) == {
        1: (date(2024, 12, 1), 1),
        2: (first_removal, 1),
        3: (first_removal, 0),
        4: (first_removal, 1),
        5: (date(2020, 1, 1), 0),
        6: (second_removal, 0),
        7: (first_removal, 0),
        8: (second_removal, 1),
        9: (date(2024, 12, 9), 1),
    }
    episodes = index_by_key(
        jobs.child_removal_episode(spark, source_dir),
        "episode_key",
        "referral_count",
        "is_emergent",
    )
    assert (episodes["c_20220303"], episodes["c_20230606"], len(episodes)) == (
        (4, 1),
        (2, 0),
        5,
    )


def test_cleared_removal_date_falls_back_to_latest_non_null_value(spark, tmp_path):
    def make_version(
        version_id: int, removal_date: str | None, offset_days: int
    ) -> dict:
        updated_at = MAY + timedelta(days=offset_days)
        return make_referral(
            1,
            version_id,
            [make_child("c", removed=removal_date)],
            is_current=version_id == 4,
            updated_at=updated_at,
        )

    prior_versions = [
        make_version(1, "2024-01-09", 5),
        make_version(2, "2024-01-08", 5),
        make_version(3, "2024-01-01", 2),
    ]
    versions = [*prior_versions, make_version(4, None, 9)]
    roster_df = jobs.child_referral_roster(
        spark, write_sources(tmp_path, service_referrals=versions)
    )
    assert rows_of(roster_df.select("own_date", "known_date")) == [
        (None, date(2024, 1, 8))
    ]


def test_report_is_attributed_to_assigned_provider_with_millisecond_precision(
    spark, tmp_path
):
    transferred_at = MAY + timedelta(days=10)
    boundary_timestamps = [
        transferred_at - MILLISECOND,
        transferred_at - MILLISECOND / 2,
        transferred_at,
    ]
    timestamps = [
        MAY - MILLISECOND,
        MAY,
        *boundary_timestamps,
        datetime(2025, 1, 2),
        None,
    ]
    source_dir = write_sources(
        tmp_path,
        service_referrals=[
            make_referral(1, 1, version_created_at=MAY, is_current=False),
            make_referral(
                1, 2, version_created_at=transferred_at, org_id=OTHER_PROVIDER
            ),
        ],
        visit_reports=[
            report(i + 1, 1, created_at=timestamp)
            for i, timestamp in enumerate(timestamps)
        ],
    )
    providers = index_by_key(
        jobs.visit_provider_attribution(spark, source_dir), "report_id", "provider_id"
    )
    assert list(providers.values()) == [
        None,
        PROVIDER,
        PROVIDER,
        None,
        OTHER_PROVIDER,
        None,
        None,
    ]
    next_year_df = jobs.visit_provider_attribution(
        spark, source_dir, as_of=datetime(2026, 1, 1)
    )
    next_year_providers = index_by_key(next_year_df, "report_id", "provider_id")
    assert next_year_providers[6] == OTHER_PROVIDER


def test_acceptance_after_start_of_visit_day_is_excluded(spark, tmp_path):
    def make_stage(stage_id: int, stage_type: int, stage_ts: datetime) -> dict:
        keys = {"referral_id": 1, "org_id": PROVIDER}
        return keys | {
            "stage_id": stage_id,
            "stage_type": stage_type,
            "stage_ts": stage_ts,
            "stage_date": stage_ts.date(),
        }

    morning_ts = datetime(2024, 5, 3, 8)
    source_dir = write_sources(
        tmp_path,
        service_referrals=[make_referral(1, version_created_at=MAY)],
        timeline_stages=[
            make_stage(1, 8, MAY),
            make_stage(2, 8, morning_ts),
            make_stage(3, 10, morning_ts),
        ],
        visit_reports=[
            report(day, 1, created_at=MAY, visit_date=date(2024, 5, day))
            for day in (2, 3, 4)
        ],
    )
    assert index_by_key(
        jobs.visit_provider_milestones(spark, source_dir),
        "report_id",
        "accepted_at",
        "scheduled_date",
    ) == {
        2: (None, None),
        3: (None, morning_ts.date()),
        4: (morning_ts, morning_ts.date()),
    }


def test_decision_uses_latest_response_and_is_null_on_tie(spark, tmp_path):
    responses = [
        (1, 8, 1),
        (1, 12, 2),
        (2, 12, 1),
        (2, 8, 2),
        (3, 8, 1),
        (3, 12, 1),
        (4, 9, 1),
        (5, 12, 1),
    ]
    stages = [
        {
            "stage_id": i,
            "referral_id": referral_id,
            "org_id": 1,
            "stage_type": code,
            "stage_ts": datetime(2024, 5, day),
        }
        for i, (referral_id, code, day) in enumerate(responses)
    ]
    milestones_df = jobs.referral_milestones(
        spark, write_sources(tmp_path, timeline_stages=stages)
    )
    decisions = index_by_key(milestones_df, "referral_id", "decision")
    assert decisions == {1: "Rejected", 2: "Accepted", 3: None, 4: None, 5: "Rejected"}


def test_parent_also_listed_as_removed_child_gets_child_role(spark, tmp_path):
    referral = make_referral(
        1,
        children=[make_child(7, "Pia", removed="2024-01-01")],
        parents=[parent("7"), parent("8", "Ole")],
    )
    attendees = [
        (first_name, "Moss", "Parent") for first_name in ("Pia", "Ole", "ole", "Ole")
    ]
    source_dir = write_sources(
        tmp_path, service_referrals=[referral], visit_reports=[report(5, 1, attendees)]
    )
    assert index_by_key(
        jobs.visitation_referral_participant(spark, source_dir),
        "participant_key",
        "role",
    ) == {
        "7_1_1": "Child",
        "8_1_2": "Parent",
    }
    assert rows_of(
        jobs.visit_report_participant(spark, source_dir).select(
            "attendee_key", "participant_key"
        )
    ) == [
        ("7_5_0", None),
        ("8_5_0", "8_1_2"),
        ("R3_5_0", None),
    ]


def test_billing_handles_overnight_visits_and_holds_duplicate_or_unpriced_charges(
    spark, tmp_path
):
    overnight_fields = {
        "visit_date": MAY.date(),
        "start_time": "23:00:00",
        "end_time": "00:30:00",
        "transport_details": json.dumps(
            [{"startTime": "11:45p", "endTime": "00:15 am", "distance": "12 mi"}]
        ),
    }
    reports = [
        report(1, 1, **overnight_fields),
        report(2, 1, **overnight_fields),
        report(3, 1, **overnight_fields, report_type="Missed-no-show"),
        report(4, 1, visit_date=MAY.date()),
        report(5, 1, visit_date=MAY.date(), state="in-review"),
    ]
    reports = [row | {"created_at": MAY} for row in reports]
    source_dir = write_sources(
        tmp_path,
        service_referrals=[make_referral(1, version_created_at=MAY)],
        visit_reports=reports,
    )
    assert index_by_key(
        jobs.visit_billing(spark, source_dir),
        "record_id",
        "hours",
        "travel_hours",
        "hold_reason",
    ) == {
        1: (1.5, 0.5, None),
        2: (1.5, 0.5, "duplicate"),
        3: (None, 0.5, None),
        4: (None, 0, "no_amount"),
    }
    assert (
        index_by_key(
            jobs.visit_transport_totals(spark, source_dir),
            "report_id",
            "travel_minutes",
        )[1]
        == 30 - 24 * 60
    )
