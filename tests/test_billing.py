"""Tests for billing payees, amounts and holds against hand-calculated expected values."""

import json
from datetime import date, datetime, timedelta

from kinledger import jobs
from tests.comparison import index_by_key
from tests.sample_data import (
    DESK,
    OTHER_PROVIDER,
    PROVIDER,
    make_rate,
    make_referral,
    report,
    write_sources,
)

MAY = datetime(2024, 5, 1)
EXISTING_REFERRAL = make_referral(1, version_created_at=MAY)


def make_visit(
    report_id: int, transport: str | list | None = None, **overrides
) -> dict:
    """Build a visit report row, defaulting to a one-hour visit on a date unique to `report_id`."""
    time_fields = {
        "visit_date": date(2024, 5, report_id),
        "start_time": "10:00:00",
        "end_time": "11:00:00",
    }
    transport_json = json.dumps(transport) if isinstance(transport, list) else transport
    return report(
        report_id,
        1,
        **time_fields | {"created_at": MAY} | overrides,
        transport_details=transport_json,
    )


def test_malformed_and_implausible_travel_is_flagged_and_retained(spark, tmp_path):
    reports = [
        make_visit(1, [{"startTime": "9:00a", "endTime": "0", "distance": "12.5 mi"}]),
        make_visit(2, '[{"distance": "3'),
        make_visit(3, [{"startTime": "13:05 pm", "distance": "3"}]),
        make_visit(4, [{"distance": "n/a"}, {"distance": "3"}]),
        make_visit(5, [{"startTime": "9:30a", "endTime": "9:00a"}]),
        make_visit(6, [{"distance": "1,200"}]),
        make_visit(7, [{"distance": "3"}], report_type="Missed-no-show"),
    ]
    source_dir = write_sources(
        tmp_path, service_referrals=[EXISTING_REFERRAL], visit_reports=reports
    )
    charges_df = jobs.visit_billing(spark, source_dir)
    assert index_by_key(
        charges_df,
        "record_id",
        "hours",
        "miles",
        "amount_cents",
        "hold_reason",
        "review_reason",
    ) == {
        1: (1, 12.5, 6000 + 625, None, None),
        2: (1, 0, 6000, None, "unreadable_travel"),
        3: (1, 3, 6000 + 150, None, "unreadable_travel"),
        4: (1, None, None, "no_amount", "unreadable_travel"),
        5: (1, None, None, "no_amount", "implausible_travel"),
        6: (1, 1200, 6000 + 60_000, None, "implausible_travel"),
        7: (None, None, 2000, None, None),
    }
    high_limit_spark = spark.newSession()
    high_limit_spark.conf.set("spark.kinledger.maxTravelMiles", "1200")
    assert (
        index_by_key(
            jobs.visit_billing(high_limit_spark, source_dir),
            "record_id",
            "review_reason",
        )[6]
        is None
    )


def test_amounts_round_half_up_without_intermediate_precision_loss(spark, tmp_path):
    zero_duration = {"end_time": "10:00:00"}
    reports = [
        make_visit(1, [{"distance": "0.29"}], **zero_duration),
        make_visit(2, [{"distance": "0.01"}, {"distance": "0.06"}], **zero_duration),
        make_visit(3, end_time="10:00:02"),
        make_visit(4, end_time="10:00:01"),
        make_visit(5, [{"distance": "0.005"}], end_time="10:00:01"),
        make_visit(6, [{"distance": "0.004999999"}], end_time="10:00:01"),
        make_visit(7, [{"distance": "9" * 30}]),
    ]
    referrals = [EXISTING_REFERRAL | {"intake_date": MAY.date(), "intake_hours": 0.29}]
    rates = [make_rate(1, visit_hour_cents=900, intake_hour_cents=50)]
    source_dir = write_sources(
        tmp_path,
        service_referrals=referrals,
        visit_reports=reports,
        billing_rates=rates,
    )
    amounts = index_by_key(
        jobs.visit_billing(spark, source_dir), "record_id", "amount_cents"
    )
    assert amounts == {1: 15, 2: 4, 3: 1, 4: 0, 5: 1, 6: 0, 7: None}
    assert jobs.intake_billing(spark, source_dir).first().amount_cents == 15


def test_most_specific_rate_applies_without_fallback_for_null_prices(spark, tmp_path):
    def make_validity_range(start_day: int, end_day: int) -> dict:
        return {
            "valid_from": date(2024, 5, start_day),
            "valid_to": date(2024, 5, end_day),
        }

    rates = [
        make_rate(1, **make_validity_range(1, 5)),
        make_rate(2, **make_validity_range(2, 5), mile_cents=None),
        make_rate(3, **make_validity_range(2, 4)),
        make_rate(4, **make_validity_range(1, 3), service_type="Sibling"),
        make_rate(5, **make_validity_range(1, 2), org_id=PROVIDER),
        make_rate(
            6,
            **make_validity_range(1, 1),
            org_id=PROVIDER,
            service_type="Sibling",
            visit_hour_cents=None,
        ),
        make_rate(7, org_id=OTHER_PROVIDER),
        make_rate(8, service_type="sibling"),
        make_rate(9, deleted_at=MAY),
        make_rate(10, valid_from=None),
    ]
    unattributed_visit = make_visit(
        7, visit_date=date(2024, 5, 2), start_time="09:00:00", created_at=None
    )
    source_dir = write_sources(
        tmp_path,
        service_referrals=[EXISTING_REFERRAL | {"service_type": "Sibling"}],
        visit_reports=[*(make_visit(day) for day in range(1, 7)), unattributed_visit],
        billing_rates=rates,
    )
    assert index_by_key(
        jobs.visit_billing(spark, source_dir), "record_id", "rate_id", "hold_reason"
    ) == {
        1: (6, "no_amount"),
        2: (5, None),
        3: (4, None),
        4: (3, None),
        5: (2, None),
        6: (None, "no_amount"),
        7: (4, "no_payee"),
    }


def test_intake_billing_pays_org_assigned_on_intake_date_and_flags_anomalies(
    spark, tmp_path
):
    def make_transfer(
        referral_id: int,
        from_org_id: int,
        offset_hours: int,
        intake_hours: float | None = 1.5,
    ) -> list:
        intake = {"intake_date": MAY.date(), "intake_hours": intake_hours}
        transferred_at = MAY + timedelta(hours=offset_hours)
        return [
            make_referral(
                referral_id,
                org_id=from_org_id,
                is_current=False,
                version_created_at=MAY - timedelta(days=9),
            ),
            make_referral(
                referral_id,
                referral_id + 100,
                version_created_at=transferred_at,
                **intake,
            ),
        ]

    unregistered_org_id = 339
    organizations = [
        {"org_id": PROVIDER, "registry_number": "11/21"},
        {"org_id": OTHER_PROVIDER, "registry_number": "12/22"},
        {"org_id": DESK, "registry_number": "13/23", "routing_org": True},
        {"org_id": unregistered_org_id, "registry_number": "14"},
    ]
    referrals = [
        *make_transfer(1, OTHER_PROVIDER, 48),
        *make_transfer(2, DESK, 9),
        *make_transfer(3, DESK, 48),
    ]
    referrals += [
        *make_transfer(4, unregistered_org_id, 48),
        *make_transfer(5, DESK, 9, 90),
        *make_transfer(6, DESK, 9, 0),
    ]
    referrals += make_transfer(7, DESK, 9, None)
    source_dir = write_sources(
        tmp_path, organizations=organizations, service_referrals=referrals
    )
    charges_df = jobs.intake_billing(spark, source_dir)
    assert index_by_key(
        charges_df,
        "record_id",
        "payee_id",
        "amount_cents",
        "hold_reason",
        "review_reason",
    ) == {
        1: (OTHER_PROVIDER, 6000, None, None),
        2: (PROVIDER, 6000, None, None),
        3: (DESK, 6000, None, "routing_payee"),
        4: (unregistered_org_id, 6000, "no_payee", None),
        5: (PROVIDER, 360_000, None, "implausible_hours"),
        6: (PROVIDER, 0, None, "implausible_hours"),
    }


def test_duplicate_incidents_are_paid_once(spark, tmp_path):
    unapproved = {
        "referral_id": 1,
        "incident_date": MAY.date(),
        "created_at": MAY,
        "narrative": "A fall",
    }
    approved = unapproved | {"approved_at": MAY}
    incidents = [
        approved | {"deleted_at": MAY},
        unapproved,
        approved,
        approved | {"submitted_by_id": 9},
        approved | {"narrative": "A second fall"},
        unapproved,
        approved | {"incident_date": None},
        approved | {"incident_date": None},
    ]
    incidents_with_ids = [
        incident | {"incident_id": i} for i, incident in enumerate(incidents)
    ]
    source_dir = write_sources(
        tmp_path,
        service_referrals=[EXISTING_REFERRAL],
        incident_reports=incidents_with_ids,
    )
    charges_df = jobs.incident_billing(spark, source_dir)
    assert index_by_key(
        charges_df, "record_id", "duplicate_of", "amount_cents", "hold_reason"
    ) == {
        1: (None, 1500, "unapproved"),
        2: (None, 1500, None),
        3: (2, 1500, "duplicate"),
        4: (None, 1500, None),
        5: (2, 1500, "unapproved"),
        6: (None, None, "no_amount"),
        7: (6, None, "duplicate"),
    }
