"""Test jobs against hand-calculated rows to catch logic errors shared by a job and its reference SQL.

All people and events are fictional.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from kinledger import jobs
from kinledger.reporting.crosswalk import build_crosswalk
from kinledger.sources.literals import literal_frame
from tests.comparison import rows_of
from tests.sample_data import (
    DESK,
    EMERGENT_DESK,
    OUTSIDER,
    STAGES,
    make_child,
    parent,
    make_referral,
    report,
    write_sources,
)
from tests.sample_data import OTHER_PROVIDER as BIRCH
from tests.sample_data import PROVIDER as ALDER


def may_date(day: int) -> date:
    return date(2024, 5, day)


def may_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 5, day, hour, minute)


def records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def make_moss_family_tables() -> dict[str, list[dict]]:
    """Build tables where referral 1 moves from the routing desk to Birch, back, then to Alder, with ties at each step.

    Referral 2 is an emergent referral for the same child, with a soft-deleted first version.
    Referral 3 belongs to a non-contracted organization.
    """
    case_fields = {
        "created_at": may_datetime(1),
        "start_date": may_date(1),
        "end_date": may_date(28),
        "supervision_level": "Supervised",
    }
    case_fields |= {
        "region_code": 3,
        "office": "Elm (12)",
        "case_number": " 77",
        "visit_frequency": 2,
    }

    def make_referral_version(
        version_id: int, org_id: int, created_day: int, updated_day: int, **overrides
    ) -> dict:
        version_fields = {
            "version_created_at": may_datetime(created_day),
            "updated_at": may_datetime(updated_day),
            "is_current": version_id == 5,
        }
        return make_referral(
            1, version_id, org_id=org_id, **case_fields | version_fields | overrides
        )

    children = [
        make_child("c1", outcome="Parent Refused"),
        make_child("c2", "Ben", removed="2024-04-20", outcome="Visit held"),
    ]
    safety_issues_json = json.dumps(
        [{"exhibitorId": "p1", "exhibitorRole": "Parent", "angerOutbursts": True}]
    )
    emergent_fields = {
        "routing_org_id": EMERGENT_DESK,
        "supervision_level": "Monitored",
        "region_code": 7,
    }
    emergent_fields |= {
        "created_at": may_datetime(20),
        "version_created_at": may_datetime(20),
        "start_date": may_date(20),
    }
    ana = ("Ana", "Moss", "Child")
    ben = ("Ben", "Moss", "Child")
    pia = ("Pia", "Moss", "Parent")
    virtual_visit = {
        "start_time": "10:00:00",
        "end_time": "11:30:00",
        "is_virtual": True,
        "visit_type": "Supervised",
    }
    overnight_visit = {
        "start_time": "23:00:00",
        "end_time": "01:00:00",
        "visit_type": "Monitored",
    }
    overnight_visit |= {"observations": '{"unusualIncidents":{"answers":{"yes":true}}}'}
    overnight_visit |= {"transport_details": '[{"distance":"12 mi"}]'}
    missed_visit = {"report_type": "Missed-no-show", "visit_type": "Supervised"}
    actions = records(
        "action_id action_type deleted_at", (1, 1), (2, 1, may_datetime(9)), (3, 9)
    )
    return {
        "staff_users": records(
            "user_id first_name last_name", (7, "Uma", "Ash"), (8, "Vic")
        ),
        "code_lists": records(
            "list_name code name label default_order",
            *(("stage", code, name, "on:", code - 6) for code, name in STAGES.items()),
            ("outcome", 1, "Visit held"),
            ("outcome", 2, "Parent Refused"),
            ("party_type", 1, "Child"),
            ("action_type", 1, "Called"),
            ("state", 3, "approved"),
        ),
        "service_referrals": [
            make_referral_version(
                1, DESK, 1, 2, children=[make_child("c1", removed="2024-04-30")]
            ),
            make_referral_version(2, BIRCH, 2, 4),
            make_referral_version(3, DESK, 4, 5),
            make_referral_version(4, ALDER, 5, 6),
            make_referral_version(
                5,
                ALDER,
                6,
                6,
                children=children,
                parents=[parent("p1")],
                safety_issues=safety_issues_json,
            ),
            make_referral(
                2, 6, is_current=False, deleted_at=may_datetime(20), **emergent_fields
            ),
            make_referral(
                2,
                7,
                children=[make_child("c1", removed="2024-04-30", outcome="Visit held")],
                **emergent_fields,
            ),
            make_referral(3, 8, org_id=OUTSIDER),
        ],
        "timeline_stages": records(
            "stage_id referral_id org_id stage_type stage_date stage_ts created_at user_id",
            (1, 1, DESK, 7, may_date(1), None, may_datetime(1, 9), 7),
            (2, 1, DESK, 7, may_date(1), None, may_datetime(1, 9), 8),
            (3, 1, BIRCH, 8, may_date(3), may_datetime(3)),
            (4, 1, BIRCH, 12, may_date(3), may_datetime(3)),
            (5, 1, ALDER, 8, may_date(6), may_datetime(6)),
            (6, 1, ALDER, 10, may_date(8), may_datetime(7)),
            (7, 1, ALDER, 11, may_date(21), may_datetime(21)),
            (8, 3, OUTSIDER, 8, may_date(2), may_datetime(2)),
            (9, None, ALDER, 8, may_date(2), may_datetime(2)),
        ),
        "visit_reports": [
            report(
                10,
                1,
                [ana, pia],
                visit_date=may_date(3),
                created_at=may_datetime(3, 12),
                **missed_visit,
            ),
            report(
                11,
                1,
                [ana, pia],
                visit_date=may_date(8),
                created_at=may_datetime(9),
                **virtual_visit,
            ),
            report(
                12,
                1,
                [ana, ben, pia],
                visit_date=may_date(15),
                created_at=may_datetime(25),
                **overnight_visit,
            ),
            report(
                13,
                2,
                [ana],
                visit_date=may_date(22),
                created_at=may_datetime(22),
                state="in-review",
            ),
            report(14, 3, visit_date=may_date(9)),
        ],
        "user_assignments": records(
            "report_version_id user_id", (11, 8), (11, 7), (11, 7), (12, 99)
        ),
        "incident_reports": records(
            "incident_id referral_id incident_date submitted_by_id approved_by_id actions",
            (20, 1, may_date(8), 7, 8, actions),
            (21, 1, may_date(19), 7),
            (22, 3, None, 7, 8),
        ),
        "incident_parties": records(
            "party_id incident_id first_name last_name party_type birth_date",
            (30, 20, "ana", "MOSS", 1, date(2020, 5, 9)),
            (31, 20, "Pia", "Moss", 2),
            (32, 22, "Ana", "Moss", 1),
        ),
    }


def make_assessed_case_tables() -> dict[str, list[dict]]:
    def make_assessment(*scores: int) -> dict:
        ratings = [
            {"item_id": "sleep", "rating": score, "comment": " a\t b"}
            for score in scores
        ]
        return {"child_functioning": [{"person_id": "kid", "ratings": ratings}]}

    statuses = {"a": "open", "b": "open", "gone": "deleted"}
    cases = [
        ("cases", case_id, {"case_status": status})
        for case_id, status in statuses.items()
    ]
    face_sheet = {"family": " The  MOSS family", "service_type": "Therapy"}
    end_of_intervention = {"community": ["Food", None, "Rent"]}
    return {
        "case_documents": [
            *records("collection_name case_id case_profile", *cases),
            *records(
                "collection_name case_id provider_id",
                *[("referrals", case_id, 5) for case_id in ("a", *statuses)],
            ),
            *records("collection_name case_id provider_id", ("referrals", "b", 1)),
            *records(
                "collection_name case_id assignment1 assignment2",
                ("timestamps", "a", 86_400_000, -1),
            ),
        ],
        "assessment_forms": records(
            "form_id case_id assessments face_sheet end_of_intervention",
            (
                "f1",
                "a",
                [make_assessment(2, 3), None, make_assessment(1), make_assessment(-1)],
                face_sheet,
                end_of_intervention,
            ),
            ("f2", "gone", [make_assessment(0)]),
        ),
    }


def make_supervision_level_tables(
    **visit_codes_by_referral: str,
) -> dict[str, list[dict]]:
    """Build one referral per argument, with one visit per day: supervised (S), monitored (M) or missed (x)."""
    fields_by_code = {
        level[0]: {"visit_type": level} for level in ("Supervised", "Monitored")
    }
    fields_by_code["x"] = {"report_type": "Missed-no-show"}
    visit_histories = list(enumerate(visit_codes_by_referral.values(), 1))
    return {
        "service_referrals": [
            make_referral(referral_id) for referral_id, _ in visit_histories
        ],
        "visit_reports": [
            report(
                100 * referral_id + day,
                referral_id,
                visit_date=may_date(day),
                **fields_by_code[code],
            )
            for referral_id, visit_codes in visit_histories
            for day, code in enumerate(visit_codes, 1)
        ],
    }


def make_refiled_visit_tables() -> dict[str, list[dict]]:
    ana = ("Ana", "Moss", "Child")
    pia = ("Pia", "Moss", "Parent")
    misspelled_ana = ("anna ", "Moss", "Child")
    visit_slot = {"visit_date": may_date(1), "start_time": "10:00:00"}
    return {
        "service_referrals": [
            make_referral(
                1,
                children=[make_child("c1"), make_child("c2", "Anja")],
                parents=[parent("p1")],
            )
        ],
        "visit_reports": [
            report(1, 1, [ana, pia], **visit_slot, state="draft"),
            report(2, 1, [pia, ana, ana], **visit_slot),
            report(3, 1, [pia, misspelled_ana], **visit_slot),
            report(4, 1, version_created_at=may_datetime(2)),
            report(4, 1, version_id=5, version_created_at=may_datetime(1)),
            report(6, 1, deleted_at=may_datetime(1)),
            report(6, 1, version_id=7, is_current=False),
        ],
    }


SCENARIO_TABLES = {
    "moss": make_moss_family_tables(),
    "assessed": make_assessed_case_tables(),
    "refiled": make_refiled_visit_tables(),
    "levels": make_supervision_level_tables(
        eased="SM", left="SS", slow="SxxxSMxxx", open="SSSSSSSxx", never_full="MS"
    ),
    "listed": {
        "organizations": records(
            "org_id registry_number open_sunday bilingual_type county_codes",
            (ALDER, "A-0 12/9", False, 1, [5, 5, 6, None]),
            (BIRCH, "/9", None, 2),
            (OUTSIDER, "1/1", True, 1, [5]),
        ),
        "code_lists": records(
            "list_name code name", ("county", 5, "Lake"), ("bilingual_type", 1, "Staff")
        ),
    },
}


class Example(NamedTuple):
    columns: str
    rows: list
    tables: str = "moss"
    where: str = "true"


NOVEMBER_16 = date(2024, 11, 16)
EXAMPLES = {
    "curated_organizations": Example("org_id", [ALDER, BIRCH, DESK, EMERGENT_DESK]),
    "foreign_referral_ids": Example("referral_id", [3]),
    "curated_service_referrals": Example(
        "version_id version_rank", [*zip(range(1, 8), (1, 2, 3, 4, 5, 1, 2))]
    ),
    "curated_timeline_stages": Example("stage_id", [1, 2, 3, 4, 5, 6, 7]),
    "curated_visit_reports": Example("report_id", [10, 11, 12, 13]),
    "curated_incident_reports": Example("incident_id", [20, 21]),
    "curated_incident_parties": Example("party_id", [30, 31]),
    "curated_code_lists": Example(
        "name", ["Child", "Called"], where="list_name <> 'stage'"
    ),
    "referral_coordinators": Example(
        "org_id coordinator_name", [(DESK, "Ash, Uma"), (DESK, ", Vic")]
    ),
    "referral_routing_handoffs": Example(
        "org_id provider_received_at",
        [(BIRCH, may_datetime(2)), (ALDER, may_datetime(5))],
    ),
    "referral_resolution_dates": Example(
        "referral_id resolved_date", [(1, may_date(21)), (2, NOVEMBER_16), (3, None)]
    ),
    "referral_coded_attributes": Example(
        "referral_id case_id region_name office_code supervision_code",
        [
            (1, 77, "Region 3", 12, None),
            (2, None, "Region 7", None, 2),
            (3, None, None, None, None),
        ],
    ),
    "referral_family_summary": Example(
        "referral_id child_count parent_count anger_outbursts domestic_violence",
        [(1, 2, 1, 1, None)],
    ),
    "referral_visit_counts": Example(
        "referral_id report_count attended_count first_visit_date",
        [(1, 3, 2, may_date(8)), (3, 1, 1, may_date(9))],
    ),
    "visitation_referral": Example(
        "referral_id coordinator_id provider_name provider_received_at decision closed_date child_count report_count",
        [
            (1, coordinator, "Alder", may_datetime(5), "Accepted", may_date(21), 2, 3)
            for coordinator in (7, 8)
        ],
    ),
    "visitation_referral_provider": Example(
        "referral_provider_key provider_received_at decision coordinator_id",
        [
            (*provider_row, coordinator)
            for provider_row in [
                ("1_31", None, None),
                ("1_2", may_datetime(2), None),
                *[("1_1", may_datetime(5), "Accepted")] * 2,
            ]
            for coordinator in (7, 8)
        ],
    ),
    "visitation_referral_action_log": Example(
        "org_id event_code action_at event_order",
        [
            (DESK, 7, may_datetime(1, 9), 1),
            (BIRCH, 13, may_datetime(2), 2),
            (BIRCH, 8, may_datetime(3), 3),
            (BIRCH, 12, may_datetime(3), 4),
        ]
        + [
            (ALDER, 13, may_datetime(5), 2),
            (ALDER, 8, may_datetime(6), 3),
            (ALDER, 10, may_datetime(7), 6),
            (ALDER, 11, may_datetime(21), 7),
        ],
    ),
    "child_first_visits": Example(
        "person_id first_report_id first_report_status first_visit_id modality",
        [
            ("c1", 10, "Missed-no-show", 11, "Virtual"),
            ("c2", 12, "Attended", 12, "In Person"),
        ],
    ),
    "referral_outcome_precedence": Example(
        "referral_id outcome", [(1, "Visit held"), (2, "Visit held")]
    ),
    "child_referral_episode": Example(
        "child_referral_key episode_key is_imputed is_emergent first_visit_date",
        [
            ("c1_1", "c1_20240430", 1, 0, may_date(8)),
            ("c2_1", "c2_20240420", 0, 0, may_date(15)),
        ]
        + [("c1_2", "c1_20240430", 0, 1, None)],
    ),
    "child_removal_supervision_level": Example(
        "level_key referral_level level_start level_end report_level",
        [
            ("c1_20240430_12", "Supervised", may_date(1), may_date(21), "Monitored"),
            ("c2_20240420_12", "Supervised", may_date(1), may_date(21), "Monitored"),
            ("c1_20240430_2", "Monitored", may_date(20), NOVEMBER_16, None),
        ],
    ),
    "visit_report_detail": Example(
        "report_id provider_id accepted_at supervisor_name any_missed region_code travel_miles unusual_incidents",
        [
            (10, BIRCH, may_datetime(3), " ", 1, 3, None, None),
            (11, ALDER, may_datetime(6), "Uma Ash", 1, 3, None, None),
            (12, ALDER, may_datetime(6), " ", 0, 3, 12.0, 1),
            (13, ALDER, None, " ", 0, None, None, None),
        ],
    ),
    "visit_attendance_flags": Example(
        "report_id parent_missed any_missed",
        [(10, 1, 1), (11, 0, 1), (12, 0, 0), (13, 0, 0)],
    ),
    "visit_coded_attributes": Example(
        "report_id visit_start visit_stop modality_code status_code",
        [
            (10, None, None, 3, 3),
            (11, may_datetime(8, 10), may_datetime(8, 11, 30), 1, 3),
            (12, may_datetime(15, 23), may_datetime(15, 1), 2, 3),
        ]
        + [(13, None, None, 2, None)],
    ),
    "incident_report_detail": Example(
        "incident_id submitter_name approver_name", [(20, "Uma Ash", "Vic ")]
    ),
    "incident_report_actions": Example(
        "action_id action_name", [(1, "Called"), (3, None)]
    ),
    "incident_report_participant": Example(
        "person_id party_name role age",
        [("c1", "MOSS, ana", "Child", 3), (None, "Moss, Pia", None, None)],
    ),
    "provider_office_lookup": Example(
        "org_id office office_code", [(ALDER, "Elm (12)", 12), (ALDER, None, None)]
    ),
    "provider_region_lookup": Example("org_id region_name", [(ALDER, "Region 3")]),
    "provider_directory": Example(
        "org_id provider_number open_sunday bilingual_label",
        [(ALDER, 12, 0, "Staff"), (BIRCH, None, None, None)],
        "listed",
    ),
    "provider_county_lookup": Example("org_id county", [(ALDER, "Lake")] * 2, "listed"),
    "emergent_rule_comparison": Example(
        "by_phrase by_prefix by_queue by_id referral_count",
        [(*[False] * 4, 1), (*[True] * 4, 1)],
    ),
    "orphan_reference_audit": Example(
        "link row_count null_rows orphan_rows",
        [("user_assignments.user_id", 4, 0, 1)],
        where="orphan_ids > 0",
    ),
    "referral_exclusion_reasons": Example(
        "referral_id reason", [(2, "deleted_version"), (3, "never_contracted")]
    ),
    "holder_timeline_mismatches": Example("referral_id org_id", [(2, ALDER)]),
    "key_uniqueness_audit": Example(
        "check_name key_value row_count", [("current_report", "4", 2)], "refiled"
    ),
    "version_history_audit": Example(
        "entity_id current_count stale_current clock_backwards deleted_in_history",
        [(4, 2, False, True, False), (6, 1, True, False, True)],
        "refiled",
    ),
    "duplicate_visit_reports": Example(
        "report_id kept_report_id group_size", [(1, 2, 2)], "refiled"
    ),
    "attendee_name_repair": Example(
        "attendee_position person_id edit_distance", [(2, "c1", 1)], "refiled"
    ),
    "family_networks": Example(
        "referral_id network_id referral_count person_count",
        [(1, 1, 2, 3), (2, 1, 2, 3)],
    ),
    "removal_to_first_visit": Example(
        "is_emergent episodes visited within_3_days median_wait round(p90_wait,6)",
        [(0, 2, 2, 0, 16.5, 23.3)],
    ),
    "visit_frequency_shortfall": Example(
        "week_count weeks_met empty_weeks visits_owed", [(3, 0, 1, 4)]
    ),
    "visit_terms_as_of": Example(
        "report_id referral_version_id level_differs",
        [
            (10, 2, False),
            (11, 5, False),
            (12, 5, True),
            (13, 7, None),
            (14, None, None),
        ],
    ),
    "unreported_incidents": Example(
        "report_id next_incident_date", [(12, may_date(19))]
    ),
    "missed_visit_streaks": Example(
        "first_report_id missed_count is_open",
        [(302, 3, False), (307, 3, True)],
        "levels",
    ),
    "supervision_step_down": Example(
        "region_code duration_days at_risk eased censored still_supervised",
        [(-1, 1, 4, 1, 1, 0.75), (-1, 5, 2, 1, 0, 0.375), (-1, 6, 1, 0, 1, 0.375)],
        "levels",
    ),
    "safety_incident_rates": Example(
        "is_flagged supervision_level referrals visits incidents referrals_with_incident incidents_per_1000",
        [
            (True, "Supervised", 1, 2, 2, 1, 1000.0),
            (False, "Monitored", 1, 0, 0, 0, None),
        ],
        where="issue = 'anger_outbursts'",
    ),
    "provider_scorecard": Example(
        "provider_id reports attended missed virtual_visits late_reports volume_rank",
        [(ALDER, 3, 3, 0, 1, 1, 1), (BIRCH, 1, 0, 1, 0, 0, 2)],
    ),
    "service_hours_rollup": Example(
        "depth visits visit_hours miles", [(depth, 2, 3.5, 12.0) for depth in range(4)]
    ),
    "referral_attribute_history": Example(
        "period_number org_id version_count valid_to",
        [
            (1, DESK, 1, may_datetime(2)),
            (2, BIRCH, 1, may_datetime(4)),
            (3, DESK, 1, may_datetime(5)),
            (4, ALDER, 2, None),
        ],
        where="referral_id = 1",
    ),
    "referral_funnel": Example(
        "region_code referrals rejected accepted scheduled visited median_accept_hours",
        [(3, 1, 1, 1, 1, 1, 48.0), (7, 1, 0, 0, 0, 0, None)],
    ),
    "open_caseload_daily": Example(
        "calendar_date open_referrals opened closed",
        [
            (may_date(1), 1, 1, 0),
            (may_date(20), 2, 1, 0),
            (may_date(21), 2, 0, 1),
            (NOVEMBER_16, 1, 0, 1),
        ],
        where="opened + closed > 0",
    ),
    "stream_current_visit_reports": Example(
        "report_id version_count", [(10, 1), (11, 1), (12, 1), (13, 1)]
    ),
    "stream_incident_visit_matches": Example(
        "incident_id visit_count first_report_id",
        [(20, 1, 11), (21, 0, None), (22, 0, None)],
    ),
    "assessment_common": Example(
        "case_id provider_id form_id case_name plan_at transition_at community",
        [
            ("a", 5, "f1", "the moss family", datetime(1970, 1, 2), None, "Food; Rent"),
            ("b", 5, *[None] * 4, ""),
        ],
        "assessed",
    ),
    "assessment_person_ratings": Example(
        "assessment_sequence rating comment",
        [(1, 2, " a b"), (1, 3, " a b"), (3, 1, " a b"), (4, None, " a b")],
        "assessed",
    ),
    "assessment_rating_change": Example(
        "service_type item_id series_count improved mean_first mean_change",
        [("Therapy", "sleep", 1, 1, 3.0, -2.0)],
        "assessed",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield result futures keyed by job name. Jobs run concurrently because query planning dominates the runtime."""
    source_dirs = {
        name: write_sources(tmp_path_factory.mktemp(name), **tables)
        for name, tables in SCENARIO_TABLES.items()
    }
    selected_tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]

    def collect_job_rows(job: str) -> list[tuple]:
        example = EXAMPLES[job]
        result_df = getattr(jobs, job)(spark, source_dirs[example.tables])
        return rows_of(
            result_df.filter(example.where).selectExpr(*example.columns.split())
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        job: pool.submit(collect_job_rows, job)
        for job in (item.callspec.params["job"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    expected = [row if isinstance(row, tuple) else (row,) for row in EXAMPLES[job].rows]
    assert sorted(results[job].result(), key=repr) == sorted(expected, key=repr)


def test_crosswalk_classifies_episode_key_changes(spark):
    key_pairs = [
        ("a", "a"),
        ("a", "a"),
        ("b", "c"),
        ("d", "d"),
        ("d", "e"),
        ("f", "e"),
        ("a", None),
        (None, "c"),
    ]
    previous_df, current_df = (
        literal_frame(
            spark,
            [
                (referral_id, "child", key_pair[snapshot_index])
                for referral_id, key_pair in enumerate(key_pairs)
                if key_pair[snapshot_index]
            ],
            "referral_id long, person_id string, episode_key string",
        )
        for snapshot_index in (0, 1)
    )
    assert rows_of(build_crosswalk(previous_df, current_df).drop("person_id")) == [
        ("a", "a", 2, "kept"),
        ("a", None, 1, "dropped"),
        ("b", "c", 1, "redated"),
        ("d", "d", 1, "split"),
        ("d", "e", 1, "split"),
        ("f", "e", 1, "merged"),
        (None, "c", 1, "added"),
    ]


def test_episode_key_changes_compares_against_published_episodes(spark, tmp_path):
    def write_referral_source(removal_date: str) -> str:
        return write_sources(
            tmp_path / removal_date,
            service_referrals=[
                make_referral(1, children=[make_child("c", removed=removal_date)])
            ],
        )

    jobs.child_referral_episode(
        spark, write_referral_source("2024-04-01"), target_dir=str(tmp_path / "out")
    )
    changes_df = jobs.episode_key_changes(
        spark, write_referral_source("2024-04-02"), target_dir=str(tmp_path / "out")
    )
    assert rows_of(changes_df) == [("c", "c_20240401", "c_20240402", 1, "redated")]


def test_family_ratings_preserve_domain_and_assessment_sequence(spark, tmp_path):
    def make_ratings(*ratings: tuple) -> list[dict]:
        return records("item_id rating comment", *ratings)

    first_assessment = {
        "family_functioning": make_ratings(
            ("home", 2, "too\t small"), ("home", -1, None)
        )
    }
    third_assessment = {
        "family_functioning": [],
        "caregiver_advocacy": make_ratings(("voice", 0, "")),
    }
    statuses = (("a", "open"), ("b", "deleted"))
    cases = [
        {
            "collection_name": "cases",
            "case_id": case_id,
            "case_profile": {"case_status": status},
        }
        for case_id, status in statuses
    ]
    forms = records(
        "form_id case_id assessments",
        ("f1", "a", [first_assessment, None, third_assessment]),
        ("f2", "b", [first_assessment]),
    )
    source_dir = write_sources(tmp_path, case_documents=cases, assessment_forms=forms)
    ratings_df = jobs.assessment_family_ratings(spark, source_dir)
    assert rows_of(
        ratings_df.select(
            "form_id", "assessment_sequence", "domain", "item_id", "rating", "comment"
        )
    ) == [
        ("f1", 1, "family_functioning", "home", 2, "too small"),
        ("f1", 1, "family_functioning", "home", None, None),
        ("f1", 3, "caregiver_advocacy", "voice", 0, ""),
    ]
