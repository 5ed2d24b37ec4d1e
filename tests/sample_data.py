"""Small source tables for tests. All people, text and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinledger.functions.text import camel_case
from kinledger.records.rates import PRICE_COLUMNS
from kinledger.records.referrals import SAFETY_FLAGS
from kinledger.records.reports import QUESTIONS
from kinledger.sources.schemas import SCHEMAS

PROVIDER = 1
OTHER_PROVIDER = 2
DESK = 31
EMERGENT_DESK = 339
OUTSIDER = 90
STAGES = {
    6: "Drafted",
    7: "Queued",
    8: "Accepted",
    9: "Confirmed",
    10: "Scheduled",
    11: "Resolved",
    12: "Rejected",
}


def _make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's declared schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_make_arrow_table(table, rows), SCHEMAS[table])


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table, rows), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write every source table. Organizations, contracts, stages and rates have defaults; the rest default to empty."""
    defaults = {
        "organizations": [
            {"org_id": PROVIDER, "name": "Alder", "registry_number": "11/21"},
            {"org_id": OTHER_PROVIDER, "name": "Birch", "registry_number": "12/22"},
            {"org_id": DESK, "name": "Desk", "routing_org": True},
            {
                "org_id": EMERGENT_DESK,
                "routing_org": True,
                "route_labels": ["Emergent 72-hour initial visit"],
            },
            {"org_id": OUTSIDER, "name": "Outsider"},
        ],
        "org_contracts": [
            {"contract_id": org_id, "org_id": org_id, "contract_owner": 21}
            for org_id in (PROVIDER, OTHER_PROVIDER, DESK, EMERGENT_DESK)
        ],
        "code_lists": [
            {
                "list_name": "stage",
                "code": code,
                "name": name,
                "label": "on:",
                "default_order": code - 6,
            }
            for code, name in STAGES.items()
        ],
        "billing_rates": [make_rate(1)],
    }
    for table in SCHEMAS:
        write_table(
            folder / f"{table}.parquet", table, (defaults | tables).get(table, [])
        )
    return str(folder)


def make_referral(
    referral_id: int | None,
    version_id: int | None = None,
    children=(),
    parents=(),
    **overrides,
) -> dict:
    """Build a referral version row that is current and not deleted by default."""
    return {
        "version_id": version_id or referral_id,
        "referral_id": referral_id,
        "org_id": PROVIDER,
        "routing_org_id": DESK,
        "is_current": True,
        "form_version": "Ingested",
        "child_details": json.dumps(list(children)),
        "parent_details": json.dumps(list(parents)),
    } | overrides


def make_child(
    person_id, first_name="Ana", last_name="Moss", removed=None, outcome=None
) -> dict:
    return {
        "childPersonId": person_id,
        "childFirstName": first_name,
        "childLastName": last_name,
        "childOpd": removed,
        "initialVisitOutcome": outcome,
    }


def parent(person_id, first_name="Pia", last_name="Moss") -> dict:
    return {
        "parentId": person_id,
        "parentFirstName": first_name,
        "parentLastName": last_name,
    }


def report(
    report_id: int | None, referral_id: int | None, attendees=(), **overrides
) -> dict:
    """Build a visit report row, defaulting to a current, approved report of an attended visit."""
    people = [
        dict(zip(("firstName", "lastName", "relationship"), person, strict=True))
        for person in attendees
    ]
    return {
        "version_id": report_id,
        "report_id": report_id,
        "referral_id": referral_id,
        "is_current": True,
        "state": "approved",
        "report_type": "Parent",
        "attendees": json.dumps(people),
    } | overrides


def make_rate(rate_id: int, **overrides) -> dict:
    """Build a billing rate row that by default applies to all organizations and service types from 2020 onward."""
    prices = dict(zip(PRICE_COLUMNS, (6000, 2000, 4000, 1500, 50), strict=True))
    return {"rate_id": rate_id, "valid_from": date(2020, 1, 1)} | prices | overrides


class EdgeCaseTableGenerator:
    """Generate tables from low-cardinality values so that ties, duplicates, nulls and near matches are common.

    Each fact table is skewed: a third of its rows belong to a single referral, report, user or case.
    """

    ORGS = (1, 2, 3, 4, 5, 31, 32, 33, 339, 340, 344)
    LEVELS = ("Unsupervised", "Monitored", "Supervised", "Transport Only", "supervised")
    OUTCOMES = ("Visit held", "Parent Refused", "Not a 72 Hour Referral", "visit held ")
    FIRST_NAMES = ("Ana", "Ana", "Ana", "Zoë", "Zoë", "ZOË", "Ana ", "Anna", "Bo😀", "")
    LAST_NAMES = ("Moss", "Moss", "Moss", "Moss", "moss", "Mos", "O'Døn")
    TEXTS = (
        'a, "b" | c\\',
        "line\nbreak\r\nhere",
        "  padded\t",
        "no break em\u0085",
        "",
        "\\N",
        "Émile 😀",
    )
    DATE_TEXTS = (
        "2024-01-05",
        "2024-02-29",
        "2023-11-30T08:00Z",
        "2024-03-01",
        "2023-02-29",
        "2024-1-5",
        "soon",
        "",
    )
    BROKEN_JSON = (
        "null",
        "{}",
        "[]",
        "",
        "7",
        '"x"',
        '[{"cut',
        "[{}] x",
        "[{}]]",
        "{}}",
        "[{'a': 1}]",
        '{"a": [1]}',
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *values, null: float = 0.06):
        return None if self.random.random() < null else self.random.choice(values)

    def several(self, factory, most: int = 3) -> list | None:
        return self.pick(
            [self.pick(factory()) for _ in range(self.random.randint(0, most))]
        )

    def skewed(self, max_id: int) -> int | None:
        return self.pick(
            1, self.random.randint(2, max_id), self.random.randint(2, max_id), null=0.03
        )

    def day(self) -> date | None:
        return self.pick(
            date(2024, 3, 1)
            + timedelta(
                days=self.random.choice((0, 1, 2, 3, 8, 9, 9, 16, 70, 300, 305))
            )
        )

    def moment(self) -> datetime | None:
        """Return a random timestamp or None, covering midnight, the spring DST gap and sub-millisecond offsets."""
        day = self.day()
        offset = timedelta(
            minutes=self.random.choice((0, 150)),
            microseconds=self.random.choice((0, 0, -500, -1000)),
        )
        return day and datetime(day.year, day.month, day.day) + offset

    def deletion(self, probability: float = 0.05) -> datetime | None:
        return self.pick(datetime(2024, 6, 1), null=1 - probability)

    def fields(self, **values) -> dict:
        """Build a JSON object, randomly omitting some of its null fields."""
        return {
            key: value
            for key, value in values.items()
            if value is not None or self.random.random() < 0.5
        }

    def json_text(self, document) -> str | None:
        if self.random.random() < 0.08:
            return self.pick(*self.BROKEN_JSON, null=0.2)
        dump_options = self.random.choice(
            ({"separators": (",", ":"), "ensure_ascii": False}, {}, {"indent": 1})
        )
        return self.random.choice(("", "", " \n")) + json.dumps(
            document, **dump_options
        )

    def json_array(self, factory) -> str | None:
        invalid_elements = (None, 3, "text", [{}], json.dumps(factory()))
        elements = [
            (
                factory()
                if self.random.random() < 0.95
                else self.random.choice(invalid_elements)
            )
            for _ in range(4)
        ]
        return self.json_text(elements[: self.random.randint(1, 4)])

    def person_id(self, referral_id: int | None):
        numeric_id = self.random.choice(
            (7, 100 + (referral_id or 0) // 6, 200 + (referral_id or 0) // 4)
        )
        if numeric_id == 7 and (referral_id or 0) > 50:
            numeric_id = 300 + referral_id
        return self.pick(numeric_id, *[str(numeric_id)] * 8, "")

    def names(self, first_name_key: str, last_name_key: str) -> dict:
        return {
            first_name_key: self.pick(*self.FIRST_NAMES),
            last_name_key: self.pick(*self.LAST_NAMES),
        }

    def texts(self, *columns: str) -> dict:
        return {column: self.pick(*self.TEXTS) for column in columns}

    def organizations(self) -> list[dict]:
        route_labels_by_org = {
            31: ["Standard", "Emergent 72-hour initial visit (Region 1)"],
            32: [None],
            339: ["Emergent 72-hour initial visit (Region 3)", None],
            340: ["Emergent cover (Region 2)", "Emergent cover (Region 5)"],
            344: ["Pilot: Emergent 72-hour initial visit"],
        }
        return [
            {
                "org_id": org_id,
                **self.texts("name", "contact_name", "phone", "city"),
                "registry_number": self.pick(
                    "12/34", "A-7/", "/5/6", "x", "0" * 25 + "9", "9" * 19 + "/1"
                ),
                "routing_org": org_id > 30 or self.pick(False, null=0.5),
                "open_saturday": self.pick(True, False, null=0.3),
                "bilingual_type": self.pick(1, 2, 9),
                "holiday_type": self.pick(1, 9),
                "deleted_at": datetime(2024, 6, 1) if org_id in (3, 33) else None,
                "county_codes": self.several(lambda: self.random.randint(1, 3)),
                "route_labels": route_labels_by_org.get(org_id),
                "locations": self.several(
                    lambda: {
                        "location_id": self.pick(1, 2, 3),
                        **self.texts("hours_json"),
                    }
                ),
            }
            for org_id in self.ORGS
        ]

    def org_contracts(self) -> list[dict]:
        contracts = [
            (org, 21) for org in (1, 1, 2, 3, 4, 31, 33, 339, 340, None, 999)
        ] + [(5, None), (32, 22), (2, 22)]
        return [
            {"contract_id": i, "org_id": org, "contract_owner": owner}
            for i, (org, owner) in enumerate(contracts)
        ]

    def code_lists(self) -> list[dict]:
        names_by_list = {
            "county": ("North", None),
            "bilingual_type": ("None", "Some"),
            "holiday_type": ("Open",),
            "party_type": ("Child", "Parent", "Bystander"),
            "action_type": ("Paused", "Ended"),
            "outcome": (*self.OUTCOMES[:3], "Visit held"),
            "role": ("Child", "Parent", "Sibling", "Parent", None),
            "state": ("approved", "in-review"),
            "location_type": ("Park", "Child"),
            "visit_type": self.LEVELS[:4],
            "service_type": ("Parent / Child", "Sibling"),
            "transportation_type": ("With Transportation", "Without Transportation"),
            "referral_reason": ("Initial", "Emergent 72-hour visit"),
        }
        entries = [
            {
                "list_name": list_name,
                "code": code,
                "name": name,
                "deleted_at": self.deletion(0.3),
            }
            for list_name, names in names_by_list.items()
            for code, name in enumerate(names, start=1)
        ]
        stages = STAGES | {13: "Listed anyway", 14: "Resolved"}
        return entries + [
            {
                "list_name": "stage",
                "code": code,
                "name": name,
                "label": self.pick("on:"),
                "default_order": code % 6,
            }
            for code, name in stages.items()
        ]

    def staff_users(self) -> list[dict]:
        return [
            {"user_id": user_id, **self.names("first_name", "last_name")}
            for user_id in range(1, 9)
        ]

    def service_referrals(self) -> list[dict]:
        def make_version(version_id: int, referral_id: int | None) -> dict:
            return {
                "version_id": version_id,
                "referral_id": referral_id,
                "org_id": (
                    5
                    if referral_id in (4, 44)
                    else self.pick(1, 1, 1, 2, 2, 31, 31, *self.ORGS, 999)
                ),
                "routing_org_id": self.pick(31, 31, 32, 339, 339, 340, 344, 341),
                "is_current": self.pick(True, True, False),
                "form_version": self.pick(*["Ingested"] * 15, "ingested", null=0.03),
                "referral_state": self.pick("Active", "Active", "Active", "Reopened"),
                **{
                    column: self.moment()
                    for column in ("version_created_at", "created_at", "updated_at")
                },
                "deleted_at": None if referral_id == 1 else self.deletion(0.04),
                "start_date": self.day(),
                "end_date": self.pick(self.day(), null=0.5),
                "intake_date": self.day(),
                "intake_hours": self.pick(0.0, 1.5, 2.0),
                "visit_plan_id": self.pick(5, 6),
                "case_number": self.pick(
                    "12", " 12 ", "12\n", "C-12", "", "1" * 19, "+5", "١٢"
                ),
                "region_code": self.pick(1, 2, 7, -1),
                "office": self.pick(
                    "Elm (41)",
                    "Unit 2 Elm (41)",
                    "Elm (41) (annex)",
                    "(a) (7)",
                    "Elm",
                    "",
                    "(4\n)",
                ),
                **self.names("worker_first_name", "worker_last_name"),
                **self.names("case_first_name", "case_last_name"),
                "referral_reason": self.pick(
                    "Initial",
                    "2nd Re-referral - Parent Emergent 72",
                    "Emergent 72-hour visit",
                ),
                "service_type": self.pick(
                    "Sibling",
                    "Parent / Child",
                    "Sibling with Transportation",
                    "sibling",
                ),
                "supervision_level": self.pick(*self.LEVELS),
                "transportation_type": self.pick(
                    "With Transportation",
                    "Without Transportation",
                    "Transportation Only",
                ),
                "visit_frequency": self.pick(0, 1, 2, 3),
                "hours_per_visit": self.pick(
                    "2", " 1.50 ", "2.", ".5", ".", "1.2.3", "2 hrs", "1e2", "-1", ""
                ),
                **self.texts("safety_explanation", "notes"),
                "child_details": self.json_array(
                    lambda: self.fields(
                        childPersonId=self.person_id(referral_id),
                        **self.names("childFirstName", "childLastName"),
                        childOpd=self.pick(*self.DATE_TEXTS, null=0.6),
                        initialVisitOutcome=self.pick(*self.OUTCOMES, null=0.3),
                    )
                ),
                "parent_details": self.json_array(
                    lambda: self.fields(
                        parentId=self.person_id(referral_id),
                        **self.names("parentFirstName", "parentLastName"),
                    )
                ),
                "safety_issues": self.json_array(
                    lambda: self.fields(
                        exhibitorId=self.person_id(referral_id),
                        exhibitorRole=self.pick("Child", "Parent", "parent"),
                        **{
                            camel_case(flag): self.pick(
                                True, "true", "True", False, 1, null=0.5
                            )
                            for flag in SAFETY_FLAGS
                        },
                    )
                ),
            }

        active_overrides = {
            "org_id": 1,
            "routing_org_id": 31,
            "is_current": True,
            "form_version": "Ingested",
        }
        hot_key_version = make_version(900, 1) | active_overrides
        return [
            make_version(version_id, self.skewed(90)) for version_id in range(-20, 430)
        ] + [hot_key_version]

    def timeline_stages(self) -> list[dict]:
        stages = [
            {
                "referral_id": self.skewed(95),
                "org_id": self.pick(1, 1, 2, 31, 31, 32, 339, 340, 999),
                "user_id": self.skewed(10),
                "stage_type": self.pick(
                    6, 7, 7, 7, 8, 8, 9, 10, 10, 11, 12, 12, 13, 14, 15
                ),
                "stage_date": self.day(),
                "is_edit": self.pick(False, False, True),
                **{
                    column: self.moment()
                    for column in ("stage_ts", "created_at", "updated_at")
                },
                "deleted_at": self.deletion(),
            }
            for _ in range(900)
        ]
        return [
            stage | {"stage_id": stage_id}
            for stage_id, stage in enumerate(stages + stages[:60])
        ]

    def visit_reports(self) -> list[dict]:
        leg_times = (
            "9:05a",
            "09:05 AM",
            "00:15 am",
            "12:30 PM",
            "11:59pm",
            "12:00 a",
            "13:05 pm",
            "0:15 am",
            "0",
            "",
            0,
        )
        visit_times = (
            "09:00:00",
            "09:00:00",
            "10:00:00",
            "10:00:00",
            "11:30:15",
            "23:59:59",
            "24:00:00",
            "9:00:00",
            "09:00",
        )
        flags = (True, False, False, "true", "True", 1)

        def make_transport_leg() -> dict:
            return self.fields(
                direction=self.pick("To visit", True),
                startTime=self.pick(*leg_times, "9:05  am"),
                endTime=self.pick(*leg_times, "9:05 pm\n"),
                distance=self.pick(
                    "12 mi",
                    "1,200",
                    2.5,
                    7,
                    "-3",
                    ".5",
                    "4.",
                    "1.5 mi.",
                    ".",
                    "n/a",
                    "",
                ),
                driver=self.pick(1, "2", "3", "007", "99", " 2", "", "1" * 19),
                child=self.pick(*self.TEXTS),
            )

        def make_response():
            selected = self.random.choice(("yes", "no", "na"))
            valid = {
                "answers": {
                    option: option == selected for option in ("yes", "no", "na")
                }
            }
            noisy = {
                "answers": self.fields(
                    yes=self.pick(*flags), no=self.pick(*flags), na=self.pick(*flags)
                )
            }
            malformed = (
                True,
                [1],
                {"answers": [True]},
                {"Answers": {"yes": True}},
                '{"answers":{"yes":true}}',
            )
            return (
                self.pick(*malformed)
                if self.random.random() < 0.03
                else self.random.choice((valid, valid, noisy))
            )

        def make_observations() -> dict:
            questions = self.random.sample(
                [*map(camel_case, QUESTIONS), "ParentOnTime", "mask worn", "a.b", ""],
                11,
            )
            return {question: make_response() for question in questions}

        versions = [
            {
                "referral_id": self.skewed(95),
                "is_current": self.pick(True, True, True, False),
                "state": self.pick(
                    "approved", "approved", "approved", "in-review", "Approved"
                ),
                "report_type": self.pick(
                    "Parent", "Parent", "Sibling", *["Missed-no-show"] * 2, "Cancelled"
                ),
                "cancellation_type": self.pick("No-show", "With notice"),
                "caused_by": self.pick("Parent", "Child", "Sibling"),
                "visit_type": self.pick(*self.LEVELS),
                "location_type": self.pick("Park", "Zoo", "Child"),
                "visit_date": self.day(),
                "start_time": self.pick(*visit_times),
                "end_time": self.pick(*visit_times),
                "is_virtual": self.pick(True, False, null=0.2),
                **{
                    name: self.moment()
                    for name in (
                        "created_at",
                        "version_created_at",
                        "submitted_at",
                        "approved_at",
                    )
                },
                "deleted_at": self.deletion(),
                **self.texts("description", "case_number"),
                "attendees": self.json_array(
                    lambda: self.fields(
                        **self.names("firstName", "lastName"),
                        relationship=self.pick(
                            "Child", "Child", "Parent", "Parent", "parent", "Sibling"
                        ),
                    )
                ),
                "transport_details": self.json_array(make_transport_leg),
                "observations": self.json_text(make_observations()),
            }
            for _ in range(1100)
        ]
        duplicates = [
            version | {"state": self.pick("approved", "in-review")}
            for version in versions[:90] + versions[:30]
        ]
        return [
            version | {"version_id": 3_000_000_000 + i, "report_id": self.skewed(2000)}
            for i, version in enumerate(versions + duplicates)
        ]

    def user_assignments(self) -> list[dict]:
        rows = [
            {
                "report_version_id": self.pick(
                    3_000_000_000 + self.random.randrange(1300)
                ),
                "user_id": self.skewed(10),
            }
            for _ in range(1800)
        ]
        return rows + rows[:100]

    def incident_reports(self) -> list[dict]:
        def make_action() -> dict:
            return {
                "action_id": self.pick(1, 2),
                "action_type": self.pick(1, 2, 9),
                "deleted_at": self.deletion(0.2),
                **self.texts("other_action"),
            }

        return [
            {
                "incident_id": incident_id,
                "referral_id": self.skewed(95),
                "incident_date": self.pick(self.day(), self.day(), date(2021, 2, 28)),
                "created_at": self.moment(),
                "approved_at": self.moment(),
                "approved_by_id": self.skewed(9),
                "submitted_by_id": self.skewed(9),
                **self.names("notified_first_name", "notified_last_name"),
                **self.texts("narrative", "notified_phone"),
                "deleted_at": self.deletion(0.1),
                "actions": self.several(make_action),
            }
            for incident_id in range(1, 150)
        ]

    def incident_parties(self) -> list[dict]:
        return [
            {
                "party_id": party_id,
                "incident_id": self.skewed(160),
                **self.names("first_name", "last_name"),
                "birth_date": self.pick(
                    date(2020, 2, 29),
                    date(2015, 3, 2),
                    date(2024, 3, 10),
                    date(2026, 3, 2),
                ),
                "party_type": self.pick(1, 1, 1, 2, 3, 9),
                "created_at": self.moment(),
                "deleted_at": self.deletion(),
            }
            for party_id in range(400)
        ]

    def case_id(self) -> str | None:
        numeric_id = self.skewed(40)
        return numeric_id and f"case-{numeric_id}"

    def case_documents(self) -> list[dict]:
        def pick_epoch_millis() -> int | None:
            return self.pick(-1, -1, -5, 0, 1_710_037_800_123, 1_730_622_600_000)

        rows = [
            *(
                {
                    "collection_name": "providers",
                    "provider_id": self.pick(1, 2),
                    **self.texts("name"),
                }
                for _ in range(5)
            ),
            *(
                {
                    "collection_name": "cases",
                    "case_profile": self.pick({"case_status": self.pick(*statuses)}),
                }
                for statuses in [("open", "deleted", "Deleted")] * 80
            ),
            *(
                {"collection_name": "referrals", "provider_id": self.pick(1, 2, 2, 3)}
                for _ in range(90)
            ),
            *(
                {
                    "collection_name": "timestamps",
                    **{
                        f"assignment{phase}": pick_epoch_millis() for phase in (1, 2, 3)
                    },
                }
                for _ in range(80)
            ),
        ]
        return [row | {"case_id": self.case_id()} for row in rows]

    def assessment_forms(self) -> list[dict]:
        def make_ratings() -> list | None:
            return self.several(
                lambda: {
                    "item_id": self.pick("a", "b"),
                    "rating": self.pick(-1, 0, 1, 2, 3, 4),
                    **self.texts("comment"),
                },
                most=4,
            )

        def make_person_ratings() -> list | None:
            return self.several(
                lambda: {
                    "person_id": self.pick("p", "q", null=0.3),
                    "ratings": make_ratings(),
                }
            )

        def make_assessment() -> dict:
            return {
                "child_functioning": make_person_ratings(),
                "caregiver_functioning": make_person_ratings(),
                "family_functioning": make_ratings(),
                "caregiver_advocacy": make_ratings(),
            }

        def make_face_sheet() -> dict:
            date_keys = (
                "date_referral",
                "date_first_meeting",
                "date_plan",
                "date_transition",
                "date_end",
            )
            text_fields = self.texts(
                "referral_number",
                "family",
                "office",
                "agency",
                "therapist",
                "referral_reason",
            )
            service = {
                "service_type": self.pick("Therapy", " Therapy", "unknown"),
                "num_children": self.pick(1, 2),
            }
            return (
                text_fields
                | service
                | {name: self.pick(*self.DATE_TEXTS) for name in date_keys}
            )

        def make_end_of_intervention() -> dict:
            array_fields = {
                name: self.several(lambda: self.pick(*self.TEXTS))
                for name in ("community", "additional")
            }
            return self.texts("end_reason", "not_completed") | array_fields

        return [
            {
                "form_id": f"form-{i}",
                "case_id": self.case_id(),
                "face_sheet": self.pick(make_face_sheet()),
                "end_of_intervention": self.pick(make_end_of_intervention()),
                "assessments": self.several(make_assessment, most=4),
            }
            for i in range(90)
        ]

    def billing_rates(self) -> list[dict]:
        return [
            {
                "rate_id": rate_id,
                "org_id": self.pick(*self.ORGS, 999, null=0.3),
                "service_type": self.pick(
                    "Sibling", "Parent / Child", "sibling", null=0.5
                ),
                "valid_from": self.day(),
                "valid_to": self.pick(self.day(), null=0.4),
                "deleted_at": self.deletion(),
            }
            | {name: self.pick(0, 55, 4321) for name in PRICE_COLUMNS}
            for rate_id in range(60)
        ]

    def all(self) -> dict[str, list[dict]]:
        return {table: getattr(self, table)() for table in SCHEMAS}
