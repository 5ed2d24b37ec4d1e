"""Referrals: requests for visits, saved as a new version on every change.

The *current* version is the highest one that is marked current and not deleted. A referral is *ingested* if it was
submitted on the agency's own form, and *live* if its current version is ingested and owned by a contracted
organization.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kinledger.curated.scope import filter_by_contracted_org
from kinledger.functions.json_text import json_elements
from kinledger.functions.text import camel_case, hash_parts
from kinledger.operators.latest import get_latest_rows
from kinledger.plans.run import Run, shared

INGESTED = "form_version = 'Ingested'"
TRANSPORT_PROVIDED = (
    "transportation_type IN ('With Transportation', 'Transportation Only')"
)
# Regional reports group referrals with a null region under -1.
REGION_OR_UNKNOWN = "coalesce(region_code, -1) AS region_code"

# Safety concerns that can be flagged for a person. Each JSON key is the flag name in camel case.
SAFETY_FLAGS = (
    "anger_outbursts",
    "inappropriate_touching",
    "inappropriate_conversation",
    "substance_abuse",
    "leave_with_child",
    "threatening_behavior",
    "medically_complex",
    "restraining_order",
    "domestic_violence",
    "other",
)
# Maps each referral list to its source JSON column and the JSON key of each field.
JSON_LISTS = {
    "children": (
        "child_details",
        {
            "person_id": "childPersonId",
            "first_name": "childFirstName",
            "last_name": "childLastName",
            "removal_text": "childOpd",
            "outcome": "initialVisitOutcome",
        },
    ),
    "parents": (
        "parent_details",
        {
            "person_id": "parentId",
            "first_name": "parentFirstName",
            "last_name": "parentLastName",
        },
    ),
    "safety": (
        "safety_issues",
        {
            "person_id": "exhibitorId",
            "role": "exhibitorRole",
            **{name: camel_case(name) for name in SAFETY_FLAGS},
        },
    ),
}


def listed_children() -> Column:
    """Parse `child_details` of any referral version into an array."""
    return json_elements(*JSON_LISTS["children"])


def listed_people() -> Column:
    """Concatenate a referral's `children` and `parents`, tagging each element with its `relationship`."""

    def tag_relationship(column: str, relationship: str) -> str:
        return f"""transform({column}, p -> named_struct(
            'person_id', p.person_id, 'first_name', p.first_name, 'last_name', p.last_name,
            'relationship', '{relationship}'))"""

    return expr(
        f"concat({tag_relationship('children', 'Child')}, {tag_relationship('parents', 'Parent')})"
    )


def presence_digest(person: Column) -> Column:
    """Hash first name, last name and relationship into a key for exact matching of listed people to attendees."""
    return hash_parts(person["first_name"], person["last_name"], person["relationship"])


def identified_children() -> Column:
    """Return the `children` with a non-null ID, deduplicated by ID to keep the first occurrence."""
    return expr(
        "filter(children, (child, i) -> array_position(children.person_id, child.person_id) = i + 1)"
    )


def _get_marked_current(run: Run) -> DataFrame:
    return run.sources["service_referrals"].filter(
        "is_current AND deleted_at IS NULL AND referral_id IS NOT NULL"
    )


def _with_parsed_lists(versions: DataFrame, list_names: Collection[str]) -> DataFrame:
    return versions.withColumns(
        {name: json_elements(*JSON_LISTS[name]) for name in list_names}
    )


def _select_current_versions(run: Run, list_names: Collection[str]) -> DataFrame:
    candidates = _get_marked_current(run)
    if list_names:
        candidates = _with_parsed_lists(
            run.spread("service_referrals", candidates, "referral_id"), list_names
        )
    return get_latest_rows(candidates, ["referral_id"], ["version_id"])


@shared
def parsed_referrals(run: Run) -> DataFrame:
    """Return current referrals with all JSON lists parsed and the large text columns dropped."""
    current = run.latest("service_referrals", _get_marked_current(run), "referral_id")
    return _with_parsed_lists(current, JSON_LISTS).drop(
        "child_details", "parent_details", "safety_issues", "notes"
    )


def get_current_referrals(run: Run, *list_names: str) -> DataFrame:
    """Return the current version of each referral, with at least the requested `JSON_LISTS` parsed."""
    return (
        parsed_referrals(run)
        if run.shares(parsed_referrals)
        else _select_current_versions(run, list_names)
    )


def get_ingested_referrals(run: Run, *list_names: str) -> DataFrame:
    """Return current ingested referrals, regardless of the owning organization."""
    return get_current_referrals(run, *list_names).filter(INGESTED)


def get_live_referrals(run: Run, *list_names: str) -> DataFrame:
    """Return the current version of each live referral."""
    return filter_by_contracted_org(run, get_ingested_referrals(run, *list_names))


def get_live_families(run: Run, *list_names: str) -> DataFrame:
    """Return live referrals with `children`, `parents` and the combined `people` array."""
    return get_live_referrals(run, "children", "parents", *list_names).withColumn(
        "people", listed_people()
    )


def get_ingested_versions(run: Run) -> DataFrame:
    """Return all ingested versions with a referral ID, including superseded and deleted ones."""
    return run.sources["service_referrals"].filter(
        f"{INGESTED} AND referral_id IS NOT NULL"
    )


def join_referrals(
    run: Run, table: str, df: DataFrame, referrals: DataFrame
) -> DataFrame:
    """Inner join a source table's rows to `referrals`, handling skew from catch-all referrals."""
    return run.join(table, df, run.lookup(referrals, "service_referrals"))
