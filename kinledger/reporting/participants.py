"""Referral participant and visit attendee datasets.

A referral's lists are array columns on a single row, so participants are paired, deduplicated and matched with array
functions. The only shuffle needed is for the join between reports and referrals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, when

from kinledger.functions.parsing import leading_date
from kinledger.functions.text import business_key, complete_name, display_name, flag
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import with_codes
from kinledger.records.referrals import SAFETY_FLAGS, get_live_families
from kinledger.records.reports import (
    distinct_attendees,
    get_reports_for_referrals,
    with_attendees,
)

# Fallback role codes for an attendee whose relationship is null or is not in the 'role' code list.
MISSING_ROLE = 15
UNLISTED_ROLE = 0

_FAMILY_ROLE_CODE = "CASE {} WHEN 'Child' THEN 1 WHEN 'Parent' THEN 2 END"

# People with a non-null id, with one entry per removal date recorded for that id on the referral. A parent with a
# removal date is a young parent in care and is classified as a child.
_PARTICIPANTS_SQL = """
    array_distinct(flatten(transform(
        filter(people, p -> p.person_id IS NOT NULL),
        p -> transform(
            IF(array_contains(children.person_id, p.person_id),
               filter(children, c -> c.person_id = p.person_id).removal_text,
               array(NULL)),
            removal -> named_struct(
                'person_id', p.person_id, 'role', IF(removal IS NULL, p.relationship, 'Child'),
                'first_name', p.first_name, 'last_name', p.last_name, 'removal_text', removal)))))
"""
# Deduplicated `people` entries. `in_role` is true if the person is a participant in their listed role.
_KNOWN_NAMES_SQL = """
    transform(array_distinct(people), p -> named_struct(
        'person_id', p.person_id, 'first_name', p.first_name, 'last_name', p.last_name, 'relationship', p.relationship,
        'in_role', exists(participants, q -> q.person_id = p.person_id AND q.role = p.relationship)))
"""


def _get_referral_participants(run: Run, *list_columns: str) -> DataFrame:
    return get_live_families(run, *list_columns).withColumn(
        "participants", expr(_PARTICIPANTS_SQL)
    )


def _safety_concern_sql(person_id_col: str, role_col: str) -> str:
    return f"get(filter(safety, s -> s.person_id = {person_id_col} AND s.role = {role_col}), 0)"


def get_referral_safety_flags(run: Run) -> DataFrame:
    """Return live referrals with a boolean column for each of the `SAFETY_FLAGS`, true if any participant has it."""
    concerns_sql = f"transform(participants, p -> {_safety_concern_sql('p.person_id', 'p.role')}) AS concerns"
    flag_exprs = (
        f"array_contains(concerns.{name}, 'true') IS TRUE AS {name}"
        for name in SAFETY_FLAGS
    )
    return (
        _get_referral_participants(run, "safety")
        .selectExpr("*", concerns_sql)
        .selectExpr("*", *flag_exprs)
    )


@dataset("visitation_referral_participant")
def referral_participants(run: Run) -> DataFrame:
    """Return children and parents on live referrals, with flags from the first safety entry for their id and role."""
    participants = (
        _get_referral_participants(run, "safety")
        .selectExpr(
            "referral_id", "safety", "safety_explanation", "inline(participants)"
        )
        .selectExpr(
            "*",
            f"{_FAMILY_ROLE_CODE.format('role')} AS role_code",
            f"{_safety_concern_sql('person_id', 'role')} AS concern",
        )
    )
    return participants.select(
        business_key("person_id", "referral_id", "role_code").alias("participant_key"),
        "referral_id",
        "person_id",
        display_name("first_name", " ", "last_name").alias("participant_name"),
        "role_code",
        "role",
        leading_date("removal_text").alias("removal_date"),
        *(flag(f"concern.{name} = 'true'").alias(name) for name in SAFETY_FLAGS),
        expr("IF(concern IS NULL, NULL, safety_explanation) AS safety_explanation"),
    )


@dataset("visit_report_participant")
def visit_participants(run: Run) -> DataFrame:
    """Return each live report's distinct attendees, one row per exact name and relationship match on the referral.

    Attendees without a person id are keyed by 'R' plus their position in the report, which is stable across runs.
    """
    referrals = _get_referral_participants(run).selectExpr(
        "referral_id", "service_type", f"{_KNOWN_NAMES_SQL} AS known"
    )
    match_condition = "k.relationship = relationship AND k.first_name = first_name AND k.last_name = last_name"
    attendees = (
        get_reports_for_referrals(run, referrals, with_attendees)
        .select("*", posexplode(distinct_attendees()).alias("place", "attendee"))
        .selectExpr("*", "attendee.*")
        .selectExpr(
            "*", f"explode_outer(filter(known, k -> {match_condition})) AS person"
        )
        .selectExpr(
            "*",
            "person.person_id",
            "IF(service_type = 'Sibling' AND relationship = 'Child', 'Sibling', relationship) AS role",
        )
    )
    coded_attendees = with_codes(run, attendees, role_code=("role", "role")).withColumn(
        "role_code",
        expr(f"coalesce(role_code, IF(role IS NULL, {MISSING_ROLE}, {UNLISTED_ROLE}))"),
    )
    participant_key = business_key(
        "person_id", "referral_id", expr(_FAMILY_ROLE_CODE.format("relationship"))
    )
    return coded_attendees.select(
        business_key(
            expr("coalesce(person_id, 'R' || (place + 1))"), "report_id", "role_code"
        ).alias("attendee_key"),
        "report_id",
        "referral_id",
        when(col("person.in_role"), participant_key).alias("participant_key"),
        "person_id",
        complete_name("person.last_name", ", ", "person.first_name").alias(
            "participant_name"
        ),
        "role",
        "role_code",
        flag("cancellation_type = 'No-show' AND caused_by = relationship").alias(
            "no_show"
        ),
    )


def visitation_referral_participant(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the children and parents on each live referral with role, removal date and safety flags."""
    return Run(spark, source_dir, **options).publish(referral_participants)


def visit_report_participant(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish each visit's attendees, matched by name to people on the referral, with role and no-show flag."""
    return Run(spark, source_dir, **options).publish(visit_participants)
