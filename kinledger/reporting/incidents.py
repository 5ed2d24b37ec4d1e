"""Incident datasets.

An incident is *reportable* if its referral is live and both its submitter and approver match staff records. It remains
reportable even if it is later soft-deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinledger.functions.temporal import full_years_between
from kinledger.functions.text import complete_name, display_name
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import get_code_list
from kinledger.records.incidents import get_incident_actions
from kinledger.records.organizations import provider_number
from kinledger.records.referrals import join_referrals, get_live_referrals
from kinledger.records.staff import full_name, join_staff

# Code for a child in the 'party_type' code list.
CHILD_PARTY = 1

INCIDENT_COLUMNS = """
    incident_id referral_id narrative reported_at incident_date office org_id provider_name provider_contact
    provider_phone provider_number worker_name case_number case_name notified_name notified_phone notified_email
    notified_by_means submitter_name approver_name approved_date
""".split()


def get_reportable_incidents(run: Run, referrals: DataFrame) -> DataFrame:
    """Return reportable incidents with `submitter_name`, `approver_name` and the columns of the live `referrals`."""
    incidents = run.sources["incident_reports"]
    for user_id_col, name_col in (
        ("submitted_by_id", "submitter_name"),
        ("approved_by_id", "approver_name"),
    ):
        source_key = ("incident_reports", user_id_col)
        incidents = join_staff(
            run,
            incidents,
            user_id_col,
            full_name(name_col),
            "incident_id",
            counted_in=source_key,
        )
    return join_referrals(run, "incident_reports", incidents, referrals)


@dataset("incident_report_detail")
def incident_details(run: Run) -> DataFrame:
    """Return one row per reportable incident, with case, provider and staff details."""
    referrals = get_live_referrals(run).select(
        "referral_id",
        "org_id",
        "office",
        "case_number",
        display_name("worker_first_name", " ", "worker_last_name").alias("worker_name"),
        display_name("case_first_name", " ", "case_last_name").alias("case_name"),
    )
    providers = (
        run.sources["organizations"]
        .select("org_id", "name", "contact_name", "phone", provider_number())
        .withColumnsRenamed(
            {
                "name": "provider_name",
                "contact_name": "provider_contact",
                "phone": "provider_phone",
            }
        )
    )
    derived_columns = {
        "reported_at": col("created_at"),
        "approved_date": expr("date(approved_at)"),
        "notified_name": display_name("notified_first_name", " ", "notified_last_name"),
    }
    incidents = get_reportable_incidents(run, referrals).join(
        run.lookup(providers, "organizations"), "org_id"
    )
    return incidents.withColumns(derived_columns).selectExpr(*INCIDENT_COLUMNS)


@dataset("incident_report_actions")
def incident_actions(run: Run) -> DataFrame:
    """Return the non-deleted actions for reportable incidents."""
    return get_incident_actions(
        run,
        get_reportable_incidents(run, get_live_referrals(run).select("referral_id")),
    )


@dataset("incident_report_participant")
def incident_participants(run: Run) -> DataFrame:
    """Return the participants in reportable incidents that have an incident date, with their age on that date.

    Children are matched to the referral's children by case-insensitive name, giving one row per matching person id.
    """
    referrals = get_live_referrals(run, "children").select("referral_id", "children")
    incidents = get_reportable_incidents(run, referrals).filter(
        "incident_date IS NOT NULL"
    )
    parties = run.join(
        "incident_parties",
        run.sources["incident_parties"],
        incidents.select("incident_id", "incident_date", "children"),
        on="incident_id",
    )
    matching_children_sql = f"""filter(children, c -> party_type = {CHILD_PARTY} AND c.person_id IS NOT NULL
        AND lower(c.first_name) = lower(first_name) AND lower(c.last_name) = lower(last_name))"""
    roles = get_code_list(
        run,
        "party_type",
        "code AS party_type",
        "IF(deleted_at IS NULL, name, NULL) AS role",
    )
    return parties.join(roles, "party_type", "left").select(
        "party_id",
        "incident_id",
        expr(
            f"explode_outer(array_distinct({matching_children_sql}.person_id)) AS person_id"
        ),
        complete_name("last_name", ", ", "first_name").alias("party_name"),
        "party_type",
        "role",
        "birth_date",
        full_years_between("birth_date", "incident_date").alias("age"),
    )


def incident_report_detail(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the incident dataset with referral, provider, notified staff, submitter and approver."""
    return Run(spark, source_dir, **options).publish(incident_details)


def incident_report_actions(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the actions taken in each reportable incident."""
    return Run(spark, source_dir, **options).publish(incident_actions)


def incident_report_participant(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the participants in each reportable incident with role and age, matching children by name."""
    return Run(spark, source_dir, **options).publish(incident_participants)
