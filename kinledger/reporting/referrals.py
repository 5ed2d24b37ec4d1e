"""Referral datasets at two grains: per referral, and per referral and assigned organization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, trim

from kinledger.curated.scope import summarize_referral_histories
from kinledger.functions.parsing import decimal_number, digits_as_number, whole_number
from kinledger.functions.text import business_key, display_name, flag
from kinledger.operators.latest import get_latest_rows_with_ties
from kinledger.operators.skew import HeavyKeys, salted_join
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import with_codes
from kinledger.records.organizations import (
    came_through_emergent_desk,
    with_provider_and_desk,
)
from kinledger.records.referrals import (
    JSON_LISTS,
    TRANSPORT_PROVIDED,
    get_ingested_referrals,
    get_ingested_versions,
)
from kinledger.records.reports import APPROVED, ATTENDED, get_current_reports
from kinledger.reporting.timeline import coordinators, handoffs, milestones

# Safety flags aggregated at the referral level.
FAMILY_FLAGS = (
    "anger_outbursts",
    "inappropriate_conversation",
    "restraining_order",
    "domestic_violence",
)

CODED_COLUMNS = """
    case_id region_name office_code worker_name reason_code supervision_code referral_type_code transportation_code
    transport_required visit_hours
""".split()
REFERRAL_COLUMNS = """
    referral_id org_id routing_org_id visit_plan_id region_code office worker_id referral_reason created_at start_date
    end_date intake_date intake_hours supervision_level visit_frequency service_type transportation_type
    case_id region_name office_code worker_name reason_code supervision_code referral_type_code transportation_code
    transport_required visit_hours
    provider_name routing_org_name provider_number finance_number is_emergent coordinator_id coordinator_name
    provider_received_at decision_code decision decision_at is_accepted schedule_attempts first_confirmed_date
    last_confirmed_date first_scheduled_date provider_resolved_date closed_date
    child_count parent_count anger_outbursts inappropriate_conversation restraining_order domestic_violence
    report_count attended_count first_visit_date
""".split()
HOLDER_COLUMNS = """
    referral_provider_key referral_id org_id routing_org_id visit_plan_id created_at start_date end_date
    provider_name routing_org_name provider_number finance_number coordinator_id coordinator_name
    provider_received_at decision_code decision decision_at
""".split()


def with_coded_attributes(run: Run, referrals: DataFrame) -> DataFrame:
    """Add the `CODED_COLUMNS` by converting free-text fields to numbers, display names and reporting codes.

    The agency defines no supervision code for 'Supervised'. Two referral reasons are matched by substring because
    their wording has varied.
    """
    coded_referrals = with_codes(
        run,
        referrals,
        reason_code=("referral_reason", "referral_reason"),
        transportation_code=("transportation_type", "transportation_type"),
    )
    return coded_referrals.withColumns(
        {
            "case_id": whole_number(trim("case_number")),
            "visit_hours": decimal_number(trim("hours_per_visit")),
            "region_name": F.expr("'Region ' || region_code"),
            "office_code": digits_as_number("office"),
            "worker_name": display_name("worker_last_name", ", ", "worker_first_name"),
            "reason_code": F.expr(
                """CASE WHEN contains(referral_reason, 'Re-referral - Parent') THEN 2
                        WHEN contains(referral_reason, 'Emergent 72') THEN 6
                        ELSE reason_code END"""
            ),
            "supervision_code": F.expr(
                "CASE supervision_level WHEN 'Unsupervised' THEN 1 WHEN 'Monitored' THEN 2 END"
            ),
            "referral_type_code": F.expr(
                "CASE service_type WHEN 'Parent / Child' THEN 1 WHEN 'Sibling' THEN 2 END"
            ),
            "transport_required": flag(TRANSPORT_PROVIDED),
        }
    )


def family_summary_columns() -> dict[str, Column]:
    """Build columns for distinct child and parent counts and safety flags (1 or null), without exploding the arrays.

    All columns are null unless the referral has children, parents and safety entries.
    """
    summary_exprs = {
        "child_count": "bigint(size(array_distinct(array_compact(children.person_id))))",
        "parent_count": "bigint(size(array_distinct(array_compact(parents.person_id))))",
        **{
            name: f"IF(array_contains(safety.{name}, 'true'), 1, NULL)"
            for name in FAMILY_FLAGS
        },
    }
    non_empty_condition = "least(size(children), size(parents), size(safety)) > 0"
    return {
        name: F.expr(f"IF({non_empty_condition}, {expr}, NULL)")
        for name, expr in summary_exprs.items()
    }


def count_visits_per_referral(run: Run) -> DataFrame:
    """Aggregate approved reports by referral id, including ids with no matching referral.

    Returns the report count, the attended count (null if none) and the first attended visit date.
    """
    approved_reports = get_current_reports(run).filter(
        f"{APPROVED} AND referral_id IS NOT NULL"
    )
    return approved_reports.groupBy("referral_id").agg(
        F.expr("count(*) AS report_count"),
        F.expr(f"sum(1) FILTER (WHERE {ATTENDED}) AS attended_count"),
        F.expr(f"min(visit_date) FILTER (WHERE {ATTENDED}) AS first_visit_date"),
    )


def _with_routing(run: Run, versions: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Add provider and routing desk names and the provider's milestones and handoff, with one row per desk coordinator.

    The outer joins come last so Spark can prune them when a downstream query uses none of their columns.
    """
    enriched_versions = with_provider_and_desk(run, versions)
    for events in (milestones(run), handoffs(run)):
        enriched_versions = salted_join(
            enriched_versions,
            events,
            heavy_keys,
            "version_id",
            "left",
            also_on=["org_id"],
        )
    timeline_heavy_keys = run.heavy_keys("timeline_stages")
    desk_coordinators = run.stage_for(
        timeline_heavy_keys, coordinators(run)
    ).withColumnRenamed("org_id", "routing_org_id")
    # The number of ties is unbounded, so referral skew in the timeline can carry over to the coordinator rows.
    if timeline_heavy_keys and (
        coordinator_heavy_keys := run.heavy_keys_in(desk_coordinators, "referral_id")
    ):
        return salted_join(
            desk_coordinators,
            enriched_versions,
            coordinator_heavy_keys,
            "stage_id",
            "right",
            also_on=["routing_org_id"],
        )
    return salted_join(
        enriched_versions,
        desk_coordinators,
        heavy_keys,
        "version_id",
        "left",
        also_on=["routing_org_id"],
    )


@dataset("visitation_referral", reused=True)
def referral_details(run: Run) -> DataFrame:
    """Return ingested, in-scope referrals that have no deleted version, with one row per tied coordinator."""
    eligible_referrals = summarize_referral_histories(run).filter(
        "ever_contracted AND NOT ever_deleted"
    )
    referrals = (
        get_ingested_referrals(run, *JSON_LISTS)
        .withColumns(family_summary_columns())
        .join(eligible_referrals, "referral_id", "left_semi")
        .join(count_visits_per_referral(run), "referral_id", "left")
    )
    # There is one row per referral here, so the join key is not skewed.
    enriched_referrals = _with_routing(run, referrals, HeavyKeys("referral_id"))
    derived_columns = {
        "is_emergent": flag(came_through_emergent_desk()),
        "is_accepted": flag("decision_code = 1"),
        "closed_date": least("provider_resolved_date", "end_date"),
    }
    return (
        with_coded_attributes(run, enriched_referrals)
        .withColumns(derived_columns)
        .selectExpr(*REFERRAL_COLUMNS)
    )


@dataset("visitation_referral_provider")
def referral_holders(run: Run) -> DataFrame:
    """Return the last updated version per in-scope referral and organization.

    Ties are kept, and each version has one row per tied coordinator.
    """
    heavy_keys = run.heavy_keys("service_referrals")
    eligible_ids = (
        summarize_referral_histories(run)
        .filter("ever_contracted AND NOT ingested_deleted")
        .select("referral_id")
    )
    latest_versions = get_latest_rows_with_ties(
        get_ingested_versions(run), heavy_keys, ["org_id"], "updated_at", "version_id"
    )
    enriched_versions = _with_routing(
        run,
        run.join("service_referrals", latest_versions, eligible_ids, "left_semi"),
        heavy_keys,
    )
    return enriched_versions.withColumn(
        "referral_provider_key", business_key("referral_id", "org_id")
    ).selectExpr(*HOLDER_COLUMNS)


def referral_coded_attributes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each ingested referral's free-text fields as numbers, display names and reporting codes."""
    run = Run(spark, source_dir, **options)
    return with_coded_attributes(run, get_ingested_referrals(run)).select(
        "referral_id", *CODED_COLUMNS
    )


def referral_family_summary(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Summarize children, parents and safety concerns for each ingested referral that has all three."""
    summary_columns = family_summary_columns()
    referrals = get_ingested_referrals(
        Run(spark, source_dir, **options), *JSON_LISTS
    ).withColumns(summary_columns)
    return referrals.filter("child_count IS NOT NULL").select(
        "referral_id", *summary_columns
    )


def referral_visit_counts(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return approved and attended visit report counts and the first visit date for each referral."""
    return count_visits_per_referral(Run(spark, source_dir, **options))


def visitation_referral(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the main referral dataset: provider, routing, decision, milestones, family, safety and visit counts."""
    return Run(spark, source_dir, **options).publish(referral_details)


def visitation_referral_provider(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish every organization a referral was assigned to, with the time received and the decision."""
    return Run(spark, source_dir, **options).publish(referral_holders)
