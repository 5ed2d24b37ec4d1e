"""Attribute each visit to the provider that owned the referral when the report was created.

An organization's *tenure* starts with its first version of the referral. It ends one millisecond before the next tenure
starts, or at the current time if there is none. Both bounds are inclusive.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    sort_array,
    struct,
    when,
)

from kinledger.curated.scope import filter_by_contracted_org, get_referral_ownership
from kinledger.functions.arrays import search_sorted
from kinledger.plans.run import Run
from kinledger.records.codes import ACCEPTED, HANDED_OFF, SCHEDULED
from kinledger.records.referrals import get_live_referrals
from kinledger.records.reports import get_reports_for_referrals
from kinledger.reporting.timeline import action_log

PROVIDER_MILESTONES = ("received_at", "accepted_at", "scheduled_date")


def with_tenures(
    run: Run, referrals: DataFrame, with_milestones: bool = False
) -> DataFrame:
    """Add a `tenures` array of the contracted organizations that owned each referral, sorted by start time.

    The array has at most one element per organization, regardless of the number of referral versions.
    """
    starts = (
        filter_by_contracted_org(
            run, get_referral_ownership(run).filter("held_from IS NOT NULL")
        )
        .groupBy("referral_id", "org_id")
        .agg(expr("min(held_from) AS held_from"))
    )
    fields = ["held_from", "org_id"]
    if with_milestones:
        starts = starts.join(
            _get_latest_milestones(run), ["referral_id", "org_id"], "left"
        )
        fields += PROVIDER_MILESTONES
    tenures = starts.groupBy("referral_id").agg(
        sort_array(collect_list(struct(*fields))).alias("tenures")
    )
    return referrals.join(tenures, "referral_id", "left")


def _get_latest_milestones(run: Run) -> DataFrame:
    events = action_log(run).filter(
        f"event_code IN ({HANDED_OFF}, {ACCEPTED}, {SCHEDULED})"
    )
    return events.groupBy("referral_id", "org_id").agg(
        expr(f"max(action_at) FILTER (WHERE event_code = {HANDED_OFF}) AS received_at"),
        expr(f"max(action_at) FILTER (WHERE event_code = {ACCEPTED}) AS accepted_at"),
        expr(
            f"max(event_date) FILTER (WHERE event_code = {SCHEDULED}) AS scheduled_date"
        ),
    )


def with_holder(run: Run, df: DataFrame) -> DataFrame:
    """Add the `tenure` that contains a row's `created_at`, with its `provider_id`, `held_from` and `held_until`.

    Uses a binary search on `tenures` to avoid a range join, which would pair each row with all of its tenures.
    """
    tenure_index = search_sorted("tenures", "created_at", "held_from")
    sliced = df.withColumn("tenures", F.slice("tenures", tenure_index + 1, 2))
    end = coalesce(expr("get(tenures, 1).held_from - INTERVAL '0.001' SECOND"), run.now)
    in_range = col("created_at").between(expr("get(tenures, 0).held_from"), end)
    attributed = sliced.withColumns(
        {"tenure": when(in_range, get("tenures", 0)), "held_until": when(in_range, end)}
    )
    return attributed.selectExpr(
        "* EXCEPT (tenures)", "tenure.org_id AS provider_id", "tenure.held_from"
    )


def get_attributed_reports(run: Run, with_milestones: bool = False) -> DataFrame:
    """Return live reports with the provider each is attributed to."""
    referrals = with_tenures(
        run, get_live_referrals(run).select("referral_id"), with_milestones
    )
    return with_holder(run, get_reports_for_referrals(run, referrals))


def milestones_before_visit() -> dict[str, Column]:
    """Return the provider's latest milestones, each set to null if it is later than 00:00 on the visit date."""
    visit_day_start = "CAST(visit_date AS timestamp_ntz)"
    return {
        name: expr(
            f"IF(CAST(tenure.{name} AS timestamp_ntz) <= {visit_day_start}, tenure.{name}, NULL)"
        )
        for name in PROVIDER_MILESTONES
    }


def visit_provider_attribution(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the organization that owned the referral when each live report was created, with its tenure bounds."""
    reports = get_attributed_reports(Run(spark, source_dir, **options))
    return reports.select(
        "report_id", "referral_id", "provider_id", "held_from", "held_until"
    )


def visit_provider_milestones(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return when each live report's provider received, accepted and scheduled the referral, if before the visit."""
    reports = get_attributed_reports(
        Run(spark, source_dir, **options), with_milestones=True
    )
    return reports.withColumns(milestones_before_visit()).select(
        "report_id", "provider_id", *PROVIDER_MILESTONES
    )
