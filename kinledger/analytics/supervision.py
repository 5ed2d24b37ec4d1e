"""Supervision metrics: time spent under full supervision and safety incident rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, product

from kinledger.plans.run import Run
from kinledger.records.referrals import (
    REGION_OR_UNKNOWN,
    SAFETY_FLAGS,
    get_live_referrals,
)
from kinledger.records.reports import APPROVED, ATTENDED, get_current_reports
from kinledger.reporting.participants import get_referral_safety_flags

FULL_SUPERVISION = "visit_type = 'Supervised'"
LIGHTER_SUPERVISION = "visit_type IN ('Monitored', 'Unsupervised')"


def supervision_step_down(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Estimate the share of families still fully supervised by region and days since first visit (Kaplan-Meier).

    A live referral that began with a supervised visit counts as `eased` at its first monitored or unsupervised visit.
    If there is none, it is `censored` at its last visit and counts as `at_risk` until then. Reports are aggregated to
    one row per referral before any join, and each region's window partition has only one row per duration.
    """
    run = Run(spark, source_dir, **options)
    visits = get_current_reports(run).filter(
        f"{APPROVED} AND {ATTENDED} AND visit_date IS NOT NULL"
    )
    supervision_periods = visits.groupBy("referral_id").agg(
        expr(
            f"min(struct(visit_date, report_id)) FILTER (WHERE {FULL_SUPERVISION}) AS first_full"
        ),
        expr(
            f"min(struct(visit_date, report_id)) FILTER (WHERE {LIGHTER_SUPERVISION}) AS first_lighter"
        ),
        expr(f"max(visit_date) FILTER (WHERE {FULL_SUPERVISION}) AS last_full_date"),
    )
    duration = "datediff(coalesce(first_lighter.visit_date, last_full_date), first_full.visit_date) AS duration_days"
    outcome_counts = (
        supervision_periods.filter(
            "first_full IS NOT NULL AND (first_lighter < first_full) IS NOT TRUE"
        )
        .join(
            get_live_referrals(run).selectExpr("referral_id", REGION_OR_UNKNOWN),
            "referral_id",
        )
        .groupBy("region_code", expr(duration))
        .agg(
            expr("count(first_lighter) AS eased"),
            expr("count_if(first_lighter IS NULL) AS censored"),
        )
    )
    region_window = Window.partitionBy("region_code")
    at_risk = F.sum(expr("eased + censored")).over(
        region_window.orderBy(desc("duration_days"))
    )
    risk_table = outcome_counts.select(
        "region_code", "duration_days", at_risk.alias("at_risk"), "eased", "censored"
    )
    survival = product(expr("1 - eased / at_risk")).over(
        region_window.orderBy("duration_days")
    )
    return risk_table.withColumn("still_supervised", survival)


def safety_incident_rates(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Compute incidents per 1,000 attended visits on live referrals by safety issue and supervision level.

    Referrals with and without each issue are reported separately. They are pre-aggregated by combination of safety
    flags, so only a few aggregated rows need to be unpivoted.
    """
    run = Run(spark, source_dir, **options)
    visits = get_current_reports(run).filter(f"{APPROVED} AND {ATTENDED}")
    incidents = run.sources["incident_reports"].filter("deleted_at IS NULL")
    referrals = get_referral_safety_flags(run).fillna("unknown", "supervision_level")
    for name, df in {"visits": visits, "incidents": incidents}.items():
        counts = df.groupBy("referral_id").agg(count("*").alias(name))
        referrals = referrals.join(counts, "referral_id", "left").fillna(0, name)

    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("referrals", "visits", "incidents", "referrals_with_incident")
    ]
    stack_args = ", ".join(f"'{name}', {name}" for name in SAFETY_FLAGS)
    return (
        referrals.selectExpr(
            "*", "1 AS referrals", "int(incidents > 0) AS referrals_with_incident"
        )
        .groupBy("supervision_level", *SAFETY_FLAGS)
        .agg(*sum_exprs)
        .selectExpr(
            "*", f"stack({len(SAFETY_FLAGS)}, {stack_args}) AS (issue, is_flagged)"
        )
        .groupBy("issue", "is_flagged", "supervision_level")
        .agg(*sum_exprs)
        .withColumn("incidents_per_1000", expr("try_divide(1000 * incidents, visits)"))
    )
