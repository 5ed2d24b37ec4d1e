"""Provider metrics: service volume and reporting timeliness."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, expr, percentile_approx, rank, trunc

from kinledger.functions.temporal import hours_between
from kinledger.plans.run import Run
from kinledger.records.referrals import REGION_OR_UNKNOWN
from kinledger.records.reports import (
    APPROVED,
    ATTENDED,
    MISSED,
    VISIT_SECONDS,
    get_live_reports,
    with_times,
    with_travel,
)
from kinledger.reporting.attribution import get_attributed_reports

# A report is late if it is created more than this many days after the visit.
REPORT_DUE_DAYS = 5
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def provider_scorecard(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count visits, no-shows, virtual visits and late reports per responsible provider and month.

    Providers are ranked by attended visits within each month.
    """
    monthly_counts = (
        get_attributed_reports(Run(spark, source_dir, **options))
        .filter("provider_id IS NOT NULL AND visit_date IS NOT NULL")
        .groupBy("provider_id", trunc("visit_date", "month").alias("visit_month"))
        .agg(
            expr("count(*) AS reports"),
            expr("count(DISTINCT referral_id) AS referrals"),
            expr(f"count_if({ATTENDED}) AS attended"),
            expr(f"count_if({MISSED}) AS missed"),
            expr(f"count_if({ATTENDED} AND is_virtual) AS virtual_visits"),
            expr(
                f"count_if(datediff(date(created_at), visit_date) > {REPORT_DUE_DAYS}) AS late_reports"
            ),
        )
    )
    rank_window = Window.partitionBy("visit_month").orderBy(desc("attended"))
    return monthly_counts.withColumns(
        {
            "missed_rate": expr("try_divide(missed, attended + missed)"),
            "volume_rank": rank().over(rank_window),
        }
    )


def service_hours_rollup(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Roll up hours and miles of approved, attended live visits by region, provider and month.

    `depth` 0 is the grand total. Visits are pre-aggregated by referral and month, so the rollup's 4x row expansion
    applies only to the aggregated rows.
    """
    referral_totals = (
        get_live_reports(
            Run(spark, source_dir, **options),
            ["org_id", REGION_OR_UNKNOWN],
            with_times,
            with_travel,
        )
        .filter(f"{APPROVED} AND {ATTENDED} AND visit_date IS NOT NULL")
        .groupBy(
            "region_code",
            "org_id",
            "referral_id",
            trunc("visit_date", "month").alias("visit_month"),
        )
        .agg(
            expr("count(*) AS visits"),
            expr(f"sum({VISIT_SECONDS}) AS seconds"),
            expr("sum(travel_miles) AS miles"),
        )
    )
    totals = referral_totals.rollup("region_code", "org_id", "visit_month").agg(
        expr("3 - bit_count(grouping_id()) AS depth"),
        expr("sum(visits) AS visits"),
        expr("count(DISTINCT referral_id) AS referrals"),
        expr("coalesce(sum(seconds), 0) / 3600 AS visit_hours"),
        expr("coalesce(sum(miles), 0) AS miles"),
    )
    return totals.selectExpr("depth", "* EXCEPT (depth)")


def approx_approval_delay(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from submission to approval of live reports, by provider."""
    delay = hours_between(col("submitted_at"), col("approved_at"))
    return (
        get_live_reports(Run(spark, source_dir, **options), ["org_id"])
        .filter(f"{APPROVED} AND submitted_at <= approved_at")
        .groupBy("org_id")
        .agg(
            count("*").alias("report_count"),
            percentile_approx(delay, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
        .selectExpr(
            "org_id",
            "report_count",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )
