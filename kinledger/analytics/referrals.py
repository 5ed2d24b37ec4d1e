"""Referral lifecycle metrics: attribute history, the request-to-visit funnel and provider caseloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kinledger.functions.temporal import micros_between
from kinledger.operators.intervals import count_open_per_day
from kinledger.operators.quantiles import exact_quantile
from kinledger.operators.windows import (
    following,
    group_sum,
    previous,
    running_sum,
    with_windows,
)
from kinledger.plans.run import Run
from kinledger.records.codes import ACCEPTED, REJECTED, SCHEDULED
from kinledger.records.referrals import REGION_OR_UNKNOWN, get_live_referrals
from kinledger.records.reports import APPROVED, ATTENDED, get_current_reports
from kinledger.reporting.timeline import with_resolution

TRACKED_ATTRIBUTES = ("org_id", "supervision_level", "referral_state", "is_deleted")
_MICROS_PER_MINUTE = 60_000_000


def referral_attribute_history(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Build an SCD Type 2 history of each referral, starting a new period whenever a tracked attribute changes."""
    run = Run(spark, source_dir, **options)
    hot_keys = run.heavy_keys("service_referrals")
    versions = (
        run.sources["service_referrals"]
        .filter("referral_id IS NOT NULL")
        .selectExpr(
            "*",
            "deleted_at IS NOT NULL AS is_deleted",
            "version_created_at AS valid_from",
        )
    )
    tracked_expr = f"struct({', '.join(TRACKED_ATTRIBUTES)})"
    versions_with_previous = with_windows(
        versions,
        hot_keys,
        ["version_id"],
        before=previous(tracked_expr),
        place=running_sum("1"),
        versions=group_sum("1"),
    )
    period_starts = versions_with_previous.filter(
        f"NOT before <=> {tracked_expr}"
    ).select(
        "referral_id",
        "version_id",
        "valid_from",
        "place",
        "versions",
        *TRACKED_ATTRIBUTES,
    )
    periods = with_windows(
        run.stage_for(hot_keys, period_starts),
        hot_keys,
        ["version_id"],
        period_number=running_sum("1"),
        successor=following("struct(valid_from, place)"),
    )
    return periods.selectExpr(
        "referral_id",
        "int(period_number) AS period_number",
        *TRACKED_ATTRIBUTES,
        "version_id AS first_version_id",
        "coalesce(successor.place, versions + 1) - place AS version_count",
        "valid_from",
        "successor.valid_from AS valid_to",
        "successor IS NULL AS is_latest",
    )


def _get_referral_progress(run: Run) -> DataFrame:
    """Return the funnel stages that each live referral reached.

    Progress is derived from approved visits and from non-deleted timeline stages of any organization.
    """
    stage_flags = (
        run.sources["timeline_stages"]
        .filter(
            f"deleted_at IS NULL AND stage_type IN ({ACCEPTED}, {REJECTED}, {SCHEDULED})"
        )
        .groupBy("referral_id")
        .agg(
            expr(f"bool_or(stage_type = {REJECTED}) AS was_rejected"),
            expr(f"bool_or(stage_type = {ACCEPTED}) AS was_accepted"),
            expr(f"bool_or(stage_type = {SCHEDULED}) AS was_scheduled"),
            expr(
                f"min(stage_ts) FILTER (WHERE stage_type = {ACCEPTED}) AS accepted_at"
            ),
        )
    )
    visited_ids = (
        get_current_reports(run)
        .filter(f"{APPROVED} AND {ATTENDED}")
        .select("referral_id")
        .distinct()
    )
    return (
        get_live_referrals(run)
        .filter("created_at IS NOT NULL")
        .join(stage_flags, "referral_id", "left")
        .join(visited_ids.withColumn("was_visited", lit(True)), "referral_id", "left")
        .select(
            expr("trunc(date(created_at), 'quarter') AS quarter_start"),
            expr(REGION_OR_UNKNOWN),
            *"was_rejected was_accepted was_scheduled was_visited".split(),
            micros_between(col("created_at"), col("accepted_at")).alias("wait"),
        )
    )


def referral_funnel(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count live referrals by quarter and region: rejections and the accepted, scheduled and visited funnel stages."""
    run = Run(spark, source_dir, **options)
    cohort_cols = ["quarter_start", "region_code"]
    progress = run.stage(_get_referral_progress(run))
    counts = progress.groupBy(*cohort_cols).agg(
        expr("count(*) AS referrals"),
        expr("count_if(was_rejected) AS rejected"),
        expr("count_if(was_accepted) AS accepted"),
        expr("count_if(was_accepted AND was_scheduled) AS scheduled"),
        expr("count_if(was_accepted AND was_scheduled AND was_visited) AS visited"),
    )
    medians = exact_quantile(
        progress, cohort_cols, "wait", 0.5, bucket_width=_MICROS_PER_MINUTE
    )
    median_hours = medians.selectExpr(
        *cohort_cols, f"quantile / {60 * _MICROS_PER_MINUTE} AS median_accept_hours"
    )
    return counts.join(median_hours, cohort_cols, "left")


def open_caseload_daily(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Count open live referrals per organization and day, including future days and omitting days with none."""
    run = Run(spark, source_dir, **options)
    intervals = (
        with_resolution(run, get_live_referrals(run))
        .withColumn("opened_date", expr("coalesce(start_date, date(created_at))"))
        .filter("opened_date <= resolved_date")
    )
    daily_counts = count_open_per_day(
        intervals, ["org_id"], "opened_date", "resolved_date"
    )
    return daily_counts.withColumnRenamed("open_count", "open_referrals")
