"""Compliance checks for visits that did not take place as ordered."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, datediff, expr, floor, least

from kinledger.operators.asof import as_of_join
from kinledger.operators.intervals import count_overlaps
from kinledger.operators.latest import get_latest_rows
from kinledger.operators.skew import salted_join
from kinledger.operators.windows import group_sum, running_sum, with_windows
from kinledger.plans.run import Run
from kinledger.records.referrals import get_live_referrals
from kinledger.records.reports import (
    ATTENDED,
    MISSED,
    get_current_reports,
    get_live_reports,
    with_times,
)
from kinledger.records.staff import get_distinct_assignments
from kinledger.reporting.timeline import with_resolution

# Minimum number of consecutive missed visits that counts as a streak.
MIN_STREAK_LENGTH = 3


def visit_frequency_shortfall(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute each live referral's shortfall against its ordered weekly visit frequency.

    Covers full weeks from the start date to the resolution date or yesterday, whichever is earlier. Extra visits in
    one week do not offset a shortfall in another. Weeks without visits are counted by subtraction instead of being
    generated as rows. Reports are pre-aggregated by day before the join to limit skew from high-volume referrals.
    """
    run = Run(spark, source_dir, **options)
    end_date = least("resolved_date", date_sub(run.now, 1))
    visit_orders = (
        with_resolution(run, get_live_referrals(run))
        .withColumn("week_count", floor((datediff(end_date, "start_date") + 1) / 7))
        .filter("visit_frequency >= 1 AND week_count >= 1")
        .select("referral_id", "start_date", "visit_frequency", "week_count")
    )
    daily_visits = (
        get_current_reports(run)
        .filter(ATTENDED)
        .groupBy(expr("referral_id AS visited"), "visit_date")
        .count()
    )
    join_condition = "visited = referral_id AND datediff(visit_date, start_date) BETWEEN 0 AND 7 * week_count - 1"
    weekly_visits = (
        visit_orders.join(daily_visits, expr(join_condition), "left")
        .groupBy(
            "referral_id",
            "week_count",
            "visit_frequency",
            expr("datediff(visit_date, start_date) div 7"),
        )
        .agg(expr("coalesce(sum(count), 0) AS visits"))
    )
    totals = weekly_visits.groupBy("referral_id", "week_count", "visit_frequency").agg(
        expr("count_if(visits >= visit_frequency) AS weeks_met"),
        expr("week_count - count_if(visits > 0) AS empty_weeks"),
        expr(
            "week_count * visit_frequency - sum(least(visits, visit_frequency)) AS visits_owed"
        ),
    )
    return totals.drop("visit_frequency")


def visit_terms_as_of(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Join each current report to the referral version in effect at the end of the visit day.

    `level_differs` flags visits whose type differs from the ordered supervision level.
    """
    run = Run(spark, source_dir, **options)
    versions = run.sources["service_referrals"].filter("deleted_at IS NULL")
    dated_versions = versions.withColumn("visit_date", expr("date(version_created_at)"))
    terms = get_latest_rows(
        dated_versions,
        ["referral_id", "visit_date"],
        ["version_created_at", "version_id"],
    ).selectExpr(
        "referral_id",
        "visit_date",
        "version_id AS referral_version_id",
        "org_id",
        "supervision_level AS ordered_level",
    )
    hot_keys = run.heavy_keys("visit_reports")
    reports = get_current_reports(run).select(
        "report_id", "referral_id", "visit_type", "visit_date"
    )
    joined = as_of_join(
        run.stage_for(hot_keys, reports), terms, hot_keys, "visit_date", "report_id"
    )
    return joined.selectExpr(
        "* EXCEPT (visit_date)", "ordered_level <> visit_type AS level_differs"
    )


def missed_visit_streaks(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find streaks of three or more consecutive missed visits on live referrals.

    A streak is open if no attended visit follows it. Uses gaps-and-islands grouping: missed visits in the same streak
    share the same running count of attended visits.
    """
    run = Run(spark, source_dir, **options)
    hot_keys = run.heavy_keys("visit_reports")
    visits = (
        get_live_reports(run)
        .filter(f"({ATTENDED} OR {MISSED}) AND visit_date IS NOT NULL")
        .selectExpr(
            "referral_id", "report_id", "visit_date", f"int({ATTENDED}) AS attended"
        )
    )
    visits_with_counts = with_windows(
        run.stage_for(hot_keys, visits),
        hot_keys,
        ["visit_date", "report_id"],
        attended_so_far=running_sum("attended"),
        attended_in_all=group_sum("attended"),
    )
    streaks = (
        visits_with_counts.filter("attended = 0")
        .groupBy("referral_id", "attended_so_far")
        .agg(
            expr("min_by(report_id, struct(visit_date, report_id)) AS first_report_id"),
            expr("min(visit_date) AS first_date"),
            expr("max(visit_date) AS last_date"),
            expr("count(*) AS missed_count"),
            expr("attended_so_far = max(attended_in_all) AS is_open"),
        )
    )
    return streaks.filter(f"missed_count >= {MIN_STREAK_LENGTH}").drop(
        "attended_so_far"
    )


def supervisor_double_bookings(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Find attended visits that overlap others assigned to the same user, and count the overlaps.

    Back-to-back visits do not count as overlapping.
    """
    run = Run(spark, source_dir, **options)
    attended = get_current_reports(run, with_times).filter(ATTENDED)
    visits = attended.filter("visit_date IS NOT NULL AND start_second < end_second")
    hot_version_keys = replace(
        run.heavy_keys("user_assignments", "report_version_id"), column="version_id"
    )
    booking_cols = ["user_id", "report_id", "visit_date", "start_second", "end_second"]
    bookings = salted_join(
        get_distinct_assignments(run), visits, hot_version_keys, "user_id"
    ).select(booking_cols)
    hot_user_keys = run.heavy_keys("user_assignments", "user_id")
    overlaps = count_overlaps(
        run.stage_for(hot_user_keys, bookings),
        hot_user_keys,
        ["visit_date"],
        "start_second",
        "end_second",
        "report_id",
    )
    return overlaps.filter("overlap_count > 0").select(
        "user_id", "report_id", "visit_date", "overlap_count"
    )
