"""Detect duplicate visit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    sha2,
    sort_array,
    to_json,
    unhex,
    xxhash64,
)

from kinledger.operators.windows import group_min, group_sum, with_windows
from kinledger.plans.run import Run
from kinledger.records.reports import (
    APPROVED,
    get_current_reports,
    distinct_attendees,
    with_attendees,
)


def find_duplicate_reports(run: Run) -> DataFrame:
    """Return duplicate current reports, each with the id of the one to keep: the first approved, else the first filed.

    Reports are duplicates if they share a referral, date, start time, type and attendee set. Attendee sets are compared
    by SHA-256 digest, and each report is compared with its group's aggregates, avoiding pairwise comparisons.
    """
    attendee_hash = unhex(sha2(to_json(sort_array(distinct_attendees())), 256))
    slot_keys = ["referral_id", "visit_date", "start_time"]
    reports_df = get_current_reports(run, with_attendees).dropna(subset=slot_keys)
    if run.is_sharing:
        # Prefilter to potential duplicates: staged reports are cheap to read twice, and nearly all have a unique slot.
        _, reports_df = run.sole_and_rivals(
            "visit_reports", reports_df.withColumn("slot", xxhash64(*slot_keys)), "slot"
        )
    reports_df = reports_df.withColumns(
        {"attendee_set": attendee_hash, "is_approved": expr(APPROVED)}
    )
    reports_df = reports_df.select(
        "report_id", *slot_keys, "report_type", "attendee_set", "is_approved"
    )
    heavy_keys = run.heavy_keys("visit_reports")
    windowed_df = with_windows(
        run.stage_for(heavy_keys, reports_df),
        heavy_keys,
        ["report_id"],
        ["visit_date", "start_time", "report_type", "attendee_set"],
        first_approved=group_min("IF(is_approved, report_id, NULL)"),
        first_filed=group_min("report_id"),
        group_size=group_sum("1"),
    )
    resolved_df = windowed_df.withColumn(
        "kept_report_id", coalesce("first_approved", "first_filed")
    )
    duplicates_df = resolved_df.filter("report_id <> kept_report_id")
    return duplicates_df.select(
        "report_id", "referral_id", "kept_report_id", "group_size"
    )


def duplicate_visit_reports(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return reports that duplicate another report's visit under a different id, with the id of the report to keep."""
    return find_duplicate_reports(Run(spark, source_dir, **options))
