"""Metrics on the observations that supervisors record during visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinledger.operators.asof import as_of_join
from kinledger.plans.run import Run
from kinledger.records.referrals import join_referrals, get_live_referrals
from kinledger.records.reports import (
    ANSWER_CODES,
    parse_current_reports,
    with_all_answers,
    with_answers,
)

# An incident must be dated within this many days after the visit that flagged it.
INCIDENT_DUE_DAYS = 2


def observation_answer_rates(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Compute yearly answer counts and yes rates for all questions in current reports, including non-standard ones."""
    reports = parse_current_reports(
        Run(spark, source_dir, **options), with_all_answers
    ).filter("visit_date IS NOT NULL")
    answers = reports.selectExpr("year(visit_date) AS visit_year", "inline(answers)")
    answer_counts = answers.groupBy("question", "visit_year").agg(
        *(
            expr(f"count_if(answer = {code}) AS {label}_count")
            for label, code in ANSWER_CODES.items()
        ),
        expr("count_if(answer IS NULL) AS unanswered_count"),
    )
    return answer_counts.withColumn(
        "yes_rate", expr("try_divide(yes_count, yes_count + no_count)")
    )


def unreported_incidents(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Find live visits that flagged an unusual incident but have no incident report dated within the deadline."""
    run = Run(spark, source_dir, **options)
    hot_keys = run.heavy_keys("visit_reports")
    reports = parse_current_reports(
        run, lambda versions: with_answers(versions, ["unusual_incidents"])
    )
    flagged = join_referrals(
        run,
        "visit_reports",
        reports.filter(
            f"unusual_incidents = {ANSWER_CODES['yes']} AND visit_date IS NOT NULL"
        ),
        get_live_referrals(run).select("referral_id", "org_id"),
    ).select("report_id", "referral_id", "org_id", "visit_date")
    incident_dates = (
        run.sources["incident_reports"]
        .filter("deleted_at IS NULL")
        .selectExpr(
            "referral_id",
            "incident_date AS visit_date",
            "incident_date AS next_incident_date",
        )
        .distinct()
    )
    joined = as_of_join(
        run.stage_for(hot_keys, flagged),
        incident_dates,
        hot_keys,
        "visit_date",
        "report_id",
        forward=True,
    )
    return joined.filter(
        f"(datediff(next_incident_date, visit_date) <= {INCIDENT_DUE_DAYS}) IS NOT TRUE"
    )
