"""Explain why referrals are missing from the referral dataset or appear in it without milestones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kinledger.curated.scope import summarize_referral_histories
from kinledger.plans.run import Run
from kinledger.records.organizations import get_routing_attributes
from kinledger.records.referrals import INGESTED, get_current_referrals

# Rules that exclude a referral from the referral dataset. The first matching rule is reported.
EXCLUSION_RULES = {
    "never_contracted": "NOT ever_contracted",
    "no_current_version": "version_id IS NULL",
    "not_ingested": f"({INGESTED}) IS NOT TRUE",
    "deleted_version": "ever_deleted",
    "unknown_holder": "holder_is_known IS NULL",
    "unknown_desk": "desk_is_known IS NULL",
}


def referral_exclusion_reasons(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each source referral id missing from the referral dataset, with the rule that excludes it."""
    run = Run(spark, source_dir, **options)
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in EXCLUSION_RULES.items()
    )
    return (
        summarize_referral_histories(run)
        .join(get_current_referrals(run), "referral_id", "left")
        .join(
            get_routing_attributes(run, "org_id", "true AS holder_is_known"),
            "org_id",
            "left",
        )
        .join(
            get_routing_attributes(
                run, "org_id AS routing_org_id", "true AS desk_is_known"
            ),
            "routing_org_id",
            "left",
        )
        .selectExpr(
            "referral_id",
            "version_id AS current_version_id",
            f"CASE {when_clauses} END AS reason",
        )
        .filter("reason IS NOT NULL")
    )


def holder_timeline_mismatches(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the (referral, organization) pairs found in either the version history or the timeline, but not both.

    This pair is the join key for milestones: a holding organization without timeline steps shows no decision, and steps
    without a holding organization are dropped.
    """
    run = Run(spark, source_dir, **options)
    join_keys = ["referral_id", "org_id"]

    def count_by_key(table: str, alias: str) -> DataFrame:
        return (
            run.sources[table]
            .dropna(subset=join_keys)
            .groupBy(*join_keys)
            .agg(count("*").alias(alias))
        )

    versions_df = count_by_key("service_referrals", "version_count")
    steps_df = count_by_key("timeline_stages", "step_count")
    return (
        versions_df.join(steps_df, join_keys, "full")
        .filter("version_count IS NULL OR step_count IS NULL")
        .fillna(0)
    )
