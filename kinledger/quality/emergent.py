"""Compare the four rules that classify a referral as emergent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinledger.plans.run import Run
from kinledger.records.organizations import (
    EMERGENT_LABEL_RULES,
    came_through_emergent_desk,
    get_routing_attributes,
)
from kinledger.records.referrals import get_live_referrals


def emergent_rule_comparison(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Count live referrals and distinct routing organizations for each combination of the four rule results.

    Label rules default to false for an unknown routing organization.
    """
    run = Run(spark, source_dir, **options)
    routing_orgs_df = get_routing_attributes(
        run, "org_id AS routing_org_id", *EMERGENT_LABEL_RULES
    )
    return (
        get_live_referrals(run)
        .join(routing_orgs_df, "routing_org_id", "left")
        .fillna(False, list(EMERGENT_LABEL_RULES))
        .groupBy(*EMERGENT_LABEL_RULES, came_through_emergent_desk().alias("by_id"))
        .agg(
            expr("count(*) AS referral_count"),
            expr("count(DISTINCT routing_org_id) AS organization_count"),
        )
    )
