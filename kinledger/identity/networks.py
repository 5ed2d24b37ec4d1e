"""Family networks: connected components of referrals linked transitively by shared children and parents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, expr

from kinledger.operators.components import connected_components
from kinledger.operators.windows import group_min, group_sum, with_windows
from kinledger.plans.run import Run
from kinledger.records.referrals import get_live_referrals


def build_referral_networks(run: Run) -> DataFrame:
    """Return each live referral with its network's id (lowest referral id), referral count and distinct person count.

    Each of a person's referrals is linked to their first one. This star graph yields the same components as linking
    all pairs, with one edge per referral-person pair, and assigns each person to a single referral for counting.
    """
    person_ids = "array_distinct(filter(concat(children.person_id, parents.person_id), id -> id <> ''))"
    referrals = get_live_referrals(run, "children", "parents")
    referral_people = referrals.selectExpr(
        "referral_id", f"explode_outer({person_ids}) AS person_id"
    )
    referral_people, heavy_person_keys = run.keyed(
        referral_people, "person_id", "service_referrals"
    )
    first_referral = group_min("IF(person_id IS NULL, NULL, referral_id)")
    linked = with_windows(
        referral_people,
        heavy_person_keys,
        ["referral_id"],
        first_referral=first_referral,
    )
    links = run.stage(
        linked.groupBy("referral_id", "first_referral").agg(
            count("person_id").alias("people")
        )
    )

    edges = links.selectExpr("referral_id AS a", "first_referral AS b")
    components = connected_components(edges, run.stage, run.limits.heavy_key_rows)
    members = (
        links.groupBy("referral_id")
        .agg(expr("sum(IF(first_referral = referral_id, people, 0)) AS new_people"))
        .join(
            components.withColumnRenamed("node", "referral_id"), "referral_id", "left"
        )
        .withColumn("component", coalesce("component", "referral_id"))
    )
    members, heavy_component_keys = run.keyed(members, "component", "service_referrals")
    with_network_stats = with_windows(
        members,
        heavy_component_keys,
        ["referral_id"],
        network_id=group_min("referral_id"),
        referral_count=group_sum("1"),
        person_count=group_sum("new_people"),
    )
    return with_network_stats.select(
        "referral_id", "network_id", "referral_count", "person_count"
    )


def family_networks(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Group the live referrals into family networks."""
    return build_referral_networks(Run(spark, source_dir, **options))
