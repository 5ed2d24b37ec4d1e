"""Metrics on the number of children served and the time to their first visit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from kinledger.plans.run import Run
from kinledger.records.referrals import get_live_referrals
from kinledger.reporting.episodes import removal_episodes

# 2^15 registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def removal_to_first_visit(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Summarize the days from removal to first visit by quarter and urgency.

    The wait is null if the visit predates the removal. Waits are whole days, so exact percentiles need only a small
    frequency table.
    """
    wait_times = (
        removal_episodes(Run(spark, source_dir, **options))
        .filter("removal_date IS NOT NULL")
        .selectExpr(
            "trunc(removal_date, 'quarter') AS quarter_start",
            "is_emergent",
            "IF(first_visit_date >= removal_date, datediff(first_visit_date, removal_date), NULL) AS wait",
        )
    )
    return wait_times.groupBy("quarter_start", "is_emergent").agg(
        expr("count(*) AS episodes"),
        expr("count(wait) AS visited"),
        expr("count_if(wait <= 3) AS within_3_days"),
        expr("count_if(wait <= 3) / count(*) AS timely_share"),
        expr("percentile(wait, 0.5) AS median_wait"),
        expr("percentile(wait, 0.9) AS p90_wait"),
    )


def approx_children_served(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Count child listings and estimate distinct children on live referrals by region and year.

    Totals are labeled 'all'. They merge the HyperLogLog sketches built per region and year to avoid double counting.
    """
    sketches = (
        get_live_referrals(Run(spark, source_dir, **options), "children")
        .selectExpr(
            "region_code",
            "year(created_at) AS year",
            "explode(children.person_id) AS person_id",
        )
        .dropna()
        .groupBy("region_code", "year")
        .agg(
            count("*").alias("listings"),
            hll_sketch_agg(xxhash64("person_id"), _SKETCH_BITS).alias("children"),
        )
    )
    totals = sketches.cube("region_code", "year").agg(
        F.sum("listings").alias("listings"),
        hll_sketch_estimate(hll_union_agg("children")).alias("children_estimate"),
    )
    return totals.selectExpr(
        "coalesce(string(region_code), 'all') AS region_label",
        "coalesce(string(year), 'all') AS year_label",
        "listings",
        "children_estimate",
    )
