"""Detect version history anomalies that could cause the wrong current version to be selected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinledger.operators.summaries import union_with_label
from kinledger.operators.windows import preceding_max, with_windows
from kinledger.plans.run import Run

VERSIONED_ENTITIES = {
    "referral": ("service_referrals", "referral_id"),
    "report": ("visit_reports", "report_id"),
}


def find_version_anomalies(run: Run, table: str, id_column: str) -> DataFrame:
    """Return the ids that do not have exactly one current version or have any of three anomalies.

    `stale_current`: a version is marked current but the highest is not. `clock_backwards`: a version was created
    before a lower one. `deleted_in_history`: a version is deleted but the highest is not.
    """
    versions_df = with_windows(
        run.sources[table].filter(f"{id_column} IS NOT NULL"),
        run.heavy_keys(table, id_column),
        ["version_id"],
        latest_before=preceding_max("version_created_at"),
    )

    def matches_only_older_versions(condition: str) -> str:
        return f"(max(version_id) FILTER (WHERE {condition}) < max(version_id)) IS TRUE"

    histories_df = versions_df.groupBy(col(id_column).alias("entity_id")).agg(
        expr("count(*) AS version_count"),
        expr("count_if(is_current) AS current_count"),
        expr(f"{matches_only_older_versions('is_current')} AS stale_current"),
        expr("bool_or(version_created_at < latest_before) IS TRUE AS clock_backwards"),
        expr(
            f"{matches_only_older_versions('deleted_at IS NOT NULL')} AS deleted_in_history"
        ),
    )
    return histories_df.filter(
        "current_count <> 1 OR stale_current OR clock_backwards OR deleted_in_history"
    )


def version_history_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the referrals and visit reports with an inconsistent version history."""
    run = Run(spark, source_dir, **options)
    anomalies = {
        entity: find_version_anomalies(run, table, key)
        for entity, (table, key) in VERSIONED_ENTITIES.items()
    }
    return union_with_label(anomalies, "entity")
