"""Key uniqueness and referential integrity audits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline

from kinledger.curated.scope import AGENCY_OWNER_ID
from kinledger.operators.exclusion import with_not_in
from kinledger.operators.skew import HeavyKeys
from kinledger.operators.summaries import (
    union_with_label,
    find_duplicate_keys,
    union_all,
)
from kinledger.plans.run import Run
from kinledger.sources.literals import literal_frame

# Maps each check to its table, row filter and expected unique key.
KEY_CHECKS = {
    "referral_version": ("service_referrals", "true", "version_id"),
    "report_version": ("visit_reports", "true", "version_id"),
    "stage": ("timeline_stages", "true", "stage_id"),
    "incident": ("incident_reports", "true", "incident_id"),
    "party": ("incident_parties", "true", "party_id"),
    "current_referral": ("service_referrals", "is_current", "referral_id"),
    "current_report": ("visit_reports", "is_current", "report_id"),
    "agency_contract": (
        "org_contracts",
        f"contract_owner = {AGENCY_OWNER_ID}",
        "org_id",
    ),
    "case": ("case_documents", "collection_name = 'cases'", "case_id"),
    "case_form": ("assessment_forms", "true", "case_id"),
}
# Maps each parent key to the foreign keys that reference it.
FOREIGN_KEYS = {
    "service_referrals.referral_id": (
        "timeline_stages.referral_id",
        "visit_reports.referral_id",
        "incident_reports.referral_id",
    ),
    "organizations.org_id": (
        "service_referrals.org_id",
        "service_referrals.routing_org_id",
    ),
    "staff_users.user_id": (
        "timeline_stages.user_id",
        "user_assignments.user_id",
        "incident_reports.approved_by_id",
        "incident_reports.submitted_by_id",
    ),
    "visit_reports.version_id": ("user_assignments.report_version_id",),
    "incident_reports.incident_id": ("incident_parties.incident_id",),
}


def find_key_violations(run: Run) -> DataFrame:
    """Return the duplicate or null key values for each check, with their row counts."""

    def find_violations(table: str, condition: str, key: str) -> DataFrame:
        violations_df = find_duplicate_keys(
            run.sources[table].filter(condition), [key], include_null=True
        )
        return violations_df.selectExpr(f"string({key}) AS key_value", "row_count")

    return union_with_label(
        {name: find_violations(*check) for name, check in KEY_CHECKS.items()},
        "check_name",
    )


def count_foreign_key_violations(run: Run) -> DataFrame:
    """Count total rows, null ids, orphan rows and distinct orphan ids for each foreign key.

    A parent key and its foreign keys are counted per id in a single aggregation. This avoids a join, and even a heavily
    skewed id is shuffled only once per task.
    """

    def select_ids(qualified_column: str, origin: int) -> DataFrame:
        table, column = qualified_column.split(".")
        return run.sources[table].selectExpr(f"{column} AS id", f"{origin} AS origin")

    def audit_references(parent_key: str, foreign_keys: tuple[str, ...]) -> DataFrame:
        ids_df = union_all(
            [
                select_ids(parent_key, -1),
                *(select_ids(fk, origin) for origin, fk in enumerate(foreign_keys)),
            ]
        )
        id_counts_df = ids_df.groupBy("id").agg(
            expr("id IS NOT NULL AND min(origin) >= 0 AS is_orphan"),
            *(
                expr(f"count_if(origin = {origin}) AS uses_{origin}")
                for origin in range(len(foreign_keys))
            ),
        )
        agg_exprs = (
            f"""named_struct(
                'link', '{fk}',
                'row_count', coalesce(sum(uses_{origin}), 0),
                'null_rows', coalesce(sum(uses_{origin}) FILTER (WHERE id IS NULL), 0),
                'orphan_rows', coalesce(sum(uses_{origin}) FILTER (WHERE is_orphan), 0),
                'orphan_ids', count_if(is_orphan AND uses_{origin} > 0))"""
            for origin, fk in enumerate(foreign_keys)
        )
        return id_counts_df.agg(array(*map(expr, agg_exprs)).alias("links")).select(
            inline("links")
        )

    return union_all(
        audit_references(parent_key, foreign_keys)
        for parent_key, foreign_keys in FOREIGN_KEYS.items()
    )


def count_exclusions(
    tables: Mapping[str, DataFrame], exclusion_lists: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count the rows where `key NOT IN list` is true, false and null, per exclusion list and table.

    A filter drops rows with a null result as well as excluded rows, so a single null in a list empties a snapshot.
    """
    spark = next(iter(tables.values())).sparkSession
    keys_df = union_with_label(
        {name: df.select(key) for name, df in tables.items()}, "table_name"
    )
    key_counts_df = keys_df.groupBy(key, "table_name").agg(count("*").alias("rows"))
    zero_counts_df = literal_frame(
        spark, [(name, 0) for name in tables], "table_name string, rows bigint"
    )

    def evaluate_not_in(exclusions_df: DataFrame) -> DataFrame:
        flagged_df = with_not_in(
            key_counts_df, exclusions_df, HeavyKeys(key), "table_name", "is_kept"
        )
        return flagged_df.unionByName(zero_counts_df, allowMissingColumns=True)

    return (
        union_with_label(
            {name: evaluate_not_in(df) for name, df in exclusion_lists.items()},
            "list_name",
        )
        .groupBy("list_name", "table_name")
        .agg(
            expr("sum(IF(is_kept, rows, 0)) AS kept_rows"),
            expr("sum(IF(NOT is_kept, rows, 0)) AS excluded_rows"),
            expr("sum(IF(is_kept IS NULL, rows, 0)) AS undecided_rows"),
        )
    )


def key_uniqueness_audit(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report duplicate or null values in keys that should be unique. A passing check returns no rows."""
    return find_key_violations(Run(spark, source_dir, **options))


def orphan_reference_audit(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Report null and orphaned foreign keys that cause the reporting datasets to silently drop rows."""
    return count_foreign_key_violations(Run(spark, source_dir, **options))
