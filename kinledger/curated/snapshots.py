"""Scoped snapshots of the source tables. Old versions, soft-deleted rows and malformed JSON are preserved as is."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from kinledger.curated.scope import (
    contracted_organizations,
    foreign_referrals,
    filter_by_contracted_org,
    filter_in_scope,
)
from kinledger.operators.summaries import find_duplicate_keys
from kinledger.operators.windows import running_sum, with_windows
from kinledger.plans.run import REFRESHED_AT, Run, dataset
from kinledger.records.incidents import get_incident_actions
from kinledger.sources.layout import Layout

log = logging.getLogger(__name__)

# Maps each flag column of a referral version to the service type that sets it.
SERVICE_FLAGS = {
    "is_sibling": "Sibling",
    "is_parent_child": "Parent / Child",
    "is_transport_only": "Transportation Only",
    "is_parent_child_transport": "Parent / Child with Transportation",
    "is_sibling_transport": "Sibling with Transportation",
}
# Code lists referenced by the other snapshots.
SNAPSHOT_CODE_LISTS = ("stage", "party_type", "action_type")
BY_VISIT_MONTH = ("visit_month", "date_format(visit_date, 'yyyy-MM')")


@dataset("curated_organization_locations")
def contracted_locations(run: Run) -> DataFrame:
    """Return one row per site of a contracted organization. Duplicate ids are kept; see `repeated_locations`."""
    sites = filter_by_contracted_org(run, run.sources["organizations"]).select(
        "org_id", explode("locations").alias("site")
    )
    flattened = sites.filter("site IS NOT NULL").select("site.*", "org_id")
    return flattened.select("location_id", "org_id", *flattened.columns[1:-1])


@dataset("repeated_location_ids")
def repeated_locations(run: Run) -> DataFrame:
    """Return each duplicate location id in the locations snapshot, with its `row_count`."""
    duplicates = find_duplicate_keys(contracted_locations(run), ["location_id"])
    if not duplicates.isEmpty():
        log.warning("location ids repeat; repeated_location_ids lists them all")
    return duplicates


@dataset(
    "curated_service_referrals",
    unique=["version_id"],
    layout=Layout(("org_id", "referral_id")),
)
def contracted_referral_versions(run: Run) -> DataFrame:
    """Return all versions owned by contracted organizations, with service flags and a rank among retained versions."""
    versions = run.sources["service_referrals"]
    # Versions of a referral repeat the same long text fields, so sorting them together greatly reduces shuffle size.
    ranked = with_windows(
        filter_by_contracted_org(run, versions).sortWithinPartitions("referral_id"),
        run.heavy_keys("service_referrals"),
        ["version_id"],
        version_rank=running_sum("1"),
    )
    return ranked.selectExpr(
        *versions.columns,
        "form_version = 'Ingested' AS is_ingested",
        *(
            f"service_type = '{service}' AS {name}"
            for name, service in SERVICE_FLAGS.items()
        ),
        "int(version_rank) AS version_rank",
    )


@dataset(
    "curated_timeline_stages", unique=["stage_id"], layout=Layout(("referral_id",))
)
def scoped_stages(run: Run) -> DataFrame:
    """Return the timeline stages of in-scope referrals, regardless of which organization logged them."""
    return filter_in_scope(run, "timeline_stages", run.sources["timeline_stages"])


@dataset(
    "curated_visit_reports",
    unique=["version_id"],
    layout=Layout(("referral_id",), BY_VISIT_MONTH),
)
def scoped_report_versions(run: Run) -> DataFrame:
    """Return all visit report versions of in-scope referrals."""
    return filter_in_scope(run, "visit_reports", run.sources["visit_reports"])


@dataset("curated_incident_reports", unique=["incident_id"])
def scoped_incidents(run: Run) -> DataFrame:
    """Return the incidents of in-scope referrals. Their actions are published in a separate snapshot."""
    return filter_in_scope(
        run, "incident_reports", run.sources["incident_reports"].drop("actions")
    )


@dataset("curated_incident_parties", unique=["party_id"])
def scoped_parties(run: Run) -> DataFrame:
    """Return the people involved in in-scope incidents."""
    parties = run.sources["incident_parties"]
    incidents = scoped_incidents(run).select("incident_id")
    return run.join(
        "incident_parties", parties, incidents, "left_semi", on="incident_id"
    ).select(parties.columns)


@dataset("curated_incident_actions")
def all_incident_actions(run: Run) -> DataFrame:
    """Return the non-deleted actions of all incidents. They identify no person, so no scope filter is applied."""
    return get_incident_actions(run, run.sources["incident_reports"]).drop(
        "other_action"
    )


@dataset("curated_code_lists")
def snapshot_code_lists(run: Run) -> DataFrame:
    """Return the stage, party and action lookups. Deleted entries are kept because old rows still reference them."""
    return run.sources["code_lists"].filter(col("list_name").isin(*SNAPSHOT_CODE_LISTS))


# Snapshots of casework activity, which changes daily.
ACTIVITY_SNAPSHOTS = (
    contracted_referral_versions,
    foreign_referrals,
    scoped_stages,
    scoped_report_versions,
    scoped_incidents,
    scoped_parties,
)
CURATED_SNAPSHOTS = (
    contracted_organizations,
    contracted_locations,
    *ACTIVITY_SNAPSHOTS,
    all_incident_actions,
    snapshot_code_lists,
)


def curated_organization_locations(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the sites of contracted organizations, along with a table of duplicate location ids."""
    published = Run(spark, source_dir, **options).publish_all(
        [contracted_locations, repeated_locations]
    )
    return published[contracted_locations.name]


def curated_service_referrals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the referral versions owned by contracted organizations."""
    return Run(spark, source_dir, **options).publish(contracted_referral_versions)


def curated_timeline_stages(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the timeline stages of in-scope referrals."""
    return Run(spark, source_dir, **options).publish(scoped_stages)


def curated_visit_reports(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the visit report versions of in-scope referrals."""
    return Run(spark, source_dir, **options).publish(scoped_report_versions)


def curated_incident_reports(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the incident reports of in-scope referrals."""
    return Run(spark, source_dir, **options).publish(scoped_incidents)


def curated_incident_parties(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the people involved in in-scope incidents."""
    return Run(spark, source_dir, **options).publish(scoped_parties)


def curated_incident_actions(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish all non-deleted incident actions. A new table is created empty first, so readers can bind to it early."""
    run = Run(spark, source_dir, **options)
    run.store.define(
        all_incident_actions.name,
        all_incident_actions(run).withColumn(REFRESHED_AT, run.now).schema,
    )
    return run.publish(all_incident_actions)


def curated_code_lists(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the stage, party and action lookups and return them with their refresh time."""
    run = Run(spark, source_dir, **options)
    run.publish(snapshot_code_lists)
    return run.store.read(snapshot_code_lists.name)
