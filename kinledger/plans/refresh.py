"""Jobs that build and refresh the curated and reporting layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.curated.snapshots import (
    CURATED_SNAPSHOTS,
    contracted_locations,
    repeated_locations,
)
from kinledger.operators.summaries import union_with_label, count_rows_per_frame
from kinledger.plans.attempts import attempting
from kinledger.plans.replication import ALLOW_LIST
from kinledger.plans.run import Dataset, Run
from kinledger.reporting import (
    episodes,
    incidents,
    participants,
    providers,
    referrals,
    timeline,
    visits,
)

REPORTING_DATASETS = (
    episodes.referral_episodes,
    episodes.removal_episodes,
    episodes.supervision_levels,
    providers.directory,
    providers.provider_counties,
    providers.provider_offices,
    providers.provider_regions,
    referrals.referral_details,
    participants.referral_participants,
    referrals.referral_holders,
    timeline.action_log,
    visits.visit_details,
    participants.visit_participants,
    visits.transport_details,
    incidents.incident_details,
    incidents.incident_actions,
    incidents.incident_participants,
)


def get_dataset_names(datasets: Sequence[Dataset]) -> list[str]:
    return [dataset.name for dataset in datasets]


def summarize_snapshot_changes(
    run: Run, snapshot: Dataset, base_version: int | None
) -> DataFrame:
    """Return one row comparing a published snapshot with `base_version`, by its unique key or else by all columns."""
    after_df = snapshot(run)
    before_df = (
        run.store.read(snapshot.name, run.store.version(snapshot.name, base_version))
        if base_version
        else after_df.filter("false")
    )
    key_columns = snapshot.unique or after_df.columns
    combined_df = before_df.selectExpr(*key_columns, "1 AS was", "0 AS stays").union(
        after_df.selectExpr(*key_columns, "0", "1")
    )
    key_counts_df = combined_df.groupBy(*key_columns).agg(
        F.sum("was").alias("was"), F.sum("stays").alias("stays")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(was), 0) AS rows_before",
        "coalesce(sum(stays), 0) AS rows_after",
        "count_if(was = 0) AS keys_added",
        "count_if(stays = 0) AS keys_removed",
    )


def publish_curated(
    run: Run, snapshots: Sequence[Dataset] = CURATED_SNAPSHOTS
) -> dict[str, DataFrame]:
    """Publish snapshots and return them. Publishing the locations also publishes their duplicate-id report."""
    published = run.publish_all(
        [*snapshots, repeated_locations]
        if contracted_locations in snapshots
        else snapshots
    )
    return {snapshot.name: published[snapshot.name] for snapshot in snapshots}


def curated_rebuild(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Rebuild all ten curated snapshots regardless of the target's contents, and return their stored row counts."""
    run = Run(spark, source_dir, **options)
    run.require_declared_columns(ALLOW_LIST)
    return count_rows_per_frame(publish_curated(run), "snapshot")


def refresh_curated(
    spark: SparkSession,
    source_dir: str,
    snapshots: Sequence[Dataset] = CURATED_SNAPSHOTS,
    **options
) -> DataFrame:
    """Refresh snapshots (all ten by default), resuming if interrupted, and return row and key changes for each."""
    run = Run(spark, source_dir, **options)
    with attempting(run, "curated", get_dataset_names(CURATED_SNAPSHOTS)) as attempt:
        publish_curated(run, snapshots)
    changes = {
        snapshot.name: summarize_snapshot_changes(
            run, snapshot, attempt.base.get(snapshot.name)
        )
        for snapshot in snapshots
    }
    return union_with_label(changes, "snapshot")


def reporting_refresh(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Refresh the seventeen reporting datasets, resuming if interrupted, and return their stored row counts."""
    run = Run(spark, source_dir, **options)
    with attempting(
        run, "reporting", get_dataset_names(REPORTING_DATASETS)
    ), run.sharing():
        return count_rows_per_frame(run.publish_all(REPORTING_DATASETS), "dataset")
