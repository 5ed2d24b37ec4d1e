"""The end-to-end nightly job: sources to replica, replica to snapshots, snapshots to reports, reports to files.

There is no barrier between the layers. All steps start concurrently and each waits only for the tables that it reads,
so providers are exported while visits are still being replicated, and a failure blocks only its downstream steps.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first

from kinledger.curated import snapshots
from kinledger.curated.scope import join_foreign
from kinledger.operators.summaries import union_with_label, count_rows_per_frame
from kinledger.plans.attempts import attempting
from kinledger.plans.exports import (
    TRANSFER_DATASETS,
    TRANSFER_SUMMARY,
    get_dated_transfer,
    export_dataset,
    export_step_name,
)
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.refresh import REPORTING_DATASETS, get_dataset_names
from kinledger.plans.replication import ALLOW_LIST, Replica, replica_name
from kinledger.plans.run import Run
from kinledger.sources.scratch import create_session_folder

NIGHTLY_JOB = "nightly"
_CURATED = (*snapshots.CURATED_SNAPSHOTS, snapshots.repeated_locations)
# The tables that the nightly job stores in each layer.
STORED_LAYERS = {
    "replica": [replica_name(table) for table in ALLOW_LIST],
    "curated": get_dataset_names(_CURATED),
    "reporting": get_dataset_names(TRANSFER_DATASETS),
}


def _get_report_versions(curating: Run) -> DataFrame:
    """Return the reports snapshot plus the replica's ids of out-of-scope versions, which still supersede older ones."""
    get_skewed_keys = partial(curating.heavy_keys, "visit_reports")
    versions_df = join_foreign(
        curating,
        curating.sources["visit_reports"],
        "version_id",
        "left",
        get_skewed_keys,
    )
    out_of_scope_df = versions_df.filter("referral_id IS NULL OR is_foreign")
    superseding_df = out_of_scope_df.select(
        "version_id", "report_id", "is_current", "deleted_at"
    )
    return snapshots.scoped_report_versions(curating).unionByName(
        superseding_df, allowMissingColumns=True
    )


def _get_incidents_with_actions(curating: Run) -> DataFrame:
    """Join the replica's actions to the incidents snapshot. Grouping lets Spark drop the join when they are unused."""
    join_keys = ["incident_id", "referral_id"]
    actions_df = (
        curating.sources["incident_reports"]
        .groupBy(*join_keys)
        .agg(first("actions").alias("actions"))
    )
    return snapshots.scoped_incidents(curating).join(actions_df, join_keys, "left")


# Source table overrides used to build the reports. Referral versions and organizations come from the
# replica, since handoffs and current versions also depend on holders that the snapshots filter out.
_SNAPSHOT_SOURCES = {
    "timeline_stages": snapshots.scoped_stages,
    "visit_reports": _get_report_versions,
    "incident_reports": _get_incidents_with_actions,
    "incident_parties": snapshots.scoped_parties,
}


def build_run_over_snapshots(curating: Run) -> Run:
    """Return a downstream run over the snapshots that `curating` will publish. A read waits only for its snapshot."""
    curating.will_publish(_CURATED)
    source_overrides = {
        table: partial(build_df, curating)
        for table, build_df in _SNAPSHOT_SOURCES.items()
    }
    return curating.reading(curating.sources.narrowed(source_overrides))


def nightly_delivery(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, **options
) -> DataFrame:
    """Replicate, refresh all snapshots and reports, export the twenty transfer tables, and return the row counts.

    Requires a `target_dir`. Each layer reads what the upstream layers stored in this run. A failure blocks its
    downstream steps and the transfer summary, and is raised once all other steps are done. When restarted with the same
    as-of time, the job skips every completed step whose source tables are unchanged, and runs the rest.
    """
    run = Run(spark, source_dir, **options)
    run.require_target()
    with attempting(
        run,
        NIGHTLY_JOB,
        [table for tables in STORED_LAYERS.values() for table in tables],
    ):
        replica = Replica(run)
        transfer = get_dated_transfer(run, export_dir)
        reporting_run = build_run_over_snapshots(replica.reader())
        reporting_run.will_publish(TRANSFER_DATASETS)
        steps = {
            replica_name(table): partial(replica.rows, table) for table in ALLOW_LIST
        }
        steps |= {
            dataset.name: partial(dataset, reporting_run)
            for dataset in (*_CURATED, *TRANSFER_DATASETS)
        }
        export = partial(export_dataset, reporting_run, transfer)
        steps |= {
            export_step_name(dataset.name): partial(export, dataset)
            for dataset in TRANSFER_DATASETS
        }
        with reporting_run.sharing():
            results = run_in_parallel(spark, steps)
        receipts = {
            name: results[export_step_name(name)]
            for name in get_dataset_names(TRANSFER_DATASETS)
        }
        summary_df = transfer.summarize(TRANSFER_SUMMARY, receipts)
    layers = {
        "replica": {table: results[replica_name(table)] for table in ALLOW_LIST},
        "curated": {
            name: results[name]
            for name in get_dataset_names(snapshots.CURATED_SNAPSHOTS)
        },
        "reporting": {
            name: results[name] for name in get_dataset_names(REPORTING_DATASETS)
        },
    }
    row_counts = {
        layer: count_rows_per_frame(dfs, "dataset") for layer, dfs in layers.items()
    }
    return union_with_label(
        row_counts
        | {"export": summary_df.selectExpr("table_name AS dataset", "row_count")},
        "layer",
    )


def nightly_rehearsal(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Dry-run the nightly job in a temporary folder, to check that it succeeds and see what it would deliver."""
    return nightly_delivery(
        spark, source_dir, **options | {"target_dir": create_session_folder(spark).path}
    )
