"""Consistent reads and freshness checks for a target while a nightly run is in progress, or after one has failed.

The nightly job publishes each table as soon as it is ready. Until it finishes, the target may hold referrals from this
run and incidents from the previous one, so a join of the current tables mixes two versions of the sources.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinledger.plans.attempts import AttemptLog
from kinledger.plans.nightly import NIGHTLY_JOB, STORED_LAYERS
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.replication import replica_name
from kinledger.plans.run import Run
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import SnapshotStore, Version

FRESHNESS_SCHEMA = """
    layer string, dataset string, state string, changed_sources string, in_whole_night boolean, row_count bigint
"""


@dataclass(frozen=True)
class NightlySnapshot:
    """A target's tables pinned to their versions at the end of a successful nightly run, ignoring later publishes."""

    store: SnapshotStore
    as_of: datetime
    versions: Mapping[str, int]

    def __getitem__(self, table: str) -> DataFrame:
        version = self.store.version(table, self.versions[table])
        if not self.store.is_whole(table, version):
            raise FileNotFoundError(
                f"{self.store.root} no longer holds all of {table} as of {self.as_of}"
            )
        return self.store.read(table, version)


def get_last_successful_nightly(
    spark: SparkSession, target_dir: str
) -> NightlySnapshot | None:
    """Return the snapshot of the latest `nightly_delivery` run in which every step succeeded, if any."""
    store = SnapshotStore(spark, target_dir)
    last_result = AttemptLog(store).last_result(NIGHTLY_JOB)
    return last_result and NightlySnapshot(
        store, datetime.fromisoformat(last_result.as_of), last_result.versions
    )


def dataset_freshness(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Report which tables of a target are stale and which source tables changed, without building or writing anything.

    The `state` of each replica, snapshot and dataset is the first of these that applies:

        missing  it was never published
        damaged  its files are missing or truncated
        stale    the direct or transitive sources in `changed_sources` have changed since it was built
        unknown  a source has neither files nor a version token, or the job that built it did not track lineage
        fresh    all upstream source tables are unchanged; the as-of time is not compared

    `in_whole_night` is true if the table's current version is the one that `get_last_successful_nightly` returns.
    """
    run = Run(spark, source_dir, **options)
    run.require_target()
    last_nightly = get_last_successful_nightly(spark, run.store.root)

    def build_freshness_row(layer: str, table: str) -> tuple:
        row_key = (layer, table.removeprefix(f"{layer}/"))
        current_version = run.store.current(table)
        if not current_version:
            return *row_key, "missing", None, False, None
        in_last_nightly = (
            last_nightly is not None
            and last_nightly.versions.get(table) == current_version.number
        )
        if not run.store.is_whole(table, current_version):
            return *row_key, "damaged", None, in_last_nightly, None
        return (
            *row_key,
            *_check_freshness(run, current_version),
            in_last_nightly,
            run.store.read(table, current_version).count(),
        )

    checks = {
        table: partial(build_freshness_row, layer, table)
        for layer, tables in STORED_LAYERS.items()
        for table in tables
    }
    return literal_frame(
        spark, list(run_in_parallel(spark, checks).values()), FRESHNESS_SCHEMA
    )


def _check_freshness(run: Run, version: Version) -> tuple[str, str | None]:
    source_versions = {
        table: (_origin(run, table, read), run.sources.version(table))
        for table, read in version.inputs.items()
    }
    comparisons = {
        table: recorded == current
        for table, (recorded, current) in source_versions.items()
        if None not in (recorded, current)
    }
    if changed_sources := sorted(
        table for table, is_unchanged in comparisons.items() if not is_unchanged
    ):
        return "stale", ",".join(changed_sources)
    return "fresh" if 0 < len(comparisons) == len(source_versions) else "unknown", None


def _origin(run: Run, table: str, read: str | None) -> str | None:
    """Return the version of a source table that was read, either directly or through a copy in the replica."""

    def resolve_source_version() -> str | None:
        replica_versions = (
            version
            for version in run.store.history(replica_name(table))
            if version.copy == read
        )
        return next((version.inputs.get(table) for version in replica_versions), read)

    return run.once((_origin, table, read), resolve_source_version)
