"""Copy the allow-listed source tables into a typed Parquet replica.

Each copy is committed in a single record together with its source version. This lets a later run detect that a table
is unchanged without reading it, and ensures that a copy is never paired with another copy's source version.
"""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinledger.lineage import ResultCache, record_reads
from kinledger.operators.summaries import count_rows_per_frame
from kinledger.plans.attempts import attempting
from kinledger.plans.parallel import JobError, run_in_parallel
from kinledger.plans.run import Run
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import SnapshotStore, Version
from kinledger.sources.tables import Origin, SourceError, Sources

ALLOW_LIST = (
    "organizations",
    "org_contracts",
    "code_lists",
    "service_referrals",
    "timeline_stages",
    "visit_reports",
    "incident_reports",
    "incident_parties",
)
SYNC_SCHEMA = "table_name string, outcome string, stored_token string, row_count bigint, error string"


def replica_name(table: str) -> str:
    """Return the name of a source table's replica in the store."""
    return f"replica/{table}"


class Replica:
    """A run's copies of the allow-listed tables, each replicated lazily on first access."""

    def __init__(self, run: Run):
        self._run = run
        self._once = ResultCache()

    def copy(self, table: str) -> Version:
        return self._once(table, partial(self._refresh, table))

    def rows(self, table: str) -> DataFrame:
        return self._run.store.read(replica_name(table), self.copy(table))

    def reader(self) -> Run:
        """Return a downstream run over the replica. Reading an allow-listed table waits only for that table's copy."""
        run = self._run

        def get_path(table: str) -> str:
            return run.store.paths(replica_name(table), self.copy(table))[0]

        def get_version(table: str) -> str | None:
            return (
                self.copy(table).copy
                if table in ALLOW_LIST
                else run.inputs_of([table]).get(table)
            )

        path_resolvers = {table: partial(get_path, table) for table in ALLOW_LIST}
        return run.reading(run.sources.replace(path_resolvers, "parquet"), get_version)

    def _refresh(self, table: str) -> Version:
        """Copy a table unless unchanged. A caller's token is trusted across runs, a file fingerprint only on resume."""
        run, name = self._run, replica_name(table)
        with run.journal.step(name) as step:
            record_reads([table])
            current_version = run.store.current(name)
            token = run.sources.tokens.get(table)
            if token is None:
                is_unchanged = run.has_built(name, current_version)
            else:
                is_unchanged = (
                    current_version
                    and current_version.inputs.get(table) == token
                    and run.store.is_whole(name, current_version)
                )
            if is_unchanged:
                step.outcome = "kept"
                return current_version
            inputs = run.inputs_of([table]) if token is None else {table: token}
            draft = run.store.draft(name, run.sources[table], run.run_id, inputs)
            draft.publish()
            return draft.version


def _require_allowed(tables: Iterable[str]) -> None:
    if disallowed := [table for table in tables if table not in ALLOW_LIST]:
        raise SourceError(f"not on the allow-list: {', '.join(disallowed)}")


def replicate(run: Run, tables: Sequence[str] = ALLOW_LIST) -> dict[str, DataFrame]:
    """Replace each table's replica with a full, unmodified copy. Nothing is copied if any table fails validation."""
    _require_allowed(tables)
    run.require_declared_columns(tables)
    replica = Replica(run)
    return run_in_parallel(
        run.spark, {table: partial(replica.rows, table) for table in tables}
    )


def get_replica_paths(store: SnapshotStore) -> dict[str, str]:
    """Return each replicated table's current path, for `Sources` to read. Later replications leave these intact."""
    versions = {table: store.current(replica_name(table)) for table in ALLOW_LIST}
    return {
        table: store.paths(replica_name(table), version)[0]
        for table, version in versions.items()
        if version
    }


def with_replica_sources(sources: Sources, store: SnapshotStore) -> Sources:
    """Return the sources with every allow-listed table read from the store's replica. Other tables are unaffected."""
    paths = get_replica_paths(store)
    if missing := [table for table in ALLOW_LIST if table not in paths]:
        raise SourceError(f"{store.root} holds no replica of {', '.join(missing)}")
    return sources.replace(paths, "parquet")


def source_replication(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Replicate the allow-listed tables, and return the total and soft-deleted row counts of each stored copy."""
    replica_dfs = replicate(Run(spark, source_dir, **options))
    deleted_at_dfs = {
        table: df.selectExpr(
            "deleted_at" if "deleted_at" in df.columns else "NULL AS deleted_at"
        )
        for table, df in replica_dfs.items()
    }
    return count_rows_per_frame(
        deleted_at_dfs, "table_name", "count(deleted_at) AS deleted_rows"
    )


def sync_replica(
    spark: SparkSession,
    tables: Mapping[str, Origin],
    tokens: Mapping[str, str | None],
    target_dir: str,
) -> DataFrame:
    """Sync the replica of operational tables using their version tokens, and return one row per table.

    The `outcome` is 'kept' (not read) if the token matches the stored copy's, otherwise 'copied' in full or 'failed'
    with an `error`. A failure leaves that copy and its token unchanged and does not block other tables. `stored_token`
    and `row_count` describe the copy after the sync, and are null if there is none.
    """
    _require_allowed(tables)
    run = Run(spark, Sources(spark, tables, tokens=tokens), target_dir)
    run.require_target()
    with suppress(JobError), attempting(run, "sync", map(replica_name, tables)):
        replica = Replica(run)
        run_in_parallel(
            spark, {table: partial(replica.copy, table) for table in tables}
        )

    def build_report_row(table: str) -> tuple:
        name = replica_name(table)
        step = run.journal.steps[name]
        current_version = run.store.current(name)
        token_and_count = (
            (
                current_version.inputs.get(table),
                run.store.read(name, current_version).count(),
            )
            if current_version
            else (None, None)
        )
        return (
            table,
            "copied" if step.outcome == "built" else step.outcome,
            *token_and_count,
            step.error,
        )

    report_rows = run_in_parallel(
        spark, {table: partial(build_report_row, table) for table in tables}
    )
    return literal_frame(spark, list(report_rows.values()), SYNC_SCHEMA)
