"""A pipeline run: a single read of the sources with a single as-of time.

Datasets are plain functions that take a run and call their upstream datasets. The run caches each result, so a dataset
is built and stored once, before its consumers, and no consumer can see a version from an earlier run.
Failures propagate through the same calls, so they stop only downstream datasets.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from kinledger.functions.temporal import timestamp_literal
from kinledger.lineage import ResultCache, record_reads, watching_reads
from kinledger.operators.summaries import get_top_duplicate_keys
from kinledger.plans.journal import Journal
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.workspace import Workspace
from kinledger.sources.layout import Layout
from kinledger.sources.scratch import create_session_folder
from kinledger.sources.store import Inputs, SnapshotStore, Version
from kinledger.sources.tables import Sources

log = logging.getLogger(__name__)
Builder = Callable[["Run"], DataFrame]

# The default as-of time is the end of the 2024 reporting year. A fixed value keeps results reproducible.
DEFAULT_AS_OF = datetime(2025, 1, 1)
REFRESHED_AT = "refreshed_at"


class DuplicateKeyError(ValueError):
    """Raised when a dataset cannot be published because it has duplicate keys."""


class MissingTargetError(ValueError):
    """Raised when a job that must persist its results has no target folder."""


@dataclass(frozen=True)
class Dataset:
    """A publishable dataset. Calling it with a run returns its DataFrame, read from the store if the run publishes it.

    `unique` is a key validated for uniqueness before publishing. `order` lists the sort columns for stored and exported
    rows, nulls last, with a leading '-' for descending. `reused` marks a dataset that other datasets read, and
    `layout` specifies the lookups its storage is optimized for.
    """

    name: str
    build: Builder
    unique: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    reused: bool = False
    layout: Layout = Layout()

    def __call__(self, run: "Run") -> DataFrame:
        return run.rows_of(self)

    def sort_columns(self) -> list[Column]:
        return [
            desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
            for name in self.order
        ]

    def require_unique_key(self, df: DataFrame) -> None:
        if self.unique and (duplicate_keys := get_top_duplicate_keys(df, self.unique)):
            raise DuplicateKeyError(f"{self.name} repeats its key: {duplicate_keys}")


def dataset(
    name: str,
    unique: Sequence[str] = (),
    order: Sequence[str] = (),
    reused: bool = False,
    layout: Layout = Layout(),
) -> Callable[[Builder], Dataset]:
    """Return a decorator that turns a builder function into the dataset `name`."""
    return lambda build: Dataset(
        name, build, tuple(unique), tuple(order), reused, layout
    )


def shared(build: Builder) -> Builder:
    """Mark an intermediate result that several datasets read. A job that builds many of them stages it once."""

    @wraps(build)
    def build_once(run: "Run") -> DataFrame:
        return run.once(
            build,
            lambda: run.stage(build(run)) if run.shares(build_once) else build(run),
        )

    return build_once


class Run(Workspace):
    """The sources, as-of time and target of one pipeline execution.

    `source` is a folder of Parquet tables or a `Sources`. Datasets are published under `target_dir`. If it is omitted,
    they go to a temporary folder scoped to the Spark application, unless `must_last` requires a target. A dataset
    already stored under this `run_id` is not rebuilt unless its sources are known to have changed, which lets an
    interrupted job resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sources,
        target_dir: str | None = None,
        as_of: datetime = DEFAULT_AS_OF,
        run_id: str | None = None,
        must_last: bool = False,
    ):
        super().__init__(spark, source)
        self.target_dir = target_dir
        self.as_of = (
            as_of.astimezone(UTC).replace(tzinfo=None) if as_of.tzinfo else as_of
        )
        self.run_id = run_id or uuid4().hex
        self.is_named = run_id is not None
        self.is_sharing = False
        self.journal = Journal()
        self.version_of: Callable[[str], str | None] | None = None
        self._must_last = must_last
        self._publishers: dict[str, Run] = {}
        self._shared: set[Builder] = set()
        self._lasting = ResultCache()

    @property
    def now(self) -> Column:
        return timestamp_literal(self.as_of)

    @property
    def store(self) -> SnapshotStore:
        def open_store() -> SnapshotStore:
            if self._must_last:
                self.require_target()
            return SnapshotStore(
                self.spark, self.target_dir or create_session_folder(self.spark).path
            )

        return self._lasting(SnapshotStore, open_store)

    @property
    def default_export_dir(self) -> str:
        return f"{self.store.root}/exports"

    def require_target(self) -> None:
        if not self.target_dir:
            raise MissingTargetError(
                "this job stores its results, so it needs a target folder"
            )

    def reading(
        self, sources: Sources, get_version: Callable[[str], str | None] | None = None
    ) -> "Run":
        """Create a run for the next layer over different sources. It reuses the datasets that this run publishes."""
        next_run = Run(self.spark, sources, self.store.root, self.as_of, self.run_id)
        next_run.journal, next_run.version_of = (
            self.journal,
            get_version or self.version_of,
        )
        next_run._publishers = dict(self._publishers)
        return next_run

    def follow_sources(self) -> None:
        """Start tracking sources: validate each table's columns on first use and store its version with its consumers.

        The version is captured before the files are listed, so a change in between causes an extra rebuild at worst.
        """
        base_sources = self.sources.replace({})
        self.version_of = base_sources.version if self.target_dir else None

        def track_and_validate(table: str) -> None:
            self.inputs_of([table])
            base_sources.require_declared_columns(table)

        self.sources = base_sources.guarded(track_and_validate)

    def inputs_of(self, tables: Iterable[str]) -> Inputs:
        """Return the versions of the given source tables, if this run tracks them."""
        return (
            {table: self.version_of(table) for table in sorted(tables)}
            if self.version_of
            else {}
        )

    def has_built(self, name: str, stored: Version | None) -> bool:
        """Return whether `stored` was written by this run, is still complete and has unchanged sources (if tracked)."""
        if (
            not stored
            or stored.run_id != self.run_id
            or not self.store.is_whole(name, stored)
        ):
            return False
        versions = self.inputs_of(stored.inputs)
        return all(
            version is not None and version == stored.inputs[table]
            for table, version in versions.items()
        )

    def require_declared_columns(self, tables: Sequence[str]) -> None:
        """Fail before anything is written if a source table is missing a declared column."""
        run_in_parallel(
            self.spark,
            {
                table: partial(self.sources.require_declared_columns, table)
                for table in tables
            },
        )

    @contextmanager
    def sharing(self) -> Iterator[None]:
        """Compute and stage shared results once within this context. Staged tables are deleted on exit."""
        self.is_sharing = True
        try:
            yield
        finally:
            self.is_sharing = False
            self.clear()

    def share(self, *builders: Builder) -> None:
        """Enable staging of these shared results even outside `sharing`, for a dataset that reads them repeatedly."""
        self._shared.update(builders)

    def shares(self, builder: Builder) -> bool:
        return self.is_sharing or builder in self._shared

    def rows_of(self, dataset: Dataset) -> DataFrame:
        if dataset.name in self._publishers:
            return self._stored(dataset)[1]
        return shared(dataset.build)(self) if dataset.reused else dataset.build(self)

    def copy_of(self, dataset: Dataset) -> str | None:
        """Return the name of the stored copy backing the dataset, if the run publishes it."""
        return (
            self._stored(dataset)[0].copy if dataset.name in self._publishers else None
        )

    def will_publish(self, datasets: Iterable[Dataset]) -> None:
        """Register datasets to be published on first access."""
        self._publishers = {
            dataset.name: self for dataset in datasets
        } | self._publishers

    def publish(self, dataset: Dataset) -> DataFrame:
        """Replace the stored dataset and return its rows without the refresh timestamp column."""
        self.will_publish([dataset])
        return dataset(self)

    def publish_all(self, datasets: Sequence[Dataset]) -> dict[str, DataFrame]:
        """Publish datasets in parallel, each after its dependencies. A failure stops only downstream datasets."""
        self.will_publish(datasets)
        return run_in_parallel(
            self.spark, {dataset.name: partial(dataset, self) for dataset in datasets}
        )

    def _stored(self, dataset: Dataset) -> tuple[Version, DataFrame]:
        publisher = self._publishers[dataset.name]
        return publisher._lasting(dataset.name, partial(publisher._store, dataset))

    def _store(self, dataset: Dataset) -> tuple[Version, DataFrame]:
        with self.journal.step(dataset.name) as step:
            current = self.store.current(dataset.name)
            if self.has_built(dataset.name, current):
                step.outcome = "kept"
                record_reads(current.inputs)
                return current, self.store.read(dataset.name, current).drop(
                    REFRESHED_AT
                )
            with watching_reads() as input_tables:
                df = dataset.build(self)
            if dataset.order:
                df = df.orderBy(*dataset.sort_columns())
            df, options = dataset.layout.arranged(df), dataset.layout.parquet_options()
            timestamped_df = df.withColumn(REFRESHED_AT, self.now)
            draft = self.store.draft(
                dataset.name,
                timestamped_df,
                self.run_id,
                self.inputs_of(input_tables),
                **options,
            )
            return draft.version, draft.publish(dataset.require_unique_key).drop(
                REFRESHED_AT
            )
