"""Publish Parquet tables atomically, so that readers always see a consistent snapshot.

    <root>/<table>/data/<number>-<unique name>/  data directory: immutable Parquet files written for that version
    <root>/<table>/versions/<number>.json        manifest listing the table's folders; the highest number is current

A table is replaced by committing a new manifest after its data files are fully written. Published files are never
overwritten or deleted, so an interrupted job leaves the previous version intact and a refresh does not break
long-running reads. Each table supports one writer at a time.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinledger.settings import PARQUET_OPTIONS
from kinledger.sources.files import FileSystemClient, ManagedFolder
from kinledger.sources.literals import empty_frame

PARTITION = "part"
_WHOLE_TABLE = ""

Inputs = Mapping[str, str | None]


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. `folders` maps each partition to its path relative to the table directory.

    `layout` records the partitioning scheme, which must not change over the table's lifetime.
    `copy` is the name of the data directory written for this version, and `size` is that directory's size in bytes.
    `inputs` holds the version of each source used to build the snapshot.
    """

    number: int
    run_id: str
    schema: StructType
    folders: dict[str, str]
    layout: str
    copy: str = ""
    inputs: Inputs = field(default_factory=dict)
    size: int | None = None

    def copies(self) -> set[str]:
        """Return the names of all data directories that this version references."""
        return {
            self.copy,
            *(folder.split("/")[1] for folder in self.folders.values()),
        } - {""}


class SnapshotStore:
    """A store of versioned Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystemClient(spark)

    def _record_path(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/versions/{number:010d}.json"

    def data_folder(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    def history(self, table: str) -> Iterator[Version]:
        """Yield the table's versions, newest first."""
        for number in range(
            self._files.last_number(partial(self._record_path, table)), 0, -1
        ):
            yield self.version(table, number)

    def version(self, table: str, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._record_path(table, number)))
        return Version(**manifest | {"schema": StructType.fromJson(manifest["schema"])})

    def current(self, table: str) -> Version | None:
        return next(self.history(table), None)

    def is_whole(self, table: str, version: Version) -> bool:
        """Check that a version's data directory has its recorded size. A missing file would silently drop rows."""
        return self._files.has_size(
            f"{self.data_folder(table)}/{version.copy}", version.size
        )

    def paths(
        self, table: str, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a version's data paths, optionally pruned to `partitions` if the table is partitioned."""
        selected = (
            version.folders.keys()
            if partitions is None
            else version.folders.keys() & {*partitions, _WHOLE_TABLE}
        )
        return [
            f"{self.root}/{table}/{version.folders[partition]}"
            for partition in sorted(selected)
        ]

    def read(
        self,
        table: str,
        version: Version | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current or a given version of the table, optionally pruned to `partitions`."""
        version = version or self.current(table)
        if version is None:
            raise LookupError(f"{table} has not been published in {self.root}")
        paths = self.paths(table, version, partitions)
        if not paths:
            return empty_frame(self.spark, version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def define(self, table: str, schema: StructType, layout: str = "") -> None:
        """Create an empty table if it does not exist. Raise if it exists with a different partition layout."""
        current = self.current(table)
        if current is None:
            self.record(table, Version(1, "", schema, {}, layout))
        elif current.layout != layout:
            raise ValueError(
                f"{table} is partitioned by {current.layout!r}, not by {layout!r}"
            )

    def draft(
        self,
        table: str,
        rows: DataFrame,
        run_id: str,
        inputs: Inputs | None = None,
        **options,
    ) -> "Draft":
        """Stage the next version with the given Parquet `options`, partitioned by the `PARTITION` column if present."""
        current = self.current(table)
        number, layout = (current.number + 1, current.layout) if current else (1, "")
        dest = ManagedFolder(self.spark, self.data_folder(table), f"{number:010d}")
        dir_name = posixpath.basename(dest.path)
        writer = rows.write.mode("append").options(**PARQUET_OPTIONS | options)
        with _cleanup_on_error(dest):
            if PARTITION in rows.columns:
                writer.partitionBy(PARTITION).parquet(dest.path)
                partition_dirs = self._files.names(f"{dest.path}/{PARTITION}=*")
                paths = {
                    name.partition("=")[2]: f"data/{dir_name}/{name}"
                    for name in partition_dirs
                }
            else:
                writer.parquet(dest.path)
                paths = {_WHOLE_TABLE: f"data/{dir_name}"}
        schema = StructType(
            [column for column in rows.schema if column.name != PARTITION]
        )
        version = Version(
            number,
            run_id,
            schema,
            paths,
            layout,
            dir_name,
            dict(inputs or {}),
            self._files.size(dest.path),
        )
        return Draft(self, table, version, dest)

    def publish(
        self,
        table: str,
        rows: DataFrame,
        run_id: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows. `validate` runs on them first and can raise to abort."""
        return self.draft(table, rows, run_id).publish(validate)

    def publish_partitions(
        self,
        table: str,
        rows: DataFrame,
        run_id: str,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Write rows partitioned by `PARTITION`, overwriting the partitions in `replacing`, or the whole table if None.

        An overwritten partition that receives no rows is dropped. Other partitions keep their existing files.
        """
        draft = self.draft(table, rows, run_id)
        staged, retained = draft.version, {}
        if staged.number > 1 and replacing is not None:
            previous = self.version(table, staged.number - 1).folders
            retained = {
                partition: previous[partition]
                for partition in sorted(previous.keys() - set(replacing))
            }
        if conflicts := sorted(retained.keys() & staged.folders.keys()):
            draft.discard()
            raise ValueError(
                f"rows for {table} fall into partitions that are not being replaced: {conflicts}"
            )
        self.record(table, replace(staged, folders=retained | staged.folders))

    def record(self, table: str, version: Version) -> None:
        """Commit a version by writing its manifest. Fails if a concurrent writer has committed the same number."""
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._files.create_text(
            self._record_path(table, version.number), json.dumps(manifest)
        )


@dataclass(frozen=True)
class Draft:
    """A staged version whose files are written but not visible to readers until it is published."""

    store: SnapshotStore
    table: str
    version: Version
    folder: ManagedFolder

    def rows(self) -> DataFrame:
        return self.store.read(self.table, self.version)

    def without(self, *columns: str) -> "Draft":
        """Return a draft with `columns` dropped from its schema, without rewriting the data files."""
        schema = StructType(
            [column for column in self.version.schema if column.name not in columns]
        )
        return replace(self, version=replace(self.version, schema=schema))

    def publish(self, validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Commit the draft and return its rows. If `validate` raises on them, the draft is discarded instead."""
        df = self.rows()
        if validate:
            with _cleanup_on_error(self.folder):
                validate(df)
        self.store.record(self.table, self.version)
        return df

    def discard(self) -> None:
        self.folder.remove()


@contextmanager
def _cleanup_on_error(unpublished: ManagedFolder) -> Iterator[None]:
    try:
        yield
    except Exception:
        unpublished.remove()
        raise
