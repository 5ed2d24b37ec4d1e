"""Stored tables that support incremental, partition-level updates."""

from collections import Counter
from collections.abc import Callable, Collection
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from kinledger.sources.files import FileSystemClient
from kinledger.sources.store import PARTITION, SnapshotStore, Version

# A batch that touches more partitions than this is a bulk load, which would not benefit from predicate pushdown.
_MAX_PUSHDOWN_RANGES = 32


def partition_by_id_range(
    column: str, ids_per_partition: int = 65_536, partitions: int = 4096
) -> str:
    """Return a SQL expression that maps id ranges onto a fixed number of partitions.

    Ids increase over time and most changes affect recent records, so a batch touches few ranges. With hash
    partitioning it would touch every partition.
    """
    return f"pmod({column} div {ids_per_partition}, {partitions})"


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the calendar month of a date or timestamp."""
    return f"year({column}) * 100 + month({column})"


class PartitionedTable:
    """A table in the snapshot store, partitioned by a SQL expression of bounded cardinality.

    Each change is published together with its batch id. A batch retried after an interruption can therefore detect
    whether it was already committed, and is applied exactly once.
    """

    def __init__(self, store: SnapshotStore, name: str, partitioning: str):
        self.store = store
        self.name = name
        self._files = FileSystemClient(store.spark)
        self._partitioning = partitioning
        self._partition = expr(f"coalesce(string({partitioning}), 'none')").alias(
            PARTITION
        )

    def define(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        self.store.define(self.name, template_df.schema, self._partitioning)

    def last_batch(self) -> str | None:
        """Return the id of the batch that last changed the table."""
        current = self.store.current(self.name)
        return current and current.run_id

    def has_absorbed(self, batch_id: str) -> bool:
        """Return whether a batch with this id has already been committed."""
        return self.last_batch() == batch_id or self._files.exists(
            self._receipt(batch_id)
        )

    def _receipt(self, batch_id: str) -> str:
        return f"{self.store.root}/{self.name}/absorbed/{sha256(batch_id.encode()).hexdigest()}"

    def _is_due(self, batch_id: str) -> bool:
        """Return whether this batch differs from the last committed batch.

        If so, write a commit marker for the last batch before its version is superseded.
        """
        last_batch_id = self.last_batch()
        if (
            last_batch_id
            and last_batch_id != batch_id
            and not self._files.exists(self._receipt(last_batch_id))
        ):
            self._files.create_text(self._receipt(last_batch_id), last_batch_id)
        return last_batch_id != batch_id

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`."""
        return [
            row[PARTITION] for row in df.select(self._partition).distinct().collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.store.read(self.name, partitions=partitions)

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: str
    ) -> None:
        """Overwrite partitions with `df`. Rebalancing avoids small files and splits huge partitions across writers."""
        if self._is_due(batch_id):
            rebalanced = df.select("*", self._partition).hint("rebalance", PARTITION)
            self.store.publish_partitions(
                self.name, rebalanced, batch_id, replacing=partitions
            )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: str,
    ) -> list[str]:
        """Rewrite and return the affected partitions, applying `combine` to the union of their rows and `changes`."""
        self.define(changes)
        partitions = self.partitions_of(changes)
        # The stored rows come first so that the plan uses their session: a streaming session has AQE disabled.
        self.replace(
            partitions, combine(self.read(partitions).unionByName(changes)), batch_id
        )
        return partitions

    def _versions_around(self, batch_id: str) -> tuple[Version, Version]:
        after = next(
            version
            for version in self.store.history(self.name)
            if version.run_id == batch_id
        )
        return self.store.version(self.name, after.number - 1), after

    def batch_before(self, batch_id: str) -> str:
        """Return the id of the batch preceding a committed batch; empty for the first batch."""
        return self._versions_around(batch_id)[0].run_id

    def around(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows before and after a committed batch, limited to the partitions it changed."""
        before, after = self._versions_around(batch_id)
        changed = {
            partition for partition, _ in before.folders.items() ^ after.folders.items()
        }
        return self.store.read(self.name, before, changed), self.store.read(
            self.name, after, changed
        )


class AppendTable(PartitionedTable):
    """A table whose partitions grow by one segment ("piece") per batch, so that a batch writes only its own rows.

    Segments are sorted by the `clustered_by` column, so range filters on it can skip most data pages.
    """

    def __init__(
        self,
        store: SnapshotStore,
        name: str,
        partitioning: str,
        clustered_by: str,
        most_pieces: int = 64,
    ):
        super().__init__(store, name, partitioning)
        self._clustered_by = clustered_by
        self._most_pieces = most_pieces

    def define(self, template_df: DataFrame) -> None:
        self.store.define(
            self.name, template_df.schema, f"{self._partitioning} in pieces"
        )

    def _pieces(self, partitions: Collection[str]) -> list[str]:
        return [
            segment
            for segment in self.store.current(self.name).folders
            if _get_partition(segment) in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return super().read(
            None if partitions is None else self._pieces(set(partitions))
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match `df` on partition and clustering column."""
        column = col(self._clustered_by)
        bounds = (agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
        ranges = df.groupBy(self._partition).agg(*bounds).collect()
        stored = self.read([partition for partition, _, _ in ranges])
        if len(ranges) > _MAX_PUSHDOWN_RANGES:
            return stored
        data_type = df.schema[self._clustered_by].dataType
        predicates = (
            column.between(lit(low).cast(data_type), lit(high).cast(data_type))
            for _, low, high in ranges
        )
        return stored.filter(reduce(or_, predicates, column.isNull()))

    def append(
        self, df: DataFrame, compact: Callable[[DataFrame], DataFrame], batch_id: str
    ) -> None:
        """Append rows. A partition that has reached `most_pieces` segments is rewritten as one using `compact`."""
        if not self._is_due(batch_id):
            return
        current = self.store.current(self.name)
        segment_counts = Counter(map(_get_partition, current.folders))
        to_compact = {
            partition
            for partition, count in segment_counts.items()
            if count >= self._most_pieces
        }
        df = compact(self.read(to_compact).unionByName(df)) if to_compact else df
        segment = concat(self._partition, lit(f"_{current.number + 1}")).alias(
            PARTITION
        )
        rebalanced = df.select("*", segment).hint("rebalance", PARTITION)
        clustered = rebalanced.sortWithinPartitions(PARTITION, self._clustered_by)
        self.store.publish_partitions(
            self.name, clustered, batch_id, replacing=self._pieces(to_compact)
        )


def _get_partition(piece: str) -> str:
    return piece.rpartition("_")[0]
