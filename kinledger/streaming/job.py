"""Base classes for streaming jobs.

Casework rows arrive weeks or months late and none may be dropped, so Spark cannot use a watermark to evict state.
To avoid an unbounded state store on the executors, state is kept in a partitioned table on shared storage, and each
micro-batch reads and writes only the affected partitions.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from kinledger.incremental.tables import AppendTable
from kinledger.operators.latest import get_latest_rows
from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run
from kinledger.sources.scratch import Scratch


class StreamJob(ABC):
    """Keeps a table in the run's store up to date. The checkpoint is in the same store, so both resume together."""

    name: str

    def __init__(self, run: Run, files_per_batch: int | None = None):
        self.run = run
        self._files_per_batch = files_per_batch

    def source(self, table: str) -> DataFrame:
        return self.run.sources.stream(table, self._files_per_batch)

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the input stream, filtered to the rows and columns that the job needs."""

    @abstractmethod
    def prepare(self, changes: DataFrame) -> None:
        """Create the stored tables if needed, so that they can be read before the first batch."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        """Process one micro-batch. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, for example with `processingTime="5 minutes"`."""
        changes = self.changes()
        self.prepare(changes)
        writer = changes.writeStream.foreachBatch(
            lambda df, epoch_id: self.absorb(df, f"{self.name}-{epoch_id}")
        )
        writer = writer.option(
            "checkpointLocation", f"{self.run.store.root}/_checkpoints/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


class FactStreamJob(StreamJob):
    """A streaming job that computes each group's result from the distinct facts received so far.

    Out-of-order and duplicate rows therefore cannot affect the result. Each batch appends new facts, recomputes the
    affected groups and appends their result rows. Reads return the latest revision for each `result_key`.
    """

    # Grouping columns. The first one determines the partition.
    group: tuple[str, ...]
    result_key: tuple[str, ...]
    fact_partitioning: str
    result_partitioning: str

    def __init__(
        self, run: Run, files_per_batch: int | None = None, most_pieces: int = 64
    ):
        super().__init__(run, files_per_batch)
        self.facts = AppendTable(
            run.store,
            f"{self.name}_facts",
            self.fact_partitioning,
            self.group[0],
            most_pieces,
        )
        self.result = AppendTable(
            run.store,
            self.name,
            self.result_partitioning,
            self.result_key[0],
            most_pieces,
        )

    @abstractmethod
    def summarize(self, facts: DataFrame) -> DataFrame:
        """Compute the result rows for `facts`, which must contain complete groups."""

    def prepare(self, changes: DataFrame) -> None:
        self.facts.define(changes)
        self.result.define(
            self.summarize(self.facts.read([])).withColumn("revision", lit(0))
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        with Scratch(self.run.spark) as scratch:
            batch_df = scratch.stage(batch_df)
            existing_facts = self._known_facts(batch_df)
            self.facts.append(
                batch_df.subtract(existing_facts), lambda facts: facts, batch_id
            )
            updates = self.summarize(
                scratch.stage(existing_facts.unionByName(batch_df).distinct())
            )
            revision = lit(self.run.store.current(self.name).number)
            self.result.append(
                updates.withColumn("revision", revision), self._newest, batch_id
            )

    def _known_facts(self, df: DataFrame) -> DataFrame:
        """Return the stored facts for the groups that appear in `df`."""
        group_hash = xxhash64(*self.group).alias("_group")
        facts = self.facts.read_near(df).select(
            "*", group_hash, F.hash(*df.columns).alias("_fact")
        )
        hot_keys = self.run.heavy_keys_in(facts, "_group")
        return salted_join(
            facts, df.select(group_hash).distinct(), hot_keys, "_fact", "left_semi"
        ).select(df.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.result_key, ["revision"])

    def read(self) -> DataFrame:
        return self._newest(self.result.read()).drop("revision")
