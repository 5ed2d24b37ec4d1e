"""Optimizations that depend on source size: broadcasting, salting skewed keys and staging intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from kinledger.lineage import ResultCache
from kinledger.operators.latest import get_latest_rows
from kinledger.operators.skew import HeavyKeys, find_heavy_keys, salted_join
from kinledger.operators.summaries import find_duplicate_keys
from kinledger.settings import PARQUET_OPTIONS, Limits
from kinledger.sources.schemas import ROW_IDS
from kinledger.sources.scratch import Scratch
from kinledger.sources.tables import Sources


class Workspace:
    """Source tables, their size and skew statistics, and scratch storage for intermediate results."""

    def __init__(self, spark: SparkSession, source: str | Sources):
        self.spark = spark
        self.sources = (
            source if isinstance(source, Sources) else Sources.in_folder(spark, source)
        )
        self.limits = Limits.of(spark)
        self.once = ResultCache()

    def is_small(self, *tables: str) -> bool:
        """Return whether the combined on-disk size of the source tables is within the small-table limit."""
        return sum(map(self.sources.size, tables)) <= self.limits.small_table_bytes

    def lookup(self, df: DataFrame, table: str) -> DataFrame:
        """Add a broadcast hint if `table` is small, else let Spark choose. `df` must have no more rows than `table`."""
        return broadcast(df) if self.is_small(table) else df

    def counted_lookup(self, df: DataFrame, table: str) -> DataFrame:
        """Add a broadcast hint if `table` is small, or if staging and counting `df` shows that it is small enough.

        Intended for narrow DataFrames that usually have far fewer rows than `table`.
        """
        if self.is_small(table):
            return broadcast(df)
        df = self.stage(df)
        return (
            broadcast(df)
            if df.count() * len(df.columns) < self.limits.broadcast_ids
            else df
        )

    def spread(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Repartition by `key` across all cores if `table` is so small that a single task would do all the parsing."""
        return (
            df.repartition(self.spark.sparkContext.defaultParallelism, key)
            if self.is_small(table)
            else df
        )

    def sole_and_rivals(
        self, table: str, df: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split source rows into those whose non-null `key` is known to be unique and potential duplicates.

        Duplicates are detected by scanning only the key column. All rows are treated as potential duplicates if there
        are too many duplicate keys to broadcast, or if the table is so small that the check costs more than it saves.
        """
        if self.is_small(table):
            return df.filter("false"), df
        duplicate_keys_df = self.stage(find_duplicate_keys(df, [key]).select(key))
        if not (count := duplicate_keys_df.count()):
            return df, df.filter("false")
        if count > self.limits.broadcast_ids:
            return df.filter("false"), df
        splits = (
            df.join(broadcast(duplicate_keys_df), key, how)
            for how in ("left_anti", "left_semi")
        )
        return tuple(split_df.select(df.columns) for split_df in splits)

    def latest(self, table: str, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by `key`, keeping the highest row id. If most keys are unique, only duplicates are shuffled."""
        unique_df, candidates_df = self.sole_and_rivals(table, df, key)
        return unique_df.unionByName(
            get_latest_rows(
                self.spread(table, candidates_df, key), [key], [ROW_IDS[table]]
            )
        )

    def heavy_keys(self, table: str, column: str = "referral_id") -> HeavyKeys:
        """Return the skewed keys of a source column, caching the result."""
        return self.once(
            (table, column),
            lambda: self.heavy_keys_in(self.sources[table], column, table),
        )

    def heavy_keys_in(self, df: DataFrame, column: str, *tables: str) -> HeavyKeys:
        """Find the skewed keys in a column of `df`. Detection is skipped if it derives from small source `tables`."""
        if tables and self.is_small(*tables):
            return HeavyKeys(column)
        return find_heavy_keys(df, column, self.limits.heavy_key_rows)

    def join(
        self,
        table: str,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: str = "referral_id",
    ) -> DataFrame:
        """Join `df` to a lookup table, salting skewed keys. `df` must include the row id of its source `table`."""
        return salted_join(
            df, lookup_df, self.heavy_keys(table, on), ROW_IDS[table], how
        )

    @property
    def _scratch(self) -> Scratch:
        return self.once(Scratch, lambda: Scratch(self.spark, **PARQUET_OPTIONS))

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` by writing it to shared storage and reading it back."""
        return self._scratch.stage(df)

    def stage_if_large(self, df: DataFrame, table: str) -> DataFrame:
        """Stage `df` unless its source `table` is so small that the write would dominate the cost."""
        return df if self.is_small(table) else self.stage(df)

    def stage_for(self, heavy_keys: HeavyKeys, df: DataFrame) -> DataFrame:
        """Stage a window's input if it has skewed keys, since splitting them reads the input repeatedly."""
        return self.stage(df) if heavy_keys else df

    def keyed(
        self, df: DataFrame, column: str, table: str
    ) -> tuple[DataFrame, HeavyKeys]:
        """Return `df`, staged unless `table` is small, and its skewed keys for a window over a derived column."""
        df = self.stage_if_large(df, table)
        return df, self.heavy_keys_in(df, column, table)

    def clear(self) -> None:
        """Delete the staged tables and invalidate cached results that may depend on them."""
        self._scratch.discard()
        self.once = ResultCache()
