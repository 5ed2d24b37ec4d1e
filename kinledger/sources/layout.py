"""Partition and sort stored tables to maximize data skipping on lookups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from kinledger.sources.store import PARTITION

# Default partition for rows whose partition value is null.
_NULL_PARTITION = "none"
# A page is the smallest unit a lookup can read. Parquet's default row limit is ten times this.
_PAGE_ROWS = 2000
# Bloom filters are sized for up to this many distinct keys per row group, and shrink when there are fewer.
_KEYS_PER_ROW_GROUP = 200_000


@dataclass(frozen=True)
class Layout:
    """Table layout for lookups by the `keys` columns and by `partition`, a (name, SQL string expression) pair.

    Each partition value has its own directory. Partitions and keys need only a sort within each task, with no shuffle.
    Parquet then skips row groups using dictionaries or Bloom filters, and pages using min/max statistics. List
    low-cardinality keys first, so that the next key's sorted runs span many pages.
    """

    keys: tuple[str, ...] = ()
    partition: tuple[str, str] | None = None

    def lookups(self) -> dict[str, Column]:
        """Map each lookup name to the column expression it filters on."""
        partition_lookup = (
            {self.partition[0]: expr(self.partition[1])} if self.partition else {}
        )
        return partition_lookup | {key: col(key) for key in self.keys}

    def partitions_for(self, lookup: str, value: str | None) -> list[str] | None:
        """Return the partitions a lookup must scan, or None if it must scan all of them."""
        if self.partition and lookup == self.partition[0]:
            return [_NULL_PARTITION if value is None else value]
        return None

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add any partition column and sort for writing. Each task writes one file per partition value it holds."""
        if not self.partition:
            return df.sortWithinPartitions(*self.keys) if self.keys else df
        with_partition = df.withColumn(
            PARTITION, coalesce(expr(self.partition[1]), lit(_NULL_PARTITION))
        )
        return with_partition.sortWithinPartitions(PARTITION, *self.keys)

    def parquet_options(self) -> dict[str, object]:
        lookup_options = {
            "parquet.page.row.count.limit": _PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        options: dict[str, object] = lookup_options if self.keys else {}
        for key in self.keys:
            options[f"parquet.bloom.filter.enabled#{key}"] = True
            options[f"parquet.bloom.filter.expected.ndv#{key}"] = _KEYS_PER_ROW_GROUP
        return options
