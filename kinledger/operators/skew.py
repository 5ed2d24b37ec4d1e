"""Skewed key detection and salted joins."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
)

# Split at most this many keys, or one per shuffle partition if that is more. Any remaining key has fewer rows than
# an average task.
MAX_HEAVY_KEYS = 1000


@dataclass(frozen=True)
class HeavyKeys:
    """The skewed values of `column`, whose rows must be distributed across tasks.

    The listed values affect only performance, never results. If there are none, operators skip skew handling. `shares`
    holds the number of tasks to use for each value, where known.
    """

    column: str
    values: tuple = ()
    shares: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    def matches(self) -> Column:
        """Return a predicate matching rows with a heavy key. Null can be a heavy key too."""
        key = col(self.column)
        is_listed = key.isin([value for value in self.values if value is not None])
        return (
            key.isNull() | is_listed
            if None in self.values
            else key.isNotNull() & is_listed
        )

    def salts(self, most: int) -> Column:
        """Return each row's salt count: its key's `shares` entry capped at `most`, or 1 if the key is not heavy."""
        values_by_salt_count = defaultdict(list)
        for value, count in zip_longest(self.values, self.shares, fillvalue=most):
            values_by_salt_count[min(count, most)].append(value)
        cases = (
            when(HeavyKeys(self.column, tuple(values)).matches(), count)
            for count, values in values_by_salt_count.items()
        )
        return coalesce(*cases, lit(1))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_heavy_keys(df: DataFrame, column: str, threshold: int) -> HeavyKeys:
    """Find the most frequent keys with over `threshold` rows, in one scan of `column` with map-side aggregation.

    Each key's salt count is the power of two that leaves each task with fewer than `threshold` / 2 rows.
    """
    counts = (
        df.groupBy(column)
        .agg(F.count("*").alias("_rows"))
        .filter(col("_rows") > threshold)
    )
    top_keys = counts.orderBy(desc("_rows"), column).take(
        max(MAX_HEAVY_KEYS, get_shuffle_partitions(df))
    )
    salt_counts = (
        1 << (2 * count // max(threshold, 1)).bit_length() for _, count in top_keys
    )
    return HeavyKeys(column, tuple(value for value, _ in top_keys), tuple(salt_counts))


def _salt_count(facts: DataFrame, heavy_keys: HeavyKeys) -> Column:
    return heavy_keys.salts(most=4 * get_shuffle_partitions(facts))


def _with_salt(facts: DataFrame, heavy_keys: HeavyKeys, salt_by: str) -> DataFrame:
    return facts.withColumn(
        "_salt", pmod(F.hash(salt_by), _salt_count(facts, heavy_keys))
    )


def partition_for_salted_join(
    facts: DataFrame, heavy_keys: HeavyKeys, salt_by: str
) -> tuple[DataFrame, list[str]]:
    """Repartition `facts` for `salted_join`, returning the DataFrame and its partition columns.

    A window partitioned by those columns, or a superset of them, can then reuse the join's shuffle.
    """
    if not heavy_keys:
        return facts.repartition(heavy_keys.column), [heavy_keys.column]
    return _with_salt(facts, heavy_keys, salt_by).repartition(
        heavy_keys.column, "_salt"
    ), [heavy_keys.column, "_salt"]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    heavy_keys: HeavyKeys,
    salt_by: str,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join on `heavy_keys.column` and `also_on`, salting heavy keys to distribute their fact rows across tasks.

    The salt is derived from the `salt_by` column, so it is deterministic across task retries. Only lookup rows with
    heavy keys are replicated. For join types that keep unmatched lookup rows, they are replicated only to the salts
    their fact rows use, which requires a second scan of `facts`.
    """
    join_keys = [heavy_keys.column, *also_on]
    if not heavy_keys:
        return facts.join(lookup, join_keys, how)
    salt_count = _salt_count(facts, heavy_keys)
    salted_facts = (
        facts if "_salt" in facts.columns else _with_salt(facts, heavy_keys, salt_by)
    )
    if how in ("inner", "left", "left_semi", "left_anti"):
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), salt_count - 1))
        )
    else:
        used_salts = (
            salted_facts.filter(heavy_keys.matches())
            .select(*join_keys, "_salt")
            .distinct()
        )
        replicated_lookup = lookup.join(used_salts, join_keys, "left").fillna(
            0, "_salt"
        )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def repeat_rows(df: DataFrame, times: Column, block_rows: int = 10_000) -> DataFrame:
    """Repeat each row `times` times (at least once). Large counts are split into blocks and shuffled before exploding."""
    blocks = df.withColumn("_first", explode(sequence(lit(1), times, lit(block_rows))))
    repartitioned = blocks.repartition(get_shuffle_partitions(df), *blocks.columns)
    copy_indices = sequence("_first", least(times, col("_first") + (block_rows - 1)))
    return repartitioned.withColumn("_copy", explode(copy_indices)).drop(
        "_first", "_copy"
    )
