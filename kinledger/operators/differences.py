"""Compute and apply diffs between snapshots of a table that has no key and may contain duplicate rows.

Few rows change between nightly runs, so row digests are compared first. A broadcast Bloom filter of the changed digests
then keeps most unchanged rows out of the shuffle. The filter's size is capped, so its false positive rate grows with
the number of changes, but false positives cancel out when full rows are compared. Identical rows are aggregated before
every shuffle, so even a row that makes up a third of the table causes no skew.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from kinledger.operators.skew import repeat_rows
from kinledger.settings import Limits
from kinledger.sources.scratch import Scratch

# Number of copies of a row that were inserted (positive) or deleted (negative).
CHANGE_COLUMN = "_change"
_HASH_COLUMN = "_hash"
# One Bloom filter word takes as much broadcast memory as this many ids.
_IDS_PER_WORD = 4
_BITS_PER_ROW = 4


def diff_rows(before: DataFrame, after: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each distinct row whose count differs between `before` and `after`, with the delta in `CHANGE_COLUMN`.

    Rows are compared with GROUP BY semantics: null equals null, NaN equals NaN, and -0.0 equals 0.0.
    """
    columns = after.columns
    weighted = _with_change_weight(before, -1).unionByName(
        _with_change_weight(after, 1)
    )
    # The two hashes together form a 96-bit digest.
    digests = weighted.select(
        _row_hash(columns).alias(_HASH_COLUMN),
        F.hash(*_null_safe_hash_inputs(columns)).alias("_more"),
        CHANGE_COLUMN,
    )
    changed_hashes = scratch.stage(_sum_changes(digests).select(_HASH_COLUMN))
    candidates, _ = _RowBloomFilter(changed_hashes, columns, scratch).split(weighted)
    return _sum_changes(candidates).select(*columns, CHANGE_COLUMN)


def apply_diff(df: DataFrame, changes: DataFrame, scratch: Scratch) -> DataFrame:
    """Apply the output of `diff_rows` to `df`. Deleting more copies of a row than exist removes them all.

    Only deletes need to be matched against existing rows; inserts are appended.
    """
    columns = df.columns
    changes = scratch.stage(changes)
    min_change, max_change = (
        changes.agg(F.min(CHANGE_COLUMN), F.max(CHANGE_COLUMN)).fillna(0).first()
    )
    if min_change < 0:
        deleted_hashes = changes.filter(col(CHANGE_COLUMN) < 0).select(
            _row_hash(columns).alias(_HASH_COLUMN)
        )
        delete_filter = _RowBloomFilter(deleted_hashes, columns, scratch)
        (candidate_rows, df), (candidate_changes, inserts) = delete_filter.split(
            df
        ), delete_filter.split(changes)
        changes = inserts.unionByName(
            _sum_changes(
                _with_change_weight(candidate_rows, 1).unionByName(candidate_changes)
            )
        )
    copies = changes.filter(col(CHANGE_COLUMN) == 1)
    if min_change < 0 or max_change > 1:
        copies = copies.union(
            repeat_rows(changes.filter(col(CHANGE_COLUMN) > 1), col(CHANGE_COLUMN))
        )
    return df.unionByName(copies.drop(CHANGE_COLUMN))


class _RowBloomFilter:
    """A Bloom filter of row hashes, stored as a table of 64-bit words. Each hash sets a few bits in one word."""

    def __init__(self, hashes: DataFrame, columns: Sequence[str], scratch: Scratch):
        self._size = min(
            hashes.count() + 1,
            Limits.of(hashes.sparkSession).broadcast_ids // _IDS_PER_WORD,
        )
        self._columns = columns
        self._word = pmod(_HASH_COLUMN, lit(self._size))
        bit_masks = (
            expr(f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {58 - 6 * n}) & 63))")
            for n in range(_BITS_PER_ROW)
        )
        self._bits = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        words = hashes.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = scratch.stage(words) if self._size else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. If broadcasting is disabled, all rows may match."""
        if not self._size:
            return df, df.filter("false")
        hashed = df.withColumn(_HASH_COLUMN, _row_hash(self._columns))
        might_contain = (self._word == col("_word")) & (
            col("_bits").bitwiseAND(self._bits) == self._bits
        )
        words = broadcast(self._words)
        return tuple(
            hashed.join(words, might_contain, how).drop(_HASH_COLUMN)
            for how in ("left_semi", "left_anti")
        )


def _with_change_weight(df: DataFrame, weight: int) -> DataFrame:
    return df.withColumn(CHANGE_COLUMN, lit(weight).cast("long"))


def _sum_changes(weighted: DataFrame) -> DataFrame:
    totals = weighted.groupBy(*weighted.drop(CHANGE_COLUMN).columns).agg(
        F.sum(CHANGE_COLUMN).alias(CHANGE_COLUMN)
    )
    return totals.filter(col(CHANGE_COLUMN) != 0)


def _null_safe_hash_inputs(columns: Sequence[str]) -> list[Column | str]:
    """Return the columns plus a null indicator for each, because Spark's hash functions skip nulls."""
    return [*columns, *map(isnull, columns)]


def _row_hash(columns: Sequence[str]) -> Column:
    return xxhash64(*_null_safe_hash_inputs(columns))
