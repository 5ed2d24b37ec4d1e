"""Histogram sort: split a key space into ranges of a target weight without shuffling the rows.

Each partition sums its row weights between candidate boundaries, called probes. The sums give the exact cumulative
weight below each probe. If no probe is close enough to a target, new probes subdivide the bin that contains it (Kalé
and Krishnan, "A comparison based parallel sorting algorithm", 1993). Only the histograms are collected to the driver.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
)

from kinledger.llm.expressions import array_literal, binary_search_max
from kinledger.llm.frames import kept

_PROBES_PER_PASS = 4096
_MIN_PROBES_PER_BIN = 16
# Sorts after every hexadecimal key.
_MAX_KEY_SENTINEL = "G"


class Splitter(NamedTuple):
    """The lower bound of a key range, with the exact weight and row count below it."""

    key: str
    weight_below: int
    rows_below: int


class SplitTarget(NamedTuple):
    """The target cumulative weight below a splitter, with an absolute tolerance of `slack`."""

    weight: float
    slack: float

    def is_met_by(self, splitter: Splitter) -> bool:
        return abs(splitter.weight_below - self.weight) <= self.slack


FIRST_SPLITTER = Splitter("", 0, 0)


def sort_key(*columns: Column) -> Column:
    """Encode integer columns as one fixed-width, order-preserving hex string. Nulls are treated as the minimum long."""
    min_long = lit(-(1 << 63))
    unsigned = (
        coalesce(column.cast("long"), min_long).bitwiseXOR(min_long)
        for column in columns
    )
    return concat(*(lpad(F.hex(column), 16, "0") for column in unsigned))


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add unique row ids as a tiebreaker. The result is materialized to keep ids stable across passes and retries."""
    return kept(df.withColumn(id_col, monotonically_increasing_id()))


def build_even_targets(
    total_weight: int, num_ranges: int, slack: float
) -> list[SplitTarget]:
    return [
        SplitTarget(total_weight * index / num_ranges, slack)
        for index in range(1, num_ranges)
    ]


def range_number(key: Column, lower_bounds: Sequence[str]) -> Column:
    """Return the index of the last entry in the sorted `lower_bounds` that is less than or equal to `key`."""
    bounds_array = array_literal(lower_bounds, "string")
    return (
        binary_search_max(
            lit(len(lower_bounds)), lambda count: get(bounds_array, count - 1) <= key
        )
        - 1
    )


def compute_histogram(weights: DataFrame, probes: Sequence[str] = ()) -> list[Row]:
    """Collect a histogram of (`key`, `weight`) rows, with bins split at `probes`.

    Each bin has its key bounds (`low`, `high`), total `weight`, row count (`rows`) and maximum weight (`heaviest`).
    """
    bins = weights.groupBy(
        range_number(col("key"), [FIRST_SPLITTER.key, *probes]).alias("bin")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        F.max("weight").alias("heaviest"),
    )
    return sorted(bins.collect())


def find_splitters(
    weights: DataFrame, bins: list[Row], targets: Sequence[SplitTarget]
) -> list[Splitter]:
    """Find a splitter for each target by refining the initial histogram. Rows with the same key are never split."""
    splitters: dict[SplitTarget, Splitter] = {}
    while True:
        weight_below = list(accumulate((bin_row.weight for bin_row in bins), initial=0))
        rows_below = accumulate((bin_row.rows for bin_row in bins), initial=0)
        edges = list(
            map(
                Splitter,
                [*(bin_row.low for bin_row in bins), _MAX_KEY_SENTINEL],
                weight_below,
                rows_below,
            )
        )
        bins_to_split = set()
        for target in set(targets) - splitters.keys():
            index = min(bisect_right(weight_below, target.weight), len(bins)) - 1
            nearest = min(
                edges[index : index + 2],
                key=lambda edge: abs(edge.weight_below - target.weight),
            )
            if target.is_met_by(nearest) or bins[index].low == bins[index].high:
                splitters[target] = nearest
            else:
                bins_to_split.add(bins[index])
        if not bins_to_split:
            return [splitters[target] for target in targets]
        probes_per_bin = max(
            _PROBES_PER_PASS // len(bins_to_split), _MIN_PROBES_PER_BIN
        )
        bins = compute_histogram(
            weights,
            sorted(
                {
                    probe
                    for row in bins_to_split
                    for probe in _generate_probes(row, probes_per_bin)
                }
            ),
        )


def _generate_probes(bin_row: Row, count: int) -> list[str]:
    low = int(bin_row.low, 16)
    high = int(bin_row.high, 16)
    probes = (
        f"{low + (high - low) * step // count:0{len(bin_row.low)}X}"
        for step in range(count + 1)
    )
    return [*probes, bin_row.high + _MAX_KEY_SENTINEL]


def repartition_by_splitters(
    df: DataFrame, key_col: str, splitters: Sequence[Splitter], range_col: str
) -> DataFrame:
    """Add each row's range index as `range_col` and repartition into one partition per range."""
    with_ranges = df.withColumn(
        range_col, range_number(col(key_col), [splitter.key for splitter in splitters])
    )
    return with_ranges.repartitionById(len(splitters), col(range_col))
