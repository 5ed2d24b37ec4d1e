"""Partition documents into shards of nearly equal byte size using a histogram sort."""

from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from kinledger.llm.expressions import array_literal
from kinledger.llm.frames import get_unused_column_name
from kinledger.llm.splitters import (
    FIRST_SPLITTER,
    Splitter,
    build_even_targets,
    repartition_by_splitters,
    find_splitters,
    compute_histogram,
    with_row_ids,
    sort_key,
)
from kinledger.operators.skew import get_shuffle_partitions
from kinledger.sources.scratch import Scratch


class _Boundaries(NamedTuple):
    """Lower bounds of the shards and range partitions. `are_even` is false if tied keys made any miss its target."""

    shard_starts: list[Splitter]
    range_starts: list[Splitter]
    are_even: bool


def assign_shards(
    documents: DataFrame,
    shards: int,
    order_by: Sequence[Column] = (),
    tolerance: float = 0.002,
    row_overhead: int = 8,
    task_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each document's `size`, `shard` and `slot` (its contiguous, zero-based index within the shard).

    Size is the UTF-8 byte length of `text` plus `row_overhead`. Shards and slots are ordered by the integer columns in
    `order_by`. The default is the text hash and then `doc_id`, which mixes sources and keeps duplicate texts adjacent.
    Every shard is within `tolerance` of an equal share, or within the largest document's size if that is greater.
    Duplicate texts are split across shards only when this requires it.

    Texts are shuffled once. Each shard is sorted in range partitions of at most about `task_bytes`, whose starting
    slots are known from the histograms, so no task has to hold a whole shard.

    Null texts count as zero bytes and null keys sort first. All rows are kept, and rows that tie on the full key, such
    as duplicates, get adjacent slots. If key skew prevents balanced shards or ranges, the table is materialized once
    with row ids as a tiebreaker. Small inputs may leave some shards empty, and empty input returns an empty result.
    Existing `size`, `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key_col = get_unused_column_name(documents, "key")
    range_col = get_unused_column_name(documents, "range")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + row_overhead
    keyed = documents.withColumns(
        {
            key_col: sort_key(*order_by or (xxhash64("text"), col("doc_id"))),
            "size": size,
        }
    )

    def find_boundaries(df: DataFrame) -> _Boundaries:
        with Scratch(df.sparkSession) as scratch:
            weights = scratch.stage(
                df.select(col(key_col).alias("key"), col("size").alias("weight"))
            )
            return _compute_boundaries(weights, shards, tolerance, task_bytes)

    shard_starts, range_starts, is_balanced = find_boundaries(keyed)
    if not is_balanced:
        keyed = (
            with_row_ids(keyed, range_col)
            .withColumn(key_col, concat(key_col, sort_key(col(range_col))))
            .drop(range_col)
        )
        shard_starts, range_starts, _ = find_boundaries(keyed)

    shard_ids = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[shard].rows_below
        for start, shard in zip(range_starts, shard_ids)
    ]
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard_columns = {
        "shard": array_literal(shard_ids, "int")[col(range_col)],
        "slot": array_literal(slot_offsets, "long")[col(range_col)] + index_in_range,
    }
    return (
        repartition_by_splitters(keyed, key_col, range_starts, range_col)
        .withColumns(shard_columns)
        .drop(key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded documents to a new directory as Parquet, partitioned by `shard` with file names in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_boundaries(
    weights: DataFrame, num_shards: int, tolerance: float, task_bytes: int
) -> _Boundaries:
    """Compute shard and range boundaries. Ranges only distribute work, so they get a looser tolerance than shards."""
    bins = compute_histogram(weights)
    if not bins:
        return _Boundaries([FIRST_SPLITTER], [FIRST_SPLITTER], True)
    total_weight = bins[0].weight
    max_weight = bins[0].heaviest
    num_ranges = num_shards * -(
        -max(get_shuffle_partitions(weights), total_weight // task_bytes) // num_shards
    )
    shard_targets = build_even_targets(
        total_weight,
        num_shards,
        max(tolerance * total_weight / num_shards, max_weight) / 2,
    )
    range_targets = build_even_targets(
        total_weight, num_ranges, max(total_weight / num_ranges / 4, max_weight) / 2
    )
    targets = shard_targets + [
        target
        for index, target in enumerate(range_targets, 1)
        if index % (num_ranges // num_shards)
    ]
    splitters = find_splitters(weights, bins, targets)
    is_balanced = all(
        target.is_met_by(splitter)
        for target, splitter in zip(targets, splitters, strict=True)
    )
    return _Boundaries(
        sorted([FIRST_SPLITTER, *splitters[: num_shards - 1]]),
        sorted({FIRST_SPLITTER, *splitters}),
        is_balanced,
    )
