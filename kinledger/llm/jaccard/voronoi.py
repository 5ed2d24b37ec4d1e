"""Metric-space similarity self-join of the sets in each region, using Jaccard distance.

Pivots partition a region into Voronoi cells. By the triangle inequality, a set can link into another cell only if that
cell's pivot is at most twice the maximum link distance farther away than its own; such a set is replicated to that
cell. Cells are partitioned recursively, by Spark while they are too large for a task and then in memory (Jacox and
Samet, "Metric space similarity joins", 2008; Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012).

Within a task, every region is split regardless of size. The distances used for cell assignment also identify the
pivots' links, so the pivots are then removed and the recursion ends when fewer than two sets remain. Only dense
clusters that pivots cannot split fall back to tiled pairwise comparison.

Each split appends bits to a set's `marks` bitmask, which are set where it is a replica. Two sets are compared only if
their bitmasks are disjoint, so each link is found exactly once.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from kinledger.llm.frames import join_stored
from kinledger.llm.jaccard.components import find_local_components
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.sources.scratch import Scratch

_NUM_PIVOTS = 32
# Regions with at most this many sets are split again, even if that only removes their pivots.
_SMALL_REGION_SETS = 8
# Approximate limit on sets per region, regardless of set size, because cost grows with the number of pairs.
_TILE_SETS = 512
# Maximum split depth, applied separately in Spark and within a task, so that `marks` fits in a long.
_MAX_SPLITS = 28
# A cell that retains more than this fraction of its parent region is not split by pivots again.
_PROGRESS_THRESHOLD = 0.9
_MEMBER_COLUMNS = ("region", "marks", "doc_id", "copies", "n_shingles", "shingles")

# Batches of links, each given as two arrays of endpoint row indices.
Links = Iterator[tuple[np.ndarray, np.ndarray]]


def link_regions(
    members: DataFrame, threshold: Fraction, task_shingles: int, scratch: Scratch
) -> DataFrame:
    """Find all links within each `region` of staged rows with `doc_id`, `copies`, `n_shingles` and packed `shingles`.

    Individual pairs are not returned. Each output row connects a `doc_id` to its local component's `root` and gives a
    partial count of its `links`, including links to exact duplicates of the matched documents.
    """

    def join_region(region: pa.Table) -> pa.Table:
        doc_ids = region["doc_id"].to_numpy()
        copy_counts = region["copies"].to_numpy()
        roots = np.arange(len(region))
        link_counts = np.zeros(len(region), np.int64)
        for a, b in _find_links(
            ShingleSets.unpack(region["shingles"]),
            region["marks"].to_numpy(),
            threshold,
        ):
            np.add.at(link_counts, a, copy_counts[b])
            np.add.at(link_counts, b, copy_counts[a])
            roots = find_local_components(len(roots), roots[a], roots[b])[roots]
        return pa.table(
            {"doc_id": doc_ids, "root": doc_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    members = members.withColumns(
        {"region": col("region").cast("string"), "marks": lit(0).cast("long")}
    )
    regions = reduce(
        DataFrame.union,
        _split_oversized_regions(members, threshold, task_shingles, scratch),
    )
    return regions.groupBy("region").applyInArrow(
        join_region, "doc_id long, root long, links long"
    )


def _split_oversized_regions(
    members: DataFrame, threshold: Fraction, task_shingles: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split regions until each fits in a task. A region's id is its path through the cell hierarchy."""
    members = members.withColumn("parent_load", lit(None).cast("long"))
    for depth in range(_MAX_SPLITS + 1):
        load = F.sum(greatest("n_shingles", lit(task_shingles // _TILE_SETS)))
        oversized = members.groupBy("region").agg(
            load.alias("load"), count("*").alias("sets")
        )
        oversized = scratch.stage(
            oversized.filter((col("load") > task_shingles) & (col("sets") > 2))
        )
        if not oversized.count():
            yield members.select(*_MEMBER_COLUMNS)
            return
        n_slices = least(ceil(2 * col("load") / task_shingles), col("sets"))
        salted = join_stored(
            members, oversized, ["region"], "left", spread_by="doc_id"
        ).withColumn("slices", n_slices)
        salted = salted.withColumn("slice", pmod(xxhash64("doc_id"), "slices"))
        needs_tiling = expr(
            f"{depth} = {_MAX_SPLITS} OR coalesce(load > {_PROGRESS_THRESHOLD} * parent_load, false)"
        )
        yield salted.filter("load IS NULL").select(*_MEMBER_COLUMNS)
        yield _split_into_tiles(
            salted.filter("load IS NOT NULL").filter(needs_tiling)
        ).select(*_MEMBER_COLUMNS)
        members = scratch.stage(
            _partition_by_pivots(
                salted.filter("load IS NOT NULL").filter(~needs_tiling), threshold
            )
        )


def _partition_by_pivots(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Sample candidate pivots from each region, replicate them to each of its slices, and assign sets to cells."""

    def partition_slice(batch: pa.Table, sample: pa.Table) -> pa.Table:
        rows = np.empty(0, np.int64)
        cells = np.empty(0, np.int64)
        is_replica = np.empty(0, bool)
        if len(batch):
            candidates = ShingleSets.unpack(sample.sort_by("draw")["pivot"])
            pivots = candidates.take(_pivots_among(candidates, threshold))
            intersection, union = ShingleSets.unpack(batch["shingles"]).compared_with(
                pivots
            )
            rows, cells, is_replica = _assign_cells(1 - intersection / union, threshold)
        return (
            batch.take(rows)
            .append_column("cell", [cells])
            .append_column("is_guest", [is_replica])
        )

    sample_rank = row_number().over(
        Window.partitionBy("region").orderBy(xxhash64("region", "doc_id"), "doc_id")
    )
    sample = members.withColumn("draw", sample_rank).filter(col("draw") <= _NUM_PIVOTS)
    sample = sample.selectExpr(
        "region AS origin",
        "explode(sequence(0, slices - 1)) AS to",
        "draw",
        "shingles AS pivot",
    )
    salted = members.select(*_MEMBER_COLUMNS, col("load").alias("parent_load"), "slice")
    schema = salted.schema.toNullable().add("cell", "long").add("is_guest", "boolean")
    assignments = (
        salted.groupBy("region", "slice")
        .cogroup(sample.groupBy("origin", "to"))
        .applyInArrow(partition_slice, schema)
    )
    updated_columns = {
        "region": concat_ws("/", "region", "cell"),
        "marks": expr("marks * 2 + int(is_guest)"),
    }
    return assignments.withColumns(updated_columns).select(
        *_MEMBER_COLUMNS, "parent_load"
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Create a region for each slice and each pair of slices. Pair regions only compare sets from different slices."""
    slice_pairs = members.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    region = concat_ws(
        ":", "region", least("slice", "other"), greatest("slice", "other")
    )
    side_bits = expr(
        "CASE WHEN slice < other THEN 1 WHEN slice > other THEN 2 ELSE 0 END"
    )
    return slice_pairs.withColumns(
        {"region": region, "marks": col("marks") * 4 + side_bits}
    )


def _compute_cell_radius(threshold: Fraction) -> float:
    """Return a cell radius that excludes unrelated sets at distance 1, even after adding the maximum link distance."""
    return 0.85 * float(threshold)


def _pivots_among(candidates: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Greedily select the indices of candidates that lie outside the cell radius of all earlier pivots."""
    pivots = []
    remaining = np.arange(len(candidates.sizes))
    while len(remaining):
        pivots.append(remaining[0])
        intersection, union = candidates.take(remaining).compared_with(
            candidates.take(remaining[:1])
        )
        remaining = remaining[
            1 - intersection[:, 0] / union[:, 0] > _compute_cell_radius(threshold)
        ]
    return np.array(pivots)


def _assign_cells(distances: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, ...]:
    """Assign sets to cells by pivot distance, returning row indices, cell ids and replica flags.

    Sets outside the radius of every pivot form an extra outlier cell. Sets are replicated only to cells with a lower id
    than their own, so a cross-cell link is found in just one of its two cells.
    """
    max_distance = float(1 - threshold) + 1e-9
    radius = _compute_cell_radius(threshold)
    n_pivots = distances.shape[1]
    nearest_distance = distances.min(axis=1)
    primary_cells = np.where(
        nearest_distance <= radius, distances.argmin(axis=1), n_pivots
    )
    in_window = (
        distances
        <= np.minimum(nearest_distance + 2 * max_distance, radius + max_distance)[
            :, None
        ]
    )
    replica_rows, replica_cells = np.nonzero(
        in_window & (np.arange(n_pivots) < primary_cells[:, None])
    )
    rows = np.concatenate([np.arange(len(primary_cells)), replica_rows])
    return (
        rows,
        np.concatenate([primary_cells, replica_cells]),
        np.arange(len(rows)) >= len(primary_cells),
    )


def _find_links(
    sets: ShingleSets, marks: np.ndarray, threshold: Fraction, depth: int = 0
) -> Links:
    """Yield the links of an in-memory region: first those of its pivots, then recursively those within each cell."""
    n_sets = len(marks)
    if n_sets < 2 or np.bitwise_and.reduce(marks):
        return
    sample = np.random.default_rng(depth).permutation(n_sets)[:_NUM_PIVOTS]
    pivots = sample[_pivots_among(sets.take(sample), threshold)]
    intersection, union = sets.compared_with(sets.take(pivots))
    if len(pivots) == 1 and (intersection / union).min() < threshold:
        # Bisect a single-cell region by adding the set farthest from its pivot as a second pivot.
        pivots = np.append(pivots, (intersection / union).argmin())
        intersection, union = sets.compared_with(sets.take(pivots))
    a, b = np.nonzero(
        intersection * threshold.denominator >= union * threshold.numerator
    )
    should_emit = (marks[a] & marks[pivots[b]] == 0) & (
        ~np.isin(a, pivots) | (a < pivots[b])
    )
    yield a[should_emit], pivots[b[should_emit]]

    remaining = np.delete(np.arange(n_sets), pivots)
    rows, cells, is_replica = _assign_cells(
        1 - intersection[remaining] / union[remaining], threshold
    )
    should_split = (
        n_sets <= _SMALL_REGION_SETS
        or np.linalg.norm(np.bincount(cells)) <= _PROGRESS_THRESHOLD * n_sets
    )
    if not should_split or depth + 1 == _MAX_SPLITS:
        yield from (
            (remaining[a], remaining[b])
            for a, b in _tile_links(sets.take(remaining), marks[remaining], threshold)
        )
        return
    for cell in np.unique(cells):
        cell_rows = remaining[rows[cells == cell]]
        replica_flags = is_replica[cells == cell]
        for a, b in _find_links(
            sets.take(cell_rows),
            marks[cell_rows] * 2 + replica_flags,
            threshold,
            depth + 1,
        ):
            yield cell_rows[a], cell_rows[b]


def _tile_links(sets: ShingleSets, marks: np.ndarray, threshold: Fraction) -> Links:
    slices = [
        np.arange(start, min(start + _TILE_SETS, len(marks)))
        for start in range(0, len(marks), _TILE_SETS)
    ]
    for left, right in combinations_with_replacement(slices, 2):
        rows = np.union1d(left, right)
        tile = sets.take(rows)
        intersection = tile.overlaps()
        union = tile.sizes[:, None] + tile.sizes - intersection
        a, b = np.nonzero(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        should_emit = (
            (marks[rows[a]] & marks[rows[b]] == 0)
            & (a < len(left))
            & (b >= len(rows) - len(right))
        )
        yield rows[a[should_emit]], rows[b[should_emit]]
