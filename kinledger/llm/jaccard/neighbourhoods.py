"""Initial partitioning for the similarity join, such that linked documents always share a region.

Unrelated texts are all at distance 1 from each other and from every pivot, so pivots alone cannot separate them, but
their rare shingles can. With shingles ordered by ascending frequency, two linked sets share several shingles in their
prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012). Documents are grouped by those shingles
without enumerating candidate pairs.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from kinledger.llm.jaccard.components import find_connected_components
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.ragged import (
    sizes_to_offsets,
    from_binary,
    get_parent_indices,
    concat_ranges,
    find_runs,
    to_binary,
)
from kinledger.llm.workers import BATCH_BYTES, map_slices
from kinledger.operators.skew import get_shuffle_partitions
from kinledger.sources.scratch import Scratch

# Maximum number of frequent shingles to rank up front, so their postings are never shuffled to a single task.
_MAX_COMMON_SHINGLES = 1_000_000
# Each document ignores up to 1/N of the overlap required for a link, so coincidental matches do not merge regions.
_IGNORED_SHARE_DIVISOR = 25
_SHINGLE_GROUP_SCHEMA = "doc_id long, holders long, anchor long, shingles long"


def assign_regions(
    texts: DataFrame,
    sizes: DataFrame,
    common_shingles: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    task_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Filter `sizes` to the documents that may have links and add their `region`.

    `sizes` holds the `doc_id` and `n_shingles` of `texts`. `common_shingles` has a row for each time a `shingle` was
    flagged as common, and only affects how the work is distributed.
    """
    top_k = (
        common_shingles.groupBy("shingle")
        .count()
        .orderBy(desc("count"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
    )
    common = top_k.toArrow()["shingle"].to_numpy().view(np.uint64)[::-1]
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_shingles / task_shingles)
    )
    build_postings = partial(
        _build_postings,
        shingle_words,
        threshold,
        buckets,
        np.sort(common),
        np.argsort(common),
    )
    postings = map_slices(
        texts, build_postings, "bucket long, keys binary, doc_ids binary", BATCH_BYTES
    )
    shingle_groups = postings.groupBy("bucket").applyInArrow(
        _count_shared_shingles, _SHINGLE_GROUP_SCHEMA
    )
    regions = find_connected_components(
        _build_prefix_edges(shingle_groups, sizes, threshold), scratch, task_shingles
    )
    return sizes.join(
        regions.selectExpr("node AS doc_id", "component AS region"), "doc_id"
    )


def _compute_prefix_fraction(threshold: Fraction) -> Fraction:
    """Return the prefix length as a fraction of the set size.

    This fraction plus one shingle covers the shingles a linked set may lack and those that both sets may ignore.
    """
    return 1 - threshold + (1 + threshold) / _IGNORED_SHARE_DIVISOR


def _build_postings(
    shingle_words: int,
    threshold: Fraction,
    buckets: int,
    common: np.ndarray,
    ranks: np.ndarray,
    texts: pa.RecordBatch,
) -> dict:
    """Hash-partition shingles into buckets as 32-bit keys; a collision only makes two shingles appear shared.

    Common shingles are keyed by rank and go to negative buckets, which are partitioned by document instead of shingle.
    They sort last, so those outside a document's prefix can be identified here and all get the same last rank.
    """
    sets = ShingleSets.of_texts(texts["text"], shingle_words)
    prefix_fraction = _compute_prefix_fraction(threshold)
    rows = get_parent_indices(sets.sizes)
    positions = np.searchsorted(common, sets.members)
    doc_ids = texts["doc_id"].to_numpy()[rows]
    keys = sets.members.astype(np.uint32)
    bucket_ids = ((sets.members >> 32) * buckets >> 32).view(np.int64)

    common_idx = np.flatnonzero(
        (positions < len(common))
        & (np.append(common, np.uint64(0))[positions] == sets.members)
    )
    common_idx = common_idx[
        np.lexsort((ranks[positions[common_idx]], rows[common_idx]))
    ]
    n_common = np.bincount(rows[common_idx], minlength=len(texts))
    last_in_prefix = (
        sets.sizes * prefix_fraction.numerator // prefix_fraction.denominator
    )
    in_prefix = (
        concat_ranges(sets.sizes - n_common, n_common)
        <= last_in_prefix[rows[common_idx]]
    )
    keys[common_idx] = np.where(in_prefix, ranks[positions[common_idx]], len(common))
    bucket_ids[common_idx] = -1 - doc_ids[common_idx] % buckets

    sorted_entries = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    order, (starts, counts) = sorted_entries & 0xFFFFFFFF, find_runs(
        sorted_entries >> 32
    )
    packed = {
        "keys": to_binary(keys[order], counts),
        "doc_ids": to_binary(doc_ids[order], counts),
    }
    return {"bucket": sorted_entries[starts] >> 32} | packed


def _count_shared_shingles(postings: pa.Table) -> pa.Table:
    """Count each document's shared shingles, grouped by document frequency (`holders`) and lowest doc id (`anchor`)."""
    keys = from_binary(postings["keys"], np.uint32)[0]
    doc_ids = from_binary(postings["doc_ids"], np.int64)[0]
    if postings["bucket"][0].as_py() < 0:
        doc_freqs = np.full(len(doc_ids), np.iinfo(np.int64).max)
        anchors = keys.astype(np.int64)
    else:
        sorted_entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
        starts, counts = find_runs(sorted_entries >> 32)
        starts = starts[counts > 1]
        counts = counts[counts > 1]
        doc_ids = doc_ids[sorted_entries[concat_ranges(starts, counts)] & 0xFFFFFFFF]
        min_doc_ids = np.minimum.reduceat(doc_ids, sizes_to_offsets(counts)[:-1])
        doc_freqs = np.repeat(counts, counts)
        anchors = np.repeat(min_doc_ids, counts)
    shared = pa.table({"doc_id": doc_ids, "holders": doc_freqs, "anchor": anchors})
    group_counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return group_counts.rename_columns({"count_all": "shingles"})


def _build_prefix_edges(
    groups: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build edges from each document to the shingle groups in its prefix, pruning the smallest groups.

    Documents with too few shared shingles to reach the threshold are excluded.
    """

    def scale_size(fraction: Fraction) -> str:
        return f"(n_shingles * {fraction.numerator} div {fraction.denominator})"

    groups = (
        groups.repartition("doc_id")
        .groupBy("doc_id", "holders", "anchor")
        .agg(F.sum("shingles").alias("shingles"))
    )
    doc_window = Window.partitionBy("doc_id")
    frequency_window = doc_window.orderBy("holders", "anchor")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        "shared": F.sum("shingles").over(unbounded_window),
        "so_far": F.sum("shingles").over(frequency_window),
    }
    candidates = groups.withColumns(sums).join(
        sizes.select("doc_id", "n_shingles"), "doc_id"
    )
    candidates = candidates.filter(
        f"n_shingles - shared <= {scale_size(1 - threshold)}"
    )
    prefix = candidates.filter(
        f"n_shingles - shared + so_far - shingles <= {scale_size(_compute_prefix_fraction(threshold))}"
    )
    weighted = prefix.withColumn(
        "weaker",
        F.sum("shingles").over(doc_window.orderBy("shingles", "holders", "anchor")),
    )
    significant_groups = weighted.filter(
        f"weaker > {scale_size(threshold / _IGNORED_SHARE_DIVISOR)}"
    )
    return significant_groups.selectExpr(
        "doc_id AS a", "xxhash64(holders, anchor) AS b"
    )
