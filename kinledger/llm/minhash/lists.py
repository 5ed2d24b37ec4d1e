"""Inverted index of sketch values, and assignment of candidate documents to comparison blocks.

Posting lists are never expanded into document pairs or collected in a single task. Documents are first compared with
those that have the same *leader*, the minimum id in any of their posting lists, which connects almost all duplicates.
Only lists that still span several exclusion groups (see `camps`) are then compared exhaustively, two blocks at a time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from kinledger.llm.frames import join_stored
from kinledger.sources.scratch import Scratch


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for a block; a task holds two blocks at once. Neither limit affects the result."""

    documents: int = 256
    shingles: int = 500_000

    def share_of_block(self) -> Column:
        """Return the fraction of a block a document uses, capped at half so that any two documents fit together."""
        return least(
            greatest(col("n_shingles") / self.shingles, lit(1 / self.documents)),
            lit(0.5),
        )


def find_candidate_documents(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the documents that may have a match, each with the `values` it is indexed under and its `leader`.

    Uses prefix filtering: with values ordered rarest first, two sketches that share `needed` values share one outside
    the last needed - 1 of either. Skipping those keeps boilerplate out of the index without losing any pair.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", "needed", explode("sketch").alias("value")
    )
    value_counts = postings.groupBy("value").agg(
        count("*").alias("holders"), F.min("doc_id").alias("leader")
    )
    shared = join_stored(
        postings,
        scratch.stage(value_counts.filter("holders > 1")),
        ["value"],
        spread_by="doc_id",
    )
    rarest_first = sort_array(collect_list(struct("holders", "value", "leader"))).alias(
        "lists"
    )
    ordered = (
        shared.groupBy("doc_id", "n_shingles", "needed")
        .agg(rarest_first)
        .filter("size(lists) >= needed")
    )
    candidates = ordered.withColumn(
        "lists", expr("slice(lists, 1, size(lists) - needed + 1)")
    )
    return candidates.selectExpr(
        "doc_id",
        "n_shingles",
        "lists.value AS values",
        "array_min(lists.leader) AS leader",
    )


def leader_blocks(
    candidates: DataFrame, size: BlockSize, scratch: Scratch
) -> DataFrame:
    """Assign documents to a comparison `task` by leader, with `is_whole` marking groups that fit in one block.

    An oversized group is hash-partitioned in two independent ways, so its blocks overlap enough to connect a cluster.
    """
    with_slices = _with_slice_counts(candidates, "leader", size, scratch)
    replicated = with_slices.select(
        "*", explode(sequence(lit(1), least("slices", lit(2)))).alias("cut")
    )
    task = xxhash64("leader", "cut", pmod(xxhash64("cut", "doc_id"), "slices"))
    return replicated.select(
        "doc_id", task.alias("task"), expr("slices = 1 AS is_whole")
    )


def remaining_blocks(
    members: DataFrame, size: BlockSize, scratch: Scratch
) -> DataFrame:
    """Assign `task` and `side` so that any two documents in one posting list but different exclusion groups are compared.

    `members` holds the candidate documents with their current `component`, the `is_whole` flag of their leader's group,
    and the columns added by `with_exclusion_groups`.
    """
    assignments = scratch.stage(_assign_blocks(members, size, scratch))
    postings = assignments.select(
        explode("values").alias("value"), "block", "is_whole", "camp"
    )
    uniform_group = expr("IF(min(camp) = max(camp), min(camp), NULL) AS camp")
    block_postings = scratch.stage(
        postings.groupBy("value", "block", "is_whole").agg(uniform_group)
    )
    # Blocks entirely within a list's most frequent exclusion group need no mutual comparison and are never paired.
    group_counts = block_postings.dropna().groupBy("value", "camp").count()
    dominant_groups = group_counts.groupBy("value").agg(
        max_by("camp", "count").alias("camp")
    )
    other_blocks = join_stored(
        block_postings,
        scratch.stage(dominant_groups),
        ["value", "camp"],
        "left_anti",
        spread_by="block",
    )
    other_blocks = scratch.stage(
        other_blocks.selectExpr("value", "block AS other", "camp AS other_camp")
    )
    candidate_pairs = join_stored(
        block_postings, other_blocks, ["value"], spread_by="block"
    )
    pending_pairs = candidate_pairs.filter(
        "(camp = other_camp) IS NOT TRUE AND NOT (block = other AND is_whole)"
    )
    block_pairs = pending_pairs.selectExpr(
        "array_distinct(sort_array(array(block, other))) AS blocks"
    ).distinct()
    task_blocks = scratch.stage(
        block_pairs.selectExpr("xxhash64(blocks) AS task", "explode(blocks) AS block")
    )
    return join_stored(assignments, task_blocks, ["block"]).selectExpr(
        "doc_id", "task", "block AS side", "component"
    )


def _assign_blocks(members: DataFrame, size: BlockSize, scratch: Scratch) -> DataFrame:
    """Assign each document a `block`, keeping groups that fit in one block together.

    In oversized groups, each large component gets its own blocks, and isolated components are blocked separately.
    """
    loads = (
        members.filter("NOT is_whole")
        .groupBy("component")
        .agg(F.sum(size.share_of_block()).alias("load"))
    )
    with_loads = join_stored(
        members,
        scratch.stage(loads.filter("load > 0.5")),
        ["component"],
        "left",
        spread_by="doc_id",
    )
    group_key = expr("""CASE WHEN is_whole THEN leader
                WHEN load IS NOT NULL THEN xxhash64(component)
                ELSE xxhash64(leader, is_aloof) END""")
    with_slices = _with_slice_counts(
        with_loads.withColumn("group", group_key), "group", size, scratch
    )
    block = xxhash64("group", expr("IF(is_whole, 0, pmod(xxhash64(doc_id), slices))"))
    return with_slices.select(
        "doc_id", "values", "component", "camp", "is_whole", block.alias("block")
    )


def _with_slice_counts(
    documents: DataFrame, group_col: str, size: BlockSize, scratch: Scratch
) -> DataFrame:
    """Add `slices`, the number of blocks needed for each document's group."""
    slice_counts = documents.groupBy(group_col).agg(
        ceil(F.sum(size.share_of_block())).alias("slices")
    )
    oversized_groups = scratch.stage(slice_counts.filter("slices > 1"))
    return join_stored(
        documents, oversized_groups, [group_col], "left", spread_by="doc_id"
    ).fillna(1, "slices")
