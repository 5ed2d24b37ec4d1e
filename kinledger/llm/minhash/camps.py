"""Pruning of comparisons in large groups whose documents overlap, as with a template, but provably miss the threshold.

A shingle is *common* if it occurs in more than one component of the oversized groups. Let c(X) be the number of common
shingles in set X. Two sets from different components share at most (c(A) + c(B)) / 2 shingles, and must share
t (|A| + |B|) / (1 + t) to reach similarity t. So they cannot match if both satisfy c(X) (1 + t) < 2 t |X|. A component
whose sets all satisfy this is *isolated*. The bound is computed on full sets, so it introduces no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from kinledger.llm.frames import join_stored
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.minhash.sketches import SketchRule
from kinledger.llm.workers import Batches, map_batches, slice_by_bytes
from kinledger.sources.scratch import Scratch


def with_exclusion_groups(
    members: DataFrame, shingle_sets: DataFrame, rule: SketchRule, scratch: Scratch
) -> DataFrame:
    """Add `is_aloof` (whether the `component` is isolated) and `camp` (an exclusion group containing no new matches).

    All isolated components share one exclusion group, identified by their minimum id; every other component has its
    own. Only components with a member in a group too large for one block are checked, as the rest need few comparisons.
    """
    oversized_components = members.filter("NOT is_whole").select("component").distinct()
    if oversized_components.isEmpty():
        return members.withColumns({"is_aloof": lit(False), "camp": col("component")})
    candidates = join_stored(
        members,
        scratch.stage(oversized_components),
        ["component"],
        "left_semi",
        spread_by="doc_id",
    )
    isolated = _find_isolated_components(
        scratch.stage(candidates.select("doc_id", "component", "n_shingles")),
        shingle_sets,
        rule,
        scratch,
    )
    min_isolated_id = isolated.agg(F.min("component")).first()[0]
    flagged = join_stored(
        members,
        isolated.withColumn("is_aloof", lit(True)),
        ["component"],
        "left",
        spread_by="doc_id",
    )
    exclusion_group = when(col("is_aloof"), min_isolated_id).otherwise(col("component"))
    return flagged.fillna(False, "is_aloof").withColumn("camp", exclusion_group)


def _find_isolated_components(
    candidates: DataFrame, shingle_sets: DataFrame, rule: SketchRule, scratch: Scratch
) -> DataFrame:
    postings = map_batches(
        join_stored(shingle_sets, candidates, ["doc_id"]),
        _build_postings,
        "doc_id long, component long, shingle long",
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_common")
    )
    common_shingles = scratch.stage(shingle_flags.filter("is_common").select("shingle"))
    common_counts = (
        join_stored(
            postings, common_shingles, ["shingle"], "left_semi", spread_by="doc_id"
        )
        .groupBy("doc_id")
        .count()
    )
    numerator, denominator = rule.similarity.as_integer_ratio()
    is_below_bound = col("count") * (denominator + numerator) < 2 * numerator * col(
        "n_shingles"
    )
    by_component = (
        candidates.join(common_counts, "doc_id", "left")
        .fillna(0, "count")
        .groupBy("component")
    )
    component_flags = by_component.agg(bool_and(is_below_bound).alias("is_aloof"))
    return scratch.stage(component_flags.filter("is_aloof").select("component"))


def _build_postings(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch["shingles"]):
            shingle_sets = ShingleSets.unpack(batch["shingles"][chunk])
            id_columns = {
                name: np.repeat(batch[name][chunk].to_numpy(), shingle_sets.sizes)
                for name in ("doc_id", "component")
            }
            yield pa.record_batch(
                id_columns | {"shingle": shingle_sets.members.view(np.int64)}
            )
