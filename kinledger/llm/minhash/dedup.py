"""Grouping near-duplicate documents by their bottom-k sketches.

Documents with equal sets are first reduced to one. The sketches of the rest are inverted in `lists`, and only the few
documents that stand in a list with another have their whole sets made again and shuffled, to be linked in `sketches`.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from kinledger.llm.frames import join_stored, kept, deduplicate_by_key, quote_columns
from kinledger.llm.jaccard.components import find_connected_components
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.minhash.camps import with_exclusion_groups
from kinledger.llm.minhash.lists import (
    BlockSize,
    leader_blocks,
    find_candidate_documents,
    remaining_blocks,
)
from kinledger.llm.minhash.sketches import ComparisonBlock, SketchRule
from kinledger.llm.ragged import sizes_to_offsets
from kinledger.llm.workers import map_slices, map_text_column
from kinledger.sources.scratch import Scratch

_SKETCH_SCHEMA = "doc_id long, n_shingles long, needed int, sketch array<long>, digest long, digest_check long"


def find_minhash_groups(
    documents: DataFrame, rule: SketchRule | None = None, size: BlockSize | None = None
) -> DataFrame:
    """For each document its `doc_id`, `n_shingles`, `component_id`, and whether it is the one `kept` of its component.

    A document's set is the distinct shingles of its whole `text`, or all its words as one if they are fewer. Words lie
    between ASCII white space, with A-Z in lower case; shingles are compared by 64-bit hashes. Every link is confirmed
    on the whole sets, a similarity equal to the threshold links, and `component_id` is the lowest id that links reach.
    No list or candidate is capped, so only the rule's `miss_chance` can lose a link.

    A null, empty or blank text has no shingles and no links. A very long text is used whole. A row without `doc_id`
    links with nothing, has no component and is kept. Of rows that share a `doc_id`, the one with the greatest text
    stands for all. Other columns are ignored, and no rows give no rows.
    """
    return _compute_groups(
        deduplicate_by_key(documents.select("doc_id", "text")),
        rule or SketchRule(),
        size or BlockSize(),
    )


def drop_minhash_duplicates(
    documents: DataFrame, rule: SketchRule | None = None, size: BlockSize | None = None
) -> DataFrame:
    """The documents that `minhash_groups` keeps, with all their columns."""
    documents = deduplicate_by_key(documents)
    surplus = (
        _compute_groups(documents, rule or SketchRule(), size or BlockSize())
        .filter("NOT kept")
        .select("doc_id")
    )
    return join_stored(documents, surplus, ["doc_id"], "left_anti").select(
        *quote_columns(documents.columns)
    )


def _compute_groups(
    documents: DataFrame, rule: SketchRule, size: BlockSize
) -> DataFrame:
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        sketched = scratch.stage(
            map_slices(texts, partial(_compute_sketches, rule), _SKETCH_SCHEMA)
        )
        equal = sketched.filter("n_shingles > 0").groupBy("digest", "digest_check")
        copied = equal.agg(
            F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
        ).filter("lowest < highest")
        sketched = join_stored(
            sketched,
            scratch.stage(copied),
            ["digest", "digest_check"],
            "left",
            spread_by="doc_id",
        )
        sketched = sketched.withColumn(
            "node", expr("IF(lowest < doc_id, lowest, doc_id)")
        )
        listed = scratch.stage(
            find_candidate_documents(sketched.filter("node = doc_id"), scratch)
        )
        linked = join_stored(
            sketched,
            _find_components(texts, listed, rule, size, scratch),
            ["node"],
            "left",
            "doc_id",
        )
        groups = linked.selectExpr(
            "doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )
        return kept(groups.withColumn("kept", expr("doc_id <=> component_id")))


def _compute_sketches(rule: SketchRule, texts: pa.RecordBatch) -> dict:
    sets = ShingleSets.of_texts(texts["text"], rule.shingle_words)
    sketches = rule.sketches(sets)
    digests = sets.digests()
    return {
        "doc_id": texts["doc_id"],
        "n_shingles": sets.sizes,
        "needed": rule.needed(sets.sizes).astype(np.int32),
        "sketch": pa.ListArray.from_arrays(
            sizes_to_offsets(sketches.sizes).astype(np.int32),
            sketches.members.view(np.int64),
        ),
        "digest": digests[:, 0],
        "digest_check": digests[:, 1],
    }


def _find_components(
    texts: DataFrame,
    listed: DataFrame,
    rule: SketchRule,
    size: BlockSize,
    scratch: Scratch,
) -> DataFrame:
    """Each listed document that links, as `node`, and its `component`."""
    shingles = map_text_column(
        texts,
        lambda part: ShingleSets.of_texts(part, rule.shingle_words).pack(),
        "binary",
    )
    sets = join_stored(texts, listed.select("doc_id"), ["doc_id"], "left_semi")
    sets = scratch.stage(sets.select("doc_id", shingles.alias("shingles")))

    def links_in(blocks: DataFrame) -> DataFrame:
        gathered = join_stored(sets, blocks, ["doc_id"]).groupBy("task")
        return scratch.stage(
            gathered.applyInArrow(
                lambda block: _find_links(rule, block), "a long, b long"
            )
        )

    first = scratch.stage(leader_blocks(listed, size, scratch))
    links = links_in(
        first.selectExpr("doc_id", "task", "0L AS side", "doc_id AS component")
    )
    so_far = find_connected_components(links, scratch, size.shingles).withColumnRenamed(
        "node", "doc_id"
    )
    members = listed.join(first.select("doc_id", "is_whole").distinct(), "doc_id").join(
        so_far, "doc_id", "left"
    )
    members = scratch.stage(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    further = links_in(
        scratch.stage(
            remaining_blocks(
                with_exclusion_groups(members, sets, rule, scratch), size, scratch
            )
        )
    )
    return find_connected_components(links.union(further), scratch, size.shingles)


def _find_links(rule: SketchRule, block: pa.Table) -> pa.Table:
    """At most one edge for each document: from its component so far to the lowest that it reaches here."""
    before = after = block["component"].to_numpy()
    if before.min() < before.max():
        after = ComparisonBlock(ShingleSets.unpack(block["shingles"]), rule).merged(
            before, block["side"].to_numpy()
        )
    return pa.table({"a": before, "b": after}).filter(before != after)
