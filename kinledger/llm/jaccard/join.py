"""Near-duplicate document grouping using an exact Jaccard similarity join.

Documents with identical shingle sets are deduplicated first. The remaining documents are partitioned into regions by
`assign_regions`, and each region is self-joined using the pivot-based algorithm in `voronoi`.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from kinledger.llm.frames import join_stored, kept, deduplicate_by_key, quote_columns
from kinledger.llm.jaccard.components import find_connected_components
from kinledger.llm.jaccard.neighbourhoods import assign_regions
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.jaccard.voronoi import link_regions
from kinledger.llm.ragged import flag_run_starts
from kinledger.llm.workers import map_slices, map_text_column
from kinledger.sources.scratch import Scratch

_DIGEST_COLUMNS = ("digest", "digest_check")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 2_000_000,
) -> DataFrame:
    """Group near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    A document's shingles are the distinct n-grams of `shingle_words` words in its `text`; a shorter text forms a single
    shingle. Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Two
    documents are linked if their Jaccard similarity is at least `threshold`, and `component_id` is the minimum id in
    the connected component. No link is missed. `task_shingles` limits how many shingles a task holds at once and does
    not affect the result.

    Null, empty or blank texts have no shingles or links, and long texts are not truncated. Rows with a null `doc_id`
    have no links or component. Rows are deduplicated by `doc_id`, keeping the text that sorts last. Other columns are
    ignored, and empty input produces empty output.
    """
    return _compute_groups(
        deduplicate_by_key(documents), shingle_words, threshold, task_shingles
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_shingles: int = 2_000_000,
) -> DataFrame:
    """Keep the document with the lowest id in each group from `find_near_duplicate_groups`.

    Rows with a null id are also kept, and all columns are preserved.
    """
    documents = deduplicate_by_key(documents)
    groups = _compute_groups(documents, shingle_words, threshold, task_shingles)
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    return join_stored(documents, duplicate_ids, ["doc_id"], "left_anti").select(
        *quote_columns(documents.columns)
    )


def _compute_groups(
    documents: DataFrame, shingle_words: int, min_similarity: float, task_shingles: int
) -> DataFrame:
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not (0 < threshold <= 1 and shingle_words >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    texts = documents.select(col("doc_id").cast("long"), "text")
    with Scratch(documents.sparkSession) as scratch:
        schema = "doc_id long, n_shingles long, digest long, digest_check long, common array<long>"
        profiles = scratch.stage(
            map_slices(texts, partial(_profile_shingle_sets, shingle_words), schema)
        )
        id_mapping = scratch.stage(
            _with_canonical_ids(profiles.drop("common"), scratch)
        )
        sizes = id_mapping.filter("doc_id = original AND n_shingles > 0").drop(
            "original"
        )
        duplicate_ids = id_mapping.filter("doc_id <> original").select("doc_id")
        unique_texts = join_stored(
            texts.dropna(), duplicate_ids, ["doc_id"], "left_anti"
        )
        common_shingles = profiles.select(explode("common").alias("shingle"))
        regions = assign_regions(
            unique_texts,
            sizes,
            common_shingles,
            shingle_words,
            threshold,
            task_shingles,
            scratch,
        )

        shingles = map_text_column(
            texts,
            lambda batch: ShingleSets.of_texts(batch, shingle_words).pack(),
            "binary",
        )
        members = (
            join_stored(texts, scratch.stage(regions), ["doc_id"])
            .withColumn("shingles", shingles)
            .drop("text")
        )
        links = scratch.stage(
            link_regions(scratch.stage(members), threshold, task_shingles, scratch)
        )
        components = find_connected_components(
            links.selectExpr("doc_id AS a", "root AS b"), scratch, task_shingles
        )
        nodes = (
            links.groupBy(col("doc_id").alias("node"))
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        nodes = scratch.stage(nodes.withColumnRenamed("node", "original"))
        groups = join_stored(
            id_mapping, nodes, ["original"], "left", spread_by="doc_id"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, original) AS component_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        return kept(groups)


def _profile_shingle_sets(shingle_words: int, texts: pa.RecordBatch) -> dict:
    """Compute the size and digest of each shingle set.

    The first row also lists the shingles that occur in at least three distinct sets in the batch.
    """
    sets = ShingleSets.of_texts(texts["text"], shingle_words)
    digests = sets.digests()
    hashes = np.sort(sets.take(np.unique(digests[:, 0], return_index=True)[1]).members)
    common = hashes[2:][hashes[2:] == hashes[:-2]]
    common = common[flag_run_starts(common)].view(np.int64)
    offsets = np.minimum(np.arange(len(texts) + 1, dtype=np.int32), 1) * len(common)
    columns = {"doc_id": texts["doc_id"], "n_shingles": sets.sizes} | dict(
        zip(_DIGEST_COLUMNS, digests.T, strict=True)
    )
    return columns | {"common": pa.ListArray.from_arrays(offsets, common)}


def _with_canonical_ids(profiles: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the lowest id (`original`) and count (`copies`) of the documents that have each document's shingle set."""
    by_digest = profiles.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
    duplicates = by_digest.agg(
        F.min("doc_id").alias("lowest"), count("doc_id").alias("count")
    ).filter("count > 1")
    return join_stored(
        profiles, scratch.stage(duplicates), _DIGEST_COLUMNS, "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(lowest < doc_id, lowest, doc_id) AS original",
        "IF(lowest <= doc_id, count, 1) AS copies",
    )
