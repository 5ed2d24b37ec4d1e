"""Audit vocabulary divergence between the sources of a corpus using 3D block partitioning.

The divergence of two sources is a sum over terms, so the computation forms a cube: sources x sources x terms. All three
axes are partitioned into blocks. Each task processes one cell, receives a replica of each of its sources' slices for its
term block, and returns partial sums that are aggregated along the term axis (as for matrices in Agarwal et al., "A
three-dimensional approach to parallel matrix multiplication", 1995). No task holds a whole source or all the sources of
a term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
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

from kinledger.llm.frames import join_stored, kept
from kinledger.llm.terms import GROUP_KEYS, select_group_texts, count_terms
from kinledger.sources.scratch import Scratch

# Term shares are integer parts per billion, with additive smoothing of _PRIOR occurrences per term.
_SCALE, _PRIOR = 1_000_000_000, 2
_SLICE_KEYS = (*GROUP_KEYS, "term_block")


@dataclass(frozen=True)
class CellSize:
    """Approximate maximum number of sources and terms along each axis of a cell. Neither affects the results."""

    sources: int = 128
    terms: int = 8192


def audit_sources(
    documents: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    cell: CellSize | None = None,
) -> DataFrame:
    """Compute each `source`'s divergence from every other source in its `lang`, and its most overrepresented terms.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its documents. For each source, and
    for the language overall, a term's share is p = 1 + floor(10^9 (count + 2) / (N + 2V)), where N is the total count of
    vocabulary terms in that source or language. Two shares are compared by their triangular discrimination,
    floor((p - q)^2 / (p + q)). All arithmetic is exact.

    Where `part` is 'pair', `item` is another source and `value` is the sum over the vocabulary. Where it is 'term',
    `item` is one of the `top_terms` that occur in the source with a higher share than in its language. `rank` starts at
    1 for each source and part, ordered by descending value, with ties broken by the item's byte order.

    A null text, language or source is treated as empty. Sources with no terms are still included, and all values are 0
    if the vocabulary is empty. Texts are not truncated, rows are not deduplicated, other columns are ignored, and empty
    input produces empty output.
    """
    with Scratch(documents.sparkSession) as scratch:
        shares, sources = _compute_term_shares(
            documents, min_documents, cell or CellSize(), scratch
        )
        overrepresented = shares.filter("p > q").selectExpr(
            *GROUP_KEYS, "term AS item", "(p - q) * (p - q) div (p + q) AS value"
        )
        pairs = _rank_items(_compute_pairwise_divergences(shares, sources), "pair")
        return kept(
            pairs.union(
                _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
            )
        )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _compute_share(count: str, total: str) -> Column:
    """Compute the smoothed term share, using decimals only where scaling would overflow 64 bits. Both paths are exact."""
    smoothed = f"({count} + {_PRIOR})"
    scaling = f"{_SCALE}L div greatest({total} + {_PRIOR} * terms, 1)"
    return expr(
        f"1 + IF({smoothed} <= {2**63 // _SCALE}, {smoothed} * {scaling}, CAST({smoothed} AS decimal(20)) * {scaling})"
    )


def _compute_term_shares(
    documents: DataFrame, min_documents: int, cell: CellSize, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the shares, with one row per vocabulary term used by each source, and the sources, with one row each.

    A share row holds the term's share `p` in the source and `q` in the language, and its index `place` within its
    `term_block`. A source row holds its cube dimensions and `unseen`, the smoothed share of any term it does not use.
    """
    counts = scratch.stage(count_terms(documents))
    term_stats = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("total"), F.sum("documents").alias("documents")
    )
    vocabulary = scratch.stage(
        term_stats.filter(col("documents") >= min_documents).withColumn(
            "cube", xxhash64("lang")
        )
    )
    groups = scratch.stage(
        select_group_texts(documents)
        .select(*GROUP_KEYS)
        .distinct()
        .withColumn("cube", xxhash64("lang"))
    )
    cubes = scratch.stage(_compute_cube_dimensions(vocabulary, groups, cell))

    blocked_terms = join_stored(vocabulary, cubes, ["cube"], spread_by="term")
    blocked_terms = blocked_terms.withColumn(
        "term_block", pmod(xxhash64("term"), "term_blocks")
    )
    index = row_number().over(Window.partitionBy("lang", "term_block").orderBy("term"))
    indexed = blocked_terms.select(
        "lang",
        "term",
        "term_block",
        index.alias("place"),
        _compute_share("total", "all_uses").alias("q"),
    )
    source_terms = scratch.stage(
        counts.drop("documents").join(indexed, ["lang", "term"])
    )

    totals = groups.join(
        source_terms.groupBy(*GROUP_KEYS).agg(F.sum("count").alias("uses")),
        list(GROUP_KEYS),
        "left",
    ).fillna(0, "uses")
    sources = scratch.stage(join_stored(totals, cubes, ["cube"], spread_by="source"))
    join_key = xxhash64(*GROUP_KEYS).alias("group")
    joined = join_stored(
        source_terms.select("*", join_key),
        sources.select(join_key, "uses", "terms"),
        ["group"],
        spread_by="term",
    )
    shares = joined.select(
        *_SLICE_KEYS, "term", "place", "q", _compute_share("count", "uses").alias("p")
    )
    return shares, sources.select(
        *GROUP_KEYS,
        "source_blocks",
        "term_blocks",
        "terms",
        _compute_share("0", "uses").alias("unseen"),
    )


def _compute_cube_dimensions(
    vocabulary: DataFrame, groups: DataFrame, cell: CellSize
) -> DataFrame:
    """Compute each language's cube dimensions, using few source blocks because each slice is replicated once per block."""
    terms = vocabulary.groupBy("cube").agg(
        F.count("*").alias("terms"), F.sum("total").alias("all_uses")
    )
    sources = groups.groupBy("cube").count().join(terms, "cube", "left").fillna(0)
    return sources.selectExpr(
        "* EXCEPT (count)",
        f"ceil(greatest(cbrt(count), count / {cell.sources})) AS source_blocks",
        f"greatest(source_blocks, ceil(terms / {cell.terms})) AS term_blocks",
    )


def _compute_pairwise_divergences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute divergences only for cells on or above the diagonal, then emit each source pair in both directions."""
    slice_entries = shares.groupBy(*_SLICE_KEYS).agg(
        expr("collect_list(struct(place, int(p) AS p)) AS entries")
    )
    slices = sources.withColumn(
        "term_block", explode(sequence(lit(0), col("term_blocks") - 1))
    )
    replicas = slices.join(slice_entries, list(_SLICE_KEYS), "left").selectExpr(
        "* EXCEPT (entries, term_blocks)",
        "entries.place AS places",
        "entries.p AS shares",
        "pmod(xxhash64(source), source_blocks) AS own_block",
        "explode(sequence(0, source_blocks - 1)) AS other_block",
    )
    cell_coords = {
        "row_block": least("own_block", "other_block"),
        "column_block": greatest("own_block", "other_block"),
    }
    cells = replicas.withColumns(cell_coords).groupBy(
        "lang", "row_block", "column_block", "term_block"
    )
    partial_sums = cells.applyInArrow(
        _partial_divergences, "lang string, one string, other string, value long"
    )
    sums = partial_sums.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    return sums.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _partial_divergences(cell: pa.Table) -> pa.Table:
    """Compute one cell's contribution to the divergence of each of its source pairs.

    Only terms used by a source in this cell are materialised. The first term block adds a baseline that treats the whole
    vocabulary as unseen by both sources, and every block corrects that baseline for the terms it materialises.
    """
    cell = cell.sort_by(
        [("own_block", "ascending"), ("source", "ascending")]
    ).combine_chunks()
    unseen = cell["unseen"].to_numpy()
    blocks = cell["own_block"].to_numpy()
    term_indices, columns = np.unique(
        pc.list_flatten(cell["places"]).to_numpy(), return_inverse=True
    )
    shares = np.repeat(unseen[:, None], len(term_indices), axis=1)
    shares[pc.list_parent_indices(cell["places"]).to_numpy(), columns] = (
        pc.list_flatten(cell["shares"]).to_numpy()
    )
    row_block, column_block, term_block, n_terms = (
        cell[name][0].as_py()
        for name in ("row_block", "column_block", "term_block", "terms")
    )
    pair_mask = np.triu((blocks == row_block)[:, None] & (blocks == column_block), 1)
    values = _triangular_discrimination(unseen[:, None], unseen) * (
        (n_terms if term_block == 0 else 0) - len(term_indices)
    )
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        values[row, pair_mask[row]] += _triangular_discrimination(
            shares[row], shares[pair_mask[row]]
        ).sum(axis=1)
    left, right = np.nonzero(pair_mask)
    pair_keys = {
        "lang": cell["lang"].take(left),
        "one": cell["source"].take(left),
        "other": cell["source"].take(right),
    }
    return pa.table(pair_keys | {"value": values[left, right]})
