"""Exact top-k inner product search using score histograms.

Avoids per-task heaps and shuffling the full set of scores. Queries and candidates are staged in blocks, and each task
scores its query blocks against its candidate blocks and bins the scores. The merged histogram identifies the bin that
contains each query's kth score, and the next pass subdivides that bin. If many candidates tie at the kth score, their id
range is subdivided in the same way. A final pass keeps only the candidates that meet the cutoff.

Bounds are stored with their queries, and each pass refines all blocks at once. No per-query state is collected to the
driver, and the number of passes depends on the score range rather than the number of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from kinledger.llm.frames import kept, deduplicate_by_key
from kinledger.llm.workers import Batches, map_batches
from kinledger.sources.scratch import Scratch

_NUM_BINS = 256
_MAX_BATCH_SCORES = 1 << 20
# Maximum number of vector components per block.
_BLOCK_COMPONENTS = 1 << 18
_INT64_MAX = np.iinfo(np.int64).max

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class _Searches:
    """Search state for a query block. Each query's kth result has a score in [low, high] and an id in [first, last]."""

    ids: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    last: np.ndarray
    # Number of candidates within these bounds that belong to the top k.
    wanted: np.ndarray
    vectors: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Scalar) -> "_Searches":
        matrix = _unpack(packed).copy()
        vector_offset = len(fields(cls)) - 1
        return cls(
            *np.ascontiguousarray(matrix[:, :vector_offset].T),
            matrix[:, vector_offset:],
        )

    def pack(self, rows: np.ndarray | slice = slice(None)) -> bytes:
        return _pack(*(getattr(self, field.name)[rows] for field in fields(self)))

    def bin_widths(self) -> np.ndarray:
        """Return each query's bin width.

        Bins cover scores descending from `high` or, once a single score remains, ids ascending from `first`.
        """
        return (
            np.where(
                self.low < self.high, self.high - self.low, self.last - self.first
            ).view(np.uint64)
            // _NUM_BINS
            + 1
        )

    def floors(self, bins: np.ndarray) -> np.ndarray:
        """Return the minimum score of each query's given bin. Offsets are unsigned because they can overflow int64."""
        offsets = (bins.astype(np.uint64) + 1) * self.bin_widths() - 1
        return self.high - np.minimum(
            offsets, (self.high - self.low).view(np.uint64)
        ).view(np.int64)

    def narrow(self, bins: np.ndarray, mask: np.ndarray) -> None:
        """Narrow the bounds of each query selected by `mask` to its given bin."""
        widths = self.bin_widths()
        by_score = mask & (self.low < self.high)
        by_id = mask & (self.low == self.high)
        offsets = bins * widths.view(np.int64)
        self.low[by_score], self.high[by_score] = (
            self.floors(bins)[by_score],
            (self.high - offsets)[by_score],
        )
        self.first[by_id] += offsets[by_id]
        id_spans = np.minimum(
            (self.last - self.first).view(np.uint64), widths - 1
        ).view(np.int64)
        self.last[by_id] = (self.first + id_spans)[by_id]


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_queries: int = 4096
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`, so scores are exact. The candidate with the query's own id is
    excluded, ties go to the smaller id, and all candidates are returned if there are fewer than k. A task holds
    histograms for at most `block_queries` queries at a time.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if either input is empty. The
    job fails only if a query's score against another row overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Scratch(queries.sparkSession) as scratch:
        schema = "candidates binary, norm double, first long, last long"
        candidate_blocks = scratch.stage(
            map_batches(_clean_vectors(candidates), _build_candidate_blocks, schema)
        )
        stats = (
            candidate_blocks.selectExpr(
                "max(norm) AS norm", "min(first) AS first", "max(last) AS last"
            )
            .fillna(0)
            .first()
        )
        build_blocks = partial(_build_query_blocks, stats, k, block_queries)
        pending, converged = (
            scratch.stage(
                map_batches(
                    _clean_vectors(queries), build_blocks, "block long, searches binary"
                )
            ),
            [],
        )
        while not converged or pending.count():
            refined = scratch.stage(_refine_score_bounds(pending, candidate_blocks, k))
            converged.append(refined.filter("is_settled").drop("is_settled"))
            pending = refined.filter("NOT is_settled").drop("is_settled")
        tiles = _cross_join_blocks(reduce(DataFrame.union, converged), candidate_blocks)
        matches = map_batches(
            tiles, _filter_above_cutoffs, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return kept(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return deduplicate_by_key(
        typed.dropna().filter("forall(vector, x -> x IS NOT NULL)"), "vec_id", "vector"
    )


def _pack(*columns: np.ndarray) -> bytes:
    """Serialize the columns as an int64 matrix, prefixed with its column count."""
    matrix = np.column_stack(columns)
    return np.int64(matrix.shape[1]).tobytes() + matrix.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    values = np.frombuffer(packed.as_buffer(), np.int64)
    return values[1:].reshape(-1, values[0])


def _compute_norm_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return L2 norms, slightly inflated so that their products are guaranteed to bound the scores."""
    return np.linalg.norm(vectors.astype(np.float64), axis=1) * (1 + 1e-9)


def _iter_blocks(
    batches: Batches, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        lengths = batch["vector"].value_lengths().to_numpy()
        block_size = min(max(_BLOCK_COMPONENTS // max(lengths.max(), 1), 1), max_rows)
        for part in (
            slice(start, start + block_size)
            for start in range(0, len(batch), block_size)
        ):
            has_value = np.arange(lengths[part].max()) < lengths[part, None]
            vectors = np.zeros(has_value.shape, np.int64)
            vectors[has_value] = batch["vector"][part].flatten().to_numpy()
            yield batch["vec_id"][part].to_numpy(), vectors


def _build_candidate_blocks(batches: Batches) -> Batches:
    for ids, vectors in _iter_blocks(batches, _BLOCK_COMPONENTS):
        stats = {
            "norm": [_compute_norm_bounds(vectors).max()],
            "first": [ids.min()],
            "last": [ids.max()],
        }
        yield pa.record_batch({"candidates": [_pack(ids, vectors)]} | stats)


def _build_query_blocks(
    offered: Row, k: int, block_queries: int, batches: Batches
) -> Batches:
    """Yield query blocks with their initial search bounds, each keyed by the id of its first query."""
    for ids, vectors in _iter_blocks(batches, block_queries):
        bound = np.ceil(_compute_norm_bounds(vectors) * offered.norm)
        max_scores = np.where(
            bound < 2**62, np.minimum(bound, 2**62).astype(np.int64), _INT64_MAX
        )
        shared_fields = (
            np.full(len(ids), value, np.int64)
            for value in (offered.first, offered.last, k)
        )
        searches = _Searches(ids, -max_scores - 1, max_scores, *shared_fields, vectors)
        yield pa.record_batch({"block": ids[:1], "searches": [searches.pack()]})


def _cross_join_blocks(searches: DataFrame, offered: DataFrame) -> DataFrame:
    """Cross join query blocks with candidate blocks. Tasks read both sides from storage, without a shuffle."""
    return searches.hint("shuffle_replicate_nl").join(offered.select("candidates"))


def _group_by_block(
    tiles: Batches,
) -> Iterator[tuple[int, _Searches, Iterator[np.ndarray]]]:
    rows = (
        row
        for batch in tiles
        for row in zip(
            batch["block"], batch["searches"], batch["candidates"], strict=True
        )
    )
    for (block_id, searches), tile_rows in groupby(rows, lambda row: row[:2]):
        yield block_id.as_py(), _Searches.unpack(searches), (
            _unpack(row[2]) for row in tile_rows
        )


def _refine_score_bounds(pending: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """Run one refinement pass over the pending queries.

    A query `is_settled` once its bounds select only the top k, or identify the kth score with at most k ties.
    """

    def refine_block(block: pa.Table, histograms: pa.Table) -> pa.Table:
        searches = _Searches.unpack(block["searches"][0])
        counts = np.zeros((len(searches.ids), _NUM_BINS), np.int64)
        counts.ravel()[histograms["cell"].to_numpy()] = histograms["count"].to_numpy()
        has_surplus = counts.sum(axis=1) > searches.wanted
        is_above_cutoff = (
            counts.cumsum(axis=1) < searches.wanted[:, None]
        ) & has_surplus[:, None]
        cutoff_bins = is_above_cutoff.sum(axis=1)
        searches.wanted -= (counts * is_above_cutoff).sum(axis=1)
        searches.narrow(cutoff_bins, has_surplus)
        max_counts = np.where(searches.low < searches.high, searches.wanted, k)
        is_settled = ~has_surplus | (
            counts[np.arange(len(cutoff_bins)), cutoff_bins] <= max_counts
        )
        statuses = np.unique(is_settled)
        columns = {
            "searches": [searches.pack(is_settled == status) for status in statuses],
            "is_settled": statuses,
        }
        return pa.table(
            {"block": [searches.ids[is_settled == status][0] for status in statuses]}
            | columns
        )

    partial_counts = map_batches(
        _cross_join_blocks(pending, offered),
        _count_score_bins,
        "counted_block long, cell long, count long",
    )
    total_counts = partial_counts.groupBy("counted_block", "cell").agg(
        F.sum("count").alias("count")
    )
    cogrouped = pending.groupBy("block").cogroup(total_counts.groupBy("counted_block"))
    return cogrouped.applyInArrow(
        refine_block, "block long, searches binary, is_settled boolean"
    )


def _iter_growing_chunks(
    blocks: Iterator[np.ndarray], max_rows: int
) -> Iterator[np.ndarray]:
    """Yield chunks that double in size, up to `max_rows`.

    Chunks start small because nearly every score passes the thresholds until the first results have raised them.
    """
    size = min(32, max_rows)
    for block in blocks:
        while len(block):
            yield block[:size]
            block = block[size:]
            size = min(2 * size, max_rows)


def _score_pairs(
    searches: _Searches, thresholds: np.ndarray, blocks: Iterator[np.ndarray]
) -> Iterator[ScoredPairs]:
    """Score all pairs and yield the query row index, candidate id and score of those that meet `thresholds`."""
    norms = _compute_norm_bounds(searches.vectors)
    float_queries = searches.vectors.astype(np.float64)
    for chunk in _iter_growing_chunks(
        blocks, max(_MAX_BATCH_SCORES // len(searches.ids), 1)
    ):
        num_dims = min(searches.vectors.shape[1], chunk.shape[1] - 1)
        ids = chunk[:, 0]
        vectors = chunk[:, 1 : num_dims + 1]
        # Matrix multiplication is much faster in float64 than in int64, and is exact up to 2^53.
        if norms.max() * _compute_norm_bounds(vectors).max() < 2**53:
            scores = float_queries[:, :num_dims] @ vectors.astype(np.float64).T
        else:
            scores = searches.vectors[:, :num_dims] @ vectors.T
            may_overflow = (
                np.outer(norms, _compute_norm_bounds(vectors)) >= 2**63
            ) & (searches.ids[:, None] != ids)
            for row, column in zip(*np.nonzero(may_overflow), strict=True):
                exact_score = searches.vectors[row, :num_dims].astype(object) @ vectors[
                    column
                ].astype(object)
                if exact_score != int(scores[row, column]):
                    raise OverflowError(
                        f"the score of {searches.ids[row]} with {ids[column]} is too large for 64 bits"
                    )
        rows, columns = np.divmod(
            np.flatnonzero(scores >= thresholds.astype(scores.dtype)[:, None]),
            len(chunk),
        )
        is_not_self = ids[columns] != searches.ids[rows]
        yield rows[is_not_self], ids[columns[is_not_self]], scores[rows, columns][
            is_not_self
        ].astype(np.int64)


def _count_score_bins(tiles: Batches) -> Batches:
    for block_id, searches, candidates in _group_by_block(tiles):
        counts = _compute_histograms(searches, candidates).ravel()
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "counted_block": np.full(len(cells), block_id),
                "cell": cells,
                "count": counts[cells],
            }
        )


def _compute_histograms(
    searches: _Searches, candidates: Iterator[np.ndarray]
) -> np.ndarray:
    """Compute a task's histograms down to the bin of its local kth score, since the global kth cannot be lower."""
    counts = np.zeros((len(searches.ids), _NUM_BINS), np.int64)
    widths = searches.bin_widths()
    thresholds = searches.low.copy()
    by_score = searches.low < searches.high

    def find_cutoff_bins() -> np.ndarray:
        return (counts[:, :-1].cumsum(axis=1) < searches.wanted[:, None]).sum(axis=1)

    for num_chunks, (rows, ids, scores) in enumerate(
        _score_pairs(searches, thresholds, candidates), 1
    ):
        in_bounds = (
            (scores <= searches.high[rows])
            & (ids >= searches.first[rows])
            & (ids <= searches.last[rows])
        )
        offsets = np.where(
            by_score[rows], searches.high[rows] - scores, ids - searches.first[rows]
        )
        cells = rows * _NUM_BINS + (offsets.view(np.uint64) // widths[rows]).view(
            np.int64
        )
        np.add.at(counts.ravel(), cells[in_bounds], 1)
        if num_chunks < 8 or num_chunks.bit_count() == 1:
            thresholds[:] = searches.floors(find_cutoff_bins())
    return counts * (np.arange(_NUM_BINS) <= find_cutoff_bins()[:, None])


def _filter_above_cutoffs(tiles: Batches) -> Batches:
    for _, searches, candidates in _group_by_block(tiles):
        for rows, ids, scores in _score_pairs(searches, searches.low, candidates):
            mask = (scores > searches.low[rows]) | (ids <= searches.last[rows])
            yield pa.record_batch(
                {
                    "query_id": searches.ids[rows[mask]],
                    "vec_id": ids[mask],
                    "score": scores[mask],
                }
            )
