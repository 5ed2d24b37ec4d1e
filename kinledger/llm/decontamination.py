"""Detect benchmark contamination in training text using spaced seeds, which tolerate a few word substitutions.

A seed hashes only the word positions selected by a mask. The masks are lossless: wherever the substitutions fall in a
window, at least one mask at some offset ignores all of them (Kucherov, Noé and Roytberg, "Multiseed lossless
filtration", 2005). Document and benchmark seeds are joined, and each hit is verified against the surrounding words.

When many items share a seed, for example because they start with the same instruction, pairwise verification is
skipped. Instead, each window around the hit gets one signature per combination of ignored positions, and a join on
signature matches a whole class of items at once. Runtime and output size therefore scale with the sum of the document
and item counts rather than their product.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from kinledger.llm.frames import (
    join_stored,
    kept,
    merge_spans,
    get_unused_column_name,
    with_findings,
)
from kinledger.llm.ragged import concat_ranges, to_lists
from kinledger.llm.words import LETTERS_AND_DIGITS, Words, hash_ngrams
from kinledger.llm.workers import map_slices, map_text_column
from kinledger.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Bloom filter of benchmark seeds: at most 32 MiB of 64-bit cells. Each shift extracts one bit index from a seed.
_MAX_BLOOM_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)
# Seeds that occur more than this many times in the benchmark are treated as hot keys.
_CROWDED_ABOVE = 16


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: `window` consecutive words must match with at most `substitutions` mismatches.

    Items shorter than the window must match exactly and in full. Raise `min_item_words` to exclude items short enough
    to match by chance; `item_coverage` reports which are excluded.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 1

    def __post_init__(self):
        if not (
            0 <= 4 * self.substitutions < self.window
            and 1 <= self.min_item_words <= self.window
        ):
            raise ValueError(
                "window must exceed four times the substitutions, and hold min_item_words"
            )

    @property
    def margin(self) -> int:
        """Maximum offset of a seed within a window."""
        return 2 * self.substitutions

    def masks(self) -> list[list[int]]:
        """Return the positions each mask selects. There is one periodic mask per ignore pattern, up to rotation."""
        period = self.margin + 1
        patterns = {
            min(
                tuple(sorted((position + shift) % period for position in ignored))
                for shift in range(period)
            )
            for ignored in combinations(range(period), self.substitutions)
        }
        span = range(self.window - self.margin)
        return [
            [position for position in span if position % period not in ignored]
            for ignored in sorted(patterns)
        ]


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Add `contaminated` and `overlaps` columns by matching each document's `text` against the benchmark's `text`.

    Each overlap holds an `item_id` and a half-open word span [`start`, `end`) in the document. If it represents several
    items that share those words, it holds the lowest id and an `item_class` whose members `build_item_classes` lists.
    Words are lowercased runs of letters and digits, so whitespace and ASCII punctuation are ignored.

    Flags depend only on the text, so duplicate rows and rows with null ids are handled like any other. Null or empty
    text on either side never matches, and long texts are not truncated. Duplicate items count once, and items without
    an id are reported with a null id. Existing `contaminated` and `overlaps` columns are overwritten. An empty
    benchmark flags nothing, and empty input produces empty output.
    """
    rule = rule or OverlapRule()
    if rule.min_item_words > 1 and (
        n_excluded := item_coverage(benchmark, rule)
        .filter("search = 'excluded'")
        .count()
    ):
        log.warning(
            "%d benchmark items are shorter than min_item_words; item_coverage names them",
            n_excluded,
        )
    join_key = get_unused_column_name(documents, "text_hash")
    keyed = documents.withColumn(join_key, xxhash64("text"))
    with Scratch(documents.sparkSession) as scratch:
        item_seeds, hot_seeds = _build_seed_index(benchmark, rule, scratch)
        short_sizes = [
            size
            for (size,) in item_seeds.select("size").distinct().collect()
            if size < rule.window
        ]
        seed_fn = partial(
            _generate_text_seeds, rule, short_sizes, _bloom_filter(item_seeds)
        )
        text_seeds = scratch.stage(
            _seeds(
                keyed.select(col(join_key).alias("owner"), "text"), seed_fn
            ).distinct()
        )
        spans = _find_overlaps(text_seeds, item_seeds, hot_seeds, rule, scratch)
        spans = merge_spans(spans, ["owner", "item_id", "item_class"])
        sorted_overlaps = sort_array(
            collect_list(struct("item_id", "start", "end", "item_class"))
        )
        findings = kept(
            spans.groupBy(col("owner").alias(join_key)).agg(
                sorted_overlaps.alias("overlaps")
            )
        )
    joined, (overlaps_col,) = with_findings(
        keyed, findings, join_key, "doc_id" if "doc_id" in keyed.columns else None
    )
    flags = {
        "contaminated": col(overlaps_col).isNotNull(),
        "overlaps": coalesce(overlaps_col, array()),
    }
    return joined.withColumns(flags).drop(join_key, overlaps_col)


def build_item_classes(
    benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Map every `item_class` an overlap can reference to its `item_id` values, independently of any documents."""
    rule = rule or OverlapRule()
    with Scratch(benchmark.sparkSession) as scratch:
        signatures = scratch.stage(
            _get_item_signatures(*_build_seed_index(benchmark, rule, scratch), rule)
        )
        shared = _assign_classes(signatures).dropna(subset="item_class")
        class_keys = scratch.stage(
            shared.groupBy("item_class").agg(F.min("signature").alias("signature"))
        )
        return kept(
            join_stored(
                signatures, class_keys, ["signature"], spread_by="item_id"
            ).select("item_class", "item_id")
        )


def item_coverage(benchmark: DataFrame, rule: OverlapRule | None = None) -> DataFrame:
    """Return each item's `n_words` and `search` mode: 'windows', 'whole' (exact match only), 'excluded' or 'empty'."""
    rule = rule or OverlapRule()
    n_words = map_text_column(
        benchmark,
        lambda texts: pa.array(Words(texts, LETTERS_AND_DIGITS).counts),
        "long",
    )
    search = f"""CASE WHEN n_words >= {rule.window} THEN 'windows' WHEN n_words >= {rule.min_item_words} THEN 'whole'
                      WHEN n_words > 0 THEN 'excluded' ELSE 'empty' END AS search"""
    return benchmark.select("item_id", n_words.alias("n_words")).selectExpr("*", search)


def _build_seed_index(
    benchmark: DataFrame, rule: OverlapRule, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Stage and return the benchmark item seeds and the distinct hot seeds among them."""
    items = benchmark.select(col("item_id").cast("long").alias("owner"), "text")
    seeds = scratch.stage(
        _seeds(items, partial(_generate_item_seeds, rule))
        .withColumn("position", lit(0))
        .distinct()
    )
    return seeds, scratch.stage(
        seeds.groupBy("seed")
        .count()
        .filter(col("count") > _CROWDED_ABOVE)
        .select("seed")
    )


def _find_overlaps(
    text_seeds: DataFrame,
    item_seeds: DataFrame,
    hot_seeds: DataFrame,
    rule: OverlapRule,
    scratch: Scratch,
) -> DataFrame:
    rare_seeds = join_stored(
        item_seeds, hot_seeds, ["seed"], "left_anti", spread_by="owner"
    )
    rare_seeds = scratch.stage(
        rare_seeds.selectExpr("seed", "owner AS item_id", "words AS wanted")
    )
    spans = _verify_hits(
        join_stored(text_seeds, rare_seeds, ["seed"], spread_by="owner"), rule
    )
    spans = spans.withColumn("item_class", lit(None).cast("long"))
    if not hot_seeds.count():
        return spans
    classes = scratch.stage(
        _assign_classes(_get_item_signatures(item_seeds, hot_seeds, rule))
    )
    matches = join_stored(
        _compute_signatures(text_seeds, hot_seeds, rule),
        classes,
        ["signature"],
        spread_by="owner",
    )
    return spans.union(matches.select(spans.columns))


def _compute_signatures(
    seeds: DataFrame, hot_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Hash the windows around hot seeds so that two windows share a signature if and only if they match the rule."""
    offsets = (
        f"IF(size = {rule.window}, sequence(0, {rule.margin}), array({rule.margin}))"
    )
    occurrences = join_stored(
        seeds, hot_seeds, ["seed"], "left_semi", spread_by="owner"
    )
    occurrences = occurrences.selectExpr("*", f"explode({offsets}) AS offset")
    span = (f"position - {rule.margin} + offset AS start", "start + size AS end")
    windows = occurrences.selectExpr(
        "owner", *span, "slice(words, offset + 1, size) AS words"
    )
    windows = windows.filter("NOT array_contains(words, 0)").distinct()
    hashed = windows.selectExpr(
        "*",
        "transform(words, (word, place) -> xxhash64(word, place, end - start)) AS terms",
    )
    hashed = hashed.selectExpr(
        "*", "aggregate(terms, 0L, (total, term) -> total ^ term) AS total"
    )
    ignore_sets = combinations(range(rule.window), rule.substitutions)
    masked_hashes = ", ".join(
        " ^ ".join(["total", *(f"terms[{pos}]" for pos in ignored)])
        for ignored in ignore_sets
    )
    signature = f"explode(IF(end - start = {rule.window}, array({masked_hashes}), array(total))) AS signature"
    return hashed.selectExpr("owner", "start", "end", signature)


def _get_item_signatures(
    item_seeds: DataFrame, hot_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    return (
        _compute_signatures(item_seeds, hot_seeds, rule)
        .selectExpr("signature", "owner AS item_id")
        .distinct()
    )


def _assign_classes(holders: DataFrame) -> DataFrame:
    """Assign class ids by hashing the member item ids, so all signatures of a shared passage map to the same class."""
    item_class = expr(
        "IF(count(*) > 1, bit_xor(xxhash64(item_id)), NULL) AS item_class"
    )
    return holders.groupBy("signature").agg(
        F.min("item_id").alias("item_id"), item_class
    )


def _seeds(texts: DataFrame, seed_fn) -> DataFrame:
    return map_slices(
        texts,
        seed_fn,
        "owner long, position long, seed long, size long, words array<int>",
    )


def _generate_item_seeds(rule: OverlapRule, items: pa.RecordBatch) -> dict:
    """Generate all spaced seeds for items that fill a window, and one contiguous full-length seed per shorter item."""
    counts, layout, row_starts = _build_word_layout(items, rule)
    positions = concat_ranges(
        row_starts,
        np.where(counts >= rule.window, counts - (rule.window - rule.margin) + 1, 0),
    )
    by_mask = _compute_seeds_by_mask(
        layout, rule, range(rule.min_item_words, rule.window)
    )
    chosen = [
        (positions if size == rule.window else row_starts[counts == size], seeds, size)
        for seeds, size in by_mask
    ]
    return _with_context_words(items, rule, layout, row_starts, chosen)


def _generate_text_seeds(
    rule: OverlapRule, short_sizes: list[int], cells: np.ndarray, texts: pa.RecordBatch
) -> dict:
    """Generate the seeds that pass the Bloom filter. The rest cannot match and are dropped before the shuffle."""
    _, layout, row_starts = _build_word_layout(texts, rule)
    chosen = []
    for seeds, size in _compute_seeds_by_mask(layout, rule, short_sizes):
        cell_bits = cells[(seeds & (len(cells) - 1)).view(np.int64)]
        positions = np.flatnonzero(np.logical_and(cell_bits, layout[: len(seeds)]))
        for shift in _BIT_SHIFTS:
            positions = positions[
                (cell_bits[positions] >> (seeds[positions] >> shift & 63) & 1).astype(
                    bool
                )
            ]
        chosen.append((positions, seeds, size))
    return _with_context_words(texts, rule, layout, row_starts, chosen)


def _build_word_layout(
    rows: pa.RecordBatch, rule: OverlapRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(pc.utf8_lower(rows["text"]), LETTERS_AND_DIGITS)
    return words.counts, *words.laid_out(gap=rule.window)


def _compute_seeds_by_mask(
    layout: np.ndarray, rule: OverlapRule, short_sizes: Iterable[int]
) -> list[tuple[np.ndarray, int]]:
    """For each mask, return the seeds at every position and the match length in words."""
    spaced = [
        (hash_ngrams(layout, mask) + rule.window + n, rule.window)
        for n, mask in enumerate(rule.masks())
    ]
    return spaced + [
        (hash_ngrams(layout, range(size)) + size, size) for size in short_sizes
    ]


def _with_context_words(
    rows: pa.RecordBatch,
    rule: OverlapRule,
    layout: np.ndarray,
    row_starts: np.ndarray,
    chosen: list[tuple],
) -> dict:
    """Build a row per chosen seed with 32-bit hashes of the words in its windows, zero-padded outside the text."""
    positions = np.concatenate([positions for positions, _, _ in chosen])
    row_indices = np.searchsorted(row_starts, positions, "right") - 1
    return {
        "owner": rows["owner"].take(row_indices),
        "position": positions - row_starts[row_indices],
        "seed": np.concatenate(
            [seeds[positions] for positions, seeds, _ in chosen]
        ).view(np.int64),
        "size": np.concatenate(
            [np.full(len(positions), size) for positions, _, size in chosen]
        ),
        "words": to_lists(
            layout[positions[:, None] + np.arange(-rule.margin, rule.window)].astype(
                np.int32
            )
        ),
    }


def _bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a size-capped Bloom filter of item seeds. A huge benchmark only sends more false positives to the join."""
    size = min(1 << (4 * item_seeds.count()).bit_length(), _MAX_BLOOM_CELLS)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    populated = (
        item_seeds.groupBy(expr(f"seed & {size - 1} AS cell"))
        .agg(expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(size, np.int64)
    cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy()
    return cells.view(np.uint64)


def _verify_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Verify each hit word by word and return the span of its matching windows, or of the short item starting there."""

    def mismatch_cost(text_word: Column, item_word: Column) -> Column:
        return when((text_word == 0) | (item_word == 0), rule.window).otherwise(
            (text_word != item_word).cast("int")
        )

    def window_cost(start: Column, size: Column | int) -> Column:
        return aggregate(
            F.slice("costs", start + 1, size), lit(0), lambda acc, x: acc + x
        )

    compared = hits.withColumn("costs", zip_with("words", "wanted", mismatch_cost))
    max_cost = when(col("size") == rule.window, rule.substitutions).otherwise(0)
    starts = F.filter(
        sequence(lit(0), lit(rule.margin)),
        lambda start: window_cost(start, col("size")) <= max_cost,
    )
    context_start = col("position") - rule.margin
    span = {
        "start": context_start + array_min("starts"),
        "end": context_start + array_max("starts") + col("size"),
    }
    verified = compared.withColumn("starts", starts).filter(F.size("starts") > 0)
    return verified.withColumns(span).select("owner", "item_id", "start", "end")
