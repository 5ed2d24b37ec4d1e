"""Deduplicate repeated passages using a sparse word-level suffix array.

Suffixes are sampled with minimizers: in each window, only the suffix whose prefix has the lowest hash is kept. Sampling
depends only on content, so every copy of a long passage samples a suffix at the same word (Grabowski and Raniszewski,
"Sampling the suffix array with minimizers", 2015). Sorting makes those suffixes adjacent, and comparing their right and
left contexts gives the extent of each repeat.

The array is range-partitioned, sorted and compared block by block, so a passage shared by most documents spreads over
many blocks instead of skewing one task. Matches that may cross a block boundary are resolved in a later step.

Text with a short period would sample nearly every suffix, so periodic spans are marked during the scan and excluded
from sampling. Long texts are read in chunks, which bounds the batch size however long or repetitive they are.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    when,
)

from kinledger.llm.frames import (
    join_stored,
    kept,
    merge_spans,
    deduplicate_by_key,
    with_findings,
)
from kinledger.llm.ragged import (
    from_binary,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
    find_runs,
    to_binary,
)
from kinledger.llm.words import Words, hash_ngrams
from kinledger.llm.workers import SLICE_BYTES, Batches, map_batches, slice_by_bytes
from kinledger.sources.scratch import Scratch

_SUFFIX_ORDER = ("ahead", "doc_id", "position")
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# Text with a longer period samples about as few suffixes as ordinary text.
_MAX_PERIOD = 8
_MARKS_SCHEMA = "doc_id long, start long, end long, is_later boolean"


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word covered by an n-gram of `min_words` words that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id` and then position, so the first copy of a passage is kept. Words are split on
    whitespace and compared by hash after lowercasing A-Z. Overwrites `text` and adds or replaces the columns
    `removed_spans` (half-open word offsets into the original text), `removed_words`, and `repeated_words`, which also
    counts first occurrences.

    Null, empty and short texts are returned unchanged. Rows with a null `doc_id` are also unchanged and are excluded
    from matching. Very long texts are matched in full, including against themselves. Rows are deduplicated by `doc_id`,
    keeping the greatest text. Empty input returns an empty result.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    documents = deduplicate_by_key(documents)
    texts = documents.select(col("doc_id").cast("long"), "text").dropna()
    with Scratch(documents.sparkSession) as scratch:
        sampled = scratch.stage(
            map_batches(
                texts,
                partial(_sample_suffixes, min_words),
                f"{_MARKS_SCHEMA}, opening long",
            )
        )
        minimizers = sampled.filter("end IS NULL").selectExpr(
            "doc_id", "int(start) AS position", "opening"
        )
        suffixes = _find_candidate_suffixes(texts, minimizers, min_words, scratch)
        suffix_array = suffixes.repartitionByRange(*_SUFFIX_ORDER).sortWithinPartitions(
            *_SUFFIX_ORDER
        )
        block_marks = suffix_array.mapInArrow(
            partial(_compare_blocks, min_words), f"{_MARKS_SCHEMA}, open_run binary"
        )
        marks = _resolve_cross_block_repeats(scratch.stage(block_marks))
        marks = marks.unionByName(sampled.filter("end IS NOT NULL").drop("opening"))
        removal_flags = when(col("is_later"), array(lit(False), lit(True))).otherwise(
            array(lit(False))
        )
        spans = merge_spans(
            marks.withColumn("removed", explode(removal_flags)), ["doc_id", "removed"]
        )
        repeat_stats = spans.groupBy("doc_id").agg(
            expr(
                "sort_array(collect_list(struct(start, end)) FILTER (WHERE removed)) AS spans"
            ),
            expr("sum(end - start) FILTER (WHERE removed) AS removed"),
            expr("sum(end - start) FILTER (WHERE NOT removed) AS repeated"),
        )
        joined, (spans, removed, repeated) = with_findings(
            documents, kept(repeat_stats), "doc_id"
        )
    deduplicated_text = arrow_udf(_remove_spans, "string")(
        when(col(removed) > 0, col("text")), spans
    )
    columns = {
        "text": coalesce(deduplicated_text, "text"),
        "removed_spans": coalesce(spans, array()),
        "removed_words": coalesce(removed, lit(0)),
        "repeated_words": coalesce(repeated, lit(0)),
    }
    return joined.withColumns(columns).drop(spans, removed, repeated)


def _get_sampling_window_size(min_words: int) -> int:
    """Return the minimizer window size: a power of two that leaves at least a third of an n-gram as the prefix."""
    return 1 << (2 * min_words // 3).bit_length() - 1


def _find_candidate_suffixes(
    texts: DataFrame, minimizers: DataFrame, min_words: int, scratch: Scratch
) -> DataFrame:
    """Return the sampled suffixes with a non-unique prefix, along with their `ahead` and `behind` context words."""
    shared_prefixes = scratch.stage(
        minimizers.groupBy("opening").count().filter("count > 1").select("opening")
    )
    candidates = join_stored(
        minimizers, shared_prefixes, ["opening"], "left_semi", spread_by="doc_id"
    )
    positions = scratch.stage(
        candidates.groupBy("doc_id").agg(collect_set("position").alias("positions"))
    )
    schema = "doc_id long, position long, ahead binary, behind binary"
    return map_batches(
        join_stored(texts, positions, ["doc_id"]),
        partial(_add_context_words, min_words),
        schema,
    )


def _pieces(
    batches: Batches, min_words: int, chunk_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Words, int]]:
    """Yield (rows, words, word offset) for each slice of whole rows, or for each chunk of a single long row.

    Chunks overlap by `min_words - 1` words, so every n-gram is contained in exactly one chunk.
    """
    word_tail_re = re.compile(rb"\S*")
    overlap_re = re.compile(rb"(?:\s++\S++){0,%d}" % (min_words - 1))
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], chunk_bytes)
    ):
        # Only the last text in a slice can exceed the size limit.
        last_text = memoryview(rows["text"][-1].as_buffer())
        start = 0
        word_offset = 0
        short_rows = rows[:-1] if len(last_text) > chunk_bytes else rows
        if len(short_rows):
            yield short_rows, Words(short_rows["text"]), 0
        while len(last_text) > chunk_bytes and start < len(last_text):
            end = word_tail_re.match(last_text, start + chunk_bytes).end()
            chunk = pa.array(
                [bytes(last_text[start : overlap_re.match(last_text, end).end()])]
            ).view(pa.string())
            yield rows[-1:], (words := Words(chunk)), word_offset
            start, word_offset = end, word_offset + np.searchsorted(
                words.starts, end - start
            )


def _sample_suffixes(min_words: int, batches: Batches) -> Batches:
    """Yield each sampled suffix's `start` and prefix hash (`opening`), plus periodic spans as rows with an `end`."""
    window_size = _get_sampling_window_size(min_words)
    for rows, words, word_offset in _pieces(batches, min_words, SLICE_BYTES):
        word_hashes, doc_offsets = words.laid_out(gap=0)
        prefix_hashes = hash_ngrams(word_hashes, range(min_words - window_size + 1))
        is_ngram_start = np.zeros(len(prefix_hashes), bool)
        is_ngram_start[
            concat_ranges(doc_offsets, np.maximum(words.counts - min_words + 1, 0))
        ] = True
        has_earlier_copy, has_later_copy = _flag_periodic_repeats(
            prefix_hashes, is_ngram_start, min_words
        )

        window_mins = (prefix_hashes & ~_POSITION_MASK) | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        for level in range(window_size.bit_length() - 1):
            window_mins = np.minimum(
                window_mins[: -(1 << level)], window_mins[1 << level :]
            )
        minimizers = (
            window_mins[np.flatnonzero(is_ngram_start & ~has_earlier_copy)]
            & _POSITION_MASK
        ).view(np.int64)
        results = [(minimizers[flag_run_starts(minimizers)], None, False)]
        for marked, is_later in (
            (np.flatnonzero(has_earlier_copy), True),
            (np.flatnonzero(has_later_copy), False),
        ):
            run_starts, run_lengths = find_runs(marked - np.arange(len(marked)))
            results.append((marked[run_starts], run_lengths - 1 + min_words, is_later))
        for offsets, lengths, is_later in (
            result for result in results if len(result[0])
        ):
            row_indices = np.searchsorted(doc_offsets, offsets, "right") - 1
            start = offsets - doc_offsets[row_indices] + word_offset
            end = (
                pa.nulls(len(offsets), pa.int64())
                if lengths is None
                else start + lengths
            )
            span = {
                "doc_id": rows["doc_id"].take(row_indices),
                "start": start,
                "end": end,
            }
            metadata = {
                "is_later": np.full(len(offsets), is_later),
                "opening": prefix_hashes[offsets].view(np.int64),
            }
            yield pa.record_batch(span | metadata)


def _flag_periodic_repeats(
    hashes: np.ndarray, is_ngram_start: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: n-grams with a copy starting a few words earlier, and those with one a few words later."""
    has_earlier = np.zeros_like(is_ngram_start)
    has_later = np.zeros_like(is_ngram_start)
    span = _get_sampling_window_size(min_words) - 1
    for period in range(1, min(_MAX_PERIOD + 1, min_words)):
        matches = np.flatnonzero(hashes[period:] == hashes[:-period])
        starts = matches[: max(len(matches) - span, 0)]
        earlier_starts = starts[
            (matches[span:] == starts + span)
            & is_ngram_start[starts]
            & is_ngram_start[starts + period]
        ]
        has_later[earlier_starts] = has_earlier[earlier_starts + period] = True
    return has_earlier, has_later


def _add_context_words(min_words: int, batches: Batches) -> Batches:
    """Add 32-bit hashes of the words that can share an n-gram with each suffix's first word.

    Hashes are ordered nearest first and zero-padded outside the chunk.
    """
    window_size = _get_sampling_window_size(min_words)
    for rows, words, word_offset in _pieces(batches, min_words, SLICE_BYTES // 4):
        word_hashes, doc_offsets = words.laid_out(gap=min_words)
        word_hashes = word_hashes.astype(np.uint32)
        row_indices = get_parent_indices(rows["positions"].value_lengths().to_numpy())
        positions = rows["positions"].flatten().to_numpy().astype(np.int64)
        in_chunk = (positions >= word_offset) & (
            positions < word_offset + words.counts[row_indices]
        )
        row_indices = row_indices[in_chunk]
        positions = positions[in_chunk]
        offsets = doc_offsets[row_indices] + positions - word_offset
        contexts = {
            "ahead": sliding_window_view(word_hashes, min_words)[offsets],
            "behind": sliding_window_view(word_hashes, window_size)[
                offsets - window_size, ::-1
            ],
        }
        context_columns = {
            side: to_binary(hashes, np.full(*hashes.shape))
            for side, hashes in contexts.items()
        }
        yield pa.record_batch(
            {"doc_id": rows["doc_id"].take(row_indices), "position": positions}
            | context_columns
        )


def _compute_common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the previous row."""
    return np.concatenate(
        [[0], np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)]
    )


def _compare_blocks(
    min_words: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        if len(block):
            yield from _compare_block(min_words, block)


def _compare_block(min_words: int, block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Mark the repeated n-grams in one block of the sorted suffix array.

    The n-grams starting `shift` words before two suffixes are equal if the suffixes share both an LCP interval of
    `min_words - shift` words in the right context and an LCP interval of `shift` words in the left context.
    """
    num_rows = len(block)
    window_size = _get_sampling_window_size(min_words)
    doc_ids = block["doc_id"].to_numpy()
    positions = block["position"].to_numpy()
    ahead, behind = (
        from_binary(block[side], np.uint32)[0].reshape(num_rows, -1)
        for side in ("ahead", "behind")
    )
    behind_order = np.argsort(behind.view(f"V{4 * window_size}").ravel())
    behind_ranks = np.argsort(behind_order)
    corpus_order = np.lexsort((positions, doc_ids))
    lcp_ahead = _compute_common_prefix_lengths(ahead)
    lcp_behind = _compute_common_prefix_lengths(behind[behind_order])
    ahead_lengths, behind_lengths = (
        np.count_nonzero(side, axis=1)[corpus_order] for side in (ahead, behind)
    )

    is_later_copy, is_first_copy, is_unresolved = (
        np.zeros((num_rows, window_size), bool) for _ in range(3)
    )
    for shift in range(window_size):
        right = np.cumsum(lcp_ahead < min_words - shift)
        left = np.cumsum(lcp_behind < shift)[behind_ranks]
        eligible = corpus_order[
            (behind_lengths >= shift) & (ahead_lengths >= min_words - shift)
        ]
        _, earliest, counts = np.unique(
            (right * (num_rows + 1) + left)[eligible],
            return_index=True,
            return_counts=True,
        )
        earliest = eligible[earliest]
        is_later_copy[eligible, shift] = True
        is_later_copy[earliest, shift] = False
        is_first_copy[earliest, shift] = counts > 1
        is_unresolved[earliest, shift] = (right[earliest] == right[0]) | (
            right[earliest] == right[-1]
        )

    def build_marks(
        rows: np.ndarray,
        max_shift: np.ndarray,
        min_shift: np.ndarray,
        is_later: bool,
        digests: list,
    ) -> pa.RecordBatch:
        span = {
            "start": positions[rows] - max_shift,
            "end": positions[rows] - min_shift + min_words,
        }
        status = {
            "is_later": np.full(len(rows), is_later),
            "open_run": pa.array(digests, pa.binary()),
        }
        return pa.record_batch({"doc_id": doc_ids[rows]} | span | status)

    for mask, is_later in ((is_later_copy, True), (is_first_copy, False)):
        rows = np.flatnonzero(mask.any(axis=1))
        max_shifts = window_size - 1 - mask[rows, ::-1].argmax(axis=1)
        min_shifts = mask[rows].argmax(axis=1)
        yield build_marks(rows, max_shifts, min_shifts, is_later, [None] * len(rows))
    rows, shifts = np.nonzero(is_unresolved)
    full_context = np.hstack([behind[:, ::-1], ahead])
    starts = zip(rows.tolist(), (window_size - shifts).tolist(), strict=True)
    digests = [
        xxhash.xxh3_128_digest(full_context[row, start : start + min_words])
        for row, start in starts
    ]
    yield build_marks(rows, shifts, shifts, False, digests)


def _resolve_cross_block_repeats(marks: DataFrame) -> DataFrame:
    """Resolve n-grams that may repeat across blocks. Each block emits only its earliest copy, so groups stay small."""
    location = struct("doc_id", "start")
    ngram_window = Window.partitionBy("open_run")
    earliest = F.min(location).over(ngram_window)
    latest = F.max(location).over(ngram_window)
    resolved = marks.filter("open_run IS NOT NULL").withColumns(
        {"is_later": location > earliest, "more": earliest < latest}
    )
    return (
        marks.filter("open_run IS NULL")
        .unionByName(resolved.filter("more").drop("more"))
        .drop("open_run")
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove word spans and their trailing whitespace from each text. Null texts or spans produce null."""
    for texts, spans in batches:
        fragments = [[] for _ in range(len(texts))]
        batch = pa.record_batch(
            {"row": np.arange(len(texts)), "text": texts, "spans": spans}
        ).drop_null()
        for rows, words, word_offset in _pieces([batch], 1, SLICE_BYTES):
            for index, row in enumerate(rows["row"].to_pylist()):
                begin = words.text_bounds[index]
                end = words.text_bounds[index + 1] - 1
                starts = np.r_[
                    begin,
                    words.starts[words.bounds[index] : words.bounds[index + 1]],
                    end,
                ]
                span_bounds = np.column_stack(
                    rows["spans"][index].values.flatten()
                ).ravel()
                ranges = np.r_[
                    begin,
                    starts[np.clip(span_bounds - word_offset + 1, 0, len(starts) - 1)],
                    end,
                ].reshape(-1, 2)
                retained_ranges = ranges[ranges[:, 0] < ranges[:, 1]]
                fragments[row].append(
                    b"".join(
                        words.raw[low:high].tobytes() for low, high in retained_ranges
                    )
                )
        yield pa.array(
            [b"".join(parts) if parts else None for parts in fragments], pa.binary()
        ).view(pa.string())
