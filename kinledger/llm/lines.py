"""Exact and near-duplicate line removal using a partition-based edit distance join, built on DataFrame operations only.

If a line is split into max_edits + 1 segments, any line within max_edits of it contains one of those segments unchanged
and at nearly the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Lines are therefore indexed by
segment and length, and each line probes the index with its substrings. Only candidate lines have their text shuffled.

Many distinct lines can share a segment, for example when they come from the same template. Such buckets are split,
first by character-class subsequences and then by segments of the remaining text, until they are small. Within a bucket,
bit fingerprints prune most pairs before any edit distance is computed. None of these steps introduces false negatives.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    overlay,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinledger.llm.expressions import banded_edit_distance, common_prefix_length, let
from kinledger.llm.frames import (
    join_stored,
    kept,
    deduplicate_by_key,
    get_unused_column_name,
    with_findings,
)
from kinledger.sources.scratch import Scratch

LINE_KEY = ("doc_id", "line_no")
# Lengths are indexed in classes of this width. Segment bounds are fixed per class, so a line probes at most two classes.
_LENGTH_CLASS_WIDTH = 32
# A key with more lines than this is a hot key, worth splitting by character-class subsequences.
_CROWDED_ABOVE = 32
# Maximum bits that one edit can flip in each fingerprint. A line has one character and four bigram fingerprints.
_FINGERPRINT_SPECS = {"characters": 2, **{f"pairs_{i}": 4 for i in range(4)}}


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    largest_bucket: int = 1024,
) -> DataFrame:
    """Remove every line that equals an earlier line or is within edit distance `max_edits` of one.

    Lines are split on line feeds and ordered by `doc_id`, then position; the earlier line may itself be removed.
    Two lines that are both shorter than `min_length` must match exactly, since unrelated words would otherwise match.
    Blank lines are always kept. `text` is replaced, and `kept_lines` (excluding blank lines), `exact_repeats` and
    `near_repeats` are added, overwriting any existing columns with those names. `largest_bucket` limits how many lines
    are compared with each other and does not affect the result.

    Null or empty text is returned unchanged. Rows with a null `doc_id` are also unchanged and are never compared.
    Long texts and lines are not truncated. Rows are deduplicated by `doc_id`, keeping the one with the greatest text.
    Empty input produces empty output.
    """
    if not 0 <= 2 * max_edits < min(min_length, _LENGTH_CLASS_WIDTH):
        raise ValueError(
            f"max_edits must be at least 0, and less than half of min_length and of {_LENGTH_CLASS_WIDTH}"
        )
    documents = deduplicate_by_key(documents)
    docs_with_id = documents.filter(col("doc_id").isNotNull())
    lines = docs_with_id.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(~_is_blank(col("line"))).withColumn("length", F.length("line"))
    with Scratch(documents.sparkSession) as scratch:
        first_occurrences = scratch.stage(
            _find_first_occurrences(lines, max_edits, min_length - max_edits)
        )
        hits = scratch.stage(
            _find_shared_keys(
                first_occurrences,
                max_edits,
                min(largest_bucket, _CROWDED_ABOVE),
                scratch,
            )
        )
        probes = _split_hot_keys(join_stored(lines, hits, LINE_KEY), max_edits, scratch)
        probes = reduce(
            DataFrame.unionByName,
            _split_large_buckets(probes, max_edits, largest_bucket, scratch),
        )
        near_duplicates = scratch.stage(_near_repeats(probes, max_edits, min_length))
        match_summary = kept(
            _summarize_line_matches(lines, first_occurrences, near_duplicates)
        )
    return _rewrite_documents(documents, match_summary)


def get_original_texts(cleaned: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` of the source `documents` for the `cleaned` rows.

    A source document must have the row's id and contain its greatest line, so an id collision alone is not a match.
    """
    max_line_hash = xxhash64(array_max(split("text", "\n"))).alias("line")
    line_hashes = kept(
        cleaned.filter(col("text").rlike(r"\S")).select("doc_id", max_line_hash)
    )
    candidates = join_stored(
        documents.select("doc_id", "text"), line_hashes, ["doc_id"]
    )
    return candidates.filter(
        "exists(split(text, '\\n'), each -> xxhash64(each) = line)"
    ).drop("line")


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")


def _compute_segments(
    length: Column, indexed_length: Column, max_edits: int
) -> tuple[Column, list[tuple[int, Column]]]:
    """Return the segment width for `indexed_length` and the candidate (segment, start) pairs in a text of `length`.

    The first max_edits + 1 pairs are used to index the text. Some segment i has at most i edits before it and
    max_edits - i after it, so it shifts by at most i, and the last segment is only probed at the end of the text.
    """
    width = (indexed_length / (max_edits + 1)).cast("int")
    starts = [(segment, width * segment) for segment in range(max_edits)] + [
        (max_edits, length - width)
    ]
    return width, starts + [
        (i, width * i + shift)
        for i in range(max_edits)
        for shift in range(-i, i + 1)
        if shift
    ]


def _find_first_occurrences(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the first position of each distinct line and its `keys`: index keys first, then probe-only keys."""
    line, length = col("line"), col("length")

    def get_class_min_length(line_length: Column) -> Column:
        return greatest(
            line_length - line_length % _LENGTH_CLASS_WIDTH, lit(min_length)
        )

    def build_class_keys(class_min: Column) -> Column:
        width, starts = _compute_segments(length, class_min, max_edits)
        return array(
            *(
                xxhash64(class_min, lit(i), substring(line, start + 1, width))
                for i, start in starts
            )
        )

    current, lower, upper = (
        get_class_min_length(length + delta) for delta in (0, -max_edits, max_edits)
    )
    adjacent_keys = when(
        lower != upper, build_class_keys(lower + upper - current)
    ).otherwise(array())
    keys = when(length >= min_length, concat(build_class_keys(current), adjacent_keys))
    hashed = lines.select(
        *LINE_KEY,
        xxhash64(line).alias("hash"),
        F.hash(line).alias("check"),
        keys.alias("keys"),
    )
    first_occurrences = hashed.groupBy("hash", "check", "keys").agg(
        F.min(struct(*LINE_KEY)).alias("place")
    )
    return first_occurrences.select("place.*", "keys")


def _find_shared_keys(
    first_occurrences: DataFrame,
    max_edits: int,
    hot_key_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Collect each line's `hits`, the keys on which a probe matches an index entry. Lines without hits are omitted."""
    postings = first_occurrences.select(
        *LINE_KEY, posexplode("keys").alias("number", "key")
    )
    postings = postings.select(
        *LINE_KEY, "key", (col("number") <= max_edits).alias("indexed")
    )
    key_counts = postings.groupBy("key").agg(
        F.count("*").alias("lines"), F.max("indexed").alias("indexed")
    )
    shared_keys = key_counts.filter("indexed AND lines > 1").select(
        "key", (col("lines") > hot_key_threshold).alias("crowded")
    )
    hits = scratch.stage(
        join_stored(postings, scratch.stage(shared_keys), ["key"], spread_by="doc_id")
    )
    # Lines from the same template share several segments, so keep only one key per distinct set of lines.
    checksum = F.sum(xxhash64(*LINE_KEY, "indexed").cast("decimal(20)")).alias(
        "members"
    )
    distinct_keys = (
        hits.groupBy("key")
        .agg(checksum)
        .groupBy("members")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    hits = join_stored(
        hits, scratch.stage(distinct_keys), ["key"], "left_semi", spread_by="doc_id"
    )
    return hits.groupBy(*LINE_KEY).agg(
        collect_list(struct("key", "indexed", "crowded")).alias("hits")
    )


def _split_hot_keys(
    candidates: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    """Return one row per line and matched `key`, with hot keys split into subkeys.

    A line's characters are partitioned by code point into 2 * max_edits + 1 subsequences (`strands`). An edit changes
    at most two, so near duplicates agree on a whole subsequence, while lines that only share a segment rarely do.
    """
    num_classes = 2 * max_edits + 1

    def compute_signatures(codes: Column) -> Column:
        class_ids = sequence(lit(0), lit(num_classes - 1))
        hashes = transform(
            class_ids,
            lambda n: xxhash64(
                n, F.filter(codes, lambda code: code % num_classes == n)
            ),
        )
        return struct(hashes.alias("strands"), *_compute_fingerprints(codes))

    codes = transform(split("line", ""), lambda char: F.ascii(char))
    with_signatures = candidates.withColumn(
        "traits",
        when(array_contains("hits.crowded", True), let(codes, compute_signatures)),
    )
    hits = scratch.stage(with_signatures).select(
        struct(*LINE_KEY).alias("place"), "*", "traits.*", inline("hits")
    )
    key_expr = "explode(IF(crowded, transform(strands, strand -> xxhash64(key, strand)), array(key))) AS key"
    return hits.selectExpr(
        "place",
        "line",
        "length",
        "indexed",
        "line AS rest",
        *_FINGERPRINT_SPECS,
        key_expr,
    )


def _compute_fingerprints(codes: Column) -> list[Column]:
    """Build XOR fingerprints in which each (character, occurrence number) and each bigram flips one hash-selected bit.

    Content shared by two lines cancels out when their fingerprints are XORed, regardless of the template's length.
    """

    def flip_bit(bits: Column, position: Column) -> Column:
        return bits.bitwiseXOR(call_function("shiftleft", expr("1L"), position))

    def fold_hashes(hashes: Column) -> Column:
        return aggregate(hashes, expr("0L"), flip_bit)

    def accumulate_char(acc: Column, code: Column) -> Column:
        count = when(acc.code == code, acc.copies + 1).otherwise(0)
        return struct(
            code.alias("code"),
            count.alias("copies"),
            flip_bit(acc.bits, code + 13 * count).alias("bits"),
        )

    char_bits = aggregate(
        sort_array(codes),
        expr("struct(-1 AS code, 0 AS copies, 0L AS bits)"),
        accumulate_char,
    ).bits
    prev_codes = array_prepend(codes, -1)
    bigram_hashes = (
        zip_with(prev_codes, codes, lambda a, b: F.hash(lit(name), a, b))
        for name in list(_FINGERPRINT_SPECS)[1:]
    )
    return [
        bits.alias(name)
        for name, bits in zip(
            _FINGERPRINT_SPECS,
            (char_bits, *map(fold_hashes, bigram_hashes)),
            strict=True,
        )
    ]


def _split_large_buckets(
    probes: DataFrame, max_edits: int, max_bucket_size: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Split oversized buckets by re-indexing their lines on `rest`, the text not yet known to match.

    Each pass strips the bucket's common prefix and suffix and removes one more segment. A null `rest` is too short to
    split: entries in such a bucket differ in at most `max_edits` positions, so all are near duplicates of the first.
    """
    while True:
        bucket_sizes = probes.filter("rest IS NOT NULL").groupBy("key").count()
        oversized_keys = scratch.stage(
            bucket_sizes.filter(col("count") > max_bucket_size).select("key")
        )
        if not oversized_keys.count():
            yield probes
            return
        yield join_stored(
            probes, oversized_keys, ["key"], "left_anti", spread_by="place"
        )
        oversized = join_stored(
            probes, oversized_keys, ["key"], "left_semi", spread_by="place"
        )
        trimmed = join_stored(
            oversized,
            scratch.stage(_compute_common_affixes(oversized)),
            ["key"],
            spread_by="place",
        )
        trimmed = trimmed.withColumn(
            "rest", expr("substring(rest, head + 1, length(rest) - head - tail)")
        )
        probes = scratch.stage(_split_keys_by_segment(trimmed, max_edits))


def _compute_common_affixes(probes: DataFrame) -> DataFrame:
    """Compute the common prefix (`head`) and suffix (`tail`) lengths of `rest` for each key with an index entry.

    `sizes` holds the `rest` lengths of the index entries, excluding that prefix and suffix.
    """
    key_stats = probes.groupBy("key").agg(
        expr("array(min(rest), max(rest)) AS forward"),
        expr("array(min(reverse(rest)), max(reverse(rest))) AS backward"),
        expr("min(length(rest)) AS shortest"),
        expr("collect_set(length(rest)) FILTER (WHERE indexed) AS sizes"),
    )
    prefix_len, suffix_len = (
        common_prefix_length(col(name)[0], col(name)[1])
        for name in ("forward", "backward")
    )
    affix_columns = {
        "head": prefix_len,
        "tail": least(suffix_len, col("shortest") - prefix_len),
    }
    sizes_expr = "transform(sizes, size -> size - head - tail) AS sizes"
    return (
        key_stats.filter("size(sizes) > 0")
        .withColumns(affix_columns)
        .selectExpr("key", *affix_columns, sizes_expr)
    )


def _split_keys_by_segment(probes: DataFrame, max_edits: int) -> DataFrame:
    """Split keys by the segments of `rest`, once for each indexed `rest` length within `max_edits` of the probe's."""
    rest = col("rest")
    rest_len = F.length("rest")
    target_len = col("sought")
    width, starts = _compute_segments(rest_len, target_len, max_edits)
    segment_structs = (
        struct(
            lit(segment).alias("segment"),
            start.alias("start"),
            lit(i <= max_edits).alias("in_place"),
        )
        for i, (segment, start) in enumerate(starts)
    )
    segments = probes.withColumn(
        "sought",
        explode(F.filter("sizes", lambda size: F.abs(size - rest_len) <= max_edits)),
    )
    segments = segments.select("*", inline(array(*segment_structs)))
    updates = {
        "key": xxhash64(
            "key", target_len, "segment", substring(rest, col("start") + 1, width)
        ),
        "rest": when(width > 0, overlay(rest, lit(""), col("start") + 1, width)),
        "indexed": col("indexed") & col("in_place") & (target_len == rest_len),
    }
    is_valid = when(width > 0, col("start").between(0, rest_len - width)).otherwise(
        col("segment") == 0
    )
    grouped = (
        segments.filter(is_valid)
        .withColumns(updates)
        .groupBy("key", "place", "rest", "line", "length", *_FINGERPRINT_SPECS)
    )
    return grouped.agg(F.max("indexed").alias("indexed"))


def _is_candidate_pair(max_edits: int, min_length: int) -> Column:
    """Check that `entry` precedes `probe` and that their lengths and fingerprints, if present, allow a match."""
    fingerprint_checks = (
        f"bit_count(entry.{name} ^ probe.{name}) <= {flips * max_edits}"
        for name, flips in _FINGERPRINT_SPECS.items()
    )
    return expr(
        f"""({" AND ".join(fingerprint_checks)}) IS NOT FALSE AND abs(entry.length - probe.length) <= {max_edits}
            AND greatest(entry.length, probe.length) >= {min_length} AND entry.place < probe.place"""
    )


def _near_repeats(probes: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Find near duplicates of earlier lines. The semi join stops at the first match and never materializes pairs."""
    distance = banded_edit_distance(col("entry.line"), col("probe.line"), max_edits)
    is_match = when(_is_candidate_pair(max_edits, min_length), distance <= max_edits)
    same_key = expr("entry.key = probe.key")
    matched = probes.alias("probe").join(
        probes.filter("indexed").alias("entry"), same_key & is_match, "left_semi"
    )
    return matched.select("place.*").distinct().withColumn("is_near", lit(True))


def _summarize_line_matches(
    lines: DataFrame, first_occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Return the line numbers to keep (`novel`) and near-duplicate count (`near`) for each document with removals."""
    kept_line_numbers = collect_list(when(col("is_near").isNull(), col("line_no")))
    summary = join_stored(
        first_occurrences.select(*LINE_KEY), near_duplicates, LINE_KEY, "left"
    ).groupBy("doc_id")
    summary = summary.agg(
        kept_line_numbers.alias("novel"), F.count("is_near").cast("int").alias("near")
    )
    line_counts = lines.groupBy("doc_id").count().join(summary, "doc_id", "left")
    return (
        line_counts.withColumn("novel", coalesce("novel", array()))
        .filter("size(novel) < count")
        .drop("count")
    )


def _rewrite_documents(documents: DataFrame, match_summary: DataFrame) -> DataFrame:
    joined, (kept_line_numbers, near_count) = with_findings(
        documents, match_summary, "doc_id"
    )

    def rewrite(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            kept_indices = coalesce(
                kept_line_numbers,
                array_except(sequence(lit(0), F.size(lines) - 1), blank_indices),
            )
            text = array_join(
                transform(
                    sort_array(concat(kept_indices, blank_indices)), lambda i: lines[i]
                ),
                "\n",
            )
            removed_count = F.size(lines) - F.size(blank_indices) - F.size(kept_indices)
            return struct(
                text.alias("text"),
                F.size(kept_indices).alias("kept"),
                removed_count.alias("removed"),
            )

        return let(
            array_compact(transform(lines, lambda line, i: when(_is_blank(line), i))),
            build_result,
        )

    temp_name = get_unused_column_name(joined, "outcome")
    result = col(temp_name)
    near_repeats = coalesce(near_count, lit(0))
    columns = {
        "text": result.text,
        "kept_lines": coalesce(result.kept, lit(0)),
        "exact_repeats": coalesce(result.removed - near_repeats, lit(0)),
        "near_repeats": near_repeats,
    }
    rewritten = joined.withColumn(
        temp_name, when(col("text").isNotNull(), let(split("text", "\n"), rewrite))
    )
    return rewritten.withColumns(columns).drop(temp_name, kept_line_numbers, near_count)
