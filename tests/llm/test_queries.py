"""Check the jobs against SQL or plain Python reference results on the sample tables."""

import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from kinledger.llm import queries
from kinledger.llm.packing import default_tokenizer_path
from kinledger.plans.parallel import run_in_parallel
from tests.comparison import assert_same_table
from tests.llm.corpus import frame, words_of

DOCUMENT_JOBS = """
    benchmark_contamination deduplicated_lines deduplicated_passages document_shards near_duplicates license_notices
    packed_pieces quality_scores sketched_duplicates
""".split()
# Synthetic test data.
EDGE_CASE_TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        [
            (1, None, None, None),
            (2, "", "en", None),
            (3, "a b", "en", "x"),
            (4, "a b", "en", "x"),
            (5, " \n", "", ""),
        ],
    ),
    "labels": ("doc_id long, quality int", [(1, None), (3, 1), (9, 0)]),
    "benchmark": ("item_id long, text string", [(1, None), (None, "b c")]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [
            (0, [3e7, 0]),
            (1, [1, 1]),
            (2, [0.5, 1]),
            (3, [np.nan, 9]),
            (20, [np.inf, 9]),
            (5, [None, 9]),
            (40, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def test_license_notices_find_all_base_phrase_occurrences(spark, folder, texts):
    labels = dict(
        zip(queries.BASE_PHRASES, ("mit", "apache-2", "cc-by-nc"), strict=True)
    )
    rows = queries.license_notices(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = words_of(texts[row.doc_id], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        matches = {
            start: label
            for phrase, label in labels.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)


def test_shards_are_balanced_and_cover_all_documents(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    sizes = Counter()
    assert sorted((row.doc_id, row.text_crc32) for row in rows) == [
        (doc_id, zlib.crc32(text.encode())) for doc_id, text in sorted(texts.items())
    ]
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max(row.size for row in rows)
        for size in sizes.values()
    )


def test_quality_scores_predict_held_out_labels(spark, folder, texts):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
    }
    rows = queries.quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        id_: zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in texts
    }
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_contamination_flags_all_verbatim_matches_with_low_flag_rate(
    spark, folder, texts
):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, folder)
        .filter("contaminated")
        .collect()
    }
    verbatim_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        verbatim_match_ids
        and verbatim_match_ids <= flagged_ids
        and len(flagged_ids) < 0.1 * len(texts)
    )


def test_held_out_labels_do_not_leak_into_scores(spark, folder, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    flipped = when(queries.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_table(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, folder),
    )


def test_packed_piece_checksums_match_tokenizer_output(spark, folder, texts):
    encoded = Tokenizer.from_file(default_tokenizer_path()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encoded, strict=True)
    }
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )


def test_duplicate_line_and_passage_counts_exclude_first_occurrence(
    spark, folder, texts
):
    seen = set()
    line_counts = Counter()
    word_counts = {}
    for doc_id, text in sorted(texts.items()):
        for line in filter(words_of, text.split("\n")):
            line_counts[doc_id] += line in seen
            seen.add(line)
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - 49):
            ngram_hash = hash(tuple(words[start : start + 50]))
            removed_positions.update(
                range(start, start + 50) if ngram_hash in seen else ()
            )
            seen.add(ngram_hash)
        word_counts[doc_id] = len(removed_positions)
    assert (
        Counter(
            dict(
                queries.deduplicated_lines(spark, folder)
                .select("doc_id", "exact_repeats")
                .collect()
            )
        )
        == line_counts
    )
    assert (
        dict(
            queries.deduplicated_passages(spark, folder)
            .select("doc_id", "removed_words")
            .collect()
        )
        == word_counts
    )


@pytest.mark.parametrize("has_rows", [True, False])
def test_all_jobs_handle_edge_case_and_empty_tables(spark, tmp_path, has_rows):
    for table, (schema, rows) in EDGE_CASE_TABLES.items():
        frame(spark, rows if has_rows else [], schema).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )

    def run_query(name: str) -> list:
        return getattr(queries, name)(spark, str(tmp_path)).collect()

    names = (*DOCUMENT_JOBS, "nearest_embeddings", "source_divergences")
    results = run_in_parallel(spark, {name: partial(run_query, name) for name in names})
    if not has_rows:
        assert results == dict.fromkeys(names, [])
        return
    assert all(
        sorted(row.doc_id for row in results[name]) == [1, 2, 3, 4, 5]
        for name in DOCUMENT_JOBS
    )
    assert sorted(results["nearest_embeddings"]) == [
        (0, 1, 1, 122_880_000_000),
        (0, 2, 2, 61_440_000_000),
    ]
    assert sorted(results["source_divergences"]) == [
        ("en", "", "pair", "x", 0, 1),
        ("en", "x", "pair", "", 0, 1),
    ]
    assert min(results["document_shards"])[:3] == (1, 8, 0)
