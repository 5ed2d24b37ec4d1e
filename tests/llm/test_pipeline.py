"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kinledger.llm.packing import default_tokenizer_path
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(5)
CLEAN_TEXTS = [" ".join(random_words(RNG, 120)) for _ in range(40)]
BENCHMARK_ITEM = " ".join(random_words(RNG, 20))
FOOTER = " ".join(random_words(RNG, 6))
ARTICLE = "\n".join(" ".join(random_words(RNG, 30)) for _ in range(4))
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (None, CLEAN_TEXTS[0]),
    (3, CLEAN_TEXTS[1]),
    (3, CLEAN_TEXTS[1]),
    (4, f"{CLEAN_TEXTS[2]}\n{CLEAN_TEXTS[1]}"),
]
# The last two rows reuse the IDs of near-duplicates in the corpus but have different text.
EDGE_CASE_TEXTS += [
    (5, " ".join(random_words(RNG, 200_000))),
    (40, CLEAN_TEXTS[7]),
    (203, CLEAN_TEXTS[8]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = dict(enumerate(CLEAN_TEXTS)) | {
        100 + n: "$$$ ".join(random_words(RNG, 120)) for n in range(20)
    }
    texts |= {
        1: f"{CLEAN_TEXTS[1]}\n{FOOTER}",
        2: f"{CLEAN_TEXTS[2]}\n{FOOTER}7",
        40: ARTICLE,
        200: CLEAN_TEXTS[3],
        201: f"{CLEAN_TEXTS[4]} w1 w2",
        202: f"{' '.join(random_words(RNG, 99))} {BENCHMARK_ITEM}",
        203: f"{ARTICLE} w3 w4",
    }
    tables = {
        "documents": frame(
            spark,
            [(id_, text, "en", "web", len(text)) for id_, text in texts.items()],
            DOCUMENT_SCHEMA,
        ),
        "labels": frame(
            spark,
            [(id_, int(id_ < 100)) for id_ in texts if id_ < 200],
            "doc_id long, quality int",
        ),
        "benchmark": frame(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_packs_only_clean_text(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == dict(enumerate(CLEAN_TEXTS)) | {
        1: f"{CLEAN_TEXTS[1]}\n{FOOTER}",
        40: ARTICLE,
    }


def make_edge_case_documents(spark):
    rows = [
        (id_, text, None, None, text and len(text) or None)
        for id_, text in EDGE_CASE_TEXTS
    ]
    return with_clashing_columns(
        frame(spark, rows, DOCUMENT_SCHEMA),
        "score",
        "kept_lines",
        "contaminated",
        "ids",
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns_for_edge_case_rows(spark, folder, stage):
    documents = make_edge_case_documents(spark)
    result_df = stage(spark, documents, folder)
    rows = result_df.collect()
    assert result_df.dtypes == documents.dtypes and keeps_clashing_columns(rows)
    assert {row.doc_id for row in rows} >= {None, 3, 4, 5, 40, 203}
    assert all(
        row.score == row.kept_lines == row.contaminated == "theirs" for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert stage(spark, documents.limit(0), folder).collect() == []


def test_packing_stage_packs_all_edge_case_rows(spark, folder):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    chunks = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents(spark), folder
    ).collect()
    token_count = sum(
        len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        for _, text in EDGE_CASE_TEXTS
    )
    assert sum(chunk.length for chunk in chunks) == token_count
    assert sum(chunk.start == 0 for chunk in chunks) == len(EDGE_CASE_TEXTS)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


def test_empty_corpus_produces_no_rows(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
