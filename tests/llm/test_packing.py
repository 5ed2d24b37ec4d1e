import random
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from kinledger.llm.hilbert import hilbert_index
from kinledger.llm.packing import (
    assemble_sequences,
    default_tokenizer_path,
    pack_documents,
)
from kinledger.llm.tokens import Encoder
from tests.llm.corpus import frame, random_words, with_clashing_columns

FRAGMENTS = [
    *"aé1.'s<\n\t\r\x00\x1c\x85\xa0 　😀",
    " ",
    " ",
    "  ",
    " the",
    "Z,",
    "a.\n",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    rng = random.Random(1)
    encoder = Encoder(tokenizer_json, np.uint16)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for _ in range(150):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 3, 30])))
            for _ in range(rng.randrange(1, 9))
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_packing_fills_sequences_and_round_trips_documents(cluster_spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = [(i, " ".join(random_words(rng, rng.randrange(60)))) for i in range(200)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (-3, "twice!"),
        (-3, "twice!"),
        (-4, "long é " * 20_000),
    ]
    packed = pack_documents(
        with_clashing_columns(frame(cluster_spark, rows), "ids"), sequence_length=64
    )
    documents, token_stream = [], []
    for chunk in packed.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert divmod(len(token_stream), 64) == (chunk.sequence_id, chunk.offset)
        assert 0 < len(ids) == chunk.length <= 64 - chunk.offset
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(ids)
        token_stream += ids
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert sorted(documents, key=repr) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in encoded), key=repr
    )

    sequences = sorted(assemble_sequences(packed, 64, pad_id=-1).collect())
    assert [token for row in sequences for token in row.input_ids] == token_stream + [
        -1
    ] * (-len(token_stream) % 64)
    assert sum(sum(row.lengths) for row in sequences) == len(token_stream)


def test_documents_on_same_topic_are_packed_together(spark):
    rng = random.Random(3)
    topics = [
        "red green blue pink tan",
        "cat dog bird fish horse",
        "one two three four five",
        "run walk sit jump fly",
    ]
    rows = [(i, " ".join(rng.choices(topics[i % 4].split(), k=80))) for i in range(200)]
    first_chunks = (
        pack_documents(frame(spark, rows))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sum(a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(first_chunks)) > 180


def test_duplicate_rows_are_distributed_across_partitions(spark):
    packed = pack_documents(frame(spark, [(7, "one row")] * 4000), sequence_length=30)
    chunks = packed.withColumn("task", spark_partition_id()).collect()
    assert sorted(chunk.sequence_id * 30 + chunk.offset for chunk in chunks) == list(
        range(0, 3 * 4000, 3)
    )
    assert max(Counter(chunk.task for chunk in chunks).values()) < 4000 / 6


def test_empty_input(spark):
    assert pack_documents(frame(spark, [])).collect() == []
