"""Packing of documents into fixed-length token sequences, ordered along a space-filling curve.

Documents are tokenized once, sorted by Hilbert curve position and concatenated, so each sequence holds related
documents and only the last sequence needs padding. A histogram sort gives each range partition its exact global token
offset, so partitions are packed independently.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from kinledger.llm.expressions import array_literal
from kinledger.llm.hilbert import compute_curve_positions
from kinledger.llm.ragged import (
    sizes_to_offsets,
    from_binary,
    get_parent_indices,
    concat_ranges,
    to_binary,
    to_lists,
)
from kinledger.llm.splitters import (
    FIRST_SPLITTER,
    build_even_targets,
    repartition_by_splitters,
    find_splitters,
    compute_histogram,
    with_row_ids,
    sort_key,
)
from kinledger.llm.tokens import Encoder
from kinledger.llm.workers import (
    BATCH_BYTES,
    map_batches,
    release_memory,
    slice_by_bytes,
)
from kinledger.operators.skew import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 4,
    seed: int = 0,
    task_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split the tokens into pieces that fill sequences numbered from 0.

    Each piece has a `doc_id`, a `start` within the document's `doc_tokens`, a `length`, its `ids` as little-endian
    uint32 values, a `sequence_id` and an `offset` within that sequence. The tokenizer file is read on the driver and
    shipped with the job. `dimensions` and `seed` define the projection onto the curve.

    Null or empty text produces only `end_id`, and long text spans as many sequences as needed. Ties in curve position
    are broken by `doc_id`, nulls first, then by read order. Duplicate rows are all packed, across multiple tasks if
    necessary. Other columns are ignored, and empty input produces empty output.
    """
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_type = np.min_scalar_type(
        max(Tokenizer.from_str(definition).get_vocab_size(), end_id)
    )
    encode = partial(_encode, definition, id_type, end_id, dimensions, seed)
    texts = documents.select(col("doc_id").cast("long"), "text")
    encoded = with_row_ids(
        map_batches(texts, encode, "doc_id long, place long, weight long, ids binary"),
        "row",
    )
    encoded = encoded.withColumn(
        "key", sort_key(col("place"), col("doc_id"), col("row"))
    )

    splitters = [FIRST_SPLITTER]
    if bins := compute_histogram(encoded):
        total_tokens = bins[0].weight
        num_partitions = max(
            get_shuffle_partitions(encoded), total_tokens // task_tokens
        )
        splitters = sorted(
            {
                FIRST_SPLITTER,
                *find_splitters(
                    encoded,
                    bins,
                    build_even_targets(
                        total_tokens, num_partitions, total_tokens / num_partitions / 8
                    ),
                ),
            }
        )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    range_offset = array_literal(
        [splitter.weight_below for splitter in splitters], "long"
    )[col("range")]
    doc_offset = range_offset + F.sum("weight").over(running_window) - col("weight")
    with_offsets = repartition_by_splitters(encoded, "key", splitters, "range").select(
        "doc_id", "ids", doc_offset.alias("before")
    )
    return map_batches(
        with_offsets,
        partial(_split_at_sequence_boundaries, id_type, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded `input_ids` and its pieces' `doc_ids` and `lengths` for attention masks."""

    def pad_sequences(sequences: pa.Array) -> pa.Array:
        ids, sizes = from_binary(sequences, "<u4")
        matrix = np.full((len(sizes), sequence_length), pad_id, np.int32)
        matrix[np.arange(sequence_length) < sizes[:, None]] = ids
        return to_lists(matrix)

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumn(
            "input_ids", arrow_udf(pad_sequences, "array<int>")(concatenated_ids)
        )
        .selectExpr(
            "sequence_id",
            "input_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _encode(
    definition: str,
    id_type: np.dtype,
    end_id: int,
    dimensions: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # A task has one core, so the tokenizer's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition, id_type)
        for chunk in slice_by_bytes(batch["text"], BATCH_BYTES // 2):
            release_memory()
            ids, counts = encoder.encode(batch["text"][chunk])
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "place": compute_curve_positions(ids, counts, dimensions, seed),
                "weight": counts + 1,
                "ids": to_binary(
                    np.insert(ids, sizes_to_offsets(counts)[1:], end_id), counts + 1
                ),
            }
            yield pa.record_batch(columns)


def _split_at_sequence_boundaries(
    id_type: np.dtype, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at every multiple of `length`, using the global token offset in the `before` column."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["ids"]):
            ids, sizes = from_binary(batch["ids"][chunk], id_type)
            doc_offsets = batch["before"][chunk].to_numpy()
            piece_counts = (
                (doc_offsets + sizes - 1) // length - doc_offsets // length + 1
            )
            doc_indices = get_parent_indices(piece_counts)
            sequence_ids = concat_ranges(doc_offsets // length, piece_counts)
            starts = np.maximum(sequence_ids * length, doc_offsets[doc_indices])
            lengths = (
                np.minimum(
                    (sequence_ids + 1) * length, (doc_offsets + sizes)[doc_indices]
                )
                - starts
            )
            columns = {
                "doc_id": batch["doc_id"][chunk].take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": lengths,
                "ids": to_binary(ids.astype("<u4"), lengths),
                "doc_tokens": sizes[doc_indices],
                "sequence_id": sequence_ids,
                "offset": starts % length,
            }
            yield pa.record_batch(columns)
