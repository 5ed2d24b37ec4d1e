"""Compute term and document frequencies for a corpus by language and source."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinledger.llm.ragged import flag_run_starts, find_runs, to_binary
from kinledger.llm.words import LETTERS, Words
from kinledger.llm.workers import BATCH_BYTES, Batches, map_batches, slice_by_bytes

GROUP_KEYS = ("lang", "source")


def select_group_texts(documents: DataFrame) -> DataFrame:
    """Select `lang`, `source` and `text` as strings, replacing nulls with empty strings."""
    return documents.select(
        *(col(name).cast("string") for name in (*GROUP_KEYS, "text"))
    ).fillna("")


def count_terms(documents: DataFrame) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`documents`) per `lang`, `source` and `term`.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms are compared as strings
    and pre-aggregated in each task before the shuffle, so frequent terms and large sources do not cause skew.
    """
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = map_batches(select_group_texts(documents), _count_batches, schema)
    return partial_counts.groupBy(*GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slice_by_bytes(batch["text"], BATCH_BYTES):
            yield _count_batch(
                batch[part].sort_by([(name, "ascending") for name in GROUP_KEYS])
            )


def _count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the terms in one batch.

    The batch must be sorted by the group keys, so one sort by term and row also makes each group's occurrences adjacent.
    """
    words = Words(batch["text"], LETTERS)
    term_bytes = np.frombuffer(words.folded.translate(None, b" "), np.uint8)
    terms = to_binary(term_bytes, words.ends - words.starts).dictionary_encode()
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | np.repeat(np.arange(len(batch)), words.counts)
    )
    term_ids = occurrences >> 32
    row_indices = occurrences & 0xFFFFFFFF
    is_new_lang, is_new_source = (
        flag_run_starts(batch[name].dictionary_encode().indices.to_numpy())
        for name in GROUP_KEYS
    )
    starts, counts = find_runs(
        term_ids << 32 | np.cumsum(is_new_lang | is_new_source)[row_indices]
    )
    key_columns = {name: batch[name].take(row_indices[starts]) for name in GROUP_KEYS}
    key_columns["term"] = terms.dictionary.take(term_ids[starts]).view(pa.string())
    doc_counts = np.add.reduceat(flag_run_starts(occurrences), starts, dtype=np.int64)
    return pa.record_batch(key_columns | {"count": counts, "documents": doc_counts})
