"""Document quality classifier based on multiple-instance learning.

Labels apply to whole documents, but low quality often comes from a single passage. Every passage is therefore encoded,
and gated attention learns from the document labels which passages determine the score.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from kinledger.llm.attention import AttentionModel
from kinledger.llm.frames import join_stored, deduplicate_by_key
from kinledger.llm.ragged import (
    sizes_to_offsets,
    from_binary,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
    to_binary,
)
from kinledger.llm.words import Words, hash_ngrams, mix64
from kinledger.llm.workers import map_text_column
from kinledger.sources.literals import literal_frame
from kinledger.sources.scratch import Scratch

PASSAGE_WORDS = 32
# Byte categories whose proportions are passage features. Two more follow these: non-ASCII bytes, then all others.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_MAX_WORD_LENGTH = 16
NUM_FEATURES = len(_BYTE_KINDS) + 2 + _MAX_WORD_LENGTH + 4


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> AttentionModel:
    """Fit a quality classifier on document `text`, using `labels` with `doc_id` and a `label` of 0 or 1.

    Training uses whole documents sampled by a hash of their id: at most `max_documents`, with at most `max_passages`
    passages in total (24 MB by default). Rows with a null id or label and labels for unknown documents are ignored.
    Multiple labels for a document are averaged, and its maximum text value is used. With no training data, the model
    scores every text 0.5.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    doc_labels = (
        labels.select("doc_id", col("label").cast("double")).dropna().groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(avg("label").alias("label")).join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        doc_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    with Scratch(spark) as scratch:
        sample = deduplicate_by_key(
            join_stored(texts, scratch.stage(sampled_labels), ["doc_id"])
        )
        packed_features = map_text_column(
            sample, _extract_packed_features, "binary"
        ).alias("features")
        sample = scratch.stage(sample.select("draw", "label", packed_features))
        remaining_bytes, selected_keys = (
            max_passages * NUM_FEATURES * np.float32().itemsize,
            [],
        )
        for sample_key, size in sorted(
            sample.select("draw", octet_length("features")).collect()
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_keys.append((sample_key,))
        selected_df = broadcast(literal_frame(spark, selected_keys, "draw long"))
        table = sample.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")
    features, sizes = from_binary(table["features"], np.float32)
    return AttentionModel.fit(
        features.reshape(-1, NUM_FEATURES),
        sizes // NUM_FEATURES,
        table["label"].to_numpy(),
        seed=seed,
    )


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add each text's `score` (0 to 1), passage count (`passages`) and highest-attention passage (`key_passage`).

    The score depends only on `text`, so duplicate rows score the same and nulls in other columns have no effect. A null
    or empty text is scored as a single empty passage, and long texts are scored on all their passages. Attention ties
    go to the first passage. Existing columns with these names are overwritten, and empty input yields empty output.
    """
    prediction = map_text_column(
        documents,
        partial(_score_texts, model),
        "struct<score: double, passages: long, key_passage: long>",
    )
    return documents.withColumns(
        {name: prediction[name] for name in ("score", "passages", "key_passage")}
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts evenly into passages of up to `PASSAGE_WORDS` words. Return their features and the count per text."""
    words = Words(texts)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    passage_to_text = get_parent_indices(passage_counts)
    passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    word_offsets = (
        words.bounds[passage_to_text]
        + passage_indices
        * words.counts[passage_to_text]
        // passage_counts[passage_to_text]
    )
    byte_offsets = np.where(
        passage_indices,
        np.append(words.starts, 0)[word_offsets],
        words.text_bounds[passage_to_text],
    )
    n_words = np.diff(word_offsets, append=words.bounds[-1])
    n_bytes = np.diff(byte_offsets, append=len(words.raw))

    padded_hashes, text_offsets = words.laid_out(gap=2)
    word_positions = concat_ranges(text_offsets, words.counts)
    word_to_text = get_parent_indices(words.counts)
    hashes = padded_hashes[word_positions]
    trigrams = hash_ngrams(padded_hashes, range(3))[word_positions]
    repeat_masks = (
        ~(flag_run_starts(hashes) | flag_run_starts(word_to_text)),
        _flag_repeats(hashes, get_parent_indices(n_words)),
        _flag_repeats(trigrams, word_to_text),
    )
    proportions = [
        _compute_kind_shares(
            _build_byte_kind_lookup()[words.raw], len(_BYTE_KINDS) + 2, n_bytes
        ),
        _compute_kind_shares(
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
            n_words,
        ),
        *(_compute_kind_shares(mask, 2, n_words)[:, 1:] for mask in repeat_masks),
        n_words[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(proportions)).astype(np.float32), passage_counts


def _build_byte_kind_lookup() -> np.ndarray:
    lookup = (len(_BYTE_KINDS) + (np.arange(256) < 128)).astype(np.uint8)
    for kind, characters in enumerate(_BYTE_KINDS):
        lookup[list(characters.encode())] = kind
    return lookup


def _compute_kind_shares(
    kinds: np.ndarray, n_kinds: int, group_sizes: np.ndarray
) -> np.ndarray:
    """Return the proportion of each kind within consecutive groups of the given sizes."""
    bin_indices = np.repeat(np.arange(len(group_sizes)) * n_kinds, group_sizes) + kinds
    return (
        np.bincount(bin_indices, minlength=len(group_sizes) * n_kinds).reshape(
            -1, n_kinds
        )
        / np.maximum(group_sizes, 1)[:, None]
    )


def _flag_repeats(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(hashes), bool)
    is_repeat[
        np.unique(hashes + mix64(group_ids.astype(np.uint64)), return_index=True)[1]
    ] = False
    return is_repeat


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, passage_counts = extract_passage_features(texts)
    return to_binary(features, passage_counts * NUM_FEATURES)


def _score_texts(model: AttentionModel, texts: pa.Array) -> pa.Array:
    features, passage_counts = extract_passage_features(texts)
    scores, attention = model.predict(features, passage_counts)
    offsets = sizes_to_offsets(passage_counts)[:-1]
    key_passages = (
        np.lexsort((-attention, get_parent_indices(passage_counts)))[offsets] - offsets
    )
    return pa.StructArray.from_arrays(
        [scores, passage_counts, key_passages], ["score", "passages", "key_passage"]
    )
