"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the `documents`, `labels`
and `benchmark` tables. Every stage except the last preserves its input columns, even those whose names collide with
the operators' internal columns. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from kinledger.llm.decontamination import flag_contamination
from kinledger.llm.frames import (
    join_stored,
    quote_columns,
    read_table,
    apply_preserving_columns,
)
from kinledger.llm.jaccard.join import drop_near_duplicates, find_near_duplicate_groups
from kinledger.llm.lines import remove_repeated_lines, get_original_texts
from kinledger.llm.packing import pack_documents
from kinledger.llm.quality import score_quality
from kinledger.llm.queries import MIN_QUALITY_SCORE, train_quality_model
from kinledger.sources.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if there are no training labels.

    Scores depend only on the text (null is treated as empty), so duplicate rows get the same result. Rows that score
    exactly at the threshold are kept.
    """
    model = train_quality_model(spark, sf_dir)
    return apply_preserving_columns(
        docs,
        lambda df: score_quality(df, model).filter(col("score") >= MIN_QUALITY_SCORE),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents that contained only duplicates, and recompute `n_chars` if present.

    Each line is kept in the document with the lowest id. Rows with empty or null text or a null id pass through
    unchanged. Among rows with the same id, the one whose text sorts last is kept.
    """
    has_content = "kept_lines > 0 OR exact_repeats + near_repeats = 0"
    cleaned = apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(has_content)
    )
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Line deduplication reduces a near duplicate to the lines that differ, so it no longer matches the original.
    Documents are therefore deduplicated twice: first on their original text, then on their current text.

    Rows with empty or null text or a null id are kept. Among rows with the same id, the one whose text sorts last is
    kept.
    """
    groups = find_near_duplicate_groups(
        get_original_texts(docs, read_table(spark, sf_dir, "documents"))
    )
    duplicate_ids = groups.filter("doc_id <> component_id").select("doc_id")
    return drop_near_duplicates(
        join_stored(docs, duplicate_ids, ["doc_id"], "left_anti").select(
            *quote_columns(docs.columns)
        )
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    The check depends only on the text, so duplicate rows get the same result. Rows with empty or null text are kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("NOT contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment with its token ids and their checksum.

    All rows are packed, including duplicates and rows with a null id. Empty or null text yields only the
    end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.stage(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
