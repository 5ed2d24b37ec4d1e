"""Jobs that run the operators with production settings on a directory of `<table>.parquet` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    length,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from kinledger.llm.attention import AttentionModel
from kinledger.llm.decontamination import flag_contamination
from kinledger.llm.divergence import audit_sources
from kinledger.llm.frames import read_table
from kinledger.llm.jaccard.join import find_near_duplicate_groups
from kinledger.llm.licenses import find_notices
from kinledger.llm.lines import remove_repeated_lines
from kinledger.llm.minhash.dedup import find_minhash_groups
from kinledger.llm.packing import pack_documents
from kinledger.llm.quality import fit_quality_model, score_quality
from kinledger.llm.repeats import remove_repeated_passages
from kinledger.llm.search import top_inner_products
from kinledger.llm.sharding import assign_shards

NUM_SHARDS = 24
MIN_QUALITY_SCORE = 0.3
# License phrases for which exact-match counts and positions are reported.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag and locate 13-gram overlaps between documents and benchmark items, allowing up to two word substitutions."""
    flagged = flag_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "overlaps")


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and line counts."""
    cleaned = remove_repeated_lines(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "kept_lines", "exact_repeats", "near_repeats"
    )


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of 50 or more words, and return each document's text and removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "repeated_words", "removed_words", "removed_spans"
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, with a checksum of its text.

    A null text is checksummed as empty. `law` names the balancing metric. `grown_shard` is null because size-balanced
    sharding has no fixed rule for adding a shard.
    """
    return assign_shards(read_table(spark, source_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect license notices in each document. `score` is the best match's edit similarity, or 0 if there is none."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice.edits == 0) & notice.phrase.isin(*BASE_PHRASES),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    return find_notices(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, source_dir, "documents"))
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(spark: SparkSession, source_dir: str) -> AttentionModel:
    """Train the classifier on the quality labels outside the holdout set."""
    labels = (
        read_table(spark, source_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_quality_model(read_table(spark, source_dir, "documents"), labels)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good and whether it meets `MIN_QUALITY_SCORE`."""
    scored = score_quality(
        read_table(spark, source_dir, "documents"),
        train_quality_model(spark, source_dir),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "passages",
        "key_passage",
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, quantizing components in steps of 1/64."""
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 64)),
    )
    vectors = read_table(spark, source_dir, "embeddings").select(
        "vec_id", quantized.alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(read_table(spark, source_dir, "documents"))


def sketched_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicates with MinHash at a verified similarity of at least 0.85, and pick one per group to keep."""
    return find_minhash_groups(read_table(spark, source_dir, "documents"))


def source_divergences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from others in its language, and its ten most characteristic terms."""
    return audit_sources(read_table(spark, source_dir, "documents"))
