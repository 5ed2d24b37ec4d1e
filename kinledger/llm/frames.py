"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from kinledger.operators.skew import find_heavy_keys, salted_join
from kinledger.settings import Limits
from kinledger.sources.scratch import Scratch

# Per-row overhead of a broadcast hash table, in 8-byte values.
_ROW_OVERHEAD = 3
# The Bloom filter of join keys uses 64-bit cells, and the shifts derive the bit positions from a key's hash. Above
# _MAX_KEYS_PER_CELL, the false positive rate is too high to justify broadcasting the filter.
_BIT_SHIFTS = (46, 52, 58)
_MAX_KEYS_PER_CELL = 24


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def kept(rows: DataFrame) -> DataFrame:
    """Materialise the rows in shared storage until the application ends, so lazily evaluated results can read them."""
    return Scratch(rows.sparkSession).stage(rows)


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return `name`, prefixed with underscores as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quote_columns(columns: Sequence[str]) -> list[str]:
    return ["`" + column.replace("`", "``") + "`" for column in columns]


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may change rows and `text`. Return only the input columns, protected from name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `value` for each `key`. All rows with a null key are retained.

    Checks for duplicate keys first to avoid shuffling a table that has none.
    """
    non_null_rows = rows.filter(col(key).isNotNull())
    if not non_null_rows.groupBy(key).count().filter("count > 1").count():
        return rows
    rank_col = get_unused_column_name(rows, "rank")
    window = Window.partitionBy(key).orderBy(
        desc_nulls_last(value), xxhash64(to_json(struct("*")))
    )
    deduplicated = (
        non_null_rows.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduplicated.union(rows.filter(col(key).isNull()))


def join_stored(
    rows: DataFrame,
    stored: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join to a materialised table of numbers and numeric arrays, broadcasting it if its measured size fits the limit.

    Otherwise, fall back to a shuffle join. If `rows` can contain duplicate keys, pass `spread_by` as the column to salt
    heavy keys by. When a Bloom filter of the stored keys fits the same limit, rows that fail it skip the shuffle. `how`
    is inner, left, left_semi or left_anti.
    """
    limits = Limits.of(rows.sparkSession)
    row_size = lit(_ROW_OVERHEAD + len(stored.columns))
    for field in stored.schema:
        if isinstance(field.dataType, ArrayType):
            element_type = field.dataType.elementType
            element_size = (
                len(element_type) + 2 if isinstance(element_type, StructType) else 1
            )
            row_size += coalesce(array_size(field.name), lit(0)) * element_size
    n_keys, total_size = stored.agg(count("*"), F.sum(row_size)).first()
    if (total_size or 0) <= limits.broadcast_ids:
        return rows.join(broadcast(stored), list(on), how)

    def shuffle_join(candidates: DataFrame) -> DataFrame:
        if spread_by is None:
            return candidates.join(stored, list(on), how)
        heavy_keys = find_heavy_keys(candidates, on[0], limits.heavy_key_rows)
        return salted_join(candidates, stored, heavy_keys, spread_by, how, on[1:])

    cells = min(n_keys, limits.broadcast_ids // (_ROW_OVERHEAD + 2))
    key_types_match = rows.select(*on).dtypes == stored.select(*on).dtypes
    if n_keys > _MAX_KEYS_PER_CELL * cells or not key_types_match:
        return shuffle_join(rows)
    bloom_filter, might_contain = _bloom_filter(rows, stored, on, cells)
    joined = shuffle_join(rows.join(bloom_filter, might_contain, "left_semi"))
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def _bloom_filter(
    rows: DataFrame, stored: DataFrame, on: Sequence[str], cells: int
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of the stored keys (at most `cells` rows) and the join condition that probes it."""
    cell_col = get_unused_column_name(rows, "cell")
    bits_col = get_unused_column_name(rows, "bits")
    key_hash = xxhash64(*on)
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), pos) for pos in positions),
    )
    cell_table = stored.groupBy(pmod(key_hash, cells).alias(cell_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    return broadcast(cell_table), (pmod(key_hash, cells) == col(cell_col)) & (
        col(bits_col).bitwiseAND(mask) == mask
    )


def with_findings(
    documents: DataFrame, findings: DataFrame, on: str, spread_by: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Left join materialised findings under unused aliases. Return the result, document columns first, and the aliases."""
    aliases = {
        column: get_unused_column_name(documents, f"found_{column}")
        for column in findings.columns
        if column != on
    }
    joined = join_stored(
        documents, findings.withColumnsRenamed(aliases), [on], "left", spread_by
    )
    return joined.select(*quote_columns(documents.columns), *aliases.values()), list(
        aliases.values()
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open [`start`, `end`) spans for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_starts = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    grouped = with_starts.select(
        *keys, F.max("opens").over(window).alias("start"), "end"
    )
    return grouped.groupBy(*keys, "start").agg(F.max("end").alias("end"))
