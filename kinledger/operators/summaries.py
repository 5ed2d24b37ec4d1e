"""Table-level row counts and key uniqueness checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, isnull, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], label_col: str, *extra_aggs: str
) -> DataFrame:
    """Return one row per DataFrame, even if empty, with its name, `row_count` and any extra SQL aggregates."""
    counts = {
        name: df.selectExpr("count(*) AS row_count", *extra_aggs)
        for name, df in dfs.items()
    }
    return union_with_label(counts, label_col)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], include_null: bool = False
) -> DataFrame:
    """Return duplicate keys with their `row_count`. With `include_null`, also return keys containing a null."""
    is_violation = col("row_count") > 1
    if include_null:
        is_violation = reduce(
            lambda condition, name: condition | isnull(name), keys, is_violation
        )
    return df.groupBy(*keys).agg(count("*").alias("row_count")).filter(is_violation)


def get_top_duplicate_keys(
    df: DataFrame, keys: Sequence[str], limit: int = 10
) -> list[dict]:
    """Return the most frequent duplicate keys for use in messages. Empty if and only if the key is unique."""
    return [
        row.asDict()
        for row in find_duplicate_keys(df, keys)
        .orderBy(desc("row_count"), *keys)
        .take(limit)
    ]
