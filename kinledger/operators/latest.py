"""Select the latest rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, isnotnull, row_number

from kinledger.operators.skew import HeavyKeys
from kinledger.operators.windows import group_max, with_windows


def get_latest_rows(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order`.

    Spark plans this filter as a window group limit on both sides of the shuffle. Each task emits one row per key, so a
    key with millions of rows costs no more than any other. Unlike `max_by` on a struct, this allows column pruning.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        df.withColumn("_rank", row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def get_latest_rows_with_ties(
    df: DataFrame,
    heavy_keys: HeavyKeys,
    extra_keys: Sequence[str],
    time_col: str,
    row_id: str,
) -> DataFrame:
    """Return all rows with the latest non-null `time_col` in their group. Ties on a heavy key stay distributed."""
    non_null_df = df.filter(isnotnull(time_col))
    windowed = with_windows(
        non_null_df,
        heavy_keys,
        [row_id],
        extra_keys,
        _latest=group_max(f"`{time_col}`"),
    )
    return windowed.filter(f"`{time_col}` = _latest").drop("_latest")
