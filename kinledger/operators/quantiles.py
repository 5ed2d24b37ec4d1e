"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull


def exact_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: float,
    bucket_width: int,
) -> DataFrame:
    """Compute the exact `quantile` of an integer column for each group of non-null `keys`.

    The result is interpolated at position probability * (n - 1). Spark's `percentile` collects a group's distinct
    values in one buffer. This function instead uses a histogram to find the one or two buckets containing the target
    position, and sorts only their distinct values (at most `bucket_width` per bucket). `df` is read twice.
    """
    bucketed = df.filter(isnotnull(value_col)).withColumn(
        "_bucket", expr(f"`{value_col}` div {bucket_width}")
    )
    group_window = Window.partitionBy(*keys)
    contains_position = (
        "_before <= ceil(_position) AND floor(_position) < _before + _rows"
    )

    histogram = bucketed.groupBy(*keys, "_bucket").agg(count("*").alias("_rows"))
    cumulative_histogram = histogram.withColumns(
        {
            "_before": F.sum("_rows").over(group_window.orderBy("_bucket"))
            - col("_rows"),
            "_position": (F.sum("_rows").over(group_window) - 1) * probability,
        }
    )
    target_buckets = cumulative_histogram.filter(contains_position).drop("_rows")

    counts = bucketed.groupBy(*keys, "_bucket", value_col).agg(
        count("*").alias("_rows")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    )
    ranked = counts.join(target_buckets, [*keys, "_bucket"]).withColumn(
        "_before", expr("_before - _rows") + running_count
    )
    low, high = F.min(value_col), F.max(value_col)
    interpolated = low + (high - low) * expr("max(_position - floor(_position))")
    return (
        ranked.filter(contains_position)
        .groupBy(*keys)
        .agg(interpolated.alias("quantile"))
    )
