"""Count overlapping intervals with a sweep line over their endpoints instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from kinledger.operators.skew import HeavyKeys
from kinledger.operators.windows import running_sum, with_windows


def _unpivot_endpoints(
    intervals: DataFrame, id_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    return intervals.selectExpr(
        *id_cols,
        f"stack(2, `{start_col}`, true, `{end_col}`, false) AS (point, is_start)",
    )


def count_open_per_day(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return `open_count`, `opened` and `closed` per key and `calendar_date` covered by an interval (inclusive).

    Endpoints are aggregated by day first, so each window partition has at most one row per calendar day, and only the
    output rows are ever generated.
    """
    daily_changes = (
        _unpivot_endpoints(intervals, keys, start_col, end_col)
        .groupBy(*keys, "point")
        .agg(
            expr("count_if(is_start) AS opened"),
            expr("count_if(NOT is_start) AS closed"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("point")
    running_counts = daily_changes.withColumns(
        {
            "left_open": F.sum(expr("opened - closed")).over(window),
            "next_point": lead("point").over(window),
        }
    )
    dates_expr = "explode(sequence(point, IF(left_open > 0, date_sub(next_point, 1), point))) AS calendar_date"
    return running_counts.selectExpr("*", dates_expr).selectExpr(
        *keys,
        "calendar_date",
        "left_open + IF(calendar_date = point, closed, 0) AS open_count",
        "IF(calendar_date = point, opened, 0) AS opened",
        "IF(calendar_date = point, closed, 0) AS closed",
    )


def count_overlaps(
    intervals: DataFrame,
    heavy_keys: HeavyKeys,
    extra_keys: Sequence[str],
    start_col: str,
    end_col: str,
    row_id: str,
) -> DataFrame:
    """Return each interval's `overlap_count` within its group. Intervals that only share an endpoint do not overlap.

    The count is the number of intervals that start before it ends, minus those that have ended by its start, minus
    itself. Each interval must start before it ends. At the same point, ends sort before starts.
    """
    id_cols = [heavy_keys.column, *extra_keys, row_id]
    running_counts = with_windows(
        _unpivot_endpoints(intervals, id_cols, start_col, end_col),
        heavy_keys,
        ["point", "is_start", row_id],
        extra_keys,
        started=running_sum("int(is_start)"),
        ended=running_sum("int(NOT is_start)"),
    )
    return running_counts.groupBy(*id_cols).agg(
        expr("sum(IF(is_start, -ended, started)) - 1 AS overlap_count")
    )
