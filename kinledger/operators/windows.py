"""Skew-resistant window functions that avoid sending all rows of a key to one task.

Each heavy key is split into consecutive blocks, and each block is aggregated to a single row. A window over those rows
summarizes the blocks before and after each block. The two summaries are added to the block as its first and last rows,
so a regular window over the block gives the same result as one over the whole key. The input rows are shuffled once,
as they are for a regular window. Without heavy keys, the plan is just a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    expr,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kinledger.functions.arrays import search_sorted
from kinledger.operators.skew import HeavyKeys, get_shuffle_partitions

# More ranges would give smaller blocks, but also more block summaries for a single task to sort.
_MAX_RANGES = 2048


class WindowFrame(Enum):
    """The rows of a window partition to aggregate, relative to the current row."""

    EARLIER = auto()
    SO_FAR = auto()
    LATER = auto()
    ALL = auto()

    def window(self, partition_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*partition_cols)
        if self is WindowFrame.ALL:
            return window
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        ordered = window.orderBy(
            *(map(desc, order) if self is WindowFrame.LATER else order)
        )
        return ordered.rowsBetween(
            Window.unboundedPreceding, 0 if self is WindowFrame.SO_FAR else -1
        )


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate of a SQL expression over a window frame. Aggregating partial results must give the full result."""

    aggregate: Callable[[Column | str], Column]
    expression: str
    frame: WindowFrame

    def of_block(self, name: str, order: Sequence[str]) -> Column:
        if self.aggregate is not _last_non_null:
            return self.aggregate(name)
        agg_func = min_by if self.frame is WindowFrame.LATER else max_by
        return agg_func(name, when(isnotnull(name), struct(*order)))


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def running_sum(expression: str) -> WindowMeasure:
    """Cumulative sum up to and including the current row. `running_sum("1")` gives the row number."""
    return WindowMeasure(F.sum, expression, WindowFrame.SO_FAR)


def preceding_max(expression: str) -> WindowMeasure:
    """Maximum over all preceding rows."""
    return WindowMeasure(F.max, expression, WindowFrame.EARLIER)


def previous(expression: str) -> WindowMeasure:
    """Nearest preceding non-null value. Wrap the expression in a struct, which is never null, for `lag` semantics."""
    return WindowMeasure(_last_non_null, expression, WindowFrame.EARLIER)


def following(expression: str) -> WindowMeasure:
    """Nearest following non-null value. Wrap the expression in a struct, which is never null, for `lead` semantics."""
    return WindowMeasure(_last_non_null, expression, WindowFrame.LATER)


def group_min(expression: str) -> WindowMeasure:
    """Minimum over the entire window partition."""
    return WindowMeasure(F.min, expression, WindowFrame.ALL)


def group_max(expression: str) -> WindowMeasure:
    """Maximum over the entire window partition."""
    return WindowMeasure(F.max, expression, WindowFrame.ALL)


def group_sum(expression: str) -> WindowMeasure:
    """Sum over the entire window partition. `group_sum("1")` gives its row count."""
    return WindowMeasure(F.sum, expression, WindowFrame.ALL)


def with_windows(
    rows: DataFrame,
    heavy_keys: HeavyKeys,
    order: Sequence[str],
    extra_keys: Sequence[str] = (),
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioning by `heavy_keys.column` and `extra_keys`. Null keys are grouped together.

    The last `order` column must be an integer tiebreaker, and any before it should have low cardinality, such as dates.
    With heavy keys, `rows` is read three times, so stage it first if it is expensive to compute.
    """
    partition_cols = [heavy_keys.column, *extra_keys]
    if not heavy_keys:
        return rows.withColumns(
            {
                name: m.aggregate(expr(m.expression)).over(
                    m.frame.window(partition_cols, order)
                )
                for name, m in measures.items()
            }
        )

    block_key = when(
        heavy_keys.matches(),
        struct(*order[:-1], _range_bucket(rows, heavy_keys, order[-1]).alias("_range")),
    )
    measure_inputs = {name: expr(m.expression) for name, m in measures.items()}
    blocked_df = rows.withColumns(
        {"_block": block_key, "_edge": lit(0), **measure_inputs}
    )
    boundary_rows = _build_block_boundaries(
        blocked_df.filter(heavy_keys.matches()), partition_cols, order, measures
    )
    window_exprs = {
        name: m.aggregate(name).over(
            m.frame.window([*partition_cols, "_block"], ["_edge", *order])
        )
        for name, m in measures.items()
    }
    padded_df = blocked_df.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        padded_df.withColumns(window_exprs).filter("_edge = 0").drop("_block", "_edge")
    )


def _range_bucket(rows: DataFrame, heavy_keys: HeavyKeys, row_id: str) -> Column:
    """Bucket `row_id` into ranges with roughly equal numbers of heavy-key rows, regardless of the id distribution."""
    num_ranges = min(4 * get_shuffle_partitions(rows), _MAX_RANGES)
    percentiles = ", ".join(f"{index / num_ranges}D" for index in range(num_ranges))
    (starts,) = (
        rows.filter(heavy_keys.matches())
        .selectExpr(f"percentile_approx(`{row_id}`, array({percentiles}))")
        .first()
    )
    return search_sorted(
        f"array({', '.join(f'{start}L' for start in starts or [0])})", f"`{row_id}`"
    )


def _build_block_boundaries(
    blocked_df: DataFrame,
    partition_cols: list[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Build two rows per block: `_edge` -1 aggregates the earlier blocks in its group, and `_edge` 1 the later ones."""
    block_aggs = (m.of_block(name, order).alias(name) for name, m in measures.items())
    block_summaries = blocked_df.groupBy(*partition_cols, "_block").agg(*block_aggs)

    def build_boundary(side: int, frame: WindowFrame) -> Column:
        window = frame.window(partition_cols, ["_block"])
        aggregates = (
            m.aggregate(name).over(window).alias(name) for name, m in measures.items()
        )
        return struct(lit(side).alias("_edge"), *aggregates)

    boundaries = block_summaries.withColumn(
        "_edges",
        array(
            build_boundary(-1, WindowFrame.EARLIER),
            build_boundary(1, WindowFrame.LATER),
        ),
    )
    return boundaries.select(*partition_cols, "_block", inline("_edges"))
