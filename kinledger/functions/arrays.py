"""Row-level expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, expr, size


def sum_non_null(values: Column) -> Column:
    """Sum an array's non-null numbers as a double, returning null if there are none."""
    return aggregate(
        values,
        expr("double(NULL)"),
        lambda total, value: coalesce(total + value, total, value),
    )


def count_unparseable(
    values: Column | str, parse: Callable[[Column], Column], *ignored_values: str
) -> Column:
    """Count the strings in an array that `parse` cannot parse, excluding nulls, empty strings and `ignored_values`."""
    return size(
        F.filter(
            values, lambda text: ~text.isin("", *ignored_values) & parse(text).isNull()
        )
    )


def search_sorted(array: str, value: str, field: str | None = None) -> Column:
    """Binary search a sorted array for the index of the last element <= `value`, or 0 if there is none.

    `array` and `value` are SQL expressions. For an array of structs, `field` names the sort key to compare.
    """
    probe = "found + shiftleft(1, bit)"
    element = f"get({array}, {probe})" + (f".{field}" if field else "")
    bits = f"sequence(int(log2(size({array}))), 0, -1)"
    return expr(
        f"aggregate({bits}, 0, (found, bit) -> IF({element} <= {value}, {probe}, found))"
    )
