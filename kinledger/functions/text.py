"""Helpers for names, keys, flags and whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    trim,
    when,
    xxhash64,
)


def display_name(first: Column | str, separator: str, second: Column | str) -> Column:
    """Concatenate two name parts with a separator. Null parts are treated as empty, so the result is never null."""
    return concat_ws("", first, lit(separator), second)


def complete_name(first: Column | str, separator: str, second: Column | str) -> Column:
    """Concatenate two name parts with a separator, returning null if either is null."""
    return concat(first, lit(separator), second)


def business_key(*parts: Column | str) -> Column:
    """Concatenate the non-null parts with underscores."""
    return concat_ws("_", *parts)


def hash_parts(*parts: Column | str) -> Column:
    """Return a 64-bit hash of the strings, which is far cheaper to shuffle and compare, or null if any is null.

    The collision probability is 1 in 2^64 per pair, so it suits comparisons within a record but not global keys.
    """
    return when(concat(*parts).isNotNull(), xxhash64(*parts))


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a column or SQL expression) is true, and 0 if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of Unicode whitespace with a single space."""
    return regexp_replace(text, r"\p{IsWhite_Space}+", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace and trim the text."""
    return trim(collapse_whitespace(text))


def camel_case(name: str) -> str:
    """Convert a column name to its camelCase JSON key: 'parent_on_time' becomes 'parentOnTime'."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
