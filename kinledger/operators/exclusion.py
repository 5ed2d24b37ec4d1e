"""SQL's three-valued NOT IN for lists of any size.

Spark evaluates NOT IN by broadcasting the list regardless of its size. This module tests membership with a regular
join and uses a scalar subquery to detect the two special cases: an empty list and a list containing null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, isnull, lit

from kinledger.operators.skew import HeavyKeys, salted_join


def with_not_in(
    df: DataFrame,
    members: DataFrame,
    heavy_keys: HeavyKeys,
    salt_by: str,
    output_col: str,
) -> DataFrame:
    """Add `key NOT IN members` as the boolean column `output_col`, where the key is `heavy_keys.column` on both sides.

    The result is true if the list is empty, even for a null key. Otherwise it is false if the key is in the list, null
    if the key is null or the list contains a null, and true in all other cases.
    """
    key = heavy_keys.column
    has_null = members.agg(bool_or(isnull(key))).scalar()
    member_keys = members.select(key).distinct().withColumn("_listed", lit(True))
    joined = salted_join(df, member_keys, heavy_keys, salt_by, "left").withColumn(
        "_holds_null", has_null
    )
    not_in_expr = f"""CASE WHEN _holds_null IS NULL THEN true
                       WHEN _listed THEN false
                       WHEN `{key}` IS NOT NULL AND NOT _holds_null THEN true END"""
    return joined.withColumn(output_col, expr(not_in_expr)).drop(
        "_listed", "_holds_null"
    )
