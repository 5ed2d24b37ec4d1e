"""Staff user names and assignments."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame

from kinledger.functions.text import display_name
from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run


def full_name(alias: str) -> Column:
    """Return a user's first and last name, separated by a space."""
    return display_name("first_name", " ", "last_name").alias(alias)


def join_staff(
    run: Run,
    df: DataFrame,
    user_col: str,
    name_expr: Column,
    salt_col: str,
    how: str = "inner",
    counted_in: tuple[str, str] | None = None,
) -> DataFrame:
    """Join staff on `user_col` and add `name_expr`, an expression over the user's `first_name` and `last_name`.

    The staff table grows with the system, so it is broadcast only while small. Otherwise, skewed user IDs are salted
    by `salt_col`. `counted_in` gives the source table and column of the IDs, used to detect skewed keys. If it is
    omitted, `df` is staged first so that counting keys does not recompute it.
    """
    staff = (
        run.sources["staff_users"]
        .withColumnRenamed("user_id", user_col)
        .select(user_col, name_expr)
    )
    if run.is_small("staff_users"):
        return df.join(run.lookup(staff, "staff_users"), user_col, how)
    if counted_in:
        return salted_join(
            df,
            staff,
            replace(run.heavy_keys(*counted_in), column=user_col),
            salt_col,
            how,
        )
    df, skewed_keys = run.keyed(df, user_col, "staff_users")
    return salted_join(df, staff, skewed_keys, salt_col, how)


def get_distinct_assignments(run: Run) -> DataFrame:
    """Return the distinct non-null pairs of report `version_id` and assigned `user_id`."""
    return (
        run.sources["user_assignments"]
        .selectExpr("report_version_id AS version_id", "user_id")
        .dropna()
        .distinct()
    )
