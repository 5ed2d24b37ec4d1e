"""Map between text values and codes using the `code_lists` lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from kinledger.plans.run import Run

# Codes in the 'stage' list. HANDED_OFF is not in the list: it marks a handoff derived from version history.
QUEUED = 7
ACCEPTED = 8
CONFIRMED = 9
SCHEDULED = 10
RESOLVED = 11
REJECTED = 12
HANDED_OFF = 13


def get_code_list(run: Run, list_name: str, *select_exprs: str) -> DataFrame:
    """Return one code list as a lookup table with the given SQL expressions as columns. Includes deleted entries."""
    entries_df = run.sources["code_lists"].filter(col("list_name") == list_name)
    return run.lookup(entries_df.selectExpr(*select_exprs), "code_lists")


def with_codes(run: Run, df: DataFrame, **lookups: tuple[str, str]) -> DataFrame:
    """Add a column per `name=(text_column, list_name)` with the lowest code matching the text exactly, or null if none.

    All lookups in a call share one text-to-code table, so it is built and broadcast once.
    """
    min_codes = [
        expr(f"min(code) FILTER (WHERE list_name = '{list_name}')")
        for _, list_name in lookups.values()
    ]
    codes_df = (
        run.sources["code_lists"].groupBy("name").agg(array(*min_codes).alias("_codes"))
    )
    for index, (name, (text_column, _)) in enumerate(lookups.items()):
        df = df.join(
            run.lookup(codes_df.withColumnRenamed("name", text_column), "code_lists"),
            text_column,
            "left",
        )
        df = df.selectExpr("* EXCEPT (_codes)", f"_codes[{index}] AS {name}")
    return df
