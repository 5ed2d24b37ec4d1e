"""Quarantine rows whose JSON is invalid or contains unparseable dates, times or distances."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, isnotnull, lit, struct, when

from kinledger.functions.arrays import count_unparseable
from kinledger.functions.json_text import is_valid_json, starts_with_bracket
from kinledger.functions.parsing import leading_date
from kinledger.operators.summaries import union_with_label
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import Run
from kinledger.records.referrals import listed_children
from kinledger.records.reports import transport_legs, count_invalid_leg_fields
from kinledger.sources.store import PARTITION, SnapshotStore

# Each table's JSON columns and their expected opening bracket (array or object).
JSON_COLUMNS = {
    "service_referrals": {
        "child_details": "[",
        "parent_details": "[",
        "safety_issues": "[",
    },
    "visit_reports": {"attendees": "[", "transport_details": "[", "observations": "{"},
}


def _problem_struct(column: str, problem: Column | str, occurrences: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(problem).alias("problem"),
        occurrences.cast("bigint").alias("occurrences"),
    )


def _field_problems(table: str) -> tuple[Column, list[Column]]:
    """Return the array to validate and its field-level checks, which expect it in a column named `elements`."""
    if table == "service_referrals":
        bad_date_count = count_unparseable("elements.removal_text", leading_date)
        return listed_children(), [
            _problem_struct("child_details", "bad_date", bad_date_count)
        ]
    bad_time_count, bad_distance_count = count_invalid_leg_fields("elements")
    return transport_legs(), [
        _problem_struct("transport_details", "bad_clock", bad_time_count),
        _problem_struct("transport_details", "bad_distance", bad_distance_count),
    ]


def with_problems(df: DataFrame, table: str) -> DataFrame:
    """Add a `problems` array of validation errors in the table's JSON columns. It is empty for valid rows."""
    elements, checks = _field_problems(table)
    for column, bracket in JSON_COLUMNS[table].items():
        problem = when(~is_valid_json(column), "malformed").when(
            ~starts_with_bracket(column, bracket), "wrong_shape"
        )
        checks.append(_problem_struct(column, when(isnotnull(column), problem), lit(1)))
    problems = F.filter(
        array(*checks),
        lambda check: check["problem"].isNotNull() & (check["occurrences"] > 0),
    )
    return (
        df.withColumn("elements", elements)
        .withColumn("problems", problems)
        .drop("elements")
    )


def screen(run: Run, table: str) -> DataFrame:
    """Validate a table, publish its clean and quarantined rows, and return the quarantined rows.

    Both sets are partitions of a single write, so the JSON is read once and every row lands in exactly one of them.
    """
    status = expr("IF(size(problems) = 0, 'clean', 'quarantined')")
    df = run.spread(table, run.sources[table], "version_id")
    validated_df = with_problems(df, table).withColumn(PARTITION, status)
    run.store.publish_partitions(f"screened/{table}", validated_df, run.run_id)
    return read_quarantined_rows(run.store, table)


def read_valid_rows(store: SnapshotStore, table: str) -> DataFrame:
    """Read the rows that passed validation, unchanged."""
    return store.read(f"screened/{table}", partitions=["clean"]).drop("problems")


def read_quarantined_rows(store: SnapshotStore, table: str) -> DataFrame:
    """Read the rows that failed validation, with their raw text and `problems`."""
    return store.read(f"screened/{table}", partitions=["quarantined"])


def json_quarantine(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Validate referrals and visit reports, returning one row per version, column and problem found."""
    run = Run(spark, source_dir, **options)
    quarantined = run_in_parallel(
        run.spark, {table: partial(screen, run, table) for table in JSON_COLUMNS}
    )
    problems = {
        table: df.select("version_id", inline("problems"))
        for table, df in quarantined.items()
    }
    return union_with_label(problems, "table_name")
