"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kinledger.plans.run import DEFAULT_AS_OF, REFRESHED_AT
from kinledger.sources.schemas import SCHEMAS
from kinledger.sources.store import SnapshotStore
from kinledger.sql_definitions import get_definition


def run_sql(statement: str, source_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `source_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    )


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by their values."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to the value of the given column, or to a tuple of values if several columns are given."""
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in rows_of(df.select(key, *columns))
    }


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column order, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    got, want = rows_of(actual), rows_of(expected)
    if len(got) != len(want) or not all(
        all(map(_values_equal, a, b)) for a, b in zip(got, want, strict=True)
    ):
        got_keys = set(map(_sort_key, got))
        want_keys = set(map(_sort_key, want))
        extra = [row for row in got if _sort_key(row) not in want_keys]
        missing = [row for row in want if _sort_key(row) not in got_keys]
        raise AssertionError(
            f"{len(got)} rows, expected {len(want)}\nsurplus {extra[:3]}\nmissing {missing[:3]}"
        )


def assert_published(store: SnapshotStore, datasets, source_dir: str) -> None:
    """Assert that each stored dataset matches its reference SQL and is stamped with the default as-of time."""
    for dataset in datasets:
        stored = store.read(dataset.name).toArrow()
        assert set(stored[REFRESHED_AT].to_pylist()) <= {DEFAULT_AS_OF}
        expected = run_sql(get_definition(dataset.name), source_dir)
        assert_same_table(stored.select(expected.column_names), expected)
