"""Point lookups by month, referral or organization that avoid a full scan of the large snapshots.

Every job that publishes a snapshot writes it in its declared `Layout`, so there is no separate index to build or keep
in sync: a lookup always reads the current version.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

from kinledger.curated.snapshots import CURATED_SNAPSHOTS
from kinledger.operators.summaries import union_with_label
from kinledger.plans.run import Dataset, Run
from kinledger.sources.store import SnapshotStore

SEARCHABLE_SNAPSHOTS = {
    snapshot.name: snapshot for snapshot in CURATED_SNAPSHOTS if snapshot.layout.keys
}


def look_up(
    spark: SparkSession,
    target_dir: str,
    snapshot: str,
    lookup: str,
    value: str | int | None,
) -> DataFrame:
    """Return a snapshot's rows for one month (yyyy-MM), referral or organization, including old and deleted rows.

    None matches rows where the lookup column is null. An unknown or malformed value matches no rows.
    """
    available_lookups = {
        name: list(dataset.layout.lookups())
        for name, dataset in SEARCHABLE_SNAPSHOTS.items()
    }
    if lookup not in available_lookups.get(snapshot, ()):
        raise LookupError(
            f"{snapshot} has no lookup by {lookup}; there are {available_lookups}"
        )
    layout = SEARCHABLE_SNAPSHOTS[snapshot].layout
    value_str = None if value is None else str(value)
    df = SnapshotStore(spark, target_dir).read(
        snapshot, partitions=layout.partitions_for(lookup, value_str)
    )
    lookup_col = layout.lookups()[lookup]
    if value_str is None:
        return df.filter(lookup_col.isNull())
    return df.filter(
        lookup_col
        == (_parse_id(value_str) if lookup in layout.keys else lit(value_str))
    )


def _parse_id(text: str) -> Column:
    """Parse an id as a bigint, or null if malformed. Casting the column instead would prevent Parquet data skipping."""
    return lit(text if re.fullmatch(r"0|-?[1-9][0-9]*", text) else None).try_cast(
        "bigint"
    )


def build_lookup_index(store: SnapshotStore) -> DataFrame:
    """Return total and current row counts and the id range for each snapshot, lookup and value, including null."""
    entries = {
        name: _entries(snapshot, store.read(name))
        for name, snapshot in SEARCHABLE_SNAPSHOTS.items()
    }
    return union_with_label(entries, "snapshot")


def _entries(snapshot: Dataset, df: DataFrame) -> DataFrame:
    """Compute the index entries for all of a snapshot's lookups in a single scan of its narrow columns."""
    (row_id,) = snapshot.unique
    is_current = "deleted_at IS NULL" + (
        " AND is_current" if "is_current" in df.columns else ""
    )
    lookup_structs = (
        struct(
            lit(name).alias("lookup_name"),
            lookup_col.cast("string").alias("lookup_value"),
        )
        for name, lookup_col in snapshot.layout.lookups().items()
    )
    exploded = df.select(
        inline(array(*lookup_structs)), row_id, expr(is_current).alias("is_current")
    )
    return exploded.groupBy("lookup_name", "lookup_value").agg(
        count("*").alias("row_count"),
        count_if("is_current").alias("current_rows"),
        F.min(row_id).alias("first_id"),
        F.max(row_id).alias("last_id"),
    )


def snapshot_lookups(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the three large snapshots and return the index of their lookup values."""
    run = Run(spark, source_dir, **options)
    run.publish_all(list(SEARCHABLE_SNAPSHOTS.values()))
    return build_lookup_index(run.store)
