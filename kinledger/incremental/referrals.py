"""Maintain the latest version of each referral from batches that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinledger.incremental.tables import PartitionedTable, partition_by_id_range
from kinledger.operators.latest import get_latest_rows
from kinledger.sources.store import SnapshotStore

LATEST_COLUMNS = """
    referral_id version_id org_id referral_state supervision_level start_date end_date updated_at child_details
""".split()


class LatestReferrals:
    """The highest version of each referral seen so far.

    A deleted referral is retained as a tombstone, so that a late-arriving older version cannot restore it.
    Versions without a referral id are quarantined in a separate partition.
    """

    def __init__(
        self,
        store: SnapshotStore,
        partitioning: str = partition_by_id_range("referral_id"),
    ):
        self.table = PartitionedTable(store, "latest_referrals", partitioning)

    def merge(self, versions: DataFrame, batch_id: str) -> None:
        """Apply upserts and deletes from a batch of referral versions. Each batch id is merged only once."""
        if self.table.has_absorbed(batch_id):
            return
        merge_key = ["referral_id", expr("IF(referral_id IS NULL, version_id, NULL)")]
        changes = versions.selectExpr(
            *LATEST_COLUMNS, "deleted_at IS NOT NULL AS is_deleted"
        )
        self.table.merge(
            changes, lambda df: get_latest_rows(df, merge_key, ["version_id"]), batch_id
        )

    def read(self) -> DataFrame:
        """Return one row per referral whose highest version is not deleted."""
        return _filter_active_referrals(self.table.read())

    def around(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows before and after a batch, limited to the affected id ranges."""
        return tuple(map(_filter_active_referrals, self.table.around(batch_id)))

    def set_aside(self) -> DataFrame:
        """Return the versions quarantined for a missing referral id."""
        return self.table.read(["none"])


def _filter_active_referrals(stored: DataFrame) -> DataFrame:
    return stored.filter("referral_id IS NOT NULL AND NOT is_deleted").drop(
        "is_deleted"
    )
