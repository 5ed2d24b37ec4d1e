"""Monthly visit totals per referral, updated incrementally as late and changed report versions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinledger.incremental.tables import (
    PartitionedTable,
    partition_by_id_range,
    partition_by_month,
)
from kinledger.records.reports import APPROVED, ATTENDED, MISSED, highest_version
from kinledger.sources.scratch import Scratch
from kinledger.sources.store import SnapshotStore

# Maps each total to the filter condition for the reports it counts.
TOTALS = {
    "reports": "true",
    "approved_reports": APPROVED,
    "attended_reports": ATTENDED,
    "missed_reports": MISSED,
}
_COUNTABLE_FILTER = (
    "deleted_at IS NULL AND visit_date IS NOT NULL AND referral_id IS NOT NULL"
)


class MonthlyVisitTotals:
    """Monthly totals based on the highest version of each report seen so far.

    A ledger stores each report's contribution. A load retracts the contribution of each superseded version and adds
    the new one, so it neither rereads old reports nor rewrites months whose totals are unchanged.
    """

    def __init__(
        self,
        store: SnapshotStore,
        ledger_partitioning: str = partition_by_id_range("report_id"),
    ):
        self.ledger = PartitionedTable(store, "visit_month_ledger", ledger_partitioning)
        self.totals = PartitionedTable(
            store, "visit_month_totals", partition_by_month("visit_month")
        )
        self._unnamed = PartitionedTable(
            store, "visit_versions_set_aside", partition_by_id_range("version_id")
        )

    def load(self, versions: DataFrame, batch_id: str) -> None:
        """Apply a batch of report versions. An interrupted load must be retried before the next one."""
        if self.ledger.has_absorbed(batch_id):
            return
        incoming = versions.filter("report_id IS NOT NULL").selectExpr(
            "report_id",
            "version_id",
            "trunc(visit_date, 'month') AS visit_month",
            "referral_id",
            *(
                f"IF({_COUNTABLE_FILTER} AND {condition}, 1L, 0L) AS {name}"
                for name, condition in TOTALS.items()
            ),
        )
        self.ledger.define(incoming)
        self.totals.define(_sum_contributions(incoming))
        if self.totals.last_batch() not in (self.ledger.last_batch(), batch_id):
            raise RuntimeError(
                f"load {self.totals.last_batch()} was stopped halfway; repeat it first"
            )

        self._unnamed.merge(
            versions.filter("report_id IS NULL"), lambda df: df.distinct(), batch_id
        )
        existing = self.ledger.read(self.ledger.partitions_of(incoming)).selectExpr(
            "report_id", "struct(*) AS old"
        )
        joined = highest_version(incoming).join(existing, "report_id", "left")
        with Scratch(versions.sparkSession) as scratch:
            changes = scratch.stage(
                joined.filter("old IS NULL OR old.version_id < version_id")
            )
            upserts = changes.drop("old")
            retractions = (
                changes.filter("old IS NOT NULL")
                .select("old.*")
                .withColumns({name: -col(name) for name in TOTALS})
            )
            self.totals.merge(
                _sum_contributions(upserts.unionByName(retractions)),
                _sum_contributions,
                batch_id,
            )
            self.ledger.merge(upserts, highest_version, batch_id)

    def read(self) -> DataFrame:
        """Return one row per month and referral with at least one countable report."""
        return self.totals.read()

    def around(self, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows before and after a batch, limited to the months it changed."""
        return self.totals.around(batch_id)

    def set_aside(self) -> DataFrame:
        """Return the versions quarantined for a missing report id."""
        return self._unnamed.read()


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum contributions per month and referral, dropping rows whose totals are all zero."""
    sums = contributions.groupBy("visit_month", "referral_id").agg(
        *(F.sum(name).alias(name) for name in TOTALS)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in TOTALS))
