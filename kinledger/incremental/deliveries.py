"""Apply a delivery of new versions to both incremental tables and log the change counts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat, lit

from kinledger.incremental.referrals import LatestReferrals
from kinledger.incremental.tables import PartitionedTable, partition_by_id_range
from kinledger.incremental.visit_totals import MonthlyVisitTotals
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import Run
from kinledger.sources.literals import literal_frame

LOG_SCHEMA = """
    delivery int, table_name string, received bigint, inserted bigint, updated bigint, deleted bigint, row_count bigint
"""
_BATCH_PREFIX = "delivery-"


def load_delivery(
    spark: SparkSession, source_dir: str, delivery: int, **options
) -> DataFrame:
    """Merge a numbered delivery of referral and report versions into the incremental tables and return the load log.

    The source contains only the delivery's rows, and `target_dir` is required. Loading a delivery is idempotent.
    An interrupted delivery must be retried before the next one is loaded.
    """
    run = Run(spark, source_dir, **options)
    run.require_target()
    load_log = PartitionedTable(
        run.store, "load_log", partition_by_id_range("delivery")
    )
    batch_id = f"{_BATCH_PREFIX}{delivery}"
    referrals = LatestReferrals(run.store)
    totals = MonthlyVisitTotals(run.store)

    def get_load_metrics(
        name: str,
        table: PartitionedTable,
        view: LatestReferrals | MonthlyVisitTotals,
        key_columns: list,
    ) -> tuple:
        """Return the change counts and new row count. Run a full count only if the previous batch was not logged."""
        inserted, updated, deleted = _count_changes(*view.around(batch_id), key_columns)
        is_previous = concat(lit(_BATCH_PREFIX), "delivery") == table.batch_before(
            batch_id
        )
        previous = (
            load_log.last_batch()
            and load_log.read()
            .filter(is_previous & (col("table_name") == name))
            .first()
        )
        return (
            inserted,
            updated,
            deleted,
            (
                previous.row_count + inserted - deleted
                if previous
                else view.read().count()
            ),
        )

    def load_referrals(name: str) -> tuple:
        versions = run.sources["service_referrals"]
        referrals.merge(versions, batch_id)
        return versions.count(), *get_load_metrics(
            name, referrals.table, referrals, ["referral_id"]
        )

    def load_totals(name: str) -> tuple:
        versions = run.sources["visit_reports"]
        totals.load(versions, batch_id)
        return versions.count(), *get_load_metrics(
            name, totals.totals, totals, ["visit_month", "referral_id"]
        )

    if not load_log.has_absorbed(batch_id):
        run.require_declared_columns(["service_referrals", "visit_reports"])
        loaders = {
            "referral_current_upsert": load_referrals,
            "visit_month_incremental_refresh": load_totals,
        }
        metrics = run_in_parallel(
            spark, {name: partial(loader, name) for name, loader in loaders.items()}
        )
        entries = [(delivery, name, *counts) for name, counts in metrics.items()]
        load_log.merge(
            literal_frame(spark, entries, LOG_SCHEMA), lambda df: df, batch_id
        )
    return load_log.read()


def _count_changes(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> Row:
    """Count the inserted, updated and deleted keys."""
    old = before.selectExpr(*key_columns, "struct(*) AS old")
    new = after.selectExpr(*key_columns, "struct(*) AS new")
    conditions = ("old IS NULL", "old <> new", "new IS NULL")
    return (
        old.join(new, list(key_columns), "full")
        .selectExpr(*(f"count_if({condition})" for condition in conditions))
        .first()
    )
