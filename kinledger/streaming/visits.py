"""Streaming jobs over the visit reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kinledger.curated.scope import join_foreign
from kinledger.incremental.tables import (
    PartitionedTable,
    partition_by_id_range,
    partition_by_month,
)
from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run
from kinledger.records.reports import APPROVED
from kinledger.streaming.job import FactStreamJob, StreamJob

REPORT_COLUMNS = (
    "version_id referral_id state report_type visit_date approved_at".split()
)


class LatestVisitReports(StreamJob):
    """Maintains the latest version and the version count of each report.

    A report whose latest version is deleted or out of scope is kept as a tombstone with only its IDs and count, so
    that a late-arriving older version cannot restore it.
    """

    name = "latest_visit_reports"

    def __init__(self, run: Run, files_per_batch: int | None = None):
        super().__init__(run, files_per_batch)
        self.table = PartitionedTable(
            run.store, self.name, partition_by_id_range("report_id")
        )

    def changes(self) -> DataFrame:
        versions = self.source("visit_reports").filter("report_id IS NOT NULL")
        return versions.select("report_id", *REPORT_COLUMNS, "deleted_at")

    def prepare(self, changes: DataFrame) -> None:
        self.table.define(self._entries(changes.withColumn("is_foreign", lit(False))))

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        get_hot_keys = partial(self.run.heavy_keys_in, batch_df, "referral_id")
        flagged_df = join_foreign(
            self.run, batch_df, "version_id", "left", get_hot_keys
        )
        self.table.merge(self._entries(flagged_df), self._combined, batch_id)

    @staticmethod
    def _entries(versions: DataFrame) -> DataFrame:
        is_visible = (
            "deleted_at IS NULL AND referral_id IS NOT NULL AND is_foreign IS NOT TRUE"
        )
        report_expr = (
            f"IF({is_visible}, struct({', '.join(REPORT_COLUMNS)}), NULL) AS report"
        )
        return versions.selectExpr(
            "report_id",
            "version_id AS highest_version",
            report_expr,
            "1L AS version_count",
        )

    @staticmethod
    def _combined(entries: DataFrame) -> DataFrame:
        return entries.groupBy("report_id").agg(
            expr("max(highest_version) AS highest_version"),
            expr("max_by(report, highest_version) AS report"),
            expr("sum(version_count) AS version_count"),
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("report IS NOT NULL")
            .select("report_id", "report.*", "version_count")
        )


class IncidentVisitMatches(FactStreamJob):
    """Matches non-deleted incidents to approved reports by referral and day, regardless of arrival order.

    Reports are pre-aggregated per referral and day to avoid a many-to-many join with the incidents.
    """

    name = "incident_visit_matches"
    group = ("day", "referral_id")
    result_key = ("incident_id",)
    fact_partitioning = partition_by_month("day")
    result_partitioning = partition_by_month("incident_date")

    def changes(self) -> DataFrame:
        incidents = self.source("incident_reports").filter("deleted_at IS NULL")
        visits = self.source("visit_reports").filter(
            f"deleted_at IS NULL AND {APPROVED}"
        )
        return incidents.selectExpr(
            "referral_id", "incident_date AS day", "incident_id"
        ).unionByName(
            visits.selectExpr("referral_id", "visit_date AS day", "report_id").dropna(),
            allowMissingColumns=True,
        )

    def summarize(self, facts: DataFrame) -> DataFrame:
        incidents = facts.filter("incident_id IS NOT NULL").drop("report_id")
        daily_visits = (
            facts.filter("report_id IS NOT NULL")
            .groupBy("referral_id", "day")
            .agg(expr("count(*) AS visits"), expr("min(report_id) AS first_report_id"))
        )
        hot_keys = self.run.heavy_keys_in(incidents, "referral_id")
        return salted_join(
            incidents, daily_visits, hot_keys, "incident_id", "left", also_on=["day"]
        ).selectExpr(
            "incident_id",
            "referral_id",
            "day AS incident_date",
            "coalesce(visits, 0) AS visit_count",
            "first_report_id",
        )


def stream_current_visit_reports(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Merge new report versions and return the latest version of each non-deleted, in-scope report."""
    return LatestVisitReports(Run(spark, source_dir, **options)).catch_up()


def stream_incident_visit_matches(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Process new incidents and visit reports, and return every incident with its same-day matches."""
    return IncidentVisitMatches(Run(spark, source_dir, **options)).catch_up()
