"""Streaming jobs over the referral timeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from kinledger.incremental.tables import partition_by_id_range, partition_by_month
from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run
from kinledger.records.codes import ACCEPTED, QUEUED
from kinledger.reporting.timeline import STEP_TIME
from kinledger.streaming.job import FactStreamJob

# A queued referral should be accepted within this many hours.
ACCEPTANCE_HOURS = 72


class DailyStageCounts(FactStreamJob):
    """Counts non-deleted events per day, organization and stage. Resent events share a timestamp and count once."""

    name = "daily_stage_counts"
    group = result_key = ("event_date", "org_id", "stage_type")
    fact_partitioning = result_partitioning = partition_by_month("event_date")

    def changes(self) -> DataFrame:
        stages = self.source("timeline_stages").filter("deleted_at IS NULL")
        event_at = f"coalesce({STEP_TIME}, updated_at) AS event_at"
        events = stages.selectExpr("referral_id", "org_id", "stage_type", event_at)
        return events.dropna().withColumn("event_date", expr("date(event_at)"))

    def summarize(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*self.group).agg(
            expr("count(*) AS event_count"),
            expr("min(event_at) AS first_at"),
            expr("max(event_at) AS last_at"),
        )


class AcceptanceDeadlines(FactStreamJob):
    """Tracks when each referral was first queued, its first acceptance at or after that time, and its deadline status.

    All acceptances are retained, because a late-arriving queued event can move the start time before any of them.
    """

    name = "acceptance_deadlines"
    group = result_key = ("referral_id",)
    fact_partitioning = result_partitioning = partition_by_id_range("referral_id")

    def changes(self) -> DataFrame:
        stages = self.source("timeline_stages").filter(
            f"deleted_at IS NULL AND stage_type IN ({QUEUED}, {ACCEPTED})"
        )
        return stages.selectExpr(
            "referral_id", "stage_type", f"{STEP_TIME} AS event_at"
        ).dropna()

    def summarize(self, facts: DataFrame) -> DataFrame:
        queued = (
            facts.filter(f"stage_type = {QUEUED}")
            .groupBy("referral_id")
            .agg(F.min("event_at").alias("queued_at"))
        )
        accepted_at = f"min(event_at) FILTER (WHERE stage_type = {ACCEPTED} AND event_at >= queued_at) AS accepted_at"
        joined = salted_join(
            facts, queued, self.run.heavy_keys_in(facts, "referral_id"), "event_at"
        )
        return self._with_status(
            joined.groupBy("referral_id", "queued_at").agg(expr(accepted_at))
        )

    def read(self) -> DataFrame:
        """Return the stored rows with their status as of this run, since a deadline can pass without new events."""
        return self._with_status(super().read())

    def _with_status(self, referrals: DataFrame) -> DataFrame:
        deadline = expr(f"queued_at + INTERVAL {ACCEPTANCE_HOURS} HOURS")
        status = (
            when(col("accepted_at") <= deadline, "on_time")
            .when(isnotnull("accepted_at"), "late")
            .when(self.run.now > deadline, "overdue")
            .otherwise("waiting")
        )
        return referrals.withColumn("status", status)


def stream_daily_stage_counts(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Add new referral events to the counts for their event dates, ignoring duplicates, and return all counts."""
    return DailyStageCounts(Run(spark, source_dir, **options)).catch_up()


def stream_acceptance_deadlines(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Process new events and return each queued referral's status against the 72-hour acceptance deadline."""
    return AcceptanceDeadlines(Run(spark, source_dir, **options)).catch_up()
