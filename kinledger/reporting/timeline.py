"""Referral timeline datasets: milestones, coordinators, handoffs, resolution dates and the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, least

from kinledger.curated.scope import contracted_lookup, filter_in_scope
from kinledger.functions.text import display_name, flag
from kinledger.operators.latest import get_latest_rows_with_ties
from kinledger.operators.windows import previous, with_windows
from kinledger.plans.run import Run, dataset, shared
from kinledger.records.codes import (
    ACCEPTED,
    CONFIRMED,
    HANDED_OFF,
    QUEUED,
    REJECTED,
    RESOLVED,
    SCHEDULED,
    get_code_list,
)
from kinledger.records.organizations import get_routing_attributes
from kinledger.records.referrals import get_ingested_referrals, get_ingested_versions
from kinledger.records.staff import join_staff

# A referral expires this many days after it starts.
REFERRAL_LIMIT_DAYS = 180
# Sort order for events on the same date.
EVENT_ORDER = (QUEUED, HANDED_OFF, ACCEPTED, REJECTED, CONFIRMED, SCHEDULED, RESOLVED)
HANDOFF_TEXT = "Queued: Referral placed in provider queue on:"
# Organization type labels, indexed by zero-based type code.
ORGANIZATION_TYPES = ("Provider", "Routing Organization", "Emergent Organization")
# Event timestamp: `created_at` for queued stages and `stage_ts` for all others.
STEP_TIME = f"IF(stage_type = {QUEUED}, created_at, stage_ts)"


@shared
def milestones(run: Run) -> DataFrame:
    """Pivot timeline stages to one row per referral and organization, including deleted and duplicate stages.

    The decision is the latest acceptance or rejection, or null if their timestamps are equal.
    """

    def aggregate_stage(agg_sql: str, stage_type: int, alias: str):
        return expr(f"{agg_sql} FILTER (WHERE stage_type = {stage_type}) AS {alias}")

    stages = run.sources["timeline_stages"].filter(
        "referral_id IS NOT NULL AND org_id IS NOT NULL"
    )
    pivoted_stages = stages.groupBy("referral_id", "org_id").agg(
        aggregate_stage("max(stage_ts)", ACCEPTED, "accepted_at"),
        aggregate_stage("max(stage_ts)", REJECTED, "rejected_at"),
        aggregate_stage("min(stage_date)", CONFIRMED, "first_confirmed_date"),
        aggregate_stage("max(stage_date)", CONFIRMED, "last_confirmed_date"),
        aggregate_stage("min(stage_date)", SCHEDULED, "first_scheduled_date"),
        aggregate_stage("min(stage_date)", RESOLVED, "provider_resolved_date"),
        aggregate_stage("sum(1)", SCHEDULED, "schedule_attempts"),
    )
    decision_at_sql = (
        "IF(accepted_at <=> rejected_at, NULL, greatest(accepted_at, rejected_at))"
    )
    return pivoted_stages.selectExpr(
        "*",
        f"CASE {decision_at_sql} WHEN accepted_at THEN 1 WHEN rejected_at THEN 2 END AS decision_code",
        f"CASE {decision_at_sql} WHEN accepted_at THEN 'Accepted' WHEN rejected_at THEN 'Rejected' END AS decision",
        f"{decision_at_sql} AS decision_at",
    )


@shared
def coordinators(run: Run) -> DataFrame:
    """Return the latest queued stages per referral and organization, keeping ties, then dropping unknown users."""
    queued_stages = run.sources["timeline_stages"].filter(
        f"stage_type = {QUEUED} AND referral_id IS NOT NULL AND org_id IS NOT NULL"
    )
    heavy_keys = run.heavy_keys("timeline_stages")
    latest_stages = get_latest_rows_with_ties(
        queued_stages, heavy_keys, ["org_id"], "created_at", "stage_id"
    )
    stages = latest_stages.selectExpr(
        "stage_id",
        "referral_id",
        "org_id",
        "created_at AS queued_at",
        "user_id AS coordinator_id",
    )
    name_col = display_name("last_name", ", ", "first_name").alias("coordinator_name")
    enriched_stages = join_staff(
        run,
        stages,
        "coordinator_id",
        name_col,
        "stage_id",
        counted_in=("timeline_stages", "user_id"),
    )
    return enriched_stages.select(*stages.columns, "coordinator_name")


def _build_handoff_events(run: Run, desk_condition: str) -> DataFrame:
    """Return one event for each version that moves a referral from a routing desk to a non-desk organization.

    `desk_condition` is the SQL predicate that identifies a desk. The handoff time is the `updated_at` of the desk's
    version, which records when that version was superseded.
    """
    versions = get_ingested_versions(run).join(
        get_routing_attributes(run, "org_id", f"{desk_condition} AS at_desk"),
        "org_id",
        "left",
    )
    versions_with_previous = with_windows(
        versions,
        run.heavy_keys("service_referrals"),
        ["version_id"],
        before=previous("struct(at_desk, updated_at)"),
    )
    handoff_versions = versions_with_previous.filter(
        "before.at_desk AND org_id IS NOT NULL AND at_desk IS NOT TRUE"
    )
    return handoff_versions.selectExpr(
        "referral_id", "org_id", "before.updated_at AS handed_at"
    )


@shared
def handoffs(run: Run) -> DataFrame:
    """Return the first desk handoff time and the handoff count per referral and receiving organization."""
    return (
        _build_handoff_events(run, "is_desk")
        .groupBy("referral_id", "org_id")
        .agg(
            expr("min(handed_at) AS provider_received_at"),
            expr("count(*) AS handoff_count"),
        )
    )


def with_resolution(run: Run, referrals: DataFrame) -> DataFrame:
    """Add each current referral's resolved date: the earliest of its logged resolution, end date and expiry date.

    A logged resolution is ignored if the referral was requeued after it or has been reopened.
    """
    stage_types = get_code_list(
        run,
        "stage",
        "code AS stage_type",
        "default_order = 1 AS starts",
        "name = 'Resolved' AS resolves",
    )
    resolution_id_sql = "IF(resolves AND deleted_at IS NULL, stage_id, NULL)"
    stage_summary = (
        run.sources["timeline_stages"]
        .join(stage_types, "stage_type", "left")
        .filter(f"starts OR resolves OR stage_type = {ACCEPTED}")
        .groupBy("referral_id")
        .agg(
            expr(
                "max(stage_id) FILTER (WHERE starts AND NOT is_edit AND deleted_at IS NULL) AS restart_id"
            ),
            expr(f"max({resolution_id_sql}) AS resolution_id"),
            expr(f"max_by(stage_date, {resolution_id_sql}) AS logged_date"),
            expr(
                f"date(min(created_at) FILTER (WHERE stage_type = {ACCEPTED})) AS first_accepted_date"
            ),
        )
    )
    referrals_with_dates = referrals.join(
        stage_summary, "referral_id", "left"
    ).selectExpr(
        "* EXCEPT (restart_id, resolution_id, logged_date)",
        "IF(resolution_id < restart_id OR referral_state = 'Reopened', NULL, logged_date) AS manual_date",
        f"date_add(coalesce(start_date, date(created_at)), {REFERRAL_LIMIT_DAYS}) AS limit_date",
    )
    resolved_date = least("manual_date", "end_date", "limit_date")
    has_ended = flag(resolved_date <= run.now.cast("date"))
    return referrals_with_dates.withColumns(
        {"resolved_date": resolved_date, "visitation_ended": has_ended}
    )


@dataset(
    "visitation_referral_action_log",
    order=["-referral_id", "event_date", "event_order", "action_at"],
    reused=True,
)
def action_log(run: Run) -> DataFrame:
    """Union the deduplicated timeline stages of in-scope referrals with all handoffs derived from version history.

    An emergent queue routes referrals directly to its providers, so it is treated as a provider rather than a routing
    desk, and queueing a referral there counts as a handoff.
    """
    stage_events = (
        filter_in_scope(run, "timeline_stages", run.sources["timeline_stages"])
        .selectExpr(
            "referral_id",
            "org_id",
            "stage_type",
            "stage_date",
            f"{STEP_TIME} AS happened_at",
            "updated_at",
        )
        .distinct()
        .selectExpr(
            "* EXCEPT (happened_at, updated_at)",
            "coalesce(happened_at, updated_at) AS action_at",
        )
    )
    handoff_events = _build_handoff_events(run, "is_desk AND NOT by_queue").selectExpr(
        "referral_id",
        "org_id",
        f"{HANDED_OFF} AS stage_type",
        "date(handed_at) AS stage_date",
        "handed_at AS action_at",
    )
    coded_events = (
        stage_events.unionByName(handoff_events)
        .join(
            get_routing_attributes(run, "org_id", "by_prefix", "by_queue"),
            "org_id",
            "left",
        )
        .join(
            contracted_lookup(run, "name AS org_name", "routing_org"), "org_id", "left"
        )
        .join(
            get_code_list(
                run, "stage", "code AS stage_type", "name || ' - ' || label AS text"
            ),
            "stage_type",
            "left",
        )
        .selectExpr(
            "*",
            f"IF(by_queue AND stage_type = {QUEUED}, {HANDED_OFF}, stage_type) AS event_code",
            "CASE WHEN by_prefix THEN 2 WHEN routing_org THEN 1 ELSE 0 END AS org_type_code",
        )
    )
    return coded_events.selectExpr(
        "referral_id",
        "org_id",
        "org_name",
        "org_type_code",
        f"array{ORGANIZATION_TYPES}[org_type_code] AS org_type",
        "stage_date AS event_date",
        "action_at",
        "event_code",
        f"IF(event_code = {HANDED_OFF}, '{HANDOFF_TEXT}', text) AS event_text",
        f"int(nullif(array_position(array{EVENT_ORDER}, event_code), 0)) AS event_order",
    )


def referral_milestones(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the milestones and final decision for each referral and organization."""
    return milestones(Run(spark, source_dir, **options))


def referral_coordinators(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the coordinator who last queued each referral at each organization, keeping ties."""
    return coordinators(Run(spark, source_dir, **options))


def referral_routing_handoffs(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each referral's handoffs from a routing desk to a provider, derived from version history."""
    return handoffs(Run(spark, source_dir, **options))


def referral_resolution_dates(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each ingested referral's resolved date, its three candidate dates and its first accepted date."""
    run = Run(spark, source_dir, **options)
    return with_resolution(run, get_ingested_referrals(run)).select(
        *"referral_id manual_date end_date limit_date resolved_date visitation_ended first_accepted_date".split()
    )


def visitation_referral_action_log(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish one ordered event log per referral, combining timeline stages with derived handoffs."""
    return Run(spark, source_dir, **options).publish(action_log)
