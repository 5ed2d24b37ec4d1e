"""Home removal dates and first family visits for children on live referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, inline, posexplode_outer

from kinledger.curated.scope import contracted_lookup
from kinledger.functions.parsing import leading_date
from kinledger.functions.text import hash_parts, flag
from kinledger.operators.windows import (
    following,
    group_max,
    group_min,
    previous,
    with_windows,
)
from kinledger.plans.run import Run, shared
from kinledger.records.codes import with_codes
from kinledger.records.organizations import get_routing_attributes
from kinledger.records.referrals import (
    INGESTED,
    identified_children,
    listed_children,
    get_live_referrals,
)
from kinledger.records.reports import (
    APPROVED,
    ATTENDED,
    get_current_reports,
    with_attendee_digests,
)

# The first-visit outcome that providers use to mark a referral on an emergent route as not urgent.
NOT_URGENT_OUTCOME = "Not a 72 Hour Referral"

ROSTER_COLUMNS = "referral_id person_id first_name last_name start_date own_date known_date is_emergent outcome".split()


@shared
def roster(run: Run) -> DataFrame:
    """Return one row per live referral and child with an ID, excluding referrals with children on a deleted version.

    `own_date` is the removal date on the current version. Later edits often clear it, so `known_date` falls back to
    the most recently updated version that had one, breaking ties by earliest date.
    """
    versions = run.sources["service_referrals"].join(
        contracted_lookup(run, "true AS contracted"), "org_id", "left"
    )
    versions = versions.selectExpr(
        "*",
        f"contracted AND {INGESTED} AS counts",
        "is_current AND deleted_at IS NULL AS is_marked",
    ).filter("referral_id IS NOT NULL AND (counts OR is_marked)")
    # Parse the history once and aggregate per child. Keep versions without children, since one may be current.
    child_struct = "struct(version_id, -place, counts, routing_org_id, start_date, dated AS own_date, child)"
    per_child = (
        run.spread("service_referrals", versions, "referral_id")
        .select("*", posexplode_outer(listed_children()).alias("place", "child"))
        .withColumn("dated", leading_date("child.removal_text"))
        .groupBy("referral_id", "child.person_id")
        .agg(
            expr(f"max({child_struct}) FILTER (WHERE is_marked) AS latest"),
            expr(
                """max_by(dated, struct(updated_at, -unix_date(dated)))
                   FILTER (WHERE counts AND updated_at IS NOT NULL AND dated IS NOT NULL) AS recalled_date"""
            ),
            expr(
                "count_if(counts AND deleted_at IS NOT NULL AND place IS NOT NULL) AS deletions"
            ),
        )
        .withColumn("child_hash", F.hash("person_id").cast("long"))
    )
    skewed_keys = run.heavy_keys("service_referrals")
    referral_aggs = {
        "current_version": group_max("latest.version_id"),
        "most_deletions": group_max("deletions"),
    }
    children = (
        with_windows(
            run.stage_for(skewed_keys, per_child),
            skewed_keys,
            ["child_hash"],
            **referral_aggs,
        )
        .filter(
            "person_id IS NOT NULL AND latest.version_id = current_version AND latest.counts AND most_deletions = 0"
        )
        .select("referral_id", "recalled_date", "latest.*", "latest.child.*")
        .join(
            get_routing_attributes(run, "org_id AS routing_org_id", "by_phrase"),
            "routing_org_id",
            "left",
        )
    )
    derived_columns = {
        "known_date": coalesce("own_date", "recalled_date"),
        "is_emergent": flag(f"by_phrase AND outcome <> '{NOT_URGENT_OUTCOME}'"),
    }
    return children.withColumns(derived_columns).selectExpr(*ROSTER_COLUMNS)


def impute_removal_dates(run: Run) -> DataFrame:
    """Return the roster with `removal_date` imputed from the child's adjacent referrals, and an `is_imputed` flag.

    A non-emergent referral without a date continues an earlier removal, so it is forward-filled from the nearest
    earlier `opener`, the first non-emergent referral with a given date. An emergent referral precedes its removal
    paperwork, so it is backward-filled from the nearest later `closer`, the last non-emergent referral with a given
    date, unless the child has several removals and its own date is earlier. The start date is the final fallback.
    """
    df, skewed_keys = run.keyed(roster(run), "person_id", "service_referrals")
    if not skewed_keys:
        # Repartition once so that all four windows reuse the same partitioning.
        df = df.repartition("person_id")
    order_by = ["referral_id"]

    df = df.selectExpr("*", "IF(is_emergent = 0, known_date, NULL) AS stated")
    df = with_windows(
        df, skewed_keys, order_by, ["stated"], opener=group_min("referral_id")
    )
    df = with_windows(
        df,
        skewed_keys,
        order_by,
        opened=previous("IF(referral_id = opener, stated, NULL)"),
    )
    forward_fill_expr = (
        "IF(is_emergent = 0, coalesce(stated, opened, start_date), NULL) AS settled"
    )
    df = run.stage_for(skewed_keys, df.selectExpr(*ROSTER_COLUMNS, forward_fill_expr))

    df = with_windows(
        df, skewed_keys, order_by, ["settled"], closer=group_max("referral_id")
    )
    df = with_windows(
        df,
        skewed_keys,
        order_by,
        closed=following("IF(referral_id = closer, settled, NULL)"),
        first_removal=group_min("settled"),
        last_removal=group_max("settled"),
    )
    removal_date_expr = """CASE WHEN is_emergent = 0 THEN settled
                           WHEN closed IS NULL THEN coalesce(known_date, start_date)
                           WHEN first_removal < last_removal THEN least(closed, known_date)
                           ELSE closed END"""
    imputed = df.selectExpr(*ROSTER_COLUMNS, f"{removal_date_expr} AS removal_date")
    return imputed.withColumn(
        "is_imputed", flag("own_date IS NULL AND removal_date IS NOT NULL")
    )


def with_first_visits(run: Run, children: DataFrame, how: str) -> DataFrame:
    """Join each child to their first approved report and first attended one, matching on referral and exact name.

    Reports are pre-aggregated to one row per referral and name, so a referral with a very large number of reports
    cannot skew the join.
    """
    attendees = (
        get_current_reports(run, with_attendee_digests)
        .filter(APPROVED)
        .withColumn("name", explode("name_digests"))
    )
    attended_id = f"IF({ATTENDED}, report_id, NULL)"
    first_visits = attendees.groupBy("referral_id", "name").agg(
        expr("min(report_id) AS first_report_id"),
        expr("min_by(visit_date, report_id) AS first_report_date"),
        expr(
            f"min_by(IF({ATTENDED}, 'Attended', report_type), report_id) AS first_report_status"
        ),
        expr(f"min({attended_id}) AS first_visit_id"),
        expr(f"min_by(visit_date, {attended_id}) AS first_visit_date"),
        expr(f"min_by(IF(is_virtual, 1, 0), {attended_id}) AS modality_code"),
    )
    keyed_children = children.withColumn("name", hash_parts("first_name", "last_name"))
    modality_expr = "CASE modality_code WHEN 1 THEN 'Virtual' WHEN 0 THEN 'In Person' END AS modality"
    return keyed_children.join(first_visits, ["referral_id", "name"], how).selectExpr(
        "* EXCEPT (name)", modality_expr
    )


def get_primary_outcomes(run: Run, children: DataFrame) -> DataFrame:
    """Return the first-visit outcome with the lowest code among each referral's children, ignoring unmapped ones."""
    mapped = with_codes(run, children, outcome_code=("outcome", "outcome")).filter(
        "outcome_code IS NOT NULL"
    )
    return mapped.groupBy("referral_id").agg(
        expr("min(outcome_code) AS outcome_code"),
        expr("min_by(outcome, outcome_code) AS outcome"),
    )


def child_referral_roster(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the children on each live referral, recovering missing removal dates from the version history."""
    return roster(Run(spark, source_dir, **options))


def child_removal_date_imputation(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each child's removal date per referral, imputed from adjacent referrals for grouping into episodes."""
    imputed = impute_removal_dates(Run(spark, source_dir, **options))
    return imputed.select(
        "referral_id", "person_id", "own_date", "removal_date", "is_imputed"
    )


def child_first_visits(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each child's first reported and first attended visit on a live referral, matched by attendee name."""
    run = Run(spark, source_dir, **options)
    exploded = get_live_referrals(run, "children").select(
        "referral_id", inline(identified_children())
    )
    children = exploded.select("referral_id", "person_id", "first_name", "last_name")
    return with_first_visits(run, children, "inner").drop("first_name", "last_name")


def referral_outcome_precedence(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the highest-precedence first-visit outcome among each referral's children."""
    run = Run(spark, source_dir, **options)
    return get_primary_outcomes(run, roster(run))
