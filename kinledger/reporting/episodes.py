"""Removal episode datasets. An episode groups a child's referrals that result from the same removal from home."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lpad

from kinledger.functions.temporal import to_date_key
from kinledger.functions.text import business_key
from kinledger.operators.windows import group_max, group_min, with_windows
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import with_codes
from kinledger.records.referrals import get_current_referrals
from kinledger.records.reports import get_current_reports
from kinledger.reporting.children import impute_removal_dates, with_first_visits
from kinledger.reporting.timeline import with_resolution

# Both values denote unsupervised visits, so switching between them does not count as a level change.
UNSUPERVISED_LEVELS = ("Unsupervised", "Transport Only")

REFERRAL_EPISODE_COLUMNS = """
    child_referral_key episode_key referral_id person_id own_date imputed_date is_imputed start_date removal_date
    resolved_date first_accepted_date first_report_id first_report_date first_report_status first_visit_id
    first_visit_date modality_code modality visitation_ended is_emergent outcome
""".split()
REMOVAL_EPISODE_COLUMNS = """
    episode_key person_id removal_date own_date imputed_date is_imputed start_date is_emergent resolved_date
    visitation_ended first_referral_id first_visit_id first_visit_date first_attempt_date modality_code modality
    referral_count outcome outcome_code
""".split()
LEVEL_COLUMNS = """
    level_key episode_key referral_id referral_level level_start level_end report_id report_date report_level
""".split()


def episode_key() -> Column:
    """Build the episode business key used by downstream consumers from the child's id and removal date."""
    return business_key("person_id", lpad(to_date_key("removal_date"), 8, "0"))


@dataset("child_referral_episode", order=["referral_id", "person_id"], reused=True)
def referral_episodes(run: Run) -> DataFrame:
    """Return one row per child and live referral, with episode, first report, first attended visit and resolution."""
    resolutions = with_resolution(run, get_current_referrals(run)).select(
        "referral_id", "resolved_date", "first_accepted_date", "visitation_ended"
    )
    derived_columns = {
        "child_referral_key": business_key("person_id", "referral_id"),
        "episode_key": episode_key(),
        "imputed_date": expr("IF(is_imputed = 1, removal_date, NULL)"),
    }
    return (
        with_first_visits(run, impute_removal_dates(run), "left")
        .join(resolutions, "referral_id", "left")
        .withColumns(derived_columns)
        .selectExpr(*REFERRAL_EPISODE_COLUMNS)
    )


@dataset("child_removal_episode", order=["person_id", "removal_date"])
def removal_episodes(run: Run) -> DataFrame:
    """Return one row per child and removal date, computed in a single aggregation.

    Start attributes come from the first referral, end attributes from the last, and visit attributes from the referral
    with the first attended visit. `first_attempt_date` is set only if the first report precedes the first referral's
    first visit. By agency convention, modality is 'In Person' unless it is virtual, even when there is no visit.
    """

    def build_agg_exprs(agg_func: str, order_by: str, columns: str):
        return [
            expr(f"{agg_func}({column}, {order_by}) AS {column}")
            for column in columns.split()
        ]

    episodes = (
        referral_episodes(run)
        .groupBy("episode_key", "person_id", "removal_date")
        .agg(
            *build_agg_exprs(
                "min_by",
                "referral_id",
                "own_date imputed_date is_imputed start_date is_emergent",
            ),
            *build_agg_exprs("max_by", "referral_id", "resolved_date visitation_ended"),
            *build_agg_exprs(
                "min_by",
                "first_visit_id",
                "first_visit_id first_visit_date modality_code",
            ),
            *build_agg_exprs(
                "min_by", "IF(is_emergent = 1, referral_id, NULL)", "outcome"
            ),
            expr("min_by(referral_id, first_visit_id) AS first_referral_id"),
            expr("min_by(first_report_date, first_report_id) AS reported_date"),
            expr("min_by(first_visit_date, referral_id) AS opening_visit_date"),
            expr("count(*) AS referral_count"),
        )
    )
    labelled_episodes = episodes.selectExpr(
        "*",
        "IF(reported_date < opening_visit_date, reported_date, NULL) AS first_attempt_date",
        "IF(modality_code = 1, 'Virtual', 'In Person') AS modality",
    )
    return with_codes(
        run, labelled_episodes, outcome_code=("outcome", "outcome")
    ).selectExpr(*REMOVAL_EPISODE_COLUMNS)


@dataset("child_removal_supervision_level")
def supervision_levels(run: Run) -> DataFrame:
    """Return the date range of each supervision level set by an episode's referrals, with reported level changes.

    A level change is a referral's first report at each level that differs from its own. A referral with no level
    changes is included only if it is the first in its episode with that level.
    """
    referral_levels = get_current_referrals(run).selectExpr(
        "referral_id", "supervision_level AS referral_level"
    )
    episodes = referral_episodes(run).select(
        "episode_key", "referral_id", "start_date", "resolved_date"
    )
    levels, heavy_keys = run.keyed(
        episodes.join(referral_levels, "referral_id", "left"),
        "episode_key",
        "service_referrals",
    )
    level_ranges = with_windows(
        levels,
        heavy_keys,
        ["referral_id"],
        ["referral_level"],
        first_referral_id=group_min("referral_id"),
        level_start=group_min("start_date"),
        level_end=group_max("resolved_date"),
    )
    first_reports_by_level = (
        get_current_reports(run)
        .groupBy(expr("referral_id AS reported_on"), expr("visit_type AS report_level"))
        .agg(
            expr("min(report_id) AS report_id"),
            expr("min_by(visit_date, report_id) AS report_date"),
        )
    )
    level_change_condition = f"""reported_on = referral_id AND report_level <> referral_level
                  AND NOT (report_level IN {UNSUPERVISED_LEVELS} AND referral_level IN {UNSUPERVISED_LEVELS})"""
    return (
        level_ranges.join(first_reports_by_level, expr(level_change_condition), "left")
        .filter("report_id IS NOT NULL OR referral_id = first_referral_id")
        .withColumn(
            "level_key",
            business_key("episode_key", coalesce("report_id", "referral_id")),
        )
        .selectExpr(*LEVEL_COLUMNS)
    )


def child_referral_episode(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish each child's referrals, assigned to removal episodes."""
    return Run(spark, source_dir, **options).publish(referral_episodes)


def child_removal_episode(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish one row per child and removal episode."""
    return Run(spark, source_dir, **options).publish(removal_episodes)


def child_removal_supervision_level(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish each episode's supervision levels from referrals, with level changes from visit reports."""
    return Run(spark, source_dir, **options).publish(supervision_levels)
