"""Ratings nested in a form: assessments, oldest first, each with four domains of items rated 0 (no need) to 3."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinledger.assessments.documents import get_retained_forms
from kinledger.functions.text import collapse_whitespace
from kinledger.plans.run import Run

PERSON_DOMAINS = ("child_functioning", "caregiver_functioning")
FAMILY_DOMAINS = ("family_functioning", "caregiver_advocacy")
DOMAINS = PERSON_DOMAINS + FAMILY_DOMAINS
NOT_RATED = -1


def _explode_rated_items(forms: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Explode forms to one row per non-null `item`, adding `domain`, `assessment_sequence` and `person_id`.

    `domains` must be all person domains or all family domains, and only those are read from the nested column. Null
    and empty assessments still count in the sequence.
    """
    stack_args = ", ".join(f"'{domain}', {domain}" for domain in domains)
    df = forms.select("*", *(f"assessments.{domain}" for domain in domains))
    df = df.selectExpr(
        "*", f"stack({len(domains)}, {stack_args}) AS (domain, lists)"
    ).drop(*domains)
    df = df.selectExpr("*", "posexplode(lists) AS (place, entries)")
    if set(domains) <= set(PERSON_DOMAINS):
        df = df.selectExpr("*", "inline(entries) AS (person_id, ratings)")
    else:
        df = df.selectExpr("*", "string(NULL) AS person_id", "entries AS ratings")
    items = df.selectExpr(
        "* EXCEPT (lists, entries)",
        "place + 1 AS assessment_sequence",
        "explode(ratings) AS item",
    )
    return items.filter("item IS NOT NULL")


def flatten_ratings(forms: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Return one row per rated item in `domains`, which must be all person domains or all family domains."""
    return _explode_rated_items(forms, domains).select(
        "case_id",
        "form_id",
        "domain",
        "assessment_sequence",
        *(["person_id"] if set(domains) <= set(PERSON_DOMAINS) else []),
        "item.item_id",
        expr(f"nullif(item.rating, {NOT_RATED}) AS rating"),
        collapse_whitespace("item.comment").alias("comment"),
    )


def compute_rating_changes(forms: DataFrame) -> DataFrame:
    """Aggregate the change from the first to the last rating of each series by service, domain and item.

    A series is one person's (or the family's) ratings of one item on one form. If an assessment rates an item twice,
    the higher rating is used. Ratings are below 4, so a single numeric sort key orders by assessment, then rating.
    """
    forms = forms.selectExpr(
        "*", "coalesce(face_sheet.service_type, 'unknown') AS service_type"
    )
    series = (
        _explode_rated_items(forms, PERSON_DOMAINS)
        .unionByName(_explode_rated_items(forms, FAMILY_DOMAINS))
        .filter("item.item_id IS NOT NULL AND item.rating BETWEEN 0 AND 3")
        .groupBy("form_id", "service_type", "domain", "person_id", "item.item_id")
        .agg(
            expr(
                "min_by(item.rating, 4 * assessment_sequence - item.rating) AS opening"
            ),
            expr(
                "max_by(item.rating, 4 * assessment_sequence + item.rating) AS closing"
            ),
            expr(
                "min(assessment_sequence) < max(assessment_sequence) AS was_reassessed"
            ),
        )
        .filter("was_reassessed")
    )
    return series.groupBy("service_type", "domain", "item_id").agg(
        expr("count(*) AS series_count"),
        expr("count_if(closing < opening) AS improved"),
        expr("count_if(closing = opening) AS unchanged"),
        expr("count_if(closing > opening) AS worsened"),
        expr("avg(opening) AS mean_first"),
        expr("avg(closing - opening) AS mean_change"),
    )


def assessment_person_ratings(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return child and caregiver functioning ratings for retained cases, one row per assessment, person and item."""
    return flatten_ratings(
        get_retained_forms(Run(spark, source_dir, **options)), PERSON_DOMAINS
    )


def assessment_family_ratings(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return family functioning and caregiver advocacy ratings for retained cases, one row per assessment and item."""
    return flatten_ratings(
        get_retained_forms(Run(spark, source_dir, **options)), FAMILY_DOMAINS
    )


def assessment_rating_change(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return rating changes between a form's first and last assessment for retained cases, by service and item."""
    return compute_rating_changes(get_retained_forms(Run(spark, source_dir, **options)))
