"""Fuzzy match suggestions for attendees with no exact name match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from kinledger.plans.run import Run
from kinledger.records.referrals import get_live_families
from kinledger.records.reports import get_reports_for_referrals, with_attendees

# Maximum Levenshtein distance that still counts as a misspelling.
MAX_EDIT_DISTANCE = 2


def attendee_name_repair(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """For each unmatched child or parent at a live visit, find the closest name with the same role on the referral.

    Names are trimmed and lowercased before comparison, and ties go to the first person listed. Candidates come from
    the referral's own list of people, so each attendee is matched within its row.
    """

    def build_normalized_name(person: str) -> str:
        return f"lower(trim({person}.first_name)) || ' ' || lower(trim({person}.last_name))"

    has_exact_match = """exists(people, p -> p.relationship = attendee.relationship
        AND p.first_name <=> attendee.first_name AND p.last_name <=> attendee.last_name)"""
    candidates = """filter(people, p -> p.relationship = attendee.relationship
        AND p.person_id IS NOT NULL AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL)"""
    best_match = f"""array_min(transform({candidates}, (p, i) -> named_struct(
        'edit_distance', levenshtein({build_normalized_name("p")}, {build_normalized_name("attendee")}), 'listed', i, 'person_id', p.person_id)))"""
    run = Run(spark, source_dir, **options)
    return (
        get_reports_for_referrals(
            run, get_live_families(run).select("referral_id", "people"), with_attendees
        )
        .select(
            "report_id", "people", posexplode("attendees").alias("place", "attendee")
        )
        .filter(
            f"attendee.first_name IS NOT NULL AND attendee.last_name IS NOT NULL AND NOT {has_exact_match}"
        )
        .selectExpr(
            "report_id",
            "place + 1 AS attendee_position",
            f"inline(array({best_match}))",
        )
        .filter(f"edit_distance <= {MAX_EDIT_DISTANCE}")
        .select("report_id", "attendee_position", "person_id", "edit_distance")
    )
