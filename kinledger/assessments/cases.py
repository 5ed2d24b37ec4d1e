"""Case-level tables built from the assessment store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, expr

from kinledger.assessments.documents import read_collection, kept_cases
from kinledger.functions.parsing import leading_date
from kinledger.functions.temporal import from_epoch_millis
from kinledger.functions.text import normalize_whitespace
from kinledger.operators.skew import salted_join
from kinledger.plans.run import Run

TEST_PROVIDER_ID = 1
# The 'timestamps' document field holding each phase's epoch milliseconds, and the sentinel for a phase not yet reached.
PHASE_FIELDS = {
    "plan_at": "assignment1",
    "transition_at": "assignment2",
    "end_at": "assignment3",
}
PHASE_NOT_REACHED = -1

COMMON_COLUMNS = """
    case_id provider_id form_id referral_number case_name office agency therapist service_type date_referral
    date_first_meeting plan_at transition_at end_at num_caregivers num_children referral_reason end_reason
    not_completed community additional date_plan date_transition date_end
""".split()


def therapy_providers(run: Run) -> DataFrame:
    """Return one row per 'providers' document, without filtering or cleaning."""
    return read_collection(run, "providers").selectExpr(
        "provider_id AS organization_id", "name", "phone", "address"
    )


def get_case_referrals(run: Run) -> DataFrame:
    """Count 'referrals' documents per case and provider as `copies`, excluding the test provider."""
    referrals = read_collection(run, "referrals").filter(
        f"provider_id <> {TEST_PROVIDER_ID}"
    )
    return referrals.groupBy("case_id", "provider_id").agg(count("*").alias("copies"))


def _get_latest_phase_times(run: Run) -> DataFrame:
    """Return each case's latest timestamp per phase, or null if any of its documents is missing that phase."""

    def get_latest_time(field: str) -> Column:
        return from_epoch_millis(
            expr(
                f"IF(count({field}) = count(*), nullif(max({field}), {PHASE_NOT_REACHED}), NULL)"
            )
        )

    documents = read_collection(run, "timestamps")
    return documents.groupBy("case_id").agg(
        *(get_latest_time(field).alias(name) for name, field in PHASE_FIELDS.items())
    )


def _clean_form_fields() -> dict[str, Column]:
    text_cols = "referral_number agency therapist service_type referral_reason end_reason not_completed".split()
    date_cols = (
        "date_referral date_first_meeting date_plan date_transition date_end".split()
    )
    return {
        "case_name": normalize_whitespace(expr("lower(nullif(family, ''))")),
        "office": normalize_whitespace(expr("lower(nullif(office, ''))")),
        **{
            name: normalize_whitespace(concat_ws("; ", name))
            for name in ("community", "additional")
        },
        **{name: normalize_whitespace(name) for name in text_cols},
        **{name: leading_date(name) for name in date_cols},
    }


def with_common_attributes(run: Run, referrals: DataFrame) -> DataFrame:
    """Add phase timestamps and cleaned form fields to referrals.

    Each referral yields one row per form in its case, or a single row if the case has no forms.
    """
    forms = run.sources["assessment_forms"].select(
        "case_id", "form_id", "face_sheet.*", "end_of_intervention.*"
    )
    referrals_with_phases = referrals.join(
        _get_latest_phase_times(run), "case_id", "left"
    )
    hot_keys = run.heavy_keys("assessment_forms", "case_id")
    return salted_join(
        forms, referrals_with_phases, hot_keys, "form_id", "right"
    ).withColumns(_clean_form_fields())


def common_attributes(run: Run) -> DataFrame:
    """Return one row per retained case, provider and form, excluding the test provider."""
    referrals = get_case_referrals(run).join(kept_cases(run), "case_id", "left_semi")
    return with_common_attributes(run, referrals).selectExpr(*COMMON_COLUMNS)


def assessment_providers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return all therapy providers in the assessment store, unfiltered."""
    return therapy_providers(Run(spark, source_dir, **options))


def assessment_common(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Build the cleaned case-level assessment table from referrals, forms and phase timestamps."""
    return common_attributes(Run(spark, source_dir, **options))
