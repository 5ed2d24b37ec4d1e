"""Readers for the assessment store's document collections.

A case is *retained* if at least one of its 'cases' documents has a status other than 'deleted'.
"""

from pyspark.sql import DataFrame

from kinledger.plans.run import Run, shared


def read_collection(run: Run, name: str) -> DataFrame:
    """Read the documents in one collection: 'cases', 'referrals', 'providers' or 'timestamps'."""
    return run.sources["case_documents"].filter(f"collection_name = '{name}'")


@shared
def kept_cases(run: Run) -> DataFrame:
    """Return the distinct ids of retained cases."""
    cases = read_collection(run, "cases").filter(
        "case_id IS NOT NULL AND case_profile.case_status <> 'deleted'"
    )
    return cases.select("case_id").distinct()


def get_all_forms(run: Run) -> DataFrame:
    """Return all assessment forms, ready for their ratings to be flattened."""
    return run.spread("assessment_forms", run.sources["assessment_forms"], "form_id")


def get_retained_forms(run: Run) -> DataFrame:
    """Return the assessment forms of retained cases."""
    return run.join(
        "assessment_forms", get_all_forms(run), kept_cases(run), on="case_id"
    )
