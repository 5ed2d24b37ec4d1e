"""Flatten the actions nested in incident reports."""

from pyspark.sql import DataFrame

from kinledger.plans.run import Run
from kinledger.records.codes import get_code_list


def get_incident_actions(run: Run, incidents_df: DataFrame) -> DataFrame:
    """Return one row per non-deleted action, including duplicates, with its type name if it is in the code list."""
    return (
        incidents_df.selectExpr("incident_id", "explode(actions) AS action")
        .filter("action IS NOT NULL AND action.deleted_at IS NULL")
        .selectExpr("incident_id", "action.*")
        .join(
            get_code_list(
                run, "action_type", "code AS action_type", "name AS action_name"
            ),
            "action_type",
            "left",
        )
        .select(
            "action_id", "incident_id", "action_type", "action_name", "other_action"
        )
    )
