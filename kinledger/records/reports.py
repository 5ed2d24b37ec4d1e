"""Visit reports: one per visit, saved as a new version on every change.

The *current* version is the highest one that is marked current and not deleted. A report is *live* if it is current and
its referral is live. JSON is parsed before the shuffle that selects current versions, so jobs that need only totals and
codes shuffle a few numbers per report instead of the raw text. Jobs that need every field select versions by ID first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, transform

from kinledger.curated.scope import filter_in_scope
from kinledger.functions.arrays import count_unparseable, sum_non_null
from kinledger.functions.json_text import (
    json_array,
    json_elements,
    json_entries,
    json_members,
)
from kinledger.functions.parsing import clock_minutes, distance_miles, time_seconds
from kinledger.functions.text import camel_case, hash_parts
from kinledger.operators.latest import get_latest_rows
from kinledger.plans.run import Run, shared
from kinledger.records.referrals import (
    join_referrals,
    get_live_referrals,
    presence_digest,
)

Reader = Callable[[DataFrame], DataFrame]

APPROVED = "state = 'approved'"
ATTENDED = "report_type IN ('Parent', 'Sibling')"
MISSED = "report_type = 'Missed-no-show'"
# An end time earlier than the start time means the visit ran past midnight.
VISIT_SECONDS = "pmod(end_second - start_second, 24 * 60 * 60)"

# Standard observation questions. Each JSON key is the question name in camel case.
QUESTIONS = (
    "parent_on_time",
    "child_on_time",
    "parent_entire_visit",
    "parent_ready",
    "parent_met_needs",
    "parent_played",
    "parent_set_limits",
    "parent_helped_goodbye",
    "location_safe",
    "supervisor_intervened",
    "unusual_incidents",
)
# Answer options and their codes. If several are checked, the first in this order takes precedence.
ANSWER_CODES = {"yes": 1, "no": 0, "na": 2}
# The JSON that the entry form saves for each option. Nearly all responses match one exactly and can skip parsing.
COMMON_REPLIES = {
    "yes": '{"answers":{"yes":true,"no":false,"na":false}}',
    "no": '{"answers":{"yes":false,"no":true,"na":false}}',
    "na": '{"answers":{"yes":false,"no":false,"na":true}}',
}
# Sentinel value that the entry form saves for an unset time field.
UNSET_TIME = "0"

ATTENDEE_FIELDS = {
    "first_name": "firstName",
    "last_name": "lastName",
    "relationship": "relationship",
}
LEG_FIELDS = {
    "direction": "direction",
    "start_clock": "startTime",
    "end_clock": "endTime",
    "distance": "distance",
    "driver": "driver",
    "child": "child",
}


def answer_code(response: str) -> str:
    """Build a SQL expression that maps a JSON response to the checked option's code, or null if none is checked."""
    fast_path = (
        f"WHEN {response} = '{COMMON_REPLIES[key]}' THEN {code}"
        for key, code in ANSWER_CODES.items()
    )
    fallback = (
        f"WHEN get_json_object({response}, '$.answers.{key}') = 'true' THEN {code}"
        for key, code in ANSWER_CODES.items()
    )
    return " ".join(["CASE", *fast_path, *fallback, "END"])


def with_answers(
    versions: DataFrame, questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Replace `observations` with one answer code column per question."""
    parsed = versions.withColumn(
        "observations", json_members("observations", list(map(camel_case, questions)))
    )
    codes = {
        question: expr(answer_code(f"observations.{camel_case(question)}"))
        for question in questions
    }
    return parsed.withColumns(codes).drop("observations")


def with_all_answers(versions: DataFrame) -> DataFrame:
    """Replace `observations` with an `answers` array of `question` and `answer` code, including non-standard keys."""
    answers_expr = f"transform(observations, e -> struct(e.key AS question, {answer_code('e.value')} AS answer)) AS answers"
    parsed = versions.withColumn("observations", json_entries("observations"))
    return parsed.selectExpr("* EXCEPT (observations)", answers_expr)


def transport_legs() -> Column:
    """Parse a version's `transport_details` into an array of legs."""
    return json_elements("transport_details", LEG_FIELDS)


def leg_minutes(leg: Column) -> Column:
    """Return a leg's duration in minutes. Times are treated as same-day, so a leg past midnight is negative."""
    return clock_minutes(leg["end_clock"]) - clock_minutes(leg["start_clock"])


def count_invalid_leg_fields(legs: str) -> tuple[Column, Column]:
    """Return separate counts of the populated but unparseable times and distances in a column of legs."""
    times = concat(f"{legs}.start_clock", f"{legs}.end_clock")
    return count_unparseable(times, clock_minutes, UNSET_TIME), count_unparseable(
        f"{legs}.distance", distance_miles
    )


def with_legs(versions: DataFrame) -> DataFrame:
    """Replace `transport_details` with `legs`; `legs_lost` flags non-null input that is not a valid JSON array."""
    parsed = versions.withColumn("legs", json_array("transport_details", LEG_FIELDS))
    parse_failed_expr = "transport_details IS NOT NULL AND legs IS NULL AS legs_lost"
    return parsed.selectExpr(
        "* EXCEPT (transport_details, legs)",
        parse_failed_expr,
        "coalesce(legs, array()) AS legs",
    )


def with_travel(versions: DataFrame) -> DataFrame:
    """Add `legs` and their totals: `leg_count`, `travel_miles` and `travel_minutes`."""
    return with_legs(versions).withColumns(
        {
            "leg_count": expr("bigint(size(legs))"),
            "travel_miles": sum_non_null(
                transform("legs", lambda leg: distance_miles(leg["distance"]))
            ),
            "travel_minutes": sum_non_null(transform("legs", leg_minutes)).cast(
                "bigint"
            ),
        }
    )


def with_times(versions: DataFrame) -> DataFrame:
    """Add the visit's `start_second` and `end_second`, in seconds since midnight."""
    return versions.withColumns(
        {
            "start_second": time_seconds("start_time"),
            "end_second": time_seconds("end_time"),
        }
    )


def with_attendees(versions: DataFrame) -> DataFrame:
    """Parse the `attendees` JSON into an array."""
    return versions.withColumn("attendees", json_elements("attendees", ATTENDEE_FIELDS))


def with_attendee_digests(versions: DataFrame) -> DataFrame:
    """Parse `attendees` and add hashes for exact matching: `name_digests` and, with relationship, `presence_digests`."""
    return with_attendees(versions).withColumns(
        {
            "name_digests": transform(
                "attendees", lambda a: hash_parts(a["first_name"], a["last_name"])
            ),
            "presence_digests": transform("attendees", presence_digest),
        }
    )


def distinct_attendees() -> Column:
    """Deduplicate a report's `attendees`, treating non-object elements as objects with all fields null."""
    return expr(
        """array_distinct(transform(attendees, a -> named_struct(
            'first_name', a.first_name, 'last_name', a.last_name, 'relationship', a.relationship)))"""
    )


ALL_READERS = (with_answers, with_travel, with_times, with_attendee_digests)


def highest_version(versions: DataFrame) -> DataFrame:
    """Return the row with the highest `version_id` for each report."""
    return get_latest_rows(versions, ["report_id"], ["version_id"])


def _get_marked_current(run: Run) -> DataFrame:
    return run.sources["visit_reports"].filter(
        "is_current AND deleted_at IS NULL AND report_id IS NOT NULL"
    )


def _apply_readers(versions: DataFrame, readers: Sequence[Reader]) -> DataFrame:
    for reader in readers:
        versions = reader(versions)
    return versions


def _parse_marked_current(run: Run, *readers: Reader) -> DataFrame:
    return _apply_readers(
        run.spread("visit_reports", _get_marked_current(run), "report_id"), readers
    )


def parse_current_reports(run: Run, *readers: Reader) -> DataFrame:
    """Apply `readers` to the versions marked current, then return the highest version of each report."""
    return highest_version(_parse_marked_current(run, *readers))


@shared
def _get_fully_parsed_reports(run: Run) -> DataFrame:
    """Return current reports with all readers applied, sorted by referral within each partition.

    A referral's reports list the same people, so sorting improves compression in staging and in later shuffles.
    """
    current = _apply_readers(
        run.latest("visit_reports", _get_marked_current(run), "report_id"), ALL_READERS
    )
    unused_columns = (
        "description",
        "version_created_at",
        "submitted_at",
        "approved_at",
    )
    return current.drop(*unused_columns).sortWithinPartitions(
        "referral_id", "report_id"
    )


def get_current_reports(run: Run, *readers: Reader) -> DataFrame:
    """Return current reports with at least the columns added by `readers`, the `with_` functions of this module."""
    return (
        _get_fully_parsed_reports(run)
        if run.is_sharing
        else parse_current_reports(run, *readers)
    )


def get_report_contents(run: Run) -> DataFrame:
    """Return a fully parsed superset of the current versions, to join on `version_id` to versions selected by ID."""
    return (
        _get_fully_parsed_reports(run)
        if run.is_sharing
        else _parse_marked_current(run, *ALL_READERS)
    )


def get_scoped_reports(run: Run, *readers: Reader) -> DataFrame:
    """Return the current reports that are in scope."""
    return filter_in_scope(run, "visit_reports", get_current_reports(run, *readers))


def get_reports_for_referrals(
    run: Run, referrals: DataFrame, *readers: Reader
) -> DataFrame:
    """Return the current reports for `referrals`, joined with the referral columns."""
    return join_referrals(
        run, "visit_reports", get_current_reports(run, *readers), referrals
    )


def get_live_reports(
    run: Run, referral_columns: Sequence[str] = (), *readers: Reader
) -> DataFrame:
    """Return live reports with `referral_columns`, SQL expressions evaluated on each report's referral."""
    return get_reports_for_referrals(
        run,
        get_live_referrals(run).selectExpr("referral_id", *referral_columns),
        *readers,
    )
