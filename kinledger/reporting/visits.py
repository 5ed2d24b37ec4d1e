"""Visit reporting datasets.

Each group of visit columns is derived from the report row and its referral row. The main dataset therefore scans the
largest table once and adds all column groups in a single pass, rather than joining one DataFrame per group.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    first,
    lit,
    posexplode,
    struct,
    transform,
)

from kinledger.curated.scope import condensed_holdings
from kinledger.functions.parsing import clock_minutes, distance_miles, whole_number
from kinledger.functions.temporal import timestamp_at_second
from kinledger.functions.text import complete_name, flag
from kinledger.operators.skew import partition_for_salted_join
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import with_codes
from kinledger.records.referrals import (
    join_referrals,
    get_live_families,
    parsed_referrals,
    presence_digest,
)
from kinledger.records.reports import (
    APPROVED,
    MISSED,
    QUESTIONS,
    get_current_reports,
    get_live_reports,
    get_report_contents,
    get_reports_for_referrals,
    get_scoped_reports,
    with_answers,
    with_attendee_digests,
    with_legs,
    with_times,
    with_travel,
)
from kinledger.records.staff import get_distinct_assignments, full_name, join_staff
from kinledger.reporting.attribution import (
    PROVIDER_MILESTONES,
    milestones_before_visit,
    with_holder,
    with_tenures,
)
from kinledger.reporting.children import get_primary_outcomes, roster
from kinledger.reporting.referrals import referral_details

CODED_COLUMNS = """
    visit_start visit_stop modality_code modality virtual_flag in_person_flag status_code approved_flag location_code
    visit_type_code service_type service_type_code
""".split()
REFERRAL_ATTRIBUTES = """
    region_code region_name office_code office worker_id worker_name parent_count child_count
""".split()
VISIT_COLUMNS = [
    *"report_id referral_id case_number state location_type visit_type provider_id".split(),
    *PROVIDER_MILESTONES,
    *REFERRAL_ATTRIBUTES,
    *"supervisor_id supervisor_name".split(),
    *CODED_COLUMNS,
    *"parent_missed any_missed".split(),
    *QUESTIONS,
    *"travel_miles travel_minutes outcome_code outcome".split(),
]
LEG_COLUMNS = """
    transport_key report_id leg referral_id visit_plan_id org_id direction visit_date started_at stopped_at miles
    driver_id driver_name child
""".split()


def with_visit_codes(run: Run, reports: DataFrame) -> DataFrame:
    """Add `CODED_COLUMNS` to reports that already include their referral's `service_type`.

    Start and stop timestamps both use the visit date, even if the visit ran past midnight.
    """
    coded_reports = with_codes(
        run,
        reports,
        status_code=("state", "state"),
        location_code=("location_type", "location_type"),
        visit_type_code=("visit_type", "visit_type"),
        service_type_code=("service_type", "service_type"),
    )
    modality_code = f"CASE WHEN {MISSED} THEN 3 WHEN report_type IS NOT NULL THEN IF(is_virtual, 1, 2) END"
    return coded_reports.withColumns(
        {
            "visit_start": timestamp_at_second(col("visit_date"), col("start_second")),
            "visit_stop": timestamp_at_second(col("visit_date"), col("end_second")),
            "modality_code": expr(modality_code),
            "modality": expr(
                f"elt({modality_code}, 'Virtual', 'In-person', 'Missed-no-show')"
            ),
            "virtual_flag": flag("is_virtual"),
            "in_person_flag": flag("is_virtual IS NOT TRUE"),
            "approved_flag": flag(APPROVED),
        }
    )


def get_expected_attendees(run: Run) -> DataFrame:
    """Return live referrals with their `service_type` and the digests of children and parents with complete names."""

    def digests_for(relationship: str) -> Column:
        people = expr(f"filter(people, p -> p.relationship = '{relationship}')")
        return array_compact(transform(people, presence_digest))

    children = digests_for("Child").alias("expected_children")
    parents = digests_for("Parent").alias("expected_parents")
    return get_live_families(run).select(
        "referral_id", "service_type", children, parents
    )


def attendance_flags() -> dict[str, Column]:
    """Build flags for whether a parent, or anyone, from `get_expected_attendees` is missing from a report's attendees.

    A missed visit lists the expected attendees, so it always sets both flags.
    """
    parent_missed = (
        f"{MISSED} OR size(array_except(expected_parents, presence_digests)) > 0"
    )
    child_missed = "size(array_except(expected_children, presence_digests)) > 0"
    return {
        "parent_missed": flag(parent_missed),
        "any_missed": flag(f"{parent_missed} OR {child_missed}"),
    }


def with_supervisor(run: Run, reports: DataFrame) -> DataFrame:
    """Add the supervisor: the known staff user with the lowest ID assigned to the report's current version.

    If there is none, `supervisor_name` defaults to a single space.
    """
    source = ("user_assignments", "user_id")
    matched = join_staff(
        run,
        get_distinct_assignments(run),
        "user_id",
        lit(True),
        "version_id",
        "left_semi",
        source,
    )
    min_ids = matched.groupBy("version_id").agg(expr("min(user_id) AS supervisor_id"))
    names = join_staff(
        run,
        min_ids,
        "supervisor_id",
        full_name("supervisor_name"),
        "version_id",
        counted_in=source,
    )
    joined = reports.join(names, "version_id", "left")
    return joined.withColumn("supervisor_name", expr("coalesce(supervisor_name, ' ')"))


def get_visit_referral_attributes(run: Run) -> DataFrame:
    """Return one narrow row per live referral with the attributes the visit dataset needs."""
    if not run.is_small("service_referrals"):
        run.share(parsed_referrals, condensed_holdings)
    referrals = (
        get_expected_attendees(run)
        .join(
            referral_details(run)
            .select("referral_id", *REFERRAL_ATTRIBUTES)
            .distinct(),
            "referral_id",
            "left",
        )
        .join(get_primary_outcomes(run, roster(run)), "referral_id", "left")
    )
    return with_tenures(run, referrals, with_milestones=True)


def _get_reports_with_supervisor(run: Run) -> DataFrame:
    """Return fully parsed current reports with their supervisor, pre-partitioned for the referral join.

    Supervisors are unioned in as separate rows and attached with a window, since a join would need another shuffle.
    """
    keys = ("referral_id", "version_id")
    supervisors = with_supervisor(run, get_current_reports(run).select(*keys))
    supervisors = supervisors.select(
        *keys, struct("supervisor_id", "supervisor_name").alias("chosen")
    )
    unioned = (
        get_report_contents(run)
        .unionByName(supervisors, allowMissingColumns=True)
        .dropna(subset=keys)
    )
    partitioned, partition_keys = partition_for_salted_join(
        unioned, run.heavy_keys("visit_reports"), "version_id"
    )
    supervisor = first("chosen", ignorenulls=True).over(
        Window.partitionBy(*partition_keys, "version_id")
    )
    reports = partitioned.withColumn("supervisor", supervisor).filter(
        "chosen IS NULL AND supervisor IS NOT NULL"
    )
    return reports.selectExpr("* EXCEPT (chosen, supervisor)", "supervisor.*")


@dataset("visit_report_detail")
def visit_details(run: Run) -> DataFrame:
    """Build the visit detail dataset, with one row per live report.

    Current versions and their supervisors are resolved from IDs alone, so report contents are shuffled only once, to
    combine them with those results and the referral. Referral attributes are never shuffled once per visit.
    """
    referrals = run.stage_if_large(
        get_visit_referral_attributes(run), "service_referrals"
    )
    reports = join_referrals(
        run, "visit_reports", _get_reports_with_supervisor(run), referrals
    )
    reports = with_holder(run, reports).withColumns(milestones_before_visit())
    return with_visit_codes(run, reports.withColumns(attendance_flags())).selectExpr(
        *VISIT_COLUMNS
    )


@dataset("transport_detail")
def transport_details(run: Run) -> DataFrame:
    """Build the transport detail dataset, with one row per transport leg of a live report.

    `transport_key` is the legacy key used by downstream consumers and can collide; (`report_id`, `leg`) is unique.
    """
    reports = get_live_reports(run, ["visit_plan_id", "org_id"], with_legs)
    legs = reports.select("*", posexplode("legs").alias("place", "text")).select(
        expr("concat(report_id, place + 1) AS transport_key"),
        expr("place + 1 AS leg"),
        *"report_id referral_id visit_plan_id org_id visit_date text.direction text.child".split(),
        timestamp_at_second(
            col("visit_date"), clock_minutes("text.start_clock") * 60
        ).alias("started_at"),
        timestamp_at_second(
            col("visit_date"), clock_minutes("text.end_clock") * 60
        ).alias("stopped_at"),
        distance_miles("text.distance").alias("miles"),
        whole_number(col("text.driver")).alias("driver_id"),
    )
    driver_name = complete_name("first_name", " ", "last_name").alias("driver_name")
    return join_staff(
        run, legs, "driver_id", driver_name, "report_id", "left"
    ).selectExpr(*LEG_COLUMNS)


def visit_coded_attributes(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return the start and stop times, modality and reporting codes of each live visit."""
    run = Run(spark, source_dir, **options)
    reports = get_live_reports(run, ["service_type"], with_times)
    return with_visit_codes(run, reports).select("report_id", *CODED_COLUMNS)


def visit_observation_flags(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each in-scope report's answers to the standard observation questions: 1 yes, 0 no, 2 not applicable."""
    return get_scoped_reports(Run(spark, source_dir, **options), with_answers).select(
        "report_id", *QUESTIONS
    )


def visit_transport_totals(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return total legs, miles and minutes for each in-scope report with transport, ignoring unparseable values."""
    reports = get_scoped_reports(Run(spark, source_dir, **options), with_travel)
    return reports.filter("leg_count > 0").select(
        "report_id", "leg_count", "travel_miles", "travel_minutes"
    )


def visit_attendance_flags(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Flag whether a parent, or anyone on the referral, was absent for each live report."""
    flags = attendance_flags()
    run = Run(spark, source_dir, **options)
    reports = get_reports_for_referrals(
        run, get_expected_attendees(run), with_attendee_digests
    )
    return reports.withColumns(flags).select("report_id", *flags)


def visit_supervisors(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return one supervisor for each in-scope report, selected from its assignments."""
    run = Run(spark, source_dir, **options)
    return with_supervisor(run, get_scoped_reports(run)).select(
        "report_id", "supervisor_id", "supervisor_name"
    )


def visit_report_detail(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the main visit dataset: provider, supervisor, times, attendance, observations, travel and referral."""
    return Run(spark, source_dir, **options).publish(visit_details)


def transport_detail(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish every transport leg with its times, distance and driver."""
    return Run(spark, source_dir, **options).publish(transport_details)
