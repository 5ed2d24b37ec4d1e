"""Provider charges for visits, intakes and incident reports.

Every charge has the `CHARGE_COLUMNS`: the service and its date, the payee that owned the referral at that time, the
effective rate, the quantities and `amount_cents`, which is computed exactly and then rounded half up. Suspect charges
are flagged, never dropped. A charge that must not be paid gets the first matching `hold_reason`:

    unapproved          the incident report has not been approved
    duplicate           it duplicates the report or incident in `duplicate_of`
    no_payee            the referral had no owner at the time, or the owner has no finance number
    no_amount           a quantity, the rate or one of its prices is missing

A charge that needs manual review before payment gets the first matching `review_reason`:

    implausible_hours   the intake hours are not positive, or exceed `BillingThresholds`
    unreadable_travel   the transport JSON is not a valid array, or contains an unparseable time or distance
    implausible_travel  the travel exceeds `BillingThresholds`, e.g. when a leg's start and end times are swapped
    routing_payee       the referral was owned by a routing organization, which provides no services
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    transform,
    unhex,
    when,
)

from kinledger.functions.arrays import sum_non_null
from kinledger.functions.parsing import distance_miles
from kinledger.functions.text import flag
from kinledger.operators.summaries import union_with_label
from kinledger.operators.windows import group_min, with_windows
from kinledger.plans.run import Run, dataset
from kinledger.quality.duplicates import find_duplicate_reports
from kinledger.records.organizations import get_provider_identities
from kinledger.records.rates import with_rate
from kinledger.records.referrals import join_referrals, get_live_referrals
from kinledger.records.reports import (
    APPROVED,
    ATTENDED,
    MISSED,
    VISIT_SECONDS,
    get_current_reports,
    leg_minutes,
    count_invalid_leg_fields,
    with_times,
    with_travel,
)
from kinledger.reporting.attribution import with_holder, with_tenures
from kinledger.settings import NumericSessionConfig

CHARGE_COLUMNS = """
    record_id referral_id service_date payee_id finance_number rate_id hours miles amount_cents hold_reason
""".split()
_CASE_COLUMNS = ("visit_plan_id", "region_code", "service_type")


@dataclass(frozen=True)
class BillingThresholds(NumericSessionConfig):
    """Per-visit and per-intake limits above which a charge is flagged for manual review."""

    max_travel_hours: float = 12
    max_travel_miles: float = 500
    max_intake_hours: float = 24


def _first_matching_reason(rules: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(expr(condition), reason) for reason, condition in rules.items())
    )


def _get_billing_referrals(run: Run, *columns: str) -> DataFrame:
    return with_tenures(
        run, get_live_referrals(run).selectExpr("referral_id", *_CASE_COLUMNS, *columns)
    )


def _with_payee_and_amount(
    run: Run, services: DataFrame, cents_expr: str, review_rules: Mapping[str, str]
) -> DataFrame:
    """Add the payee (the referral's owner at `created_at`), its rate, the `cents_expr` amount and any review reason."""
    attributed = with_holder(run, services).withColumnRenamed("provider_id", "org_id")
    rated = with_rate(
        run,
        attributed.join(get_provider_identities(run, "routing_org"), "org_id", "left"),
        "service_date",
    )
    return rated.withColumnRenamed("org_id", "payee_id").withColumns(
        {
            "rate_id": col("rate.rate_id"),
            "amount_cents": expr(f"try_cast(round({cents_expr}) AS bigint)"),
            "review_reason": _first_matching_reason(
                {**review_rules, "routing_payee": "routing_org"}
            ),
        }
    )


def _build_charges(
    priced: DataFrame, hold_rules: Mapping[str, str], *extra_columns: str
) -> DataFrame:
    hold_rules = {
        **hold_rules,
        "no_payee": "finance_number IS NULL",
        "no_amount": "amount_cents IS NULL",
    }
    common_columns = (
        "review_reason",
        "trunc(service_date, 'month') AS billing_month",
        "provider_name",
        "provider_number",
    )
    charges = priced.withColumn("hold_reason", _first_matching_reason(hold_rules))
    return charges.selectExpr(
        *CHARGE_COLUMNS, *common_columns, *_CASE_COLUMNS, *extra_columns
    )


@dataset("visit_billing")
def visit_charges(run: Run) -> DataFrame:
    """Build one charge per approved live report: hours and miles for an attended visit, or a flat no-show fee.

    Time ranges may cross midnight. If any leg's distance is missing or unparseable, the visit's `miles` is null.
    """
    limits = BillingThresholds.of(run.spark)
    reports = get_current_reports(run, with_times, with_travel)
    travel_minutes = sum_non_null(
        transform("legs", lambda leg: pmod(leg_minutes(leg), lit(24 * 60)))
    )
    total_miles = aggregate(
        "legs", lit(0.0), lambda total, leg: total + distance_miles(leg["distance"])
    )
    # Rounding to nine decimal places removes the floating-point error from summing distances.
    exact_miles = "try_cast(miles AS decimal(20, 9))"
    quantities = {
        "record_id": col("report_id"),
        "service_date": col("visit_date"),
        "hours": expr(f"IF({ATTENDED}, {VISIT_SECONDS}, NULL) / 3600"),
        "miles": when(expr(ATTENDED), total_miles),
        "is_virtual": flag("is_virtual"),
        "no_show": flag(MISSED),
        "travel_hours": coalesce(travel_minutes / 60, lit(0)),
        "unreadable_fields": sum(count_invalid_leg_fields("legs")),
    }
    billable = reports.filter(f"{APPROVED} AND ({ATTENDED} OR {MISSED})").withColumns(
        quantities
    )
    billable = billable.withColumn(
        "miles", expr(f"coalesce(double({exact_miles}), miles)")
    )
    # Quantities are computed before the referral join to avoid shuffling the legs array.
    billable = join_referrals(
        run, "visit_reports", billable, _get_billing_referrals(run)
    )
    mileage_cents = f"IF(miles = 0, 0, {exact_miles} * rate.mile_cents)"
    scaled_cents = (
        f"bigint({VISIT_SECONDS}) * rate.visit_hour_cents + {mileage_cents} * 3600"
    )
    # Truncating to half cents keeps enough precision for the final rounding; plain division would round twice.
    cents_expr = f"IF(no_show = 1, rate.no_show_cents, try_cast({scaled_cents} AS decimal(29, 9)) div 1800 * 0.5)"
    review_rules = {
        "unreadable_travel": "legs_lost OR unreadable_fields > 0",
        "implausible_travel": f"travel_hours > {limits.max_travel_hours} OR travel_miles > {limits.max_travel_miles}",
    }
    duplicates = find_duplicate_reports(run).selectExpr(
        "report_id", "kept_report_id AS duplicate_of"
    )
    duplicates = run.counted_lookup(duplicates, "visit_reports")
    # Join duplicates last, after the tenures array has been dropped.
    priced = _with_payee_and_amount(run, billable, cents_expr, review_rules).join(
        duplicates, "report_id", "left"
    )
    extra_columns = "visit_type is_virtual no_show travel_hours duplicate_of".split()
    return _build_charges(
        priced, {"duplicate": "duplicate_of IS NOT NULL"}, *extra_columns
    )


@dataset("intake_billing")
def intake_charges(run: Run) -> DataFrame:
    """Build one charge per live referral with intake hours, payable to its owner at the end of the intake day."""
    intakes = _get_billing_referrals(
        run,
        "referral_id AS record_id",
        "intake_date AS service_date",
        "intake_hours AS hours",
        "double(NULL) AS miles",
        "CAST(intake_date AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND AS created_at",
    )
    cents_expr = "try_cast(hours AS decimal(27, 15)) * rate.intake_hour_cents"
    review_rules = {
        "implausible_hours": f"hours <= 0 OR hours > {BillingThresholds.of(run.spark).max_intake_hours}"
    }
    return _build_charges(
        _with_payee_and_amount(
            run, intakes.filter("hours IS NOT NULL"), cents_expr, review_rules
        ),
        {},
    )


@dataset("incident_billing")
def incident_charges(run: Run) -> DataFrame:
    """Build one charge per non-deleted incident report on a live referral.

    A report is a duplicate of the first approved report with a lower ID and the same referral, date and narrative.
    """
    non_deleted = run.sources["incident_reports"].filter("deleted_at IS NULL")
    windowed = with_windows(
        non_deleted.withColumn("narrative", unhex(sha2("narrative", 256))),
        run.heavy_keys("incident_reports"),
        ["incident_id"],
        ["incident_date", "narrative"],
        first_approved=group_min("nvl2(approved_at, incident_id, NULL)"),
    )
    services = windowed.selectExpr(
        "*",
        "incident_id AS record_id",
        "incident_date AS service_date",
        "double(NULL) AS hours",
        "double(NULL) AS miles",
        "IF(first_approved < incident_id, first_approved, NULL) AS duplicate_of",
    )
    incidents = join_referrals(
        run, "incident_reports", services, _get_billing_referrals(run)
    )
    hold_rules = {
        "unapproved": "approved_at IS NULL",
        "duplicate": "duplicate_of IS NOT NULL",
    }
    extra_columns = ("date(approved_at) AS approved_date", "duplicate_of")
    return _build_charges(
        _with_payee_and_amount(run, incidents, "rate.incident_cents", {}),
        hold_rules,
        *extra_columns,
    )


BILLING_DATASETS = (visit_charges, intake_charges, incident_charges)


def union_charges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union billing tables on the shared `CHARGE_COLUMNS`, with `table_name` as the first column."""
    return union_with_label(
        {name: df.select(*CHARGE_COLUMNS) for name, df in tables.items()}, "table_name"
    )


def visit_billing(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the priced hours and travel of each approved visit, flagging suspect charges."""
    return Run(spark, source_dir, **options).publish(visit_charges)


def intake_billing(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the billable intake hours of each live referral."""
    return Run(spark, source_dir, **options).publish(intake_charges)


def incident_billing(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the billable incident reports."""
    return Run(spark, source_dir, **options).publish(incident_charges)
