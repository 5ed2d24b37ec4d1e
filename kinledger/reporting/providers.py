"""Contracted provider directory and lookup tables for the counties, offices and regions each provider serves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinledger.curated.scope import (
    contracted_organizations,
    get_contracted_org_records,
    filter_by_contracted_org,
)
from kinledger.functions.parsing import parenthesized_number
from kinledger.plans.run import Run, dataset
from kinledger.records.codes import get_code_list
from kinledger.records.organizations import provider_number
from kinledger.records.referrals import INGESTED

# Sentinel region code meaning "no service region".
UNREPORTED_REGION = 7

DIRECTORY_FLAGS = (
    "open_saturday",
    "open_sunday",
    "searchable",
    "routing_org",
    "has_social_workers",
)
DIRECTORY_COLUMNS = """
    org_id provider_name contact_name phone email billing_address city state postal_code provider_number open_saturday
    open_sunday bilingual_type bilingual_label languages holiday_type holiday_label holidays_closed searchable
    routing_org has_social_workers created_at updated_at deleted_at
""".split()


@dataset("provider_directory", order=["org_id"])
def directory(run: Run) -> DataFrame:
    """Return one row per contracted organization, with code labels added and flags cast to 1, 0 or null."""
    providers = (
        contracted_organizations(run)
        .withColumnRenamed("name", "provider_name")
        .select("*", provider_number())
    )
    for prefix in ("bilingual", "holiday"):
        labels = get_code_list(
            run, f"{prefix}_type", f"code AS {prefix}_type", f"name AS {prefix}_label"
        )
        providers = providers.join(labels, f"{prefix}_type", "left")
    flag_columns = {name: expr(f"int({name})") for name in DIRECTORY_FLAGS}
    return providers.withColumns(flag_columns).selectExpr(*DIRECTORY_COLUMNS)


@dataset("provider_county_lookup", order=["org_id", "county_code"])
def provider_counties(run: Run) -> DataFrame:
    """Explode each contracted organization's county codes, dropping unknown codes and keeping duplicates."""
    served_counties = get_contracted_org_records(run).selectExpr(
        "org_id", "explode(county_codes) AS county_code"
    )
    county_lookup = get_code_list(
        run, "county", "code AS county_code", "name AS county"
    )
    return served_counties.join(county_lookup, "county_code").select(
        "org_id", "county_code", "county"
    )


def _get_served_values(run: Run, column: str) -> DataFrame:
    """Return a referral column's distinct values per provider, using all versions marked current, even if deleted."""
    current_versions = run.sources["service_referrals"].filter(
        f"is_current AND {INGESTED}"
    )
    return (
        filter_by_contracted_org(run, current_versions)
        .select("org_id", column)
        .distinct()
    )


@dataset("provider_office_lookup", order=["org_id", "office_code"])
def provider_offices(run: Run) -> DataFrame:
    """Return each provider's referring agency offices, parsing the code from the parentheses in the office name."""
    return _get_served_values(run, "office").withColumn(
        "office_code", parenthesized_number("office")
    )


@dataset("provider_region_lookup", order=["org_id", "region_code"])
def provider_regions(run: Run) -> DataFrame:
    """Return the distinct service regions of each provider's referrals."""
    regions = _get_served_values(run, "region_code").filter(
        f"region_code <> {UNREPORTED_REGION}"
    )
    return regions.selectExpr("*", "'Region ' || region_code AS region_name")


def provider_directory(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the directory of contracted providers with contact details, registry number, labels and flags."""
    return Run(spark, source_dir, **options).publish(directory)


def provider_county_lookup(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the counties that each contracted provider serves."""
    return Run(spark, source_dir, **options).publish(provider_counties)


def provider_office_lookup(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the referring agency offices for each provider."""
    return Run(spark, source_dir, **options).publish(provider_offices)


def provider_region_lookup(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Publish the regions in which each provider has referrals."""
    return Run(spark, source_dir, **options).publish(provider_regions)
