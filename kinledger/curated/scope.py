"""Scope rules that determine which rows the reporting agency may access.

An organization is *contracted* if it holds a contract with the agency, even if it has since been deleted. A referral is
*foreign* if no version of it was ever owned by a contracted organization. A row is *in scope* if it references a
referral that is not foreign, so rows with unknown referral ids are retained.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, expr, lit

from kinledger.operators.skew import HeavyKeys, salted_join
from kinledger.plans.run import Run, dataset, shared
from kinledger.sources.schemas import ROW_IDS

# The reporting agency's contract owner id.
AGENCY_OWNER_ID = 21


@dataset("curated_organizations", unique=["org_id"])
def contracted_organizations(run: Run) -> DataFrame:
    """Return one row per contracted organization, regardless of its number of contracts, without array columns."""
    return get_contracted_org_records(run).drop(
        "county_codes", "route_labels", "locations"
    )


def get_contracted_org_records(run: Run) -> DataFrame:
    """Return the contracted organizations with all source columns."""
    contracts = run.sources["org_contracts"].filter(
        f"contract_owner = {AGENCY_OWNER_ID}"
    )
    return run.sources["organizations"].join(
        run.lookup(contracts, "org_contracts"), "org_id", "left_semi"
    )


def contracted_lookup(run: Run, *columns: str) -> DataFrame:
    """Return a lookup table of contracted organizations with `org_id` and the given SQL expressions."""
    contracted = run.once(contracted_lookup, lambda: contracted_organizations(run))
    return run.lookup(contracted.selectExpr("org_id", *columns), "organizations")


def filter_by_contracted_org(run: Run, rows: DataFrame) -> DataFrame:
    """Return the rows whose `org_id` belongs to a contracted organization."""
    return rows.join(contracted_lookup(run), "org_id", "left_semi")


def _get_version_flags(run: Run) -> DataFrame:
    versions = run.sources["service_referrals"].filter("referral_id IS NOT NULL")
    return versions.selectExpr(
        "referral_id",
        "org_id",
        "deleted_at IS NOT NULL AS ever_deleted",
        "deleted_at IS NOT NULL AND form_version <=> 'Ingested' AS ingested_deleted",
        "IF(deleted_at IS NULL AND form_version = 'Ingested', version_created_at, NULL) AS held_from",
    )


@shared
def condensed_holdings(run: Run) -> DataFrame:
    """Aggregate ownership (see `get_referral_ownership`) to one row per referral and organization."""
    flags = (bool_or(name).alias(name) for name in ("ever_deleted", "ingested_deleted"))
    return (
        _get_version_flags(run)
        .groupBy("referral_id", "org_id")
        .agg(*flags, F.min("held_from").alias("held_from"))
    )


def get_referral_ownership(run: Run) -> DataFrame:
    """Return each referral's owners with ownership start times and deletion flags, in one or more rows per owner."""
    return (
        condensed_holdings(run)
        if run.shares(condensed_holdings)
        else _get_version_flags(run)
    )


def summarize_referral_histories(run: Run) -> DataFrame:
    """Aggregate versions per non-null `referral_id` into `ever_contracted`, `ever_deleted` and `ingested_deleted`."""
    return (
        get_referral_ownership(run)
        .join(contracted_lookup(run, "true AS contracted"), "org_id", "left")
        .groupBy("referral_id")
        .agg(
            expr("bool_or(contracted IS NOT NULL) AS ever_contracted"),
            expr("bool_or(ever_deleted) AS ever_deleted"),
            expr("bool_or(ingested_deleted) AS ingested_deleted"),
        )
    )


@dataset("foreign_referral_ids", unique=["referral_id"])
def foreign_referrals(run: Run) -> DataFrame:
    """Return the ids of foreign referrals."""
    return (
        summarize_referral_histories(run)
        .filter("NOT ever_contracted")
        .select("referral_id")
    )


def join_foreign(
    run: Run, rows: DataFrame, row_id: str, how: str, heavy: Callable[[], HeavyKeys]
) -> DataFrame:
    """Join rows to the foreign referral ids, which are flagged with `is_foreign`.

    The ids are broadcast if they fit the broadcast limit, to avoid shuffling the large tables. Otherwise a salted join
    is used, and only then is `heavy` called to get the skewed keys.
    """

    def prepare_foreign_ids() -> tuple[DataFrame, bool]:
        ids = foreign_referrals(run).withColumn("is_foreign", lit(True))
        if run.is_small("service_referrals"):
            return ids, True
        ids = run.stage(ids)
        return ids, ids.count() <= run.limits.broadcast_ids

    foreign_ids, can_broadcast = run.once(join_foreign, prepare_foreign_ids)
    if can_broadcast:
        return rows.join(broadcast(foreign_ids), "referral_id", how)
    return salted_join(rows, foreign_ids, heavy(), row_id, how)


def filter_in_scope(run: Run, table: str, rows: DataFrame) -> DataFrame:
    """Filter rows of a source table to those that are in scope."""
    with_referral_id = rows.filter("referral_id IS NOT NULL")
    in_scope = join_foreign(
        run,
        with_referral_id,
        ROW_IDS[table],
        "left_anti",
        lambda: run.heavy_keys(table),
    )
    return in_scope.selectExpr(*rows.columns)


def curated_organizations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the organizations that hold a contract with the reporting agency."""
    return Run(spark, source_dir, **options).publish(contracted_organizations)


def foreign_referral_ids(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Publish the ids of referrals that never belonged to a contracted organization, whose records are excluded."""
    return Run(spark, source_dir, **options).publish(foreign_referrals)
