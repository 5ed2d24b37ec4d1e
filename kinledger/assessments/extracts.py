"""Export the assessment store to its two downstream consumers: a file recipient and a staging area."""

import json
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kinledger.assessments.cases import (
    COMMON_COLUMNS,
    get_case_referrals,
    common_attributes,
    therapy_providers,
    with_common_attributes,
)
from kinledger.assessments.documents import get_all_forms, get_retained_forms
from kinledger.assessments.ratings import DOMAINS, flatten_ratings
from kinledger.operators.skew import repeat_rows, salted_join
from kinledger.operators.summaries import count_rows_per_frame
from kinledger.plans.attempts import attempting
from kinledger.plans.exports import export_if_changed
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import Builder, Run
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery, Receipt

STAGING_TABLES = ("common", *DOMAINS)


def get_extract_delivery(spark: SparkSession, export_dir: str) -> Delivery:
    """Return the delivery for the single directory where each night's extracts supersede the previous ones."""
    return Delivery(spark, f"{export_dir.rstrip('/')}/assessments", Dialect("|"))


def get_counts_name(extract_date: date) -> str:
    """Return the name of the row count summary for the given date's extracts.

    The summary references the extracts' editions, so they remain readable after later exports.
    """
    return f"row_counts_{extract_date}"


def write_extracts(run: Run, export_dir: str) -> DataFrame:
    """Write the six extracts to `<export_dir>/assessments`, then write and return their row counts.

    Until the counts are written, a retry with the same `as_of` time and sources reuses completed extracts.
    A run with a target directory also logs its steps there and fails if a field was dropped from a source schema.
    """
    delivery = get_extract_delivery(run.spark, export_dir)
    summary_name = get_counts_name(run.as_of.date())
    versions = [
        run.sources.version(table) for table in ("case_documents", "assessment_forms")
    ]
    fingerprint = (
        None
        if None in versions
        else json.dumps(
            [run.as_of.isoformat(), delivery.editions(summary_name), *versions]
        )
    )

    def write(name: str, build: Builder) -> Receipt:
        def build_with_timestamp() -> DataFrame:
            return build(run).withColumn("extracted_at", run.now)

        return export_if_changed(
            run, delivery, name, build_with_timestamp, lambda: fingerprint
        )

    builders = {
        "assessment_common": common_attributes,
        "assessment_providers": therapy_providers,
        **{domain: partial(_get_retained_ratings, domain=domain) for domain in DOMAINS},
    }
    with (
        attempting(run, "extracts", ()) if run.target_dir else nullcontext()
    ), run.sharing():
        receipts = run_in_parallel(
            run.spark,
            {name: partial(write, name, build) for name, build in builders.items()},
        )
        return delivery.summarize(summary_name, receipts).select(
            "table_name", "row_count"
        )


def _get_retained_ratings(run: Run, domain: str) -> DataFrame:
    return flatten_ratings(get_retained_forms(run), [domain])


def with_common_rows(run: Run, ratings: DataFrame, common: DataFrame) -> DataFrame:
    """Join ratings to the stored common table on `case_id`, handling key skew on either side.

    Common rows can be exact duplicates, so their salt is derived from the file name and row index.
    """
    hot_keys = run.once(with_common_rows, lambda: run.heavy_keys_in(common, "case_id"))
    if not hot_keys:
        return run.join("assessment_forms", ratings, common, on="case_id")
    is_hot_key = hot_keys.matches()
    common_with_id = common.withColumn(
        "_place", expr("xxhash64(_metadata.file_name, _metadata.row_index)")
    )
    hot_rows = salted_join(
        common_with_id.filter(is_hot_key),
        ratings.filter(is_hot_key),
        hot_keys,
        "_place",
    ).drop("_place")
    return run.join(
        "assessment_forms", ratings, common.filter(~is_hot_key), on="case_id"
    ).unionByName(hot_rows)


def load_staging(run: Run) -> dict[str, DataFrame]:
    """Write and return the five staging tables. Tables loaded by another run are never overwritten.

    This legacy layout includes deleted cases, preserves duplicate referral documents, and repeats each rating for
    every common row of its case. `rated_form_id` identifies the form that contains the rating.
    """
    current_versions = {
        name: run.store.current(f"staging/{name}") for name in STAGING_TABLES
    }
    if conflicts := [
        name
        for name, version in current_versions.items()
        if version and version.run_id != run.run_id
    ]:
        raise FileExistsError(
            f"staging tables exist in {run.store.root}: {', '.join(conflicts)}"
        )

    def load_table(name: str, df: DataFrame) -> DataFrame:
        table = f"staging/{name}"
        return (
            run.store.read(table)
            if current_versions[name]
            else run.store.publish(table, df, run.run_id)
        )

    def load_ratings(domain: str) -> DataFrame:
        ratings = flatten_ratings(get_all_forms(run), [domain])
        joined = with_common_rows(
            run, ratings, common.withColumnRenamed("form_id", "common_form_id")
        )
        return load_table(
            domain,
            joined.withColumnsRenamed(
                {"form_id": "rated_form_id", "common_form_id": "form_id"}
            ),
        )

    enriched_referrals = with_common_attributes(run, get_case_referrals(run))
    common = load_table(
        "common",
        repeat_rows(enriched_referrals, col("copies")).selectExpr(*COMMON_COLUMNS),
    )
    return {"common": common} | run_in_parallel(
        run.spark, {domain: partial(load_ratings, domain) for domain in DOMAINS}
    )


def assessment_extract(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, **options
) -> DataFrame:
    """Export the assessment store as six pipe-delimited extracts and a dated row count file."""
    run = Run(spark, source_dir, **options)
    return write_extracts(run, export_dir or run.default_export_dir)


def assessment_staging_load(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Load the staging tables, denormalizing case attributes onto each rating, and return row and case counts."""
    tables = load_staging(Run(spark, source_dir, **options))
    return count_rows_per_frame(
        tables, "table_name", "count(DISTINCT case_id) AS case_count"
    )
