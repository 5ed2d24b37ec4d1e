"""Export datasets to the agency as CSV files in a folder named after the run date."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinledger.plans.attempts import attempting
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.refresh import REPORTING_DATASETS, get_dataset_names
from kinledger.plans.run import Dataset, Run
from kinledger.reporting.billing import BILLING_DATASETS, union_charges
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery, Receipt

# Recipients expect comma-delimited files with timestamps in Pacific time.
TRANSFER_DIALECT = Dialect(",", "America/Los_Angeles")
TRANSFER_SUMMARY = "transfer_summary"
TRANSFER_DATASETS = (*REPORTING_DATASETS, *BILLING_DATASETS)


def export_step_name(output: str) -> str:
    """Return the name of the step that writes an output."""
    return f"export/{output}"


def get_dated_transfer(run: Run, export_dir: str | None) -> Delivery:
    root = (export_dir or run.default_export_dir).rstrip("/")
    return Delivery(run.spark, f"{root}/{run.as_of.date()}", TRANSFER_DIALECT)


def export_if_changed(
    run: Run,
    delivery: Delivery,
    output: str,
    build_df: Callable[[], DataFrame],
    get_input_version: Callable[[], str | None],
    sort_columns: Sequence = (),
) -> Receipt:
    """Write an output, unless it was already exported from the same input version and none of its files are missing."""
    with run.journal.step(export_step_name(output)) as step:
        input_version = get_input_version()
        if receipt := delivery.finished(output, input_version):
            step.outcome = "kept"
            return receipt
        return delivery.write(output, build_df(), sort_columns, input_version)


def export_dataset(run: Run, transfer: Delivery, dataset: Dataset) -> Receipt:
    """Export a dataset for this run. If the run publishes the dataset, each stored copy is exported only once."""
    build_df = partial(dataset, run)
    get_input_version = partial(run.copy_of, dataset)
    return export_if_changed(
        run, transfer, dataset.name, build_df, get_input_version, dataset.sort_columns()
    )


def export_datasets(
    run: Run, job: str, datasets: Sequence[Dataset], transfer: Delivery
) -> DataFrame:
    """Export datasets, add them to the transfer summary once all are written, and return their summary rows.

    A run with a target publishes them there first and resumes if interrupted. A run without one writes only the files.
    """
    with (
        attempting(run, job, get_dataset_names(datasets))
        if run.target_dir
        else nullcontext()
    ), run.sharing():
        run.will_publish(datasets if run.target_dir else ())
        exports = {
            dataset.name: partial(export_dataset, run, transfer, dataset)
            for dataset in datasets
        }
        return transfer.summarize(TRANSFER_SUMMARY, run_in_parallel(run.spark, exports))


def reporting_csv_export(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, **options
) -> DataFrame:
    """Export the seventeen reporting datasets with a transfer summary of their row counts."""
    run = Run(spark, source_dir, **options)
    return export_datasets(
        run, "export", REPORTING_DATASETS, get_dated_transfer(run, export_dir)
    ).drop("folder")


def billing_export(
    spark: SparkSession, source_dir: str, export_dir: str | None = None, **options
) -> DataFrame:
    """Add the visit, intake and incident billing tables to the day's transfer, and return all exported charges."""
    run = Run(spark, source_dir, **options)
    transfer = get_dated_transfer(run, export_dir)
    export_datasets(run, "billing", BILLING_DATASETS, transfer)
    return union_charges(
        {
            name: transfer.read(transfer.receipt(name))
            for name in get_dataset_names(BILLING_DATASETS)
        }
    )
