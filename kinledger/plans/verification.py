"""Verify the integrity of delivered files and re-export those that are damaged.

A row count cannot detect a changed digit or a file replaced by another of the same length. Each receipt therefore has a
row checksum computed at write time, which verification recomputes in a single pass without shuffling rows.
"""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from kinledger.plans.exports import (
    TRANSFER_DATASETS,
    TRANSFER_DIALECT,
    TRANSFER_SUMMARY,
)
from kinledger.plans.imports import TransferError
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import REFRESHED_AT, Dataset
from kinledger.sources.delimited import RAW_TEXT, Dialect, table_checksum
from kinledger.sources.delivery import Delivery, Receipt
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import SnapshotStore

log = logging.getLogger(__name__)

VERIFICATION_SCHEMA = "table_name string, expected_rows bigint, read_rows bigint, rejected_rows bigint, status string"


class VerificationResult(NamedTuple):
    table_name: str
    expected_rows: int
    read_rows: int = 0
    rejected_rows: int = 0
    status: str = "missing"

    @property
    def is_damaged(self) -> bool:
        return self.status not in ("intact", "counted")


def verify_delivery(
    spark: SparkSession, delivery_dir: str, summary: str = TRANSFER_SUMMARY
) -> DataFrame:
    """Verify every output listed in a summary against its receipt and return one row per output.

    `status` is the first of the following that applies:

        missing         the output has no files
        bad_records     a record or header does not match the schema
        count_mismatch  the record count differs; only the readable part of each file is counted
        counted         the count matches, but the receipt has no checksum to verify
        altered         the count matches, but the checksum does not
        intact          the rows match what was written, regardless of row order or number of files

    Verification is read-only and needs only the delivery folder, so recipients can run it too.
    """
    results = _verify_outputs(
        spark,
        delivery_dir,
        read_summary_receipts(Delivery(spark, delivery_dir, Dialect()), summary),
    )
    return literal_frame(spark, list(results.values()), VERIFICATION_SCHEMA)


def mend_transfer(spark: SparkSession, delivery_dir: str, target_dir: str) -> DataFrame:
    """Verify a dated transfer and re-export each damaged table from its original stored copy.

    No source is read and no dataset is rebuilt, so the original rows are restored even after later nightly runs.
    Undamaged outputs are left untouched. Returns the rows of `verify_delivery` with a `mended` flag; a table cannot be
    repaired if the target no longer holds its exact rows. A rerun after an interruption repairs the tables whose
    summary entries have not been updated yet.
    """
    transfer = Delivery(spark, delivery_dir, TRANSFER_DIALECT)
    store = SnapshotStore(spark, target_dir)
    receipts = read_summary_receipts(transfer, TRANSFER_SUMMARY)
    results = _verify_outputs(spark, delivery_dir, receipts)
    damaged = [
        ds
        for ds in TRANSFER_DATASETS
        if ds.name in results and results[ds.name].is_damaged
    ]
    tasks = {
        ds.name: partial(_reexport_dataset, store, transfer, ds, receipts[ds.name])
        for ds in damaged
    }
    repaired = {
        name: receipt
        for name, receipt in run_in_parallel(spark, tasks).items()
        if receipt
    }
    if repaired:
        transfer.summarize(TRANSFER_SUMMARY, repaired)
    report = [(*result, name in repaired) for name, result in results.items()]
    return literal_frame(spark, report, f"{VERIFICATION_SCHEMA}, mended boolean")


def read_summary_receipts(delivery: Delivery, summary: str) -> dict[str, Receipt]:
    """Return the receipts listed in a summary. Raise `TransferError` if the summary is missing."""
    if not (receipts := delivery.listed_by(summary)):
        raise TransferError(
            f"{delivery.folder} has no {summary}, so it is not complete"
        )
    return receipts


def _verify_outputs(
    spark: SparkSession, delivery_dir: str, receipts: Mapping[str, Receipt]
) -> dict[str, VerificationResult]:
    return run_in_parallel(
        spark,
        {
            name: partial(examine, spark, delivery_dir, name, receipts[name])
            for name in receipts
        },
    )


def examine(
    spark: SparkSession, delivery_dir: str, output: str, receipt: Receipt
) -> VerificationResult:
    """Verify an output's files against its receipt in a single pass. See `verify_delivery` for the statuses."""
    path = f"{delivery_dir.rstrip('/')}/{receipt.folder}"
    schema = StructType.fromDDL(receipt.columns)
    if not FileSystemClient(spark).names(f"{path}/[^._]*"):
        return VerificationResult(output, receipt.records)
    df = Dialect(receipt.separator).parse(spark, path, schema, ignoreCorruptFiles=True)
    row_count, rejected_count, checksum = df.agg(
        count("*"), count(RAW_TEXT), table_checksum(schema.names)
    ).first()
    checks = {
        "bad_records": rejected_count > 0,
        "count_mismatch": row_count != receipt.records,
        "counted": receipt.checksum is None,
        "altered": checksum != receipt.checksum,
    }
    return VerificationResult(
        output,
        receipt.records,
        row_count,
        rejected_count,
        next(filter(checks.get, checks), "intact"),
    )


def _reexport_dataset(
    store: SnapshotStore, transfer: Delivery, dataset: Dataset, receipt: Receipt
) -> Receipt | None:
    stored = next(
        (
            version
            for version in store.history(dataset.name)
            if version.copy == receipt.made_from
        ),
        None,
    )
    if stored and store.is_whole(dataset.name, stored):
        df = store.read(dataset.name, stored).drop(REFRESHED_AT)
        if new_receipt := transfer.write_again(
            dataset.name, receipt, df, dataset.sort_columns()
        ):
            return new_receipt
    log.warning(
        "%s of %s cannot be mended: %s no longer holds its rows",
        dataset.name,
        transfer.folder,
        store.root,
    )
    return None
