"""Import a transfer on the recipient's side: reconcile its files with the summary and load them into typed tables.

<target>/<table>/                         the accepted rows, published like any dataset
<target>/quarantine/<table>/              the rejected records of every delivery
<target>/_imports/<table>/<digest>.json   the validation result per file fingerprint, which makes loads idempotent
"""

import json
import logging
import re
from dataclasses import asdict, astuple, dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from kinledger.operators.summaries import union_all
from kinledger.plans.exports import (
    TRANSFER_DATASETS,
    TRANSFER_DIALECT,
    TRANSFER_SUMMARY,
)
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import Dataset, Run
from kinledger.sources.delimited import FILE_NAME, RAW_TEXT
from kinledger.sources.delivery import SUMMARY_SCHEMA, Delivery
from kinledger.sources.files import FileSystemClient, fingerprint_path
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import PARTITION, SnapshotStore
from kinledger.sources.tables import Sources

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    table_name string, expected_rows bigint, read_rows bigint, rejected_rows bigint, status string, stored_rows bigint
"""
QUARANTINE_SCHEMA = (
    "table_name string, transfer string, file_name string, raw_text string"
)
_DATASETS = {dataset.name: dataset for dataset in TRANSFER_DATASETS}


class TransferError(ValueError):
    """Raised when a folder is not a complete transfer because its summary is missing or invalid."""


@dataclass(frozen=True)
class Verdict:
    """The validation result for one table: the row count in the summary versus the contents of its files."""

    expected_rows: int
    read_rows: int = 0
    rejected_rows: int = 0
    status: str = "missing"

    @classmethod
    def of(cls, expected_rows: int, read_rows: int, rejected_rows: int) -> "Verdict":
        status = (
            "bad_records"
            if rejected_rows
            else "count_mismatch" if read_rows != expected_rows else "loaded"
        )
        return cls(expected_rows, read_rows, rejected_rows, status)


def import_transfer(
    spark: SparkSession, transfer_dir: str, target_dir: str
) -> DataFrame:
    """Load a dated transfer folder into a target using only its files, and return one row per table in its summary.

    The `status` is the first that applies of 'missing', 'bad_records', 'count_mismatch' and 'loaded'. Only a loaded
    table replaces the stored one, with its dataset's schema and timestamps converted back to UTC. A rejected table
    keeps its existing rows and does not block others. Files that were already validated are not read again, so
    replaying an old delivery is a no-op, even after a newer one.
    """
    run = Run(spark, Sources.empty(spark), target_dir)
    run.require_target()
    transfer = Delivery(spark, transfer_dir, TRANSFER_DIALECT)
    loads = {
        entry.table_name: partial(_build_report_row, run, transfer, entry)
        for entry in _read_transfer_summary(transfer)
    }
    return literal_frame(
        spark, list(run_in_parallel(spark, loads).values()), REPORT_SCHEMA
    )


def rejected_records(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return every record rejected by an import into the target, with its table, transfer, file and raw text."""
    store = SnapshotStore(spark, target_dir)
    quarantine_dfs = (
        store.read(_quarantine_table_name(name))
        for name in _DATASETS
        if store.current(_quarantine_table_name(name))
    )
    return union_all([literal_frame(spark, [], QUARANTINE_SCHEMA), *quarantine_dfs])


def _quarantine_table_name(table: str) -> str:
    return f"quarantine/{table}"


def _located(transfer: Delivery, output: str, version_folder: str | None) -> str | None:
    """Resolve an output's path: the given version folder, else its own folder or a single file (flattened layouts)."""
    fs = FileSystemClient(transfer.spark)
    is_output_subfolder = version_folder and re.fullmatch(
        rf"{re.escape(output)}/[\w-]+", version_folder
    )
    for folder in (version_folder, output) if is_output_subfolder else (output,):
        if fs.names(f"{transfer.folder}/{folder}/[^._]*.csv*"):
            return f"{transfer.folder}/{folder}"
    single_file_path = f"{transfer.folder}/{output}.csv"
    return single_file_path if fs.exists(single_file_path) else None


def _read_transfer_summary(transfer: Delivery) -> list[Row]:
    receipt = transfer.receipt(TRANSFER_SUMMARY)
    if not (path := _located(transfer, TRANSFER_SUMMARY, receipt and receipt.folder)):
        raise TransferError(
            f"{transfer.folder} has no {TRANSFER_SUMMARY}, so it is not complete"
        )
    full_schema = StructType.fromDDL(SUMMARY_SCHEMA)
    # The summary of a flattened transfer may omit the last column, `folder`, which it does not need.
    for schema in (full_schema, full_schema[:-1]):
        entries = transfer.dialect.parse(transfer.spark, path, schema).take(
            len(_DATASETS) + 1
        )
        valid_tables = {
            entry.table_name
            for entry in entries
            if entry[RAW_TEXT] is None and entry.row_count is not None
        }
        if entries and len(valid_tables & _DATASETS.keys()) == len(entries):
            return entries
    raise TransferError(
        f"{path} is empty or damaged, or lists a table twice or one that is never transferred"
    )


def _build_report_row(run: Run, transfer: Delivery, entry: Row) -> tuple:
    table = entry.table_name
    fs = FileSystemClient(run.spark)
    result = Verdict(entry.row_count)
    if path := _located(transfer, table, entry.asDict().get("folder")):
        digest = sha256(
            f"{fingerprint_path(run.spark, path)}/{entry.row_count}".encode()
        ).hexdigest()
        result_path = f"{run.store.root}/_imports/{table}/{digest}.json"
        if fs.exists(result_path):
            result = Verdict(**json.loads(fs.read_text(result_path)))
        else:
            result = _load(
                run, _DATASETS[table], transfer, path, entry.row_count, digest
            )
            fs.create_text(result_path, json.dumps(asdict(result)))
    if result.status != "loaded":
        log.warning("%s of %s was refused: %s", table, transfer.folder, result)
    return (
        table,
        *astuple(result),
        run.store.read(table).count() if run.store.current(table) else 0,
    )


def _load(
    run: Run,
    dataset: Dataset,
    transfer: Delivery,
    path: str,
    expected_rows: int,
    digest: str,
) -> Verdict:
    """Parse the files once, directly into a draft of the table, and publish the draft only if it passes validation."""
    parsed_df = transfer.dialect.parse(run.spark, path, dataset(run).schema)
    draft = run.store.draft(dataset.name, parsed_df, digest)
    result = Verdict.of(
        expected_rows, *draft.rows().agg(count("*"), count(RAW_TEXT)).first()
    )
    if result.rejected_rows:
        quarantine_columns = (
            lit(dataset.name),
            lit(transfer.folder),
            FILE_NAME,
            RAW_TEXT,
            lit(digest),
        )
        rejected_df = (
            draft.rows().filter(col(RAW_TEXT).isNotNull()).select(*quarantine_columns)
        )
        quarantine_df = rejected_df.toDF(
            *StructType.fromDDL(QUARANTINE_SCHEMA).names, PARTITION
        )
        run.store.publish_partitions(
            _quarantine_table_name(dataset.name),
            quarantine_df,
            digest,
            replacing=[digest],
        )
    current_version = run.store.current(dataset.name)
    if result.status == "loaded" and not (
        current_version and current_version.run_id == digest
    ):
        draft.without(RAW_TEXT, FILE_NAME).publish()
    else:
        draft.discard()
    return result
