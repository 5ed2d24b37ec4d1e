"""Incremental export and import: send only the records that changed since a recipient's last delivery, and apply them.

    <changes>/<table>/          the changed records, each with the number of occurrences added or removed
    <changes>/manifest/         the expected row count and checksum of each table, before and after the changes
    <changes>/change_summary/   written last, as in any delivery

Supports both dated transfers and assessment extracts. A table is replaced only after its new rows match the checksum
of the sender's full export, so a missed or corrupt delivery can never leave a recipient silently out of sync.
"""

import logging
import re
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from kinledger.functions.temporal import timestamp_literal
from kinledger.operators.differences import CHANGE_COLUMN, diff_rows, apply_diff
from kinledger.plans.exports import TRANSFER_DIALECT
from kinledger.plans.imports import TransferError
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.verification import examine, read_summary_receipts
from kinledger.sources.delimited import Dialect, table_checksum
from kinledger.sources.delivery import Delivery, Receipt
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame
from kinledger.sources.scratch import Scratch
from kinledger.sources.store import SnapshotStore

log = logging.getLogger(__name__)

CHANGE_SUMMARY = "change_summary"
MANIFEST = "manifest"
MANIFEST_SCHEMA = """
    table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint,
    checksum_before string, checksum_after string, is_stamped boolean, extracted_at timestamp_ntz
"""
# All records of an extract share a new timestamp each night, so it is sent once in the manifest and not diffed.
_EXTRACTED_AT = "extracted_at"


class ManifestEntry(NamedTuple):
    """A manifest row. A null `rows_before` means a full load that overwrites the recipient's table."""

    table_name: str
    rows_before: int | None
    rows_added: int
    rows_removed: int
    rows_after: int
    checksum_before: str | None
    checksum_after: str
    is_stamped: bool
    extracted_at: datetime | None


class _ExportVersion(NamedTuple):
    delivery: Delivery
    receipt: Receipt

    @property
    def state(self) -> tuple[int, str | None]:
        return self.receipt.records, self.receipt.checksum

    @property
    def is_usable(self) -> bool:
        return self.receipt.checksum is not None and self.delivery.is_whole(
            self.receipt
        )

    def rows(self) -> DataFrame:
        return self.delivery.read(self.receipt)


def export_changes(
    spark: SparkSession, summary_dir: str, changes_dir: str, since: str | None = None
) -> DataFrame:
    """Export the diff between a delivery and an earlier one, and return the manifest with one row per table.

    A delivery is identified by its summary folder: `<date>/transfer_summary` or `assessments/row_counts_<date>`. An
    update is represented as a delete plus an insert. A table is exported in full if `since` is not given, or if in that
    delivery the table is absent, has missing files, or has different columns. Tables with equal checksums are not
    diffed, and a restart skips tables that were already exported.
    """
    outbox = Delivery(spark, changes_dir, TRANSFER_DIALECT)
    later = _load_export_versions(spark, summary_dir, outbox)
    earlier = _load_export_versions(spark, since, outbox) if since else {}
    results = run_in_parallel(
        spark,
        {
            name: partial(
                _export_table_changes, outbox, name, earlier.get(name), later[name]
            )
            for name in later
        },
    )
    receipts = {name: receipt for name, (receipt, _) in results.items()}
    manifest_df = literal_frame(
        spark, [entry for _, entry in results.values()], MANIFEST_SCHEMA
    )
    input_version = " ".join(receipt.folder for receipt in receipts.values())
    manifest_receipt = outbox.finished(MANIFEST, input_version) or outbox.write(
        MANIFEST, manifest_df, made_from=input_version
    )
    outbox.summarize(CHANGE_SUMMARY, receipts | {MANIFEST: manifest_receipt})
    return manifest_df


def apply_changes(spark: SparkSession, changes_dir: str, target_dir: str) -> DataFrame:
    """Apply a folder of changes to a recipient's tables, and return each table's status and stored row count.

    The `status` is the first of these that applies, and only the last modifies the table:

        repeated    this change set was already applied, regardless of any later ones
        current     the table already matches the expected result
        other_base  the table does not match the base version; request the changes since the delivery it holds
        damaged     the change files are corrupt, or applying them does not reproduce the sender's rows
        applied     the table now exactly matches the sender's export

    The tables may have been loaded by `import_transfer` or by earlier changes. A rejected table does not block others.
    """
    inbox = Delivery(spark, changes_dir, TRANSFER_DIALECT)
    store = SnapshotStore(spark, target_dir)
    receipts = read_summary_receipts(inbox, CHANGE_SUMMARY)

    def apply_entry(entry: ManifestEntry) -> tuple:
        table = entry.table_name
        status = _apply_table_changes(store, inbox, receipts[table], entry)
        if status in ("other_base", "damaged"):
            log.warning("%s of %s was refused: %s", table, inbox.folder, status)
        return table, status, store.read(table).count() if store.current(table) else 0

    results = run_in_parallel(
        spark,
        {
            entry.table_name: partial(apply_entry, entry)
            for entry in _read_manifest(inbox, receipts)
        },
    )
    return literal_frame(
        spark,
        list(results.values()),
        "table_name string, status string, stored_rows bigint",
    )


def _load_export_versions(
    spark: SparkSession, summary_dir: str, outbox: Delivery
) -> dict[str, _ExportVersion]:
    folder, _, summary_name = summary_dir.rstrip("/").rpartition("/")
    if FileSystemClient(spark).qualified(folder) == FileSystemClient(spark).qualified(
        outbox.folder
    ):
        raise ValueError(
            f"the changes need a folder of their own, or they would replace the tables in {folder}"
        )
    receipts = read_summary_receipts(Delivery(spark, folder, Dialect()), summary_name)
    return {
        name: _ExportVersion(
            Delivery(spark, folder, Dialect(receipt.separator)), receipt
        )
        for name, receipt in receipts.items()
    }


def _export_table_changes(
    outbox: Delivery, table: str, earlier: _ExportVersion | None, later: _ExportVersion
) -> tuple[Receipt, ManifestEntry]:
    if not later.is_usable:
        raise TransferError(
            f"{table} of {later.delivery.folder} has lost files or has no checksum"
        )
    if earlier and not (
        earlier.receipt.columns == later.receipt.columns and earlier.is_usable
    ):
        earlier = None
    input_version = " ".join(
        version.receipt.folder for version in (earlier, later) if version
    )
    if not (receipt := outbox.finished(table, input_version)):
        with Scratch(outbox.spark) as scratch:
            receipt = outbox.write(
                table,
                _diff_export_versions(earlier, later, scratch),
                made_from=input_version,
            )
    change_totals = (
        coalesce(F.sum(greatest(sign * col(CHANGE_COLUMN), lit(0))), lit(0))
        for sign in (1, -1)
    )
    rows_added, rows_removed = outbox.read(receipt).agg(*change_totals).first()
    (rows_before, checksum_before), (rows_after, checksum_after) = (
        earlier.state if earlier else (None, None)
    ), later.state
    has_extracted_at = _EXTRACTED_AT in later.rows().columns
    extracted_at = (
        later.rows().select(_EXTRACTED_AT).first()[0]
        if has_extracted_at and rows_after
        else None
    )
    return receipt, ManifestEntry(
        table,
        rows_before,
        rows_added,
        rows_removed,
        rows_after,
        checksum_before,
        checksum_after,
        has_extracted_at,
        extracted_at,
    )


def _diff_export_versions(
    earlier: _ExportVersion | None, later: _ExportVersion, scratch: Scratch
) -> DataFrame:
    after_df = later.rows().drop(_EXTRACTED_AT)
    if earlier and earlier.state != later.state:
        return diff_rows(earlier.rows().drop(_EXTRACTED_AT), after_df, scratch)
    full_load_df = after_df.withColumn(CHANGE_COLUMN, lit(1).cast("long"))
    return full_load_df.filter("false") if earlier else full_load_df


def _read_manifest(
    inbox: Delivery, receipts: dict[str, Receipt]
) -> list[ManifestEntry]:
    """Validate and read the manifest. Received names are used in paths, so they are checked for path traversal."""
    if not all(
        re.fullmatch(r"([a-z]\w*) \1/[\w-]+", f"{name} {receipt.folder}")
        for name, receipt in receipts.items()
    ):
        raise TransferError(
            f"{inbox.folder} names a table or a folder that is not its own"
        )
    if (
        MANIFEST not in receipts
        or examine(inbox.spark, inbox.folder, MANIFEST, receipts[MANIFEST]).is_damaged
    ):
        raise TransferError(f"the {MANIFEST} of {inbox.folder} is lost or damaged")
    return [
        ManifestEntry(*row)
        for row in inbox.read(receipts[MANIFEST]).take(len(receipts))
    ]


def _apply_table_changes(
    store: SnapshotStore, inbox: Delivery, receipt: Receipt, entry: ManifestEntry
) -> str:
    table = entry.table_name
    is_full_load = entry.rows_before is None
    expected_state = (entry.rows_after, entry.checksum_after)
    if any(version.run_id == receipt.folder for version in store.history(table)):
        return "repeated"
    current_state = (
        _compute_count_and_checksum(store.read(table))
        if store.current(table) and not is_full_load
        else None
    )
    if current_state == expected_state:
        return "current"
    if not is_full_load and current_state != (entry.rows_before, entry.checksum_before):
        return "other_base"
    if examine(store.spark, inbox.folder, table, receipt).is_damaged:
        return "damaged"
    with Scratch(store.spark) as scratch:
        changes_df = inbox.read(receipt)
        updated_df = (
            changes_df.drop(CHANGE_COLUMN)
            if is_full_load
            else apply_diff(store.read(table).drop(_EXTRACTED_AT), changes_df, scratch)
        )
        if entry.is_stamped:
            extracted_at = (
                timestamp_literal(entry.extracted_at)
                if entry.rows_after
                else lit(None).cast("timestamp_ntz")
            )
            updated_df = updated_df.withColumn(_EXTRACTED_AT, extracted_at)
        draft = store.draft(table, updated_df, receipt.folder)
    if _compute_count_and_checksum(draft.rows()) != expected_state:
        draft.discard()
        return "damaged"
    draft.publish()
    return "applied"


def _compute_count_and_checksum(df: DataFrame) -> tuple[int, str]:
    return tuple(df.agg(count("*"), table_checksum(df.columns)).first())
