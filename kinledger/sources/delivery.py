"""Deliver versioned delimited outputs to an external recipient without modifying existing files.

    <folder>/<output>/<number>-<unique name>/   one version (edition): immutable part files that are never moved
    <folder>/<output>/_receipts/<number>.json   commit marker for that version; the highest number is current

Object stores rename a directory by copying it, and overwriting one exposes partial data to readers. An output is
therefore replaced by writing its next version and then committing a small receipt. A summary is also an output. It is
written last and references the version of every output it covers, so its readers see a consistent delivery even while
the next one is being written.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinledger.sources.delimited import Dialect
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame

SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, exported_at timestamp_ntz, folder string"
)


@dataclass(frozen=True)
class Receipt:
    """Commit metadata for one complete version of an output, stored in `folder` relative to the delivery directory.

    `made_from` fingerprints the contents, so a restarted job can skip completed outputs. For a summary, `lists` maps
    each output it covers to a receipt number. `size`, in bytes, cheaply detects missing or truncated files, and the row
    `checksum` detects any other change when the data is read.
    """

    number: int
    folder: str
    records: int
    columns: str
    written_at: str
    made_from: str | None
    lists: dict[str, int]
    separator: str = ","
    size: int | None = None
    checksum: str | None = None


class Delivery:
    """Manages the versioned outputs in one directory.

    Each output supports one writer at a time. On a conflict, the later commit fails and leaves the output unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, dialect: Dialect):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.dialect = dialect
        self._files = FileSystemClient(spark)

    def _receipt_path(self, output: str, version: int) -> str:
        return f"{self.folder}/{output}/_receipts/{version:04d}.json"

    def editions(self, output: str) -> int:
        """Return the number of committed versions of the output."""
        return self._files.last_number(partial(self._receipt_path, output))

    def receipt(self, output: str, version: int | None = None) -> Receipt | None:
        """Return the receipt for the given version, defaulting to the current one."""
        version = version or self.editions(output)
        return (
            Receipt(
                **json.loads(self._files.read_text(self._receipt_path(output, version)))
            )
            if version
            else None
        )

    def listed_by(self, summary: str) -> dict[str, Receipt]:
        """Return the receipts referenced by the current summary. Nothing counts as delivered until a summary exists."""
        receipt = self.receipt(summary)
        return (
            {
                output: self.receipt(output, version)
                for output, version in receipt.lists.items()
            }
            if receipt
            else {}
        )

    def path(self, receipt: Receipt) -> str:
        return f"{self.folder}/{receipt.folder}"

    def is_whole(self, receipt: Receipt) -> bool:
        """Check that a version's size in bytes still matches its receipt, without opening any files."""
        return self._files.has_size(self.path(receipt), receipt.size)

    def finished(self, output: str, made_from: str | None) -> Receipt | None:
        """Return the current receipt if it matches the `made_from` fingerprint and no files are missing."""
        receipt = self.receipt(output)
        return (
            receipt
            if made_from
            and receipt
            and receipt.made_from == made_from
            and self.is_whole(receipt)
            else None
        )

    def read(self, receipt: Receipt) -> DataFrame:
        """Read a version using the schema recorded in its receipt."""
        return self.dialect.read(
            self.spark, self.path(receipt), StructType.fromDDL(receipt.columns)
        )

    def write(
        self,
        output: str,
        df: DataFrame,
        order_by: Sequence = (),
        made_from: str | None = None,
    ) -> Receipt:
        """Write and commit the next version of an output."""
        return self._publish(output, self._draft(output, df, order_by, made_from, {}))

    def write_again(
        self, output: str, receipt: Receipt, df: DataFrame, order_by: Sequence = ()
    ) -> Receipt | None:
        """Replace a corrupt version, committing only if the record count and any recorded checksum match `receipt`."""
        draft = self._draft(output, df, order_by, receipt.made_from, {})
        matches_receipt = draft.records == receipt.records and receipt.checksum in (
            None,
            draft.checksum,
        )
        return self._publish(output, draft) if matches_receipt else None

    def summarize(self, summary: str, receipts: Mapping[str, Receipt]) -> DataFrame:
        """Complete the delivery by upserting `receipts` into the summary, and return their summary rows.

        Existing entries for other outputs are preserved, so several jobs can share one summary.
        """
        existing = self.listed_by(summary)
        if (merged := existing | dict(receipts)) != existing:
            versions = {output: receipt.number for output, receipt in merged.items()}
            self._publish(
                summary,
                self._draft(summary, self._summary_rows(merged), (), None, versions),
            )
        return self._summary_rows(receipts)

    def _summary_rows(self, receipts: Mapping[str, Receipt]) -> DataFrame:
        rows = [
            (name, r.records, datetime.fromisoformat(r.written_at), r.folder)
            for name, r in receipts.items()
        ]
        return literal_frame(self.spark, rows, SUMMARY_SCHEMA)

    def _draft(
        self,
        output: str,
        df: DataFrame,
        order_by: Sequence,
        made_from: str | None,
        manifest: dict,
    ) -> Receipt:
        version = self.editions(output) + 1
        folder = f"{output}/{version:04d}-{uuid4().hex[:12]}"
        row_count, checksum = self.dialect.write(
            df, f"{self.folder}/{folder}", order_by
        )
        ddl = df.schema.toNullable().toDDL()
        size = self._files.size(f"{self.folder}/{folder}")
        now = datetime.now(UTC).replace(tzinfo=None).isoformat()
        return Receipt(
            version,
            folder,
            row_count,
            ddl,
            now,
            made_from,
            manifest,
            self.dialect.separator,
            size,
            checksum,
        )

    def _publish(self, output: str, receipt: Receipt) -> Receipt:
        self._files.create_text(
            self._receipt_path(output, receipt.number), json.dumps(asdict(receipt))
        )
        return receipt
