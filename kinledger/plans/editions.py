"""Retention for exported files: identify the export versions that recipients no longer need.

Replacing an output adds a version, so a folder that is written nightly grows by a full copy each time. As with stored
tables, the library only lists expired folders and does not delete them. No later summary references an expired version.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from kinledger.plans.retention import EXPIRED_STATES
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery, Receipt
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame

EXPORT_VERSION_SCHEMA = """
    table_name string, edition int, path string, state string, expired boolean, row_count bigint, bytes bigint
"""
# A version's folder name starts with the receipt number that its writer intended to commit.
_EXPORT_VERSION_PATTERN = re.compile(r"([0-9]{4,})-[0-9a-f]{12}")


def stored_editions(spark: SparkSession, delivery_dir: str, keep: int = 1) -> DataFrame:
    """List every export version in a dated transfer folder or the extracts folder, with its size and `expired` flag.

    Its `state` is the first of these that applies:

        delivered    one of the `keep` most recently written summaries, or referenced by one
        current      the latest version of its output, which a restarted job may reuse
        superseded   committed but since replaced, so it has expired
        in_progress  may still be being written
        abandoned    another version committed its receipt number, so it has expired

    `row_count` comes from the version's receipt, if any. Receipts and other files in the folder are never listed.
    """
    if keep < 1:
        raise ValueError("keep at least the latest delivery")
    delivery = Delivery(spark, delivery_dir, Dialect())
    fs = FileSystemClient(spark)
    # List folders, then count receipts, then read summaries, so that concurrent writes are not marked as expired.
    folders = {
        output: fs.names(f"{delivery.folder}/{output}/*")
        for output in fs.names(f"{delivery.folder}/*")
    }
    latest_numbers = {output: delivery.editions(output) for output in folders}
    retained_versions = _get_retained_versions(delivery, keep)
    version_rows = []
    for output, names in folders.items():
        for name_match in filter(None, map(_EXPORT_VERSION_PATTERN.fullmatch, names)):
            number = int(name_match[1])
            path = f"{delivery.folder}/{output}/{name_match[0]}"
            state, row_count = "in_progress", None
            if number <= latest_numbers[output]:
                state = "abandoned"
                receipt = delivery.receipt(output, number)
                if delivery.path(receipt) == path:
                    fallback_state = (
                        "current" if number == latest_numbers[output] else "superseded"
                    )
                    state = (
                        "delivered"
                        if (output, number) in retained_versions
                        else fallback_state
                    )
                    row_count = receipt.records
            size_bytes = None if state == "in_progress" else fs.size(path)
            version_rows.append(
                (
                    output,
                    number,
                    path,
                    state,
                    state in EXPIRED_STATES,
                    row_count,
                    size_bytes,
                )
            )
    return literal_frame(spark, version_rows, EXPORT_VERSION_SCHEMA)


def expired_editions(
    spark: SparkSession, delivery_dir: str, keep: int = 1
) -> DataFrame:
    """List the export folders that can be deleted while leaving the `keep` most recent deliveries intact."""
    return stored_editions(spark, delivery_dir, keep).filter("expired").drop("expired")


def _get_retained_versions(delivery: Delivery, keep: int) -> set[tuple[str, int]]:
    """Return (output, version number) for the `keep` most recently written summaries and everything they reference."""
    summaries: list[tuple[str, Receipt]] = []
    for output in FileSystemClient(delivery.spark).names(f"{delivery.folder}/*"):
        if (latest := delivery.receipt(output)) and latest.lists:
            summaries += [
                (output, delivery.receipt(output, number))
                for number in range(latest.number, 0, -1)[:keep]
            ]
    recent = sorted(summaries, key=lambda summary: summary[1].written_at)[-keep:]
    return {
        version
        for output, receipt in recent
        for version in ((output, receipt.number), *receipt.lists.items())
    }
