"""Retention policy that identifies expired copies, so nightly refreshes do not grow a store indefinitely.

This library never deletes the output of an earlier run. It lists the expired folders and leaves deletion to the storage
system's tools, which have their own permissions and audit trail. An expired copy never becomes current again, so the
list is safe to process at any later time, in any order and any number of times.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinledger.plans.attempts import Attempt, AttemptLog
from kinledger.plans.nightly import STORED_LAYERS
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import MissingTargetError
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import literal_frame
from kinledger.sources.store import SnapshotStore

COPY_SCHEMA = "layer string, dataset string, path string, state string, expired boolean, row_count bigint, bytes bigint"
EXPIRED_STATES = ("superseded", "abandoned")
# A copy's name starts with the version number it was written for.
_COPY_NAME_PATTERN = re.compile(r"([0-9]{10})-[0-9a-f]{32}")


def stored_copies(spark: SparkSession, target_dir: str, keep: int = 1) -> DataFrame:
    """List every copy of a replica, snapshot or dataset in the target, with its size and an `expired` flag.

    `state` is the first of the following that applies:

        published    currently served to readers
        kept         among the `keep` most recently published copies
        in_use       written by a running or resumable refresh, or used as its base version
        superseded   previously published, now expired
        in_progress  possibly still being written as the next version
        abandoned    expired because another copy was published under its version number

    Exports, live tables and other contents of the target are never listed, even if stored alongside the copies.
    """
    if not target_dir:
        raise MissingTargetError("name the target whose copies are to be listed")
    if keep < 1:
        raise ValueError("keep at least the published copy")
    store = SnapshotStore(spark, target_dir)
    fs = FileSystemClient(spark)

    def describe_copies(layer: str, table: str) -> list[tuple]:
        copies = []
        for name, state in _classify_copies(store, table, keep):
            path = f"{store.data_folder(table)}/{name}"
            sizes = (
                (None, None)
                if state == "in_progress"
                else (_count_rows_from_footers(spark, path), fs.size(path))
            )
            copies.append(
                (
                    layer,
                    table.removeprefix(f"{layer}/"),
                    path,
                    state,
                    state in EXPIRED_STATES,
                    *sizes,
                )
            )
        return copies

    tasks = {
        table: partial(describe_copies, layer, table)
        for layer, tables in STORED_LAYERS.items()
        for table in tables
    }
    return literal_frame(
        spark,
        [row for rows in run_in_parallel(spark, tasks).values() for row in rows],
        COPY_SCHEMA,
    )


def expired_copies(spark: SparkSession, target_dir: str, keep: int = 1) -> DataFrame:
    """List the folders that are safe to delete, retaining each dataset's `keep` most recently published copies."""
    return stored_copies(spark, target_dir, keep).filter("expired").drop("expired")


def _classify_copies(
    store: SnapshotStore, table: str, keep: int
) -> Iterator[tuple[str, str]]:
    """Yield the name and state of each copy of a table.

    Folders are listed first, then versions, then attempts, so a refresh that starts meanwhile keeps its copies.
    """
    unclassified = set(
        FileSystemClient(store.spark).names(f"{store.data_folder(table)}/*")
    )
    latest_number = 0
    attempts = []
    published_count = 0
    for version in store.history(table):
        if not unclassified:
            return
        if not latest_number:
            latest_number = version.number
            attempts = AttemptLog(store).all_unfinished()
        published_count += bool(version.copies())
        for name in sorted(version.copies() & unclassified):
            if published_count <= keep:
                yield name, "published" if version.number == latest_number else "kept"
            else:
                yield name, (
                    "in_use"
                    if _is_in_use(attempts, table, version.number, version.run_id)
                    else "superseded"
                )
        unclassified -= version.copies()
    for match in filter(None, map(_COPY_NAME_PATTERN.fullmatch, sorted(unclassified))):
        yield match[0], "in_progress" if int(match[1]) > latest_number else "abandoned"


def _is_in_use(
    unfinished_attempts: list[Attempt], table: str, version_number: int, run_id: str
) -> bool:
    return any(
        attempt.run_id == run_id or attempt.base.get(table) == version_number
        for attempt in unfinished_attempts
    )


def _count_rows_from_footers(spark: SparkSession, path: str) -> int:
    """Count rows using only Parquet footers. For a partially written or deleted copy, only complete files count."""
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    return spark.read.load(path, "parquet", "unused int", **options).count()
