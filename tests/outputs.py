"""Helpers that read delivered outputs as a downstream consumer would, using only the standard library."""

import csv
import json
from pathlib import Path


def read_records(directory: Path, delimiter: str = ",") -> list[dict]:
    records = []
    for part_path in sorted(directory.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file, delimiter=delimiter)
    return records


def get_current_version_dir(delivery_dir: Path, output: str) -> Path:
    return (
        delivery_dir
        / json.loads(
            max((delivery_dir / output / "_receipts").glob("[0-9]*.json")).read_text()
        )["folder"]
    )


def read_delivered_outputs(
    delivery_dir: Path, summary: str = "transfer_summary", delimiter: str = ","
) -> dict[str, list[dict]]:
    """Return the records of each output listed in the summary, asserting that the row counts match it."""
    entries = read_records(get_current_version_dir(delivery_dir, summary), delimiter)
    outputs = {
        entry["table_name"]: read_records(delivery_dir / entry["folder"], delimiter)
        for entry in entries
    }
    assert [len(records) for records in outputs.values()] == [
        int(entry["row_count"]) for entry in entries
    ]
    return outputs


def snapshot_file_stats(directory: Path) -> dict[Path, tuple]:
    """Map each file path to its inode and mtime, to detect moved, replaced or rewritten files."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }
