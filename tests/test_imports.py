"""Tests for importing received transfers. All files, including the corrupt ones, are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kinledger.__main__ import main
from kinledger.plans.imports import TransferError, import_transfer, rejected_records
from kinledger.sources.store import SnapshotStore
from tests.comparison import index_by_key, rows_of
from tests.interruption import stopping_at
from tests.outputs import snapshot_file_stats

PARTIES = "incident_report_participant"
ACTIONS = "incident_report_actions"
HEADERS = {
    PARTIES: "party_id,incident_id,person_id,party_name,party_type,role,birth_date,age",
    ACTIONS: "action_id,incident_id,action_type,action_name,other_action",
    "transfer_summary": "table_name,row_count,exported_at,folder",
}
PARTY = '1,2,,"Moss, ""Ana""\nsecond line",1,Child,2020-02-29,4'
ACTION = "1,2,3,Called,"


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_flat_transfer(
    folder: Path, row_counts: dict[str, int], **records: list[str]
) -> str:
    """Write a transfer in the flat layout, with one CSV file per output, and return its path."""
    summary = [
        f"{table},{count},2025-01-01 00:00:00.000000-08:00,{table}/0001-a"
        for table, count in row_counts.items()
    ]
    for output, lines in (records | {"transfer_summary": summary}).items():
        write_file(folder / f"{output}.csv", HEADERS[output], *lines)
    return str(folder)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "target"))


def load(store: SnapshotStore, folder: str) -> dict:
    report_df = import_transfer(store.spark, folder, store.root)
    return index_by_key(report_df, "table_name", *report_df.columns[1:])


def test_casts_and_counts_multiline_records(store, tmp_path):
    folder = write_flat_transfer(
        tmp_path / "one",
        {PARTIES: 2, ACTIONS: 0},
        **{PARTIES: [PARTY, PARTY], ACTIONS: []},
    )
    assert load(store, folder) == {
        PARTIES: (2, 2, 0, "loaded", 2),
        ACTIONS: (0, 0, 0, "loaded", 0),
    }
    expected_row = (
        1,
        2,
        None,
        'Moss, "Ana"\nsecond line',
        1,
        "Child",
        date(2020, 2, 29),
        4,
    )
    assert rows_of(store.read(PARTIES)) == [expected_row, expected_row]
    assert rejected_records(store.spark, store.root).count() == 0


def test_loaded_table_uses_zstd_compression(store, tmp_path):
    load(
        store, write_flat_transfer(tmp_path / "one", {PARTIES: 1}, **{PARTIES: [PARTY]})
    )
    files = Path(store.data_folder(PARTIES)).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_quarantines_bad_records_and_preserves_existing_rows(store, tmp_path):
    load(
        store, write_flat_transfer(tmp_path / "one", {PARTIES: 1}, **{PARTIES: [PARTY]})
    )
    bad_records = [
        f"{PARTY},extra",
        "1,2",
        PARTY.replace("1,2", "x,2"),
        PARTY.replace("2020", "2021"),
        f"{PARTY}.5",
    ]
    bad_records += [f"{PARTY}4444444444", PARTY.replace("02-29", "2-9 at noon")]
    folder = write_flat_transfer(
        tmp_path / "two",
        {PARTIES: 9, ACTIONS: 1},
        **{PARTIES: [PARTY, *bad_records, PARTY], ACTIONS: [ACTION]},
    )
    assert load(store, folder) == {
        PARTIES: (9, 9, 7, "bad_records", 1),
        ACTIONS: (1, 1, 0, "loaded", 1),
    }
    quarantined = rows_of(rejected_records(store.spark, store.root))
    assert sorted(quarantined) == [
        (PARTIES, folder, f"{PARTIES}.csv", text) for text in sorted(bad_records)
    ]
    assert len(list(Path(store.data_folder(PARTIES)).iterdir())) == 1


def test_rejects_missing_tables_and_row_count_mismatches(store, tmp_path):
    folder = write_flat_transfer(
        tmp_path / "one", {PARTIES: 0, ACTIONS: 1}, **{ACTIONS: [ACTION, ACTION]}
    )
    assert load(store, folder) == {
        PARTIES: (0, 0, 0, "missing", 0),
        ACTIONS: (1, 2, 0, "count_mismatch", 0),
    }
    assert not store.current(ACTIONS)


def test_rejects_file_with_reordered_columns(store, tmp_path):
    folder = write_flat_transfer(tmp_path / "one", {ACTIONS: 2})
    write_file(
        tmp_path / "one" / ACTIONS / "0001-a" / "part-0.csv", HEADERS[ACTIONS], ACTION
    )
    swapped_header = HEADERS[ACTIONS].replace(
        "action_id,incident_id", "incident_id,action_id"
    )
    write_file(
        tmp_path / "one" / ACTIONS / "0001-a" / "part-1.csv", swapped_header, ACTION
    )
    assert load(store, folder)[ACTIONS][3] == "bad_records"
    assert index_by_key(
        rejected_records(store.spark, store.root), "file_name", "raw_text"
    ) == {"part-1.csv": swapped_header}


def test_import_is_idempotent_even_after_newer_transfer(store, tmp_path):
    def write_transfer(action_count: int) -> str:
        records = {ACTIONS: [ACTION] * action_count, PARTIES: ["?"]}
        return write_flat_transfer(
            tmp_path / str(action_count), {ACTIONS: action_count, PARTIES: 1}, **records
        )

    old_transfer = write_transfer(1)
    new_transfer = write_transfer(2)
    with stopping_at(ACTIONS):
        load(store, old_transfer)
    assert load(store, old_transfer)[ACTIONS] == (1, 1, 0, "loaded", 1)
    main(["import_transfer", new_transfer, store.root])
    stats_before = snapshot_file_stats(Path(store.root))
    assert load(store, old_transfer) == {
        ACTIONS: (1, 1, 0, "loaded", 2),
        PARTIES: (1, 1, 1, "bad_records", 0),
    }
    assert snapshot_file_stats(Path(store.root)) == stats_before
    assert rows_of(rejected_records(store.spark, store.root).select("transfer")) == [
        (old_transfer,),
        (new_transfer,),
    ]


@pytest.mark.parametrize(
    "entries",
    [None, [], [f"{ACTIONS},many,,"], [f"{ACTIONS},1,,"] * 2, ["../elsewhere,1,,"]],
)
def test_rejects_entire_transfer_with_missing_or_invalid_summary(
    store, tmp_path, entries
):
    write_file(tmp_path / "one" / f"{ACTIONS}.csv", HEADERS[ACTIONS], ACTION)
    if entries is not None:
        write_file(
            tmp_path / "one" / "transfer_summary.csv",
            HEADERS["transfer_summary"],
            *entries,
        )
    with pytest.raises(TransferError):
        load(store, str(tmp_path / "one"))
    assert not Path(store.root).exists()


def test_prevents_path_traversal_from_summary(store, tmp_path):
    write_file(tmp_path / "private" / "part-0.csv", HEADERS[ACTIONS], ACTION)
    write_file(
        tmp_path / "one" / "transfer_summary.csv",
        HEADERS["transfer_summary"],
        f"{ACTIONS},1,,../private",
    )
    assert load(store, str(tmp_path / "one"))[ACTIONS][3] == "missing"


def test_summary_without_folder_column_falls_back_to_table_directory(store, tmp_path):
    write_file(tmp_path / "one" / ACTIONS / "part-0.csv", HEADERS[ACTIONS], ACTION)
    summary = ("table_name,row_count,exported_at", f"{ACTIONS},1,")
    write_file(tmp_path / "one" / "transfer_summary" / "part-0.csv", *summary)
    assert load(store, str(tmp_path / "one")) == {ACTIONS: (1, 1, 0, "loaded", 1)}


def test_rejected_raw_text_is_not_truncated_in_large_file(store, tmp_path):
    bad_records = [f'x{i},2,3,"{"long " * 2000}\n{i}",' for i in range(500)]
    records = [record for bad_record in bad_records for record in (ACTION, bad_record)]
    assert load(
        store,
        write_flat_transfer(tmp_path / "one", {ACTIONS: 1000}, **{ACTIONS: records}),
    )[ACTIONS][1:3] == (1000, 500)
    assert sorted(
        rejected_records(store.spark, store.root).toArrow()["raw_text"].to_pylist()
    ) == sorted(bad_records)
