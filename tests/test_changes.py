"""Tests for exporting and applying incremental changes. All rows and file corruption are synthetic."""

import json
import random
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.assessments.extracts import get_extract_delivery
from kinledger.operators.differences import diff_rows, apply_diff
from kinledger.plans.changes import CHANGE_SUMMARY, apply_changes, export_changes
from kinledger.plans.exports import TRANSFER_DIALECT
from kinledger.plans.imports import TransferError
from kinledger.sources.delivery import Delivery
from kinledger.sources.literals import literal_frame
from kinledger.sources.scratch import Scratch
from kinledger.sources.store import SnapshotStore
from tests.comparison import index_by_key, rows_of
from tests.interruption import stopping_at
from tests.outputs import (
    get_current_version_dir,
    snapshot_file_stats,
    read_delivered_outputs,
)
from tests.sample_data import EdgeCaseTableGenerator, write_sources
from tests.traffic import shuffling

SCHEMA = "n int, a string, b string"
ONE = (1, "x", None)
TWO = (2, "", 'a,"b"\nc')
THREE = (None, None, None)


class Exchange:
    """Test harness holding a sender's daily deliveries and a recipient's snapshot store."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.store = SnapshotStore(spark, str(folder / "recipient"))

    def deliver(self, day: int, schema: str = SCHEMA, **tables: list[tuple]) -> None:
        delivery = Delivery(self.spark, str(self.folder / str(day)), TRANSFER_DIALECT)
        dfs = {
            name: literal_frame(self.spark, rows, schema)
            for name, rows in tables.items()
        }
        delivery.summarize(
            "summary", {name: delivery.write(name, df) for name, df in dfs.items()}
        )

    def changes(self, day: int, since: int | None = None) -> Path:
        folder = self.folder / f"{since}-{day}"
        new_summary, base_summary = (
            d and str(self.folder / str(d) / "summary") for d in (day, since)
        )
        export_changes(self.spark, new_summary, str(folder), base_summary)
        return folder

    def apply(self, changes_dir: Path) -> dict[str, str]:
        return index_by_key(
            apply_changes(self.spark, str(changes_dir), self.store.root),
            "table_name",
            "status",
        )

    def held(self, table: str) -> Counter:
        return Counter(rows_of(self.store.read(table)))


@pytest.fixture
def exchange(spark, tmp_path) -> Exchange:
    return Exchange(spark, tmp_path)


@pytest.mark.parametrize("session", ["spark", "large_table_spark"])
@pytest.mark.parametrize("sizes", [(300, 240), (0, 30), (30, 0), (0, 0)])
def test_diff_matches_counter_subtraction_and_round_trips(request, session, sizes):
    spark = request.getfixturevalue(session)
    rng = random.Random(sum(sizes))
    texts = [None, "", "x", "y" * 5000]
    old_rows, new_rows = (
        [(rng.choice([None, *range(8)]), *rng.choices(texts, k=2)) for _ in range(size)]
        + [ONE] * (size // 2)
        for size in sizes
    )
    expected = Counter(new_rows)
    expected.subtract(old_rows)
    old_df, new_df = (
        literal_frame(spark, rows, SCHEMA) for rows in (old_rows, new_rows)
    )
    with Scratch(spark) as scratch:
        diff_df = diff_rows(old_df, new_df, scratch)
        assert Counter(rows_of(diff_df)) == Counter(
            (*row, delta) for row, delta in expected.items() if delta
        )
        assert Counter(rows_of(apply_diff(old_df, diff_df, scratch))) == Counter(
            new_rows
        )


def test_diff_treats_nan_and_signed_zero_as_unchanged(spark):
    old_df, new_df = (
        literal_frame(spark, [(float("nan"),), (zero,)], "share double")
        for zero in (0.0, -0.0)
    )
    with Scratch(spark) as scratch:
        assert diff_rows(old_df, new_df, scratch).isEmpty()


def test_broadcast_join_filters_unchanged_rows_only_within_threshold(
    spark, large_table_spark
):
    def get_physical_plans(session) -> list[str]:
        with Scratch(session) as scratch:
            diff_df = diff_rows(session.range(1000), session.range(1, 1001), scratch)
            dfs = (diff_df, apply_diff(session.range(1000), diff_df, scratch))
            return [df._jdf.queryExecution().executedPlan().toString() for df in dfs]

    diff_plan, apply_plan = get_physical_plans(spark)
    assert diff_plan.rindex("Exchange hashpartitioning") < diff_plan.index(
        "BroadcastHashJoin"
    )
    assert (
        apply_plan.index("LeftAnti") < apply_plan.index("Exchange hashpartitioning")
        and "SortMergeJoin" not in apply_plan
    )
    assert not any(
        "Broadcast" in plan for plan in get_physical_plans(large_table_spark)
    )


def test_unchanged_rows_skip_shuffle_when_changes_exceed_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.kinledger.broadcastIds", "400")
    text_expr = "concat_ws('', transform(sequence(1, 8), n -> sha2(id || '/' || n, 512))) AS text"
    old_df, new_df = (
        session.range(start, start + 5000).selectExpr("id", text_expr)
        for start in (0, 100)
    )
    with Scratch(session) as scratch:
        with shuffling(session) as diff_shuffle:
            diff_df = scratch.stage(diff_rows(old_df, new_df, scratch))
        with shuffling(session) as apply_shuffle:
            restored_rows = rows_of(apply_diff(old_df, diff_df, scratch))
        assert diff_df.count() == 200 and restored_rows == rows_of(new_df)
    assert diff_shuffle.size < 5000 * 1024 / 5 and apply_shuffle.rows < 5000 / 5


def test_apply_diff_handles_saturated_filter_and_insert_and_delete_of_same_row(spark):
    session = spark.newSession()
    session.conf.set("spark.kinledger.broadcastIds", "4")
    old_df = session.range(300)
    new_df = session.range(100, 400)
    diff_df = literal_frame(
        session,
        [(0, -5), (0, 2), (1, -1), (1, 3), (7, 2), (8, -1)],
        "id bigint, _change bigint",
    )
    with Scratch(session) as scratch:
        assert rows_of(
            apply_diff(old_df, diff_rows(old_df, new_df, scratch), scratch)
        ) == rows_of(new_df)
        assert Counter(rows_of(apply_diff(session.range(3), diff_df, scratch))) == {
            (1,): 3,
            (2,): 1,
            (7,): 2,
        }


def test_exports_only_changed_records_and_reconstructs_full_tables(exchange):
    exchange.deliver(1, visits=[ONE, ONE, ONE, TWO], providers=[TWO], gone=[ONE])
    exchange.deliver(2, visits=[THREE, TWO, ONE], providers=[TWO], gone=[])
    assert set(exchange.apply(exchange.changes(1)).values()) == {"applied"}
    changes_dir = exchange.changes(2, since=1)
    outputs = read_delivered_outputs(changes_dir, CHANGE_SUMMARY)
    assert {record["n"]: record["_change"] for record in outputs["visits"]} == {
        "1": "-2",
        "": "1",
    }
    counts = {
        row["table_name"]: [row[name] for name in row if name.startswith("rows_")]
        for row in outputs["manifest"]
    }
    assert counts == {
        "visits": list("4123"),
        "providers": list("1001"),
        "gone": list("1010"),
    }
    assert exchange.apply(changes_dir) == {
        "visits": "applied",
        "providers": "current",
        "gone": "applied",
    }
    assert exchange.held("visits") == Counter([ONE, TWO, THREE]) and not exchange.held(
        "gone"
    )


def test_out_of_order_and_duplicate_deliveries_are_skipped(exchange):
    for day, rows in enumerate(([ONE], [TWO], [THREE], [ONE]), 1):
        exchange.deliver(day, visits=rows)
    full_load, second, third, fourth = (
        exchange.changes(day, day - 1 or None) for day in (1, 2, 3, 4)
    )
    arrivals = [
        (second, "other_base"),
        (full_load, "applied"),
        (third, "other_base"),
        (second, "applied"),
    ]
    arrivals += [
        (full_load, "repeated"),
        (third, "applied"),
        (fourth, "applied"),
        (second, "repeated"),
    ]
    assert [exchange.apply(changes_dir)["visits"] for changes_dir, _ in arrivals] == [
        status for _, status in arrivals
    ]
    assert (
        exchange.held("visits") == Counter([ONE])
        and exchange.store.current("visits").number == 4
    )


def test_falls_back_to_full_export_for_new_table_schema_change_or_missing_base_files(
    exchange,
):
    exchange.deliver(1, lost=[ONE, TWO], reshaped=[ONE])
    exchange.apply(exchange.changes(1))
    exchange.deliver(2, lost=[TWO], new=[ONE])
    exchange.deliver(2, "n int", reshaped=[(1,)])
    shutil.rmtree(get_current_version_dir(exchange.folder / "1", "lost"))
    changes_dir = exchange.changes(2, since=1)
    assert {
        row["rows_before"]
        for row in read_delivered_outputs(changes_dir, CHANGE_SUMMARY)["manifest"]
    } == {""}
    assert set(exchange.apply(changes_dir).values()) == {"applied"}
    assert [list(exchange.held(table)) for table in ("lost", "new", "reshaped")] == [
        [TWO],
        [ONE],
        [(1,)],
    ]
    with pytest.raises(Exception, match="lost files"):
        exchange.changes(1, since=2)
    with pytest.raises(ValueError, match="folder of their own"):
        export_changes(
            exchange.spark,
            str(exchange.folder / "2" / "summary"),
            f"file:{exchange.folder}/2/",
        )


def test_corruption_on_either_side_leaves_table_unchanged(exchange):
    tables = ("cut", "misread", "sound")
    exchange.deliver(1, **dict.fromkeys(tables, [ONE]))
    exchange.deliver(2, **dict.fromkeys(tables, [ONE, (4, "y", "z")]))
    exchange.apply(exchange.changes(1))
    part_file = next(
        get_current_version_dir(exchange.folder / "2", "misread").glob("part-*")
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    part_file.write_text(part_file.read_text().replace("4,y", "5,y"))
    changes_dir = exchange.changes(2, since=1)
    shutil.rmtree(get_current_version_dir(changes_dir, "cut"))
    assert exchange.apply(changes_dir) == {
        "cut": "damaged",
        "misread": "damaged",
        "sound": "applied",
    }
    assert exchange.held("cut") == exchange.held("misread") == Counter([ONE])
    assert len(list(Path(exchange.store.data_folder("misread")).iterdir())) == 1
    shutil.rmtree(get_current_version_dir(changes_dir, "manifest"))
    with pytest.raises(TransferError, match="lost or damaged"):
        exchange.apply(changes_dir)


def test_export_and_apply_resume_after_interruption(exchange):
    exchange.deliver(1, first=[ONE], second=[TWO])
    changes_dir = exchange.folder / "None-1"
    with stopping_at("second"):
        exchange.changes(1)
    with pytest.raises(TransferError, match="not complete"):
        exchange.apply(changes_dir)
    first_table_stats = snapshot_file_stats(changes_dir / "first")
    assert snapshot_file_stats(exchange.changes(1) / "first") == first_table_stats
    export_stats = snapshot_file_stats(changes_dir)
    assert snapshot_file_stats(exchange.changes(1)) == export_stats
    with stopping_at("second"):
        exchange.apply(changes_dir)
    assert exchange.apply(changes_dir) == {"first": "repeated", "second": "applied"}


def test_rejects_path_traversal_in_receipt(exchange):
    exchange.deliver(1, visits=[ONE])
    receipt_path = exchange.changes(1) / "visits" / "_receipts" / "0001.json"
    receipt_path.write_text(
        json.dumps(json.loads(receipt_path.read_text()) | {"folder": "../private"})
    )
    receipt_path.with_name(".0001.json.crc").unlink()
    with pytest.raises(TransferError, match="not its own"):
        exchange.apply(exchange.folder / "None-1")


def test_extract_timestamp_propagates_without_counting_as_a_change(
    spark, odd_dir, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path / "recipient"))
    delivery = get_extract_delivery(spark, str(tmp_path))
    (tmp_path / "other").mkdir()
    for day, source in enumerate(
        (
            odd_dir,
            odd_dir,
            write_sources(tmp_path / "other", **EdgeCaseTableGenerator(seed=3).all()),
        ),
        1,
    ):
        jobs.assessment_extract(
            spark, source, str(tmp_path), as_of=datetime(2025, 1, day)
        )
        summary = f"row_counts_2025-01-0{day}"
        changes_dir = str(tmp_path / f"changes-{day}")
        since = (
            ["--since", f"{delivery.folder}/row_counts_2025-01-0{day - 1}"]
            if day > 1
            else []
        )
        main(["export_changes", f"{delivery.folder}/{summary}", changes_dir, *since])
        main(["apply_changes", changes_dir, store.root])
        for name, receipt in delivery.listed_by(summary).items():
            assert rows_of(store.read(name)) == rows_of(delivery.read(receipt)) != []
    unchanged_outputs = read_delivered_outputs(tmp_path / "changes-2", CHANGE_SUMMARY)
    assert [name for name, records in unchanged_outputs.items() if records] == [
        "manifest"
    ]
