"""Tests for syncing operational tables to the replica, using version tokens to detect changes."""

import pytest

from kinledger.plans.replication import sync_replica
from kinledger.plans.run import MissingTargetError
from kinledger.sources.store import SnapshotStore
from kinledger.sources.tables import SourceError
from tests.comparison import assert_same_table, index_by_key
from tests.sample_data import report, make_table_df


@pytest.fixture
def sync(spark, tmp_path):
    def run_sync(tables: dict, **tokens) -> dict:
        outcomes_df = sync_replica(spark, tables, tokens, str(tmp_path))
        return index_by_key(
            outcomes_df, "table_name", "outcome", "stored_token", "row_count"
        )

    return run_sync


@pytest.fixture
def reports(spark):
    return lambda count: make_table_df(
        spark, "visit_reports", [report(i, 1) for i in range(count)]
    )


def unreachable():
    raise ConnectionError("no route to the table")


def test_source_read_is_skipped_only_on_exact_token_match(
    spark, sync, reports, tmp_path
):
    assert sync({"visit_reports": reports(1)}, visit_reports="a") == {
        "visit_reports": ("copied", "a", 1)
    }
    assert sync({"visit_reports": unreachable}, visit_reports="a") == {
        "visit_reports": ("kept", "a", 1)
    }
    for count, token in enumerate(("A", "", None, None, "a"), 2):
        outcomes = sync({"visit_reports": reports(count)}, visit_reports=token)
        assert outcomes == {"visit_reports": ("copied", token, count)}
    assert_same_table(
        SnapshotStore(spark, str(tmp_path)).read("replica/visit_reports"), reports(6)
    )


def test_failed_table_keeps_its_replica_and_token_without_blocking_others(
    spark, sync, reports, tmp_path
):
    sync({"visit_reports": reports(1)}, visit_reports="a")
    tables = {
        "visit_reports": reports(9)
        .repartition(3)
        .filter("assert_true(version_id < 8, 'connection lost') IS NULL"),
        "organizations": unreachable,
        "code_lists": make_table_df(spark, "code_lists", []).drop("label"),
        "org_contracts": make_table_df(spark, "org_contracts", []),
    }
    outcomes_df = sync_replica(spark, tables, dict.fromkeys(tables, "b"), str(tmp_path))
    assert index_by_key(
        outcomes_df, "table_name", "outcome", "stored_token", "row_count"
    ) == {
        "visit_reports": ("failed", "a", 1),
        "organizations": ("failed", None, None),
        "code_lists": ("failed", None, None),
        "org_contracts": ("copied", "b", 0),
    }
    errors = index_by_key(outcomes_df, "table_name", "error")
    assert (
        "connection lost" in errors["visit_reports"]
        and "lacks label" in errors["code_lists"]
    )
    assert len(list((tmp_path / "replica" / "visit_reports" / "data").iterdir())) == 1


def test_table_without_token_is_recopied_even_after_a_partial_failure(sync, reports):
    for count in (1, 2):
        outcomes = sync({"visit_reports": reports(count), "organizations": unreachable})
        assert outcomes["visit_reports"] == ("copied", None, count)


def test_replica_and_token_are_committed_atomically(sync, reports, monkeypatch):
    sync({"visit_reports": reports(1)}, visit_reports="a")
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotStore, "record", lambda *_: unreachable())
        assert sync({"visit_reports": reports(2)}, visit_reports="b") == {
            "visit_reports": ("failed", "a", 1)
        }
    assert sync({"visit_reports": reports(2)}, visit_reports="b") == {
        "visit_reports": ("copied", "b", 2)
    }


def test_sync_rejects_disallowed_tables_and_missing_target_dir(spark, sync):
    with pytest.raises(SourceError, match="staff_users"):
        sync({"staff_users": unreachable})
    with pytest.raises(MissingTargetError):
        sync_replica(spark, {}, {}, None)
