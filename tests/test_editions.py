"""Tests for export retention: which versions (editions) expire, and that deleting them does not affect recipients."""

import shutil

import pytest

from kinledger.__main__ import main
from kinledger.plans.editions import expired_editions, stored_editions
from kinledger.sources.delimited import Dialect
from kinledger.sources.delivery import Delivery
from tests.comparison import rows_of
from tests.interruption import stopping_at
from tests.outputs import read_delivered_outputs


@pytest.fixture
def delivery(spark, tmp_path) -> Delivery:
    """Simulate six runs, where run n writes n rows. Runs 3 and 6 have no receipt, and run 5 has no summary."""
    delivery = Delivery(spark, str(tmp_path / "extracts"), Dialect())
    for run_number in range(1, 7):
        df = spark.range(run_number, numPartitions=1)
        if run_number in (3, 6):
            with stopping_at("numbers"):
                delivery.write("numbers", df)
        elif run_number == 5:
            delivery.write("numbers", df)
        else:
            delivery.summarize(
                f"counts_{run_number}", {"numbers": delivery.write("numbers", df)}
            )
    (tmp_path / "extracts" / "numbers" / "0001-notes").mkdir()
    (tmp_path / "extracts" / "readme.txt").write_text("left here by a person")
    return delivery


def test_reports_state_of_each_version(spark, delivery):
    for keep, second_version_state in ((1, "superseded"), (2, "delivered")):
        versions_df = stored_editions(spark, delivery.folder, keep).filter(
            "table_name = 'numbers'"
        )
        assert rows_of(versions_df.select("edition", "state", "row_count")) == [
            (1, "superseded", 1),
            (2, second_version_state, 2),
            (3, "abandoned", None),
            (3, "delivered", 4),
            (4, "current", 5),
            (5, "in_progress", None),
        ]


def test_deleting_expired_versions_preserves_retained_and_pending_deliveries(
    spark, delivery, tmp_path
):
    main(
        [
            "expired_editions",
            delivery.folder,
            "--keep",
            "2",
            "--output",
            str(tmp_path / "expired"),
        ]
    )
    expired = spark.read.parquet(str(tmp_path / "expired")).collect()
    assert sorted(row.bytes for row in expired) == [
        len("id\n0\n"),
        len("id\n0\n1\n2\n"),
    ]
    for row in expired:
        shutil.rmtree(row.path)
    assert expired_editions(spark, delivery.folder, 2).isEmpty()
    delivery.summarize("counts_5", {"numbers": delivery.receipt("numbers")})
    for run_number in (2, 4, 5):
        assert (
            len(
                read_delivered_outputs(tmp_path / "extracts", f"counts_{run_number}")[
                    "numbers"
                ]
            )
            == run_number
        )


def test_superseded_summary_expires_but_referenced_outputs_are_retained(
    spark, tmp_path
):
    delivery = Delivery(spark, str(tmp_path), Dialect())
    df = spark.range(1, numPartitions=1)
    for output_names in ("ab", "b"):
        delivery.summarize(
            "summary", {name: delivery.write(name, df) for name in output_names}
        )
    assert rows_of(
        expired_editions(spark, str(tmp_path)).select("table_name", "edition")
    ) == [("b", 1), ("summary", 1)]


def test_empty_directory_has_no_versions_and_zero_retention_is_rejected(
    spark, tmp_path
):
    assert stored_editions(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        stored_editions(spark, str(tmp_path), keep=0)
