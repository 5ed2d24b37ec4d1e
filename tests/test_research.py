"""Tests for the pseudonymized research release. All secrets are dummy test values."""

import hmac
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from kinledger import jobs
from kinledger.__main__ import main
from kinledger.research.pseudonyms import MissingSecretError, Pseudonymizer
from kinledger.research.release import (
    KEY_TABLE,
    RELEASE_TABLE,
    TOKEN_KINDS,
    release_for_research,
)
from kinledger.sources.store import SnapshotStore
from kinledger.sql_definitions import get_definition
from tests.comparison import assert_same_table, rows_of, run_sql
from tests.sample_data import write_sources

SECRET = "a made-up secret of the first study"


def derive_key(kind: str, secret: str = SECRET) -> bytes:
    return hmac.digest(secret.encode(), kind.encode(), "sha256")


def compute_token(kind: str, source_id, secret: str = SECRET) -> str | None:
    digest = hmac.digest(derive_key(kind, secret), str(source_id).encode(), "sha256")
    return None if source_id is None else digest.hex()[:32]


def build_expected_release(source_dir: str, secret: str = SECRET) -> pa.Table:
    table = run_sql(get_definition("identified_child_visits"), source_dir)
    for index, (kind, column) in enumerate(TOKEN_KINDS.items()):
        tokens = pa.array(
            [compute_token(kind, value, secret) for value in table[column].to_pylist()],
            pa.string(),
        )
        table = table.set_column(index, f"{kind}_token", tokens)
    return table


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory) -> Path:
    study_dir = tmp_path_factory.mktemp("study")
    release_for_research(
        spark,
        str(data_dir / "sf0.01"),
        str(study_dir / "release"),
        str(study_dir / "keys"),
        SECRET,
    )
    return study_dir


def test_release_replaces_identifiers_with_standard_hmac_tokens(
    spark, folder, data_dir
):
    release_df = SnapshotStore(spark, str(folder / "release")).read(RELEASE_TABLE)
    assert_same_table(release_df, build_expected_release(data_dir / "sf0.01"))
    assert (
        release_df.filter("report_token IS NULL").count()
        and release_df.filter("visit_day IS NOT NULL").count()
    )


def test_release_handles_edge_case_rows_and_skewed_referrals(
    large_table_spark, odd_dir, tmp_path
):
    release_df = release_for_research(
        large_table_spark, odd_dir, str(tmp_path / "a"), str(tmp_path / "ab"), SECRET
    )
    assert_same_table(release_df, build_expected_release(odd_dir))


def test_key_table_maps_every_token_to_its_source_id_and_is_stored_separately(
    spark, folder
):
    key_rows = rows_of(SnapshotStore(spark, str(folder / "keys")).read(KEY_TABLE))
    release = (
        SnapshotStore(spark, str(folder / "release")).read(RELEASE_TABLE).toArrow()
    )
    used_tokens = {
        (kind, token)
        for kind in TOKEN_KINDS
        for token in release[f"{kind}_token"].drop_null().to_pylist()
    }
    assert sorted(row[:2] for row in key_rows) == sorted(used_tokens)
    assert all(
        token == compute_token(kind, source_id) for kind, token, source_id in key_rows
    )
    assert [entry.name for entry in (folder / "release").iterdir()] == [RELEASE_TABLE]


def test_files_query_plans_and_row_order_do_not_leak_sensitive_data(
    spark, folder, capsys
):
    assert not any(
        SECRET.encode() in path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    )
    for part_file in (folder / "release").rglob("part-*.parquet"):
        tokens = pq.read_table(part_file)["child_token"].to_pylist()
        assert tokens == sorted(tokens)
    tokens = spark.range(1).select(
        Pseudonymizer(spark, SECRET).token("child", col("id"))
    )
    assert tokens.collect() == [(compute_token("child", 0),)]
    tokens.explain("extended")
    assert (
        bytes(byte ^ 0x36 for byte in derive_key("child")).hex()
        not in capsys.readouterr().out.lower()
    )


def test_new_secret_overwrites_release_and_changes_only_tokens(
    spark, odd_dir, tmp_path
):
    targets = [str(tmp_path / "release"), str(tmp_path / "keys")]
    new_secret = "a made-up secret of the second study"
    SnapshotStore(spark, targets[0]).publish(RELEASE_TABLE, spark.range(1), "earlier")
    (tmp_path / "secret").write_text(f"{new_secret}\n")
    main(
        [
            "release_for_research",
            odd_dir,
            *targets,
            "--secret-file",
            str(tmp_path / "secret"),
            "--as-of=2025-01-01",
        ]
    )
    assert_same_table(
        SnapshotStore(spark, targets[0]).read(RELEASE_TABLE),
        build_expected_release(odd_dir, new_secret),
    )


def test_nothing_is_written_without_a_secret_or_a_separate_key_dir(
    spark, odd_dir, tmp_path
):
    release_dir = str(tmp_path / "release")
    for secret in (None, "", " "):
        with pytest.raises(MissingSecretError):
            release_for_research(
                spark, odd_dir, release_dir, str(tmp_path / "keys"), secret
            )
    for key_dir in (
        f"file:{release_dir}/",
        f"{release_dir}/keys",
        f"{tmp_path}/other/../release",
        str(tmp_path),
        None,
    ):
        with pytest.raises(ValueError, match="keys"):
            release_for_research(spark, odd_dir, release_dir, key_dir, SECRET)
    assert not list(tmp_path.iterdir())


def test_preview_of_empty_tables_has_no_rows(spark, tmp_path):
    assert jobs.research_extract(spark, write_sources(tmp_path)).count() == 0
