"""Publish each child's pseudonymized episodes, referrals and visits, storing the token-to-ID mapping separately."""

import secrets
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinledger.operators.skew import salted_join
from kinledger.operators.summaries import union_with_label
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import MissingTargetError, Run
from kinledger.records.reports import get_live_reports, with_times
from kinledger.reporting.episodes import referral_episodes
from kinledger.reporting.participants import visit_participants
from kinledger.reporting.visits import with_visit_codes
from kinledger.research.pseudonyms import Pseudonymizer
from kinledger.sources.files import FileSystemClient
from kinledger.sources.scratch import Scratch, create_session_folder
from kinledger.sources.store import SnapshotStore

RELEASE_TABLE = "research_extract"
KEY_TABLE = "research_keys"
# Maps each token kind to its source ID column.
TOKEN_KINDS = {
    "child": "person_id",
    "episode": "episode_key",
    "referral": "referral_id",
    "report": "report_id",
}
# The only non-token columns released. Days are offsets from the child's removal date, which is generalized to its year.
MEASURES = {
    "removal_year": "year(removal_date)",
    "is_emergent": "is_emergent",
    "start_day": "datediff(start_date, removal_date)",
    "resolved_day": "datediff(resolved_date, removal_date)",
    "visit_day": "datediff(visit_date, removal_date)",
    "modality_code": "modality_code",
    "visit_type_code": "visit_type_code",
    "approved_flag": "approved_flag",
}


def get_child_visits(run: Run) -> DataFrame:
    """Return the IDs and `MEASURES` for each child on a referral.

    There is one row per report on that referral that lists the child, or a single row if no report does.
    """
    reports = with_visit_codes(run, get_live_reports(run, ["service_type"], with_times))
    reports = reports.select(
        "report_id", "visit_date", "modality_code", "visit_type_code", "approved_flag"
    )
    participants = (
        visit_participants(run)
        .dropna(subset="person_id")
        .select("report_id", "referral_id", "person_id")
    )
    visits = participants.distinct().join(reports, "report_id")
    episodes = referral_episodes(run).drop("modality_code")
    joined = salted_join(
        visits,
        episodes,
        run.heavy_keys("visit_reports"),
        "report_id",
        "right",
        ["person_id"],
    )
    return joined.selectExpr(
        *TOKEN_KINDS.values(), *(f"{expr} AS {name}" for name, expr in MEASURES.items())
    )


def pseudonymised(identified: DataFrame, pseudonyms: Pseudonymizer) -> DataFrame:
    """Replace IDs with tokens, then repartition and sort by token so that row order does not leak ID order."""
    tokens = {
        f"{kind}_token": pseudonyms.token(kind, col(column))
        for kind, column in TOKEN_KINDS.items()
    }
    return (
        identified.withColumns(tokens)
        .select(*tokens, *MEASURES)
        .repartition(*tokens)
        .sortWithinPartitions(*tokens)
    )


def token_keys(identified: DataFrame, pseudonyms: Pseudonymizer) -> DataFrame:
    """Build the re-identification mapping: `kind`, `token` and `source_id` for every token in the release."""

    def build_mapping(kind: str, column: str) -> DataFrame:
        ids = (
            identified.select(col(column).cast("string").alias("source_id"))
            .dropna()
            .distinct()
        )
        return ids.select(
            pseudonyms.token(kind, col("source_id")).alias("token"), "source_id"
        )

    return union_with_label(
        {kind: build_mapping(kind, column) for kind, column in TOKEN_KINDS.items()},
        "kind",
    )


def release_for_research(
    spark: SparkSession,
    source_dir: str,
    release_dir: str,
    key_dir: str,
    secret: str | bytes,
    **options,
) -> DataFrame:
    """Replace the release in `release_dir` and its token-to-ID mapping in `key_dir`, and return the release.

    Neither directory may contain the other. The mapping is published first, so a published release can always be traced
    to its source IDs. Reuse the secret to let researchers link later releases to this one; rotate it to prevent that.
    """
    pseudonyms = Pseudonymizer(spark, secret)
    run = Run(spark, source_dir, **options)
    _require_separate_dirs(FileSystemClient(spark), release_dir, key_dir)
    with Scratch(spark) as scratch:
        identified = scratch.stage(get_child_visits(run))

        def write_draft(table: str, folder: str, transform):
            return SnapshotStore(spark, folder).draft(
                table, transform(identified, pseudonyms), run.run_id
            )

        outputs = {
            KEY_TABLE: (key_dir, token_keys),
            RELEASE_TABLE: (release_dir, pseudonymised),
        }
        drafts = run_in_parallel(
            spark,
            {
                table: partial(write_draft, table, *args)
                for table, args in outputs.items()
            },
        )
    drafts[KEY_TABLE].publish()
    return drafts[RELEASE_TABLE].publish()


def _require_separate_dirs(
    fs: FileSystemClient, release_dir: str, key_dir: str
) -> None:
    if not (release_dir and key_dir):
        raise MissingTargetError(
            "a release needs one target for itself and one for its keys"
        )
    release_uri, key_uri = (
        fs.qualified(folder).rstrip("/") + "/" for folder in (release_dir, key_dir)
    )
    if release_uri.startswith(key_uri) or key_uri.startswith(release_uri):
        raise ValueError("the keys must be kept apart from the release")


def research_extract(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Preview a research release by writing it to temporary directories with a throwaway secret."""
    temp_dir = create_session_folder(spark).path
    secret = secrets.token_hex()
    return release_for_research(
        spark, source_dir, f"{temp_dir}/release", f"{temp_dir}/keys", secret, **options
    )
