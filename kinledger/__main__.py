"""CLI for running a job (`python -m kinledger JOB SOURCE_DIR [options]`) or a command against a target directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinledger import jobs
from kinledger.curated.lookups import SEARCHABLE_SNAPSHOTS, look_up
from kinledger.plans.attempts import refresh_log
from kinledger.plans.changes import apply_changes, export_changes
from kinledger.plans.editions import expired_editions, stored_editions
from kinledger.plans.exports import TRANSFER_SUMMARY
from kinledger.plans.imports import import_transfer, rejected_records
from kinledger.plans.nights import dataset_freshness
from kinledger.plans.parallel import JobError
from kinledger.plans.replication import with_replica_sources
from kinledger.plans.retention import expired_copies, stored_copies
from kinledger.plans.run import MissingTargetError
from kinledger.plans.verification import mend_transfer, verify_delivery
from kinledger.research.release import release_for_research
from kinledger.settings import build_session
from kinledger.sources.store import SnapshotStore
from kinledger.sources.tables import Sources

COMMANDS = (
    look_up,
    refresh_log,
    dataset_freshness,
    stored_copies,
    expired_copies,
    stored_editions,
    expired_editions,
    verify_delivery,
    mend_transfer,
    import_transfer,
    rejected_records,
    export_changes,
    apply_changes,
    release_for_research,
)


def _secret_in(path: str) -> bytes:
    """Read a secret from a file, since command-line arguments are visible to other users in the process list."""
    return Path(path).read_bytes().strip()


# Maps each job or command parameter to its CLI argument name and argparse options.
_ARGUMENTS = {
    "source_dir": (
        "source_dir",
        {"help": "the folder that holds each source table as <table>.<format>"},
    ),
    "transfer_dir": (
        "transfer_dir",
        {"help": "the dated folder of a received transfer"},
    ),
    "delivery_dir": (
        "delivery_dir",
        {"help": "a dated transfer folder, or the folder of the assessment extracts"},
    ),
    "summary_dir": (
        "summary_dir",
        {"help": "<date>/transfer_summary, or assessments/row_counts_<date>"},
    ),
    "changes_dir": (
        "changes_dir",
        {"help": "the folder of the changes from one delivery to another"},
    ),
    "since": (
        "--since",
        {
            "help": "the summary folder of the delivery that the recipient holds; else all is sent"
        },
    ),
    "target_dir": ("target_dir", {"help": "where the tables are kept"}),
    "release_dir": ("release_dir", {"help": "where the release is kept"}),
    "key_dir": (
        "key_dir",
        {"help": "where the table from tokens to source ids is kept"},
    ),
    "snapshot": ("snapshot", {"choices": list(SEARCHABLE_SNAPSHOTS)}),
    "lookup": ("lookup", {"help": "visit_month, referral_id or org_id"}),
    "value": (
        "value",
        {"nargs": "?", "help": "left out, it finds the rows that have none"},
    ),
    "secret": (
        "--secret-file",
        {"dest": "secret", "type": _secret_in, "required": True, "metavar": "FILE"},
    ),
    "keep": (
        "--keep",
        {
            "type": int,
            "default": 1,
            "help": "how many copies of each dataset, or deliveries, to keep",
        },
    ),
    "summary": (
        "--summary",
        {
            "default": TRANSFER_SUMMARY,
            "help": "for the extracts of a day: row_counts_<date>",
        },
    ),
    "export_dir": ("--export-dir", {"help": "where the files are written"}),
    "delivery": (
        "--delivery",
        {"type": int, "required": True, "help": "the number of the delivery"},
    ),
}


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json"],
        help="of the source tables",
    )
    parser.add_argument(
        "--replica-dir",
        help="read the replicated tables from this target of source_replication",
    )
    parser.add_argument(
        "--target-dir", help="where datasets, stream checkpoints and models are kept"
    )
    parser.add_argument(
        "--run-id",
        help="a name for the run; what the target holds under it is not built again",
    )
    parser.add_argument(
        "--token",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "TOKEN"),
        help="the version of a source table, which is not replicated again while that stays the same",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC).replace(microsecond=0),
        help="the present time, in UTC unless it names an offset (default: now); repeat it to resume a stopped job",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinledger")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for function in (*COMMANDS, *(getattr(jobs, name) for name in jobs.__all__)):
        summary, parameters = (
            function.__doc__.splitlines()[0],
            inspect.signature(function).parameters,
        )
        subparser = subparsers.add_parser(
            function.__name__, help=summary, description=summary
        )
        subparser.set_defaults(function=function)
        for arg_name, arg_options in (
            _ARGUMENTS[name] for name in parameters if name in _ARGUMENTS
        ):
            subparser.add_argument(arg_name, **arg_options)
        if "source_dir" in parameters:
            _add_run_options(subparser)
        subparser.add_argument(
            "--output",
            help="a new folder for the rows that it returns; else the first are shown",
        )
    return parser


def _run_command(
    spark: SparkSession, function: Callable[..., DataFrame], arguments: dict
) -> DataFrame:
    if "source_dir" not in arguments:
        return function(spark, **arguments)
    sources = Sources.in_folder(
        spark, arguments.pop("source_dir"), arguments.pop("format")
    )
    if replica_dir := arguments.pop("replica_dir"):
        sources = with_replica_sources(sources, SnapshotStore(spark, replica_dir))
    sources = sources.replace({}, tokens=dict(arguments.pop("token")))
    return function(spark, sources, must_last=True, **arguments)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    function = arguments.pop("function")
    output = arguments.pop("output")
    if "export_dir" in arguments and not (
        arguments["export_dir"] or arguments["target_dir"]
    ):
        parser.error(f"{function.__name__} needs --export-dir or --target-dir")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinledger").setLevel(logging.INFO)
    if "as_of" in arguments:
        logging.getLogger("kinledger").info(
            "running %s --as-of %s", function.__name__, arguments["as_of"].isoformat()
        )
    try:
        result = _run_command(build_session(), function, arguments)
    except (MissingTargetError, JobError) as error:
        if isinstance(error.__cause__ or error, MissingTargetError):
            parser.error(f"{function.__name__} needs --target-dir")
        raise
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
