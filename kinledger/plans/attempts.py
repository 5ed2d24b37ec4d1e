"""Track the start and outcome of each refresh attempt so that only unfinished refreshes are resumed.

<target>/_attempts/<job>/<number>.json      the attempt's run id, as-of time and base table versions
<target>/_attempts/<job>/<number>.steps     the outcome of each step, as JSON Lines
<target>/_attempts/<job>/<number>.finished  the final table versions, written once all steps have succeeded
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinledger.plans.journal import STEP_SCHEMA
from kinledger.plans.run import Run
from kinledger.sources.files import FileSystemClient
from kinledger.sources.literals import empty_frame
from kinledger.sources.store import SnapshotStore

LOG_SCHEMA = (
    f"job string, attempt int, run_id string, as_of timestamp_ntz, {STEP_SCHEMA}"
)


@dataclass(frozen=True)
class Attempt:
    """A refresh attempt. `base` holds each table's version from before the refresh and is preserved across retries."""

    run_id: str
    as_of: str
    base: dict[str, int]


@dataclass(frozen=True)
class RefreshResult:
    """The as-of time and final table versions of a completed refresh."""

    as_of: str
    versions: dict[str, int]


class AttemptLog:
    """The attempt history of all jobs that refresh a store."""

    def __init__(self, store: SnapshotStore):
        self.folder = f"{store.root}/_attempts"
        self._files = FileSystemClient(store.spark)

    def _path(self, job: str, attempt_number: int, extension: str = "json") -> str:
        return f"{self.folder}/{job}/{attempt_number:010d}.{extension}"

    def last_number(self, job: str) -> int:
        return self._files.last_number(partial(self._path, job))

    def record(
        self, job: str, attempt_number: int, extension: str, records: Iterable[dict]
    ) -> None:
        self._files.create_text(
            self._path(job, attempt_number, extension),
            "\n".join(map(json.dumps, records)),
        )

    def unfinished(self, job: str) -> Attempt | None:
        """Return the job's latest attempt if it is still running or was interrupted."""
        attempt_number = self.last_number(job)
        if not attempt_number or self._files.exists(
            self._path(job, attempt_number, "finished")
        ):
            return None
        record = json.loads(self._files.read_text(self._path(job, attempt_number)))
        return Attempt(*(record[field.name] for field in fields(Attempt)))

    def last_result(self, job: str) -> RefreshResult | None:
        """Return the result of the job's latest completed attempt, skipping any later unfinished ones."""
        marker_paths = (
            self._path(job, number, "finished")
            for number in range(self.last_number(job), 0, -1)
        )
        record = next(
            map(self._files.read_text, filter(self._files.exists, marker_paths)), None
        )
        return RefreshResult(**json.loads(record)) if record else None

    def all_unfinished(self) -> list[Attempt]:
        return list(
            filter(None, map(self.unfinished, self._files.names(f"{self.folder}/*")))
        )


@contextmanager
def attempting(run: Run, job: str, tables: Iterable[str]) -> Iterator[Attempt]:
    """Record the enclosed block as an attempt to refresh the stored `tables`.

    If the previous refresh completed, everything is rebuilt. If it was interrupted and had the same as-of time, a run
    without an explicit id resumes under its run id, reusing each step whose source tables have not changed since.
    """
    attempt_log, tables = AttemptLog(run.store), list(tables)

    def get_current_versions() -> dict[str, int]:
        return {
            table: version.number
            for table in tables
            if (version := run.store.current(table))
        }

    if unfinished_attempt := attempt_log.unfinished(job):
        base_versions = unfinished_attempt.base
        if unfinished_attempt.as_of == run.as_of.isoformat() and not run.is_named:
            run.run_id = unfinished_attempt.run_id
    else:
        base_versions = get_current_versions()
    run.follow_sources()
    attempt = Attempt(run.run_id, run.as_of.isoformat(), base_versions)
    attempt_number = attempt_log.last_number(job) + 1
    attempt_log.record(job, attempt_number, "json", [asdict(attempt)])
    try:
        yield attempt
    finally:
        metadata = {
            "job": job,
            "attempt": attempt_number,
            "run_id": attempt.run_id,
            "as_of": attempt.as_of,
        }
        attempt_log.record(
            job,
            attempt_number,
            "steps",
            [metadata | asdict(step) for step in list(run.journal.steps.values())],
        )
    attempt_log.record(
        job,
        attempt_number,
        "finished",
        [asdict(RefreshResult(attempt.as_of, get_current_versions()))],
    )


def refresh_log(spark: SparkSession, target_dir: str) -> DataFrame:
    """Return one row per step and attempt, with its status (built, kept, failed or blocked), cause and source tables."""
    pattern = f"{AttemptLog(SnapshotStore(spark, target_dir)).folder}/*/*.steps"
    if not FileSystemClient(spark).names(pattern):
        return empty_frame(spark, StructType.fromDDL(LOG_SCHEMA))
    return spark.read.json(pattern, LOG_SCHEMA)
