"""Submit Spark actions concurrently, so that one action's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")


class JobError(RuntimeError):
    """Raised when some outputs of a job were not produced. `failures` maps each to its own or an upstream error."""

    def __init__(self, failures: Mapping[str, BaseException]):
        outputs_by_error: dict[BaseException, list[str]] = {}
        for name, error in failures.items():
            outputs_by_error.setdefault(error, []).append(name)
        super().__init__(
            "not produced: "
            + "; ".join(
                f"{', '.join(outputs)} ({cause})"
                for cause, outputs in outputs_by_error.items()
            )
        )
        self.failures = dict(failures)


def run_in_parallel(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run actions concurrently and return their results by name. All actions finish before any failure is raised."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise JobError(failures) from next(iter(failures.values()))
    return {name: future.result() for name, future in futures.items()}
