"""Track the outcome of each step of a refresh."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from kinledger.lineage import watching_reads

log = logging.getLogger(__name__)

STEP_SCHEMA = "step string, outcome string, caused_by string, error string, reads array<string>, seconds double"
_MAX_ERROR_CHARS = 2000


@dataclass
class Step:
    """The `outcome` is 'built', 'kept' from an earlier attempt, 'failed', or 'blocked' by the failed step `caused_by`.

    `reads` lists its direct and transitive source table dependencies, as recorded until it finished or failed.
    """

    step: str
    outcome: str = "built"
    caused_by: str | None = None
    error: str | None = None
    reads: list[str] = field(default_factory=list)
    seconds: float = 0


class Journal:
    """A log of the steps of one attempt. Steps may run concurrently and may be nested."""

    def __init__(self):
        self.steps: dict[str, Step] = {}
        self._origins: dict[BaseException, str] = {}

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Record the block as a step. An exception fails the first step it propagates through and blocks the rest."""
        step, start_time = Step(name), time.monotonic()
        with watching_reads() as reads:
            try:
                yield step
            except BaseException as error:
                failed_step = self._origins.setdefault(error, name)
                if failed_step == name:
                    step.outcome, step.error = (
                        "failed",
                        f"{type(error).__name__}: {error}"[:_MAX_ERROR_CHARS],
                    )
                else:
                    step.outcome, step.caused_by = "blocked", failed_step
                raise
            finally:
                step.reads, step.seconds = sorted(reads), round(
                    time.monotonic() - start_time, 3
                )
                self.steps[name] = step
                reason = step.error or step.caused_by
                log.log(
                    logging.WARNING if reason else logging.INFO,
                    "%s %s %s",
                    name,
                    step.outcome,
                    reason or "",
                )
