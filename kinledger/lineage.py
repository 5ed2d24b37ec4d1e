"""Track source table dependencies at runtime, so there is no declared list of inputs to go stale."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import TypeVar

T = TypeVar("T")

_READS: ContextVar[set[str] | None] = ContextVar("reads", default=None)


def record_reads(tables: Iterable[str]) -> None:
    """Record the tables as dependencies in the active `watching_reads` context, if any."""
    if (reads := _READS.get()) is not None:
        reads.update(tables)


@contextmanager
def watching_reads() -> Iterator[set[str]]:
    """Collect the tables that the block depends on and propagate them to any enclosing context."""
    reads: set[str] = set()
    token = _READS.set(reads)
    try:
        yield reads
    finally:
        _READS.reset(token)
        record_reads(reads)


class ResultCache:
    """Computes each result once per key. Later and concurrent callers get the same value and lineage, or exception."""

    def __init__(self):
        self._results: dict[Hashable, Future] = {}
        self._lock = Lock()

    def __call__(self, key: Hashable, compute: Callable[[], T]) -> T:
        new_future = Future()
        with self._lock:
            future = self._results.setdefault(key, new_future)
        if future is new_future:
            try:
                with watching_reads() as reads:
                    new_future.set_result((compute(), reads))
            except BaseException as error:
                new_future.set_exception(error)
        value, reads = future.result()
        record_reads(reads)
        return value
