"""Fault injection that interrupts a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from kinledger.sources.files import FileSystemClient


@contextmanager
def stopping_at(*tables: str) -> Iterator[pytest.ExceptionInfo]:
    """Make commits to the given tables or outputs fail, and assert that the enclosed job raises that error."""
    original_create_text = FileSystemClient.create_text

    def create_text_or_fail(fs: FileSystemClient, path: str, text: str) -> None:
        if any(
            f"/{table}/{metadata_dir}/" in path
            for table in tables
            for metadata_dir in ("versions", "_receipts")
        ):
            raise InterruptedError("stopped by the test")
        original_create_text(fs, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ) as exc_info:
        patch.setattr(FileSystemClient, "create_text", create_text_or_fail)
        yield exc_info
