"""Fault injection helpers that simulate a job crash at a chosen point."""

from contextlib import contextmanager

import pytest

from martwright.sources.files import Folder


class InjectedError(RuntimeError):
    """Raised to simulate a failure in tests."""


@contextmanager
def failing_commits(table: str, times: int | None = None):
    """Make writes to ``table`` fail after the data is written but before it is committed."""
    original_create_json = Folder.create_json
    failures = []

    def create_or_fail(folder: Folder, name: str, content) -> None:
        if folder.path.endswith(f"/{table}") and len(failures) != times:
            failures.append(name)
            raise InjectedError(f"{table} could not be committed")
        original_create_json(folder, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_json", create_or_fail)
        yield
    assert failures, f"Nothing was written to {table}"
