"""Inject crashes and race conditions at critical points, such as between writing and publishing a table's files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from revmart.sources.versions import VersionedFolder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before(table: str, write_no: int = 1) -> Iterator[None]:
    """Raise ``SimulatedCrash`` instead of publishing the ``write_no``-th write to the table folder named ``table``."""
    original_publish = VersionedFolder.publish
    write_counter = count(1)

    def publish_or_crash(folder: VersionedFolder, manifest: dict) -> None:
        if folder.path.endswith(f"/{table}") and next(write_counter) == write_no:
            raise SimulatedCrash(f"stopped before publishing {table}")
        original_publish(folder, manifest)

    with mock.patch.object(VersionedFolder, "publish", publish_or_crash):
        yield


@contextmanager
def overtaken_before(
    owner: type, method: str, other_job: Callable[[], None], *arguments: str
) -> Iterator[None]:
    """Run ``other_job`` to completion just before the first ``method`` call whose args start with ``arguments``."""
    original_method = getattr(owner, method)
    pending_jobs = [other_job]

    def call_after_other_job(instance, *args):
        if pending_jobs and args[: len(arguments)] == arguments:
            pending_jobs.pop()()
        return original_method(instance, *args)

    with mock.patch.object(owner, method, call_after_other_job):
        yield
    assert not pending_jobs, f"{method} was never called"
