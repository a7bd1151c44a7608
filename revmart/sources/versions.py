"""Manifest-based versioning for atomic replacement of stored data."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from revmart.sources.files import Folder

MANIFESTS = "_manifests"
# Data folders use Hive-style partition names, so Spark can read partitions from several versions as one table.
WRITE_ID = "write_id"
_DATA_PREFIX = f"{WRITE_ID}="


class VersionedFolder(Folder):
    """A folder whose current contents are defined by its highest-numbered manifest.

    A job writes to a new subfolder and then commits a manifest. If it fails before the commit, readers still
    see the previous version, and a rerun starts clean. Nothing is overwritten or deleted, so in-flight queries
    on an earlier version can finish.

    An instance sees the snapshot that was current when it was created, plus its own commits. Only one writer
    should be active at a time; a commit fails if another writer has committed first.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        stems = [name.removesuffix(".json") for name in self.names(MANIFESTS)]
        self._version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self._manifest = (
            json.loads(self.read_text(_manifest_name(self._version)))
            if self._version
            else None
        )

    @property
    def version(self) -> int:
        """The current version number, starting at 1, or 0 before the first commit."""
        return self._version

    @property
    def is_published(self) -> bool:
        """Whether any version has been committed."""
        return self._manifest is not None

    @property
    def manifest(self) -> dict[str, Any]:
        """The manifest of the current version."""
        if self._manifest is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet")
        return self._manifest

    def new_subfolder(self) -> str:
        """Generate a unique data folder name for the next version."""
        return f"{_DATA_PREFIX}{self._version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def earlier_subfolders(self) -> list[str]:
        """List the data folders of earlier versions, including uncommitted writes."""
        return [
            name
            for name in self.names()
            if _DATA_PREFIX < name < f"{_DATA_PREFIX}{self._version:08d}"
        ]

    def publish(self, manifest: dict[str, Any]) -> None:
        """Commit ``manifest`` as the new current version."""
        self.create_text(_manifest_name(self._version + 1), json.dumps(manifest))
        self._version += 1
        self._manifest = manifest


def parse_write_id(subfolder: str) -> str:
    """Extract the write ID, ``<version>-<random suffix>``, from ``subfolder``."""
    return subfolder.split("/")[0].removeprefix(_DATA_PREFIX)


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:08d}.json"
