"""Atomic versioned output: each write goes to a new numbered folder and is committed with a marker file.

An interrupted write leaves an uncommitted folder that readers ignore, and the previous version stays intact until
the next is committed. Commits depend only on the marker, so this also works on file systems without atomic rename.
Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from weekahead.sources.filesystem import FileSystem

_MARKER_PATTERN = re.compile(
    r"/version=(?P<number>\d+)/_(STARTED|DONE-(?P<label>[^/]+))$"
)


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages the ``<path>/version=<number>`` folders found at initialization or written by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.files = FileSystem(spark, path)
        markers = [
            _MARKER_PATTERN.search(marker_path)
            for marker_path in self.files.glob(f"{path}/version=*/_{{STARTED,DONE-*}}")
        ]
        self._started = {int(marker["number"]) for marker in markers}
        self._written_here: set[Version] = set()
        self.done = sorted(
            self._version(int(marker["number"]), marker["label"])
            for marker in markers
            if marker["label"]
        )

    @contextmanager
    def publish(self, label: str = "full") -> Iterator[str]:
        """Yield a new version folder to write to, and commit it unless the block raises."""
        version = self._start(label)
        self.files.create(f"{version.path}/_STARTED")
        yield version.path
        self.files.create(f"{version.path}/_DONE-{label}")
        self.done.append(version)
        self._written_here.add(version)

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Like :meth:`publish`, but the new version replaces all existing ones.

        The write is staged under ``_aside``, which Spark readers skip, and previous versions are moved there after
        the commit. Readers of the folder therefore see a single version.
        """
        staging_path = self._aside("draft")
        self.files.create(f"{staging_path}/_STARTED")
        yield staging_path
        previous_numbers = sorted(self._started)
        version = self._start("full")
        self.files.move(staging_path, version.path)
        try:
            self.files.create(f"{version.path}/_DONE-{version.label}")
        except BaseException:
            self.files.move(version.path, staging_path)
            self._started.remove(version.number)
            raise
        self.done, self._started = [version], {version.number}
        for number in previous_numbers:
            self.files.move(
                self._version(number, "").path, self._aside(f"version-{number}")
            )

    def release(self, version: Version) -> None:
        """Delete the data of a version that is no longer read, if this instance wrote it. Marker files are kept."""
        if version in self._written_here:
            self._written_here.remove(version)
            for data_path in self.files.glob(f"{version.path}/[!_]*"):
                self.files.remove(data_path)

    def mark(self, label: str) -> None:
        """Record an event by committing an empty version."""
        with self.publish(label):
            pass

    def _start(self, label: str) -> Version:
        version = self._version(max(self._started, default=0) + 1, label)
        self._started.add(version.number)
        return version

    def _aside(self, name: str) -> str:
        return f"{self.path}/_aside/{name}-{uuid.uuid4().hex}"

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, f"{self.path}/version={number}")
