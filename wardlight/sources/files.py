"""Directories and small text files on any Hadoop-compatible file system.

Nothing here overwrites or deletes. New content is written to a hidden staging path and committed
with a single rename, so an interrupted write leaves existing data readable. Like Structured
Streaming checkpoints, this requires a file system with atomic renames.
"""

import json
import logging
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A directory whose entries are immutable once written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._entry(""))

    def exists(self) -> bool:
        """Return whether the directory's path exists."""
        return self.holds("")

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix>n``, in ascending order."""
        statuses = self._files.globStatus(self._entry(f"{prefix}[0-9]*")) or ()
        suffixes = (
            status.getPath().getName().removeprefix(prefix) for status in statuses
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Call ``write_fn`` on a staging path and commit it as ``name``. Return False if ``name`` already exists."""
        if self.holds(name):
            return False
        staging_name = f"_pending-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{staging_name}")
        if self.holds(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"could not publish {self.path}/{name}; is another job writing there?"
            )
        return True

    def write_text(self, name: str, text: str) -> bool:
        """Write a text file atomically. Return False if it already exists."""

        def write_file(path: str) -> None:
            stream = self._files.create(self._hadoop_path(path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        return self.write_once(name, write_file)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class VersionedDirectory:
    """A directory of full snapshots named ``version=n``, where the highest n is the current version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)

    def names(self) -> list[str]:
        """Return the names of the committed versions, newest first."""
        return [
            f"version={version}"
            for version in reversed(self.folder.numbers("version="))
        ]

    def next_name(self) -> str:
        """Return the name of the next version."""
        return f"version={max(self.folder.numbers('version='), default=0) + 1}"

    def current(self) -> str:
        """Return the path of the latest version."""
        names = self.names()
        if not names:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return f"{self.folder.path}/{names[0]}"

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Write a new version with ``write_fn`` and return its path."""
        name = self.next_name()
        if not self.folder.write_once(name, write_fn):
            raise OSError(f"another job has just written {self.folder.path}/{name}")
        return f"{self.folder.path}/{name}"


class JsonStateStore:
    """Job state persisted between runs as a small JSON object."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedDirectory(spark, path)

    def read(self) -> dict | None:
        """Return the latest readable state, or None if there is none."""
        directory = self._versions.folder
        for name in self._versions.names():
            try:
                return dict(json.loads(directory.read_text(name)))
            except (Py4JJavaError, TypeError, ValueError):
                log.warning("skipping the unreadable state %s/%s", directory.path, name)
        return None

    def write(self, state: dict) -> None:
        """Save the state as a new version."""
        directory = self._versions.folder
        if not directory.write_text(self._versions.next_name(), json.dumps(state)):
            raise OSError(f"another job has just saved its state in {directory.path}")
