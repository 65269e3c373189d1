"""Directory operations and atomic versioning on any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

from linesift.session import get_core_count, get_shared_dir, temporary_settings

_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<name>(?P<number>\d+)-(?P<kind>[a-z]+)-[0-9a-f]+)\.done"
)


class Folder:
    """A path wrapper for Hadoop file system operations that DataFrame writers do not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return file and subdirectory names, or ``[]`` if the directory does not exist."""
        if not self.exists():
            return []
        # Fetching entries individually would cost several Py4J calls each.
        jvm = self.spark._jvm
        statuses = self._file_system.listStatus(self._hadoop_path)
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


class ManagedDirectory(Folder):
    """A uniquely named directory created by this run. A run deletes only directories it owns."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.create()

    def mark_done(self) -> None:
        """Create an empty commit marker next to the directory."""
        self._file_system.create(self._hadoop_path.suffix(".done"), False).close()

    def remove(self) -> None:
        """Delete the commit marker first, then the directory."""
        self._file_system.delete(self._hadoop_path.suffix(".done"), False)
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory, deleted on application exit."""
    scratch_dir = ManagedDirectory(Folder(spark, get_shared_dir(spark)), prefix)
    scratch_dir.remove_on_exit()
    return scratch_dir.path


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use on executors."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing at one task per core instead of one per directory."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_settings(spark, {config_key: str(get_core_count(spark))})


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    path: str


class VersionedDirectory:
    """A directory of numbered versions, supporting a single writer and concurrent readers.

    Each version is written to a uniquely named subdirectory and becomes visible once its commit
    marker exists. No atomic rename is needed, so this also works on object stores, and partial
    output from an interrupted writer is never read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._published: list[ManagedDirectory] = []

    def complete(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, self.root.names()))
        return sorted(
            Version(
                int(marker["number"]),
                marker["kind"],
                f"{self.root.path}/{marker['name']}",
            )
            for marker in markers
        )

    def latest(self) -> Version | None:
        return max(self.complete(), default=None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def publish(
        self, version_number: int, kind: str, write: Callable[[str], None]
    ) -> None:
        """Call ``write`` with a new, empty directory, then commit it as a version."""
        version_dir = ManagedDirectory(self.root, f"{version_number:010d}-{kind}")
        write(version_dir.path)
        version_dir.mark_done()
        self._published.append(version_dir)

    def remove_own_superseded(self) -> None:
        """Delete all versions published by this instance except the latest."""
        while len(self._published) > 1:
            self._published.pop(0).remove()
