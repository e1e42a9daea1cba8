"""Utilities for small files and directories on any file system accessible to the Spark session."""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class DiskUsage(NamedTuple):
    files: int
    bytes: int


class Location:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self) -> DiskUsage:
        """Return the count and total size of the data files at or below this path."""
        summary = self._files.getContentSummary(self._path)
        marker_count = int(
            summary.getDirectoryCount() > 0 and (self / "_SUCCESS").exists()
        )
        return DiskUsage(summary.getFileCount() - marker_count, summary.getLength())

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Write a JSON file atomically. Raises FileExistsError if it already exists."""
        temp_file = Location(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def create_folder(self, write: Callable[[str], object]) -> None:
        """Call `write` with a staging path that Spark readers ignore, then rename the output to this path."""
        staging_dir = Location(
            self._spark, self._path.getParent().toString()
        ).new_folder("_draft")
        try:
            write(f"{staging_dir.path}/content")
            (staging_dir / "content").rename(self)
        finally:
            staging_dir.remove()

    def rename(self, target: Location) -> None:
        """Move this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> OwnedDirectory:
        """Create a uniquely named subdirectory."""
        return OwnedDirectory(self, prefix)


class OwnedDirectory(Location):
    """A directory created by this process. It is the only kind of path that the library can delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def find_last_sequence_number(
    path_for: Callable[[int], Location], last_known: int = 0
) -> int:
    """Return the highest number among paths numbered 1, 2, 3 ... without gaps, or 0 if there are none.

    Uses exponential search to avoid listing a large directory.
    """
    step = 1
    while path_for(last_known + step).exists():
        last_known, step = last_known + step, step * 2
    candidates = range(last_known + 1, last_known + step)
    return last_known + bisect.bisect_left(
        candidates, True, key=lambda number: not path_for(number).exists()
    )
