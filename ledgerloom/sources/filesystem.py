"""File utilities for any file system resolved through the cluster's Hadoop configuration."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Skip the `_SUCCESS` marker for folders that are only read once they have been published.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Parquet stores amounts at full width, and the default codec compresses them poorly.
ZSTD_OPTIONS = {"compression": "zstd"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


@contextmanager
def limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core, instead of one per folder, while creating a scan.

    A value set explicitly on the session takes precedence.
    """
    with _listing_lock:
        is_default = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        if is_default:
            spark.conf.set(
                _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(_LISTING_PARALLELISM_KEY)


class Location:
    """A file or folder on shared storage. `location / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self._path.getParent().toString())

    @property
    def bare_path(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    @property
    def encoded_uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def arrow_uri(self) -> str:
        """The URI that PyArrow uses to access this location from an executor."""
        return self.encoded_uri.replace("s3a://", "s3://", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)` without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def file_count(self) -> int:
        """Count the files in this folder recursively, including hidden files."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def fingerprint(self) -> str:
        """Return a fingerprint of the path, size and modification time, to detect redelivery."""
        if not self.exists():
            return f"{self} absent"
        size = self._fs.getContentSummary(self._path).getLength()
        return (
            f"{self} {size} {self._fs.getFileStatus(self._path).getModificationTime()}"
        )

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def overwrite(self, content: bytes) -> None:
        """Atomically overwrite a small file so that readers never see a partial write."""
        temp_path = self._path_class(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._without_checksums().create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._replace_with(temp_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"couldn't move {self} to {target}")

    def _replace_with(self, source) -> None:
        """Replace this file with `source` using an atomic rename."""
        if self._uri.startswith("file:"):
            if not self._without_checksums().rename(source, self._path):
                raise OSError(f"couldn't replace {self}")
            return
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._path.toUri(), self._fs.getConf()
        )
        context.rename(source, self._path, options)

    def _without_checksums(self):
        """Return a file system that skips local checksum files, as manual edits make them stale."""
        has_checksum_files = self._uri.startswith(
            "file:"
        ) and "getRawFileSystem" in dir(self._fs)
        return self._fs.getRawFileSystem() if has_checksum_files else self._fs

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path_class(self._path, pattern)) or []


class ScratchFolder(Location):
    """A uniquely named folder owned by this run. The library deletes no other kind of path."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def hand_over(self, name: str, target: Location) -> None:
        """Move a completed file to `target`, overwriting an existing file but never a folder."""
        if target.is_folder():
            raise IsADirectoryError(str(target))
        target._replace_with(self._path_class(self._path, name))

    def remove(self) -> None:
        self._fs.delete(self._path, True)
