"""Recursive file listing on the executors, since Spark's scans skip empty and hidden files."""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerloom.sources.filesystem import Location

# Matches non-empty files that Spark's scans skip because of their path.
HIDDEN_FILE_PREDICATE = (
    r"(size_bytes > 0 AND file_path RLIKE r'(^|/)([.]|_[^=/]*(/|\z))|[.]_COPYING_\z')"
)

_PARALLEL_LISTING_DEPTH = 2


def list_files(root: Location) -> DataFrame:
    """Return the relative `file_path` and `size_bytes` of every file under `root`.

    Folders in the top levels are distributed across tasks, and each task lists its own subtrees.
    """
    num_partitions = root.spark.sparkContext.defaultParallelism
    entries = root.spark.sql(
        "SELECT '' AS file_path, CAST(NULL AS bigint) AS size_bytes"
    )
    for depth in range(_PARALLEL_LISTING_DEPTH + 1):
        expand_partition = partial(
            _expand_folders, root.arrow_uri, depth == _PARALLEL_LISTING_DEPTH
        )
        partitioned_entries = (
            entries.repartition(num_partitions, "file_path") if depth else entries
        )
        entries = partitioned_entries.mapInArrow(expand_partition, entries.schema)
    return entries.filter(r"file_path NOT RLIKE r'(^|/)[.][^/]*[.]crc\z'")


def _expand_folders(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row, identified by a null size, with the folder's entries."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for folder in (
            batch["file_path"].filter(batch["size_bytes"].is_null()).to_pylist()
        ):
            selector = FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
            entries = [
                {"file_path": entry.path[len(root) + 1 :], "size_bytes": entry.size}
                for entry in fs.get_file_info(selector)
                if entry.is_file or not recursive
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
