"""Path utilities built on the Hadoop FileSystem API, so they support the same storage as Spark's readers."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches part files, partition folders, marker files, checksums and the staging folder of an uncommitted write.
_TABLE_ENTRY = re.compile(r"part-\d+-.*|\w+=.*|_[A-Z]+(-\w+)?|\..*\.crc|_temporary")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to, which may be on a remote file system."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise `FileNotFoundError` with `description` unless `path` exists or is a glob with at least one match."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path) and not filesystem.globStatus(hadoop_path):
        raise FileNotFoundError(f"Cannot find {description} at {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if overwriting `path` would delete anything other than a table written by Spark."""
    if exists(spark, path) and not (
        is_folder(spark, path)
        and all(map(_TABLE_ENTRY.fullmatch, list_folder_names(spark, path)))
    ):
        raise FileExistsError(
            f"Will not replace {path}, which is not a table written by Spark"
        )


def list_folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Format all paths as one "{a,b}" string in the JVM to avoid two Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    if not paths:
        return []
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers cannot observe a partial write."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.create(hadoop_path).close()


class ManagedFolders:
    """Creates uniquely named folders and restricts deletion to those folders and their direct children."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, prefix: str) -> str:
        """Create the folder `<prefix>-<uuid>` and return its path."""
        folder = f"{prefix}-{uuid.uuid4().hex}"
        make_folder(self._spark, folder)
        self._made.add(folder)
        return folder

    def remove(self, folder: str) -> None:
        """Recursively delete `folder` if this instance created it or its parent. Other paths are ignored."""
        if folder in self._made or folder.rpartition("/")[0] in self._made:
            filesystem, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            filesystem.delete(hadoop_path, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it on exit."""
    managed_folders = ManagedFolders(spark)
    folder = managed_folders.make(f"{parent}/temporary")
    try:
        yield folder
    finally:
        managed_folders.remove(folder)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
