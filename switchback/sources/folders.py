"""Distributed listing, reading and writing of whole files in a folder tree.

Spark's file sources silently skip names that start with `_`, but real recordings can have names like `_draft.gpx`.
These functions use Arrow's file systems (local, HDFS, S3, GCS, Azure) on the executors, so no files are skipped.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from switchback.functions.sql import Expression, column
from switchback.scratch import materialize
from switchback.sources.filesystem import qualify_path

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_us": pa.int64(),
    }
)
_ENTRIES_PER_PAGE = 10_000
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 256 << 10


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` breadth-first, returning their relative `path`, `size_bytes` and `modified_at`."""
    filesystem, base_path = open_folder(spark, root)
    if filesystem.get_file_info(base_path).type != fs.FileType.Directory:
        raise FileNotFoundError(f"Cannot find a folder at {root}")

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            for children in _iter_folder_pages(filesystem, f"{base_path}/{folder}"):
                yield pa.record_batch(
                    [
                        [
                            child.path.removeprefix(f"{base_path}/")
                            for child in children
                        ],
                        [child.type == fs.FileType.Directory for child in children],
                        [child.size for child in children],
                        [(child.mtime_ns or 0) // 1000 for child in children],
                    ],
                    schema=_ENTRY_SCHEMA,
                )

    parallelism = spark.sparkContext.defaultParallelism
    levels = []
    folders = spark.sql("SELECT '' AS path")
    n_folders = 1
    while n_folders:
        children = folders.repartition(min(parallelism, n_folders)).mapInArrow(
            list_children, from_arrow_schema(_ENTRY_SCHEMA)
        )
        levels.append(materialize(children, "listing"))
        folders = levels[-1].where("is_folder")
        n_folders = folders.count()
    files = reduce(DataFrame.union, levels).where("NOT is_folder")
    return files.selectExpr(
        "path", "size_bytes", "timestamp_micros(modified_us) AS modified_at"
    )


def with_content(files: DataFrame, root: str, wanted: Expression = "true") -> DataFrame:
    """Read each `path` under `root` into a binary `content` column. Files not matching `wanted` are not read and get null."""
    filesystem, base_path = open_folder(files.sparkSession, root)

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(f"{base_path}/{path}") as source:
            return source.read()

    def append_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, row in enumerate(batch.select(["path", "wanted"]).to_pylist()):
                content = pa.array(
                    [read_file(row["path"]) if row["wanted"] else None], pa.binary()
                )
                yield batch.slice(row_idx, 1).append_column("content", content)

    total_cost_bytes = files.selectExpr(
        f"coalesce(sum(size_bytes + {_FILE_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_cost_bytes // _BYTES_PER_TASK,
    )
    flagged_files = files.withColumn("wanted", column(wanted)).repartition(
        n_partitions, "path"
    )
    return flagged_files.mapInArrow(
        append_content, f"{flagged_files.schema.toDDL()}, content BINARY"
    ).drop("wanted")


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's `content` to `<root>/<file_name>`. Task retries are idempotent."""
    filesystem, base_path = open_folder(files.sparkSession, root)
    filesystem.create_dir(base_path)

    def write_partition(rows: Iterator) -> None:
        for file_name, content in rows:
            if "/" in file_name:
                raise ValueError(f"Not a plain file name: {file_name!r}")
            with filesystem.open_output_stream(
                f"{base_path}/{file_name}", compression=None
            ) as target:
                target.write(content)

    files.select("file_name", "content").foreachPartition(write_partition)


def open_folder(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve `root` as Spark would and pass it to `open_uri`. Paths without a scheme use the default file system."""
    return open_uri(qualify_path(spark, root))


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a serializable Arrow file system and the path within it."""
    filesystem, base_path = fs.FileSystem.from_uri(
        quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )
    return filesystem, base_path.rstrip("/")


def _iter_folder_pages(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[Sequence[fs.FileInfo]]:
    """Yield a folder's entries in pages. Remote listings are fetched in full first, as Arrow cannot paginate them."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from batched(
            filesystem.get_file_info(fs.FileSelector(folder)), _ENTRIES_PER_PAGE
        )
        return
    with os.scandir(folder) as entries:
        for page in batched(entries, _ENTRIES_PER_PAGE):
            yield filesystem.get_file_info([entry.path for entry in page])
