"""Read ZIP exports and extract their GPX files.

A GPX member has a path ending in `.gpx` (case-insensitive) and a base name that does not start with a dot.
Member paths are flattened to that base name. An archive is treated as corrupt, and yields no files, if its
central directory cannot be read or any GPX member fails to extract.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from switchback.functions.parsing import base_name
from switchback.functions.sql import alias_columns
from switchback.operators.ordering import number_rows
from switchback.schemas import GPX_FILE
from switchback.scratch import materialize
from switchback.session import limit_arrow_batch_size
from switchback.sources import filesystem
from switchback.sources.folders import list_files, open_uri, with_content
from switchback.sources.tables import repartition_if_small

# Sort key for deduplicating members with the same base name. The latest version is kept.
VERSION_ORDER = "struct(uploaded_at, archive_id, member_no)"

ENTRY_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_path": pa.string(),
        "uploaded_us": pa.int64(),
        "damage": pa.string(),
        "n_members": pa.int64(),
        "member_no": pa.int32(),
        "member_path": pa.string(),
        "content": pa.binary(),
    }
)
_ENTRIES_PER_BATCH = 1024
# A batch is copied several times as it is built and sent, and the worker retains that memory after the task ends.
_BYTES_PER_BATCH = 1 << 20
# Archives whose GPX members exceed this total uncompressed size are streamed instead of fully buffered.
_MAX_BUFFERED_BYTES = 64 << 20


def list_gpx_archives(spark: SparkSession, path: str) -> DataFrame:
    """List one ZIP file or all those under a folder, with IDs in path order and modification time as `uploaded_at`.

    Content is not read. Instead, each row has the `root` URI that its `archive_path` is relative to.
    """
    filesystem.require_exists(spark, path, "ZIP exports")
    root = filesystem.qualify_path(spark, path)
    if filesystem.is_folder(spark, path):
        files = number_rows(
            list_files(spark, path).where(r"path RLIKE r'(?i)\.zip\z'"),
            ["path"],
            "archive_id",
        )
    else:
        arrow_fs, file_path = open_uri(root)
        file_info = arrow_fs.get_file_info(file_path)
        root = root.rpartition("/")[0]
        metadata = {
            "path": file_info.base_name,
            "size_bytes": file_info.size,
            "modified_at": file_info.mtime,
        }
        files = (
            spark.range(1)
            .toDF("archive_id")
            .withColumns({name: F.lit(value) for name, value in metadata.items()})
        )
    source_columns = alias_columns(
        archive_path="path", uploaded_at="modified_at", root=F.lit(root)
    )
    return files.select("archive_id", *source_columns, "size_bytes")


def read_gpx_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ZIP files under `folder` into an archive table. Each must fit in a single binary value (under 2 GB)."""
    files = with_content(
        list_gpx_archives(spark, folder).withColumn("path", F.col("archive_path")),
        folder,
    )
    return files.selectExpr(
        "archive_id", "archive_path", "uploaded_at", "content AS zip_bytes"
    )


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Return one row per archive, with `damage` or `n_members` set, plus one per GPX member of each valid archive."""
    limit_arrow_batch_size(archives.sparkSession)
    inputs = archives.selectExpr(
        "archive_id",
        "archive_path",
        "unix_micros(uploaded_at) AS uploaded_us",
        "zip_bytes",
    )
    return add_entry_metadata(
        repartition_if_small(inputs).mapInArrow(
            _unpack_batches, from_arrow_schema(ENTRY_SCHEMA)
        )
    )


def add_entry_metadata(entries: DataFrame) -> DataFrame:
    """Add the upload timestamp and each member's base name, size and checksum."""
    return entries.select(
        "*",
        *alias_columns(
            uploaded_at="timestamp_micros(uploaded_us)",
            file_name=base_name("member_path"),
            size_bytes="BIGINT(length(content))",
            sha256="sha2(content, 256)",
        ),
    )


def select_gpx_members(entries: DataFrame) -> DataFrame:
    """Select the GPX members from extracted entries, as one `GPX_FILE` row per file version."""
    return (
        entries.where("member_no IS NOT NULL")
        .selectExpr("*", "1L AS n_versions")
        .selectExpr(*GPX_FILE)
    )


def damaged_archives(entries: DataFrame) -> DataFrame:
    """Return the archives that failed to extract, with the failure reason."""
    corrupt_archives = entries.where("damage IS NOT NULL")
    return corrupt_archives.selectExpr(
        "archive_id", "archive_path", "uploaded_at", "damage AS reason"
    )


def get_latest_files(versions: DataFrame) -> DataFrame:
    """Return each file's latest version by upload time, archive ID and member number, with its total version count."""
    value_columns = [
        name for name in versions.columns if name not in ("file_name", "n_versions")
    ]
    latest_versions = versions.groupBy("file_name").agg(
        *alias_columns(
            winner=f"max_by(struct({', '.join(value_columns)}), {VERSION_ORDER})",
            n_versions="sum(n_versions)",
        )
    )
    return latest_versions.selectExpr("file_name", "winner.*", "n_versions")


def get_latest_members(members: DataFrame) -> DataFrame:
    """Deduplicate stored members by applying `get_latest_files` to their metadata only.

    Only duplicate file names are joined back, so no content is shuffled as long as they are few enough to broadcast.
    """
    duplicates = get_latest_files(members.drop("content")).where("n_versions > 1")
    duplicates = materialize(
        duplicates.selectExpr("file_name", f"{VERSION_ORDER} AS winner", "n_versions"),
        "contested",
    )
    joined = members.drop("n_versions").join(duplicates, "file_name", "left")
    return (
        joined.where(f"winner IS NULL OR winner = {VERSION_ORDER}")
        .fillna({"n_versions": 1})
        .selectExpr(*GPX_FILE)
    )


def list_gpx_member_infos(
    archive: zipfile.ZipFile,
) -> tuple[dict, list[tuple[dict, zipfile.ZipInfo]]]:
    """Return the archive-level entry and an `(entry, ZipInfo)` pair per GPX member, without reading content."""
    members = [
        ({"member_no": member_no, "member_path": info.filename}, info)
        for member_no, info in enumerate(archive.infolist())
        if _is_gpx(info.filename)
    ]
    return {
        "n_members": sum(not info.filename.endswith("/") for info in archive.infolist())
    }, members


def read_or_error_entry(read_entries: Callable[[], Iterable[dict]]) -> Iterable[dict]:
    """Return the result of `read_entries`, or a single error entry if it fails."""
    try:
        return read_entries()
    except MemoryError:
        raise
    # Corrupt archives raise errors from zipfile, struct, the codecs and file name decoding, with no narrower base class.
    except Exception as error:
        return [{"damage": f"{type(error).__name__}: {error}"}]


def batch_entries(
    entries: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield entries as Arrow record batches, bounded by both row count and content size."""
    batch, n_bytes = [], 0
    for entry in entries:
        batch.append(entry)
        n_bytes += len(entry.get("content") or b"")
        if len(batch) == _ENTRIES_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema=schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema=schema)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the archives in each Arrow batch, copying them to Python one at a time."""
    archives = (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(len(batch))
    )
    entries = (
        row | entry
        for row in archives
        for entry in read_or_error_entry(partial(_unpack, row.pop("zip_bytes")))
    )
    return batch_entries(entries, ENTRY_SCHEMA)


def _unpack(zip_bytes: bytes | None) -> Iterable[dict]:
    """Extract and validate all GPX members before returning any. Large archives are decompressed twice."""
    if zip_bytes is None:
        return [{"damage": "no content"}]
    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    archive_entry, members = list_gpx_member_infos(archive)
    entries = chain(
        [archive_entry],
        (member | {"content": archive.read(info)} for member, info in members),
    )
    if sum(info.file_size for _, info in members) <= _MAX_BUFFERED_BYTES:
        return list(entries)
    for _, info in members:
        archive.read(info)
    return entries


def _is_gpx(path: str) -> bool:
    name = path.rpartition("/")[2]
    return name[-4:].lower() == ".gpx" and not name.startswith(".")
