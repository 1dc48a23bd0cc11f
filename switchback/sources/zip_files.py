"""Extract ZIP files of any size directly from storage.

One task reads a file's central directory. Its members are then range-partitioned, and each task reads only its own
byte ranges, so even a single export is extracted in parallel across the cluster. The rules in `archives` apply.
"""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from switchback.functions.sql import alias_columns
from switchback.scratch import materialize
from switchback.sources.archives import (
    ENTRY_SCHEMA,
    add_entry_metadata,
    list_gpx_member_infos,
    batch_entries,
    read_or_error_entry,
)
from switchback.sources.folders import open_uri

_ZIP_INFO_FIELDS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
_LISTING_SCHEMA = pa.schema(
    [
        *ENTRY_SCHEMA,
        ("root", pa.string()),
        *((name, pa.int64()) for name in _ZIP_INFO_FIELDS),
    ]
)
# The local file header starts with a signature and ends with the lengths of the name and extra field that follow it.
_LOCAL_HEADER = "<4s22xHH"
_LOCAL_HEADER_BYTES = 30
_LOCAL_HEADER_SIGNATURE = b"PK\x03\x04"
_UNPACKED_BYTES_PER_TASK = 256 << 20
_READ_AHEAD_BYTES = 4 << 20


def unpack_archive_files(files: DataFrame) -> DataFrame:
    """Extract files from `list_gpx_archives`. The result matches `unpack_archives` and reads materialized tables."""
    spark = files.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    inputs = files.selectExpr(
        "archive_id", "archive_path", "unix_micros(uploaded_at) AS uploaded_us", "root"
    )
    listing = materialize(
        inputs.repartition(parallelism).mapInArrow(
            _list_members, from_arrow_schema(_LISTING_SCHEMA)
        ),
        "members",
    )
    n_tasks = max(
        parallelism,
        listing.selectExpr("coalesce(sum(file_size), 0)").first()[0]
        // _UNPACKED_BYTES_PER_TASK,
    )
    members = listing.where("member_no IS NOT NULL").repartitionByRange(
        n_tasks, "archive_id", "header_offset"
    )
    unpacked = members.sortWithinPartitions("archive_id", "header_offset").mapInArrow(
        _unpack, from_arrow_schema(ENTRY_SCHEMA)
    )
    unpacked = materialize(add_entry_metadata(unpacked), "unpacked")

    errors = (
        unpacked.where("damage IS NOT NULL")
        .groupBy("archive_id")
        .agg(*alias_columns(fault="min_by(damage, member_no)"))
    )
    errors = materialize(errors, "damaged-archives")
    archives = listing.where("member_no IS NULL").join(errors, "archive_id", "left")
    status_columns = alias_columns(
        damage="coalesce(damage, fault)", n_members="IF(fault IS NULL, n_members, NULL)"
    )
    archives = archives.select(
        *(name for name in ENTRY_SCHEMA.names if name not in ("damage", "n_members")),
        *status_columns,
    )
    return unpacked.join(errors, "archive_id", "left_anti").unionByName(
        add_entry_metadata(archives)
    )


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_central_directory(source: io.BufferedReader) -> list[dict]:
        archive, members = list_gpx_member_infos(zipfile.ZipFile(source))
        return [
            archive,
            *(
                member | {name: getattr(info, name) for name in _ZIP_INFO_FIELDS}
                for member, info in members
            ),
        ]

    def iter_entries(file: dict) -> Iterator[dict]:
        with _open(file["root"], file["archive_path"]) as source:
            yield from (
                file | entry
                for entry in read_or_error_entry(
                    partial(read_central_directory, source)
                )
            )

    return batch_entries(
        (
            entry
            for batch in batches
            for file in batch.to_pylist()
            for entry in iter_entries(file)
        ),
        _LISTING_SCHEMA,
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[dict]:
        members = (member for batch in batches for member in batch.to_pylist())
        for location, archive_members in groupby(
            members, lambda member: (member["root"], member["archive_path"])
        ):
            with _open(*location) as source:
                for member in archive_members:
                    # Read the bytes outside the error handler, so a storage error fails the task and triggers a retry.
                    yield member | read_or_error_entry(
                        partial(
                            _inflate, _read_compressed_bytes(source, member), member
                        )
                    )[0]

    return batch_entries(iter_entries(), ENTRY_SCHEMA)


class _SeekableSource(io.BufferedReader):
    """A reader that raises the `OSError` that `zipfile` expects when it seeks before the start of a short file."""

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_END and -offset > self.raw.size():
            raise OSError("Cannot seek before the start of the file")
        return super().seek(offset, whence)


def _open(root: str, path: str) -> io.BufferedReader:
    filesystem, base = open_uri(root)
    return _SeekableSource(
        filesystem.open_input_file(f"{base}/{path}"), _READ_AHEAD_BYTES
    )


def _read_compressed_bytes(source: io.BufferedReader, member: dict) -> bytes | None:
    """Return a member's compressed bytes, or None if its central directory entry points to an invalid location."""
    if (
        not 0
        <= member["header_offset"]
        <= source.raw.size() - _LOCAL_HEADER_BYTES - member["compress_size"]
    ):
        return None
    source.seek(member["header_offset"])
    signature, *lengths = struct.unpack(_LOCAL_HEADER, source.read(_LOCAL_HEADER_BYTES))
    source.read(sum(lengths))
    return (
        source.read(member["compress_size"])
        if signature == _LOCAL_HEADER_SIGNATURE
        else None
    )


def _inflate(packed: bytes | None, member: dict) -> list[dict]:
    if packed is None:
        raise zipfile.BadZipFile(f"Bad header for file {member['member_path']!r}")
    info = zipfile.ZipInfo(member["member_path"])
    for name in _ZIP_INFO_FIELDS:
        setattr(info, name, member[name])
    return [{"content": zipfile.ZipExtFile(io.BytesIO(packed), "r", info).read()}]
