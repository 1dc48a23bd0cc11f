"""Builders for small test inputs. All names, tracks and documents are synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from switchback.schemas import INPUT_TABLES, Schema

START_TIME = datetime(2024, 1, 15, 22, 59, 40)
DEGREES_PER_METRE = 1 / 111_319.49

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def at(seconds: float | None) -> datetime | None:
    """Return the UTC timestamp `seconds` after `START_TIME`."""
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def make_arrow_table(schema: Schema | str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema or the named input table's schema. Omitted columns are null."""
    columns = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def numbered(rows: Iterable[dict], column: str = "row_no") -> list[dict]:
    return [{column: row_no, **row} for row_no, row in enumerate(rows, start=1)]


def points(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a `track_points` DataFrame with rows numbered in input order. `file_name` defaults to `a.gpx`."""
    return make_df(
        spark, "track_points", numbered({"file_name": "a.gpx", **row} for row in rows)
    )


def append_to_table(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def trkpt(lat=45.0, lon=5.0, ele=None, time=None, sensor=None) -> str:
    sensor_xml = (
        f"<x:data><x:velocity_smooth>{sensor}</x:velocity_smooth></x:data>"
        if sensor is not None
        else None
    )
    children = {
        "ele": ele,
        "time": f"{time.isoformat()}Z" if isinstance(time, datetime) else time,
        "extensions": sensor_xml,
    }
    inner_xml = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text is not None
    )
    return f'<trkpt lat="{lat}" lon="{lon}">{inner_xml}</trkpt>'


def trk(*segments: Iterable[str], label: str | None = None) -> str:
    type_xml = "" if label is None else f"<type>{label}</type>"
    return (
        f"<trk>{type_xml}"
        + "".join(f"<trkseg>{''.join(segment)}</trkseg>" for segment in segments)
        + "</trk>"
    )


def gpx(*children: str) -> str:
    root_tag = (
        '<gpx version="1.1" xmlns="urn:example:gpx" xmlns:x="urn:example:sensors">'
    )
    return (
        f'<?xml version="1.0" encoding="UTF-8"?>\n{root_tag}{"".join(children)}</gpx>\n'
    )


def make_short_ride_gpx(n_points: int = 3) -> str:
    return gpx(
        trk(
            [
                trkpt(45 + i / 1000, ele=100 + 2 * i, time=at(10 * i))
                for i in range(n_points)
            ],
            label="Ride",
        )
    )


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w") as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for path, content in members:
            archive.writestr(zipfile.ZipInfo(path), content)
    return buffer.getvalue()
