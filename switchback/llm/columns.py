"""Helpers for processing text columns with NumPy in size-bounded chunks and adding the results to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from switchback.llm import arrays
from switchback.session import limit_arrow_batch_size

# Intermediate arrays take roughly a dozen bytes per byte of text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 19
ROW_KEY = ["key_a", "key_b"]

# Takes a chunk's texts as UTF-8 bytes, followed by any extra columns, and returns the output columns.
ChunkFunction = Callable[..., Sequence]


def encode_utf8(text: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of at most `chunk_bytes`, not counting the first text in each slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    bounds = arrays.run_bounds(end_offsets // chunk_bytes).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def map_texts(
    func: ChunkFunction,
    schema: str,
    text: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column with the result of `func` for each row. Columns not passed in stay in the JVM."""
    limit_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _apply_in_chunks(
                func, batch.flatten(), arrow_schema, chunk_bytes
            ):
                yield result.to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return udf(F.struct(*_alias_by_position(encode_utf8(text), *extra_cols)))


def flat_map_texts(
    df: DataFrame,
    func: ChunkFunction,
    schema: str,
    text: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk, producing any number of output rows."""
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_chunks(func, batch.columns, arrow_schema, chunk_bytes)

    return df.select(*_alias_by_position(encode_utf8(text), *extra_cols)).mapInArrow(
        process_batches, result_type
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "_result")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def row_key(doc_id: str, text: str) -> dict[str, Column]:
    """Build a 128-bit row key that is stable across scans. Only rows with the same id and text share a key."""
    return {
        name: F.xxhash64(F.lit(seed), doc_id, text) for seed, name in enumerate(ROW_KEY)
    }


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `lookup_df` onto `df` as a single struct column. Return the result and that column's name.

    `lookup_df` should be materialized, so that Spark knows its size and can split skewed join keys.
    """
    lookup_col = unique_column_name(df, "_found")
    key_cols = {key: unique_column_name(df, f"_{key}") for key in join_keys}
    keyed = df.withColumns({key_cols[key]: value for key, value in join_keys.items()})
    conditions = [
        F.col(name) == F.col(lookup_col)[key] for key, name in key_cols.items()
    ]
    return (
        keyed.join(
            lookup_df.select(F.struct("*").alias(lookup_col)), conditions, "left"
        ).drop(*key_cols.values()),
        lookup_col,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _alias_by_position(*columns: Column) -> list[Column]:
    return [column.alias(f"input_{index}") for index, column in enumerate(columns)]


def _apply_in_chunks(
    func: ChunkFunction,
    columns: Sequence[pa.Array],
    arrow_schema: pa.Schema,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunk_slices(columns[0], chunk_bytes):
        results = func(*(column[chunk] for column in columns))
        yield pa.record_batch(
            [_to_signed(result) for result in results], schema=arrow_schema
        )
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _to_signed(values):
    """Reinterpret uint64 hashes as int64, since Spark has no unsigned types."""
    return (
        values.view(np.int64)
        if isinstance(values, np.ndarray) and values.dtype == np.uint64
        else values
    )
