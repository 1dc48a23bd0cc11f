"""Builders for small test corpora. All texts, languages and insults are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

DOCUMENT_SCHEMA = {"doc_id": "BIGINT", "text": "STRING"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "12 34 !!",
    "é\u00a0漢字 🚲\x00x",
    "a" * 70_000,
]
# Names that collide with the operators' temporary columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    "_result",
    "_FOUND",
    "_hits",
    "_cut",
    "_language",
    "_key_a",
    "key_a",
    "input_0",
    "digest",
    "a.b",
    "x y",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Sequence | None = None
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, numbered from 0 unless `ids` is given."""
    rows = (
        {"doc_id": i if ids is None else ids[i], "text": text}
        for i, text in enumerate(texts)
    )
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names that operators must tolerate. Each column's value is its own name."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def to_binary_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def words(rng: random.Random, n: int, n_distinct: int = 5000) -> list[str]:
    return [f"w{rng.randrange(n_distinct)}" for _ in range(n)]


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "su", "te", "ran"),
) -> str:
    """Generate random text from `syllables`, averaging eight words per sentence."""
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.125) for word in random_words)


def run_corpus_query(sql: str, data_dir: str | Path) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()
