"""Tests for the corpus pipeline, using a synthetic corpus with content for each stage to remove."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from switchback.llm.queries import read_vocabulary
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = {
    "doc_id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "source": "STRING",
    "n_chars": "BIGINT",
}


def write_tables(
    spark, data_dir, rows: list[dict], benchmark_texts: list[str | None]
) -> None:
    benchmark_rows = (
        {"item_id": item_id, "text": text}
        for item_id, text in enumerate(benchmark_texts)
    )
    make_df(
        spark, {"item_id": "BIGINT", "text": "STRING"}, benchmark_rows
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "n_tokens"
    ).write.parquet(f"{data_dir}/documents.parquet")


def run_pipeline(spark, data_dir, rows: list[dict], benchmark_texts: list[str | None]):
    write_tables(spark, data_dir, rows, benchmark_texts)
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_each_filter_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(10)} | {
        10: generate_text(rng, 100_000),
        None: generate_text(rng, 30),
    }
    shared_passage, benchmark_text, prefix, suffix = (
        generate_text(rng, n_words) for n_words in (60, 12, 80, 80)
    )
    dirty_texts = {
        20: None,
        21: "",
        22: "12345 !!!",
        23: "ξένη γλώσσα",
        24: clean_texts[0],
        25: f"{clean_texts[1]} kalo",
    }
    dirty_texts |= {
        26: f"{prefix}\n{shared_passage}",
        27: f"{shared_passage} {suffix}",
        28: shared_passage,
        29: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    texts = clean_texts | dirty_texts
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None if doc_id in (3, 23) else "xx"}
        for doc_id, text in texts.items()
    ]

    actual_rows = collect_rows(
        run_pipeline(spark, tmp_path, rows + rows[:3], [benchmark_text, None])
    )
    decoded = (
        read_vocabulary()
        .decode(pa.array([row["token_ids"] for row in actual_rows]))
        .cast(pa.string())
        .to_pylist()
    )
    assert {
        row["doc_id"]: text for row, text in zip(actual_rows, decoded)
    } == clean_texts | {26: f"{prefix}\n", 27: suffix}
    assert len(actual_rows) == len(clean_texts) + 2
    assert all(
        row["round_trips"] and row["n_chars"] == len(text)
        for row, text in zip(actual_rows, decoded)
    )
    assert_conflicting_columns_preserved(actual_rows)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [None, 1, 2]),
        ("ngram_jaccard_join", [4]),
        ("substring_dedup", [4, 4]),
        ("decontamination", [5]),
        ("byte_bpe", []),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, dropped):
    rng = random.Random(2)
    texts = {
        1: None,
        2: "",
        3: generate_text(rng, 20_000),
        4: generate_text(rng, 60),
        5: generate_text(rng, 12),
    }
    rows = [
        {"doc_id": doc_id, "text": texts[doc_id], "lang": "xx"}
        for doc_id in [*texts, 4]
    ]
    rows.append(dict.fromkeys(DOCUMENTS_SCHEMA))
    write_tables(spark, tmp_path, rows, [texts[5], None, ""])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    actual_rows = collect_rows(result_df)
    assert Counter([row["doc_id"] for row in actual_rows] + dropped) == Counter(
        row["doc_id"] for row in rows
    )
    assert name == "byte_bpe" or result_df.dtypes == docs.dtypes
    assert_conflicting_columns_preserved(actual_rows)


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, tmp_path
):
    texts = ["kalo misu", "ξένη", "12 !!", "", None]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )
    filtered_df = corpus_pipeline.filter_by_language(spark, docs, str(tmp_path))
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [0, 1]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
