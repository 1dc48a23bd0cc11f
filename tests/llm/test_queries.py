"""Tests for the built-in corpus queries on sample tables, against SQL, brute force or held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from statistics import mean, median

import pytest

from switchback.llm import queries
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import run_corpus_query
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_jaccard_join import brute_force_jaccard_join

CLASSIFIER_COLUMNS = "doc_id:bigint,held_out:boolean,score:double,predicted:int"


def check_schema_and_collect(df, schema_prefix: str) -> list[dict]:
    """Assert that the schema starts with the given columns, then collect the rows."""
    assert df.schema.simpleString().startswith(f"struct<{schema_prefix}")
    return collect_rows(df)


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in run_corpus_query(f"SELECT doc_id, {column} FROM {table}", data_dir)
    }


def held_out(rows: list[dict], fold: int, of: int) -> list[dict]:
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % of == fold)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize(
    ("query", "definition", "columns"),
    [
        (
            queries.substring_dedup,
            queries.SUBSTRING_DEDUP_SQL,
            "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
        ),
        (
            queries.decontamination,
            queries.DECONTAMINATION_SQL,
            "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
        ),
        (
            queries.top_k_search,
            queries.TOP_K_SEARCH_SQL,
            "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
        ),
    ],
    ids=["substring_dedup", "decontamination", "top_k_search"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, definition, columns):
    assert_same_rows(
        check_schema_and_collect(query(spark, sample_dir), columns),
        run_corpus_query(definition, sample_dir),
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = check_schema_and_collect(
        queries.language_id(spark, sample_dir),
        "doc_id:bigint,held_out:boolean,lang_pred:string,score",
    )
    assert len(rows) == len(labels)
    assert (
        mean(
            row["lang_pred"] == labels[row["doc_id"]] for row in held_out(rows, 2, of=4)
        )
        >= 0.99
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [
        (queries.toxicity_classifier, "toxic", 1, 3),
        (queries.quality_classifier, "quality", 2, 4),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, query, label, fold, n_folds
):
    labels = read_column_by_doc_id(sample_dir, "labels", label)
    rows = check_schema_and_collect(query(spark, sample_dir), CLASSIFIER_COLUMNS)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_doc_id(sample_dir, "documents", "lang")
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    eval_rows = [
        row for row in held_out(rows, fold, n_folds) if row["doc_id"] in labels
    ]
    assert mean(row["predicted"] == labels[row["doc_id"]] for row in eval_rows) >= 0.95


def test_token_digests_match_tiktoken(spark, sample_dir):
    encode = make_tiktoken_encoder()
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(token_ids := encode(text)),
            "ids_sha256": hashlib.sha256(
                " ".join(map(str, token_ids)).encode()
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in read_column_by_doc_id(
            sample_dir, "documents", "text"
        ).items()
    ]
    assert_same_rows(
        check_schema_and_collect(
            queries.byte_bpe(spark, sample_dir), "doc_id:bigint,n_tokens:bigint"
        ),
        expected,
    )


def test_jaccard_join_matches_brute_force(spark, sample_dir):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    assert_same_rows(
        queries.ngram_jaccard_join(spark, sample_dir),
        brute_force_jaccard_join([*texts], [*texts.values()]),
    )


def test_low_quality_documents_have_higher_lm_scores_than_unlabelled(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = collect_rows(queries.lm_scoring(spark, sample_dir))
    low_quality_scores, unlabelled_scores = (
        [row["score"] for row in rows if labels.get(row["doc_id"]) == label]
        for label in (0, None)
    )
    assert all(row["is_target"] == (labels.get(row["doc_id"]) == 1) for row in rows)
    assert median(low_quality_scores) > median(unlabelled_scores) + 1


def test_url_filters_apply_listed_and_mined_rules(spark, sample_dir):
    columns = "page_id:bigint,host:string,path:string,rule:string,verdict:string"
    rows = check_schema_and_collect(queries.url_filters(spark, sample_dir), columns)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in queries.URL_LIST}
    assert len(rows) == len(run_corpus_query("SELECT page_id FROM pages", sample_dir))
    assert {(row["rule"], row["verdict"]) for row in rows if row["rule"]} == set(
        verdict_by_rule.items()
    )
    assert {row["verdict"] for row in rows if row["mined_rule"]} == {"allow", "block"}


@pytest.mark.parametrize("query", [queries.decontamination, queries.byte_bpe])
def test_multi_partition_input_is_scanned_once_with_column_pruning_and_no_shuffle(
    spark, sample_dir, configure, capsys, query
):
    configure("spark.sql.files.maxPartitionBytes", "100k")
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert re.findall("ArrowEvalPython|Exchange|FileScan", plan) == [
        "ArrowEvalPython",
        "FileScan",
    ]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
