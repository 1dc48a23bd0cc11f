"""Predefined queries that apply each corpus operator to a whole table with its standard parameters.

Each takes a session and a directory with the tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
Texts and token ids are reported as SHA-256 digests; the underlying operators return the full values. Queries that
can be expressed in SQL are followed by a constant with reference DuckDB SQL, which the tests compare them against.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import bpe, url_filter
from switchback.llm.decontamination import find_contamination
from switchback.llm.jaccard_join import jaccard_join
from switchback.llm.language_id import fit_language_filters, identify_languages
from switchback.llm.lm_scoring import cross_entropy_difference
from switchback.llm.quality import fit_quality, score_quality
from switchback.llm.substring_dedup import find_duplicate_spans
from switchback.llm.top_k import top_k
from switchback.llm.toxicity import fit_toxicity, score_toxicity
from switchback.sources import filesystem
from switchback.sources.tables import repartition_if_small

RANK_FILE = "byte_bpe_50k.tiktoken"
URL_LIST = [
    url_filter.ListedRule(url_filter.BLOCK, "net", "/"),
    url_filter.ListedRule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.ListedRule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.ListedRule(url_filter.ALLOW, "org", "/fr/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` without enforcing a schema."""
    path = f"{data_dir}/{name}.parquet"
    filesystem.require_exists(spark, path, f"the table {name}")
    return spark.read.parquet(path)


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `RANK_FILE` in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return bpe.Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a duplicated 35-word span, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    deduplicated = find_duplicate_spans(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT row_no, place, word, n = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (row_no) GROUP BY row_no, doc_id
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds when fitting the filters."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find its offending sentences, holding out one of three folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(
        repartition_if_small(docs), fit_toxicity(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out, "score", "predicted", "offending")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and report the matching items."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_cols = alias_columns(
        n_items="BIGINT(size(item_ids))",
        items_sha256="sha2(array_join(array_sort(CAST(item_ids AS ARRAY<STRING>)), ','), 256)",
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT row_no, id, is_item, n, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, lengths WHERE NOT is_item OR n = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.place, doc.place + doc.n)) AS place
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE NOT is_item GROUP BY row_no, id
"""


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, quantizing to steps of 1/256."""
    quantize_expr = "transform(embedding, x -> IF(abs(DOUBLE(x)) < DOUBLE('inf'), floor(256 * DOUBLE(x)), NULL)) AS embedding"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantize_expr
    )
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5, exclude_own_id=True)


TOP_K_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(list_dot_product(query.steps, other.steps) AS BIGINT) AS score
    FROM vectors query, vectors other WHERE query.vec_id % 50 = 0 AND other.vec_id <> query.vec_id
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), read_vocabulary()
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and match count, matching on word 5-gram Jaccard similarity >= 0.8."""
    return jaccard_join(_read_documents(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(2, of=4)
    scored = score_quality(
        repartition_if_small(docs), fit_quality(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out, "score", "predicted")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower means more similar to those labelled high quality."""
    target_ids = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(_read_documents(spark, data_dir), target_ids)


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_LIST`, falling back to rules mined from the URLs that the list labels."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = pages.select(
        "url",
        url_filter.match_listed_rule(F.col("url"), URL_LIST)["verdict"].alias(
            "verdict"
        ),
    )
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labelled), URL_LIST
    ).drop("url")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Return a column that is true where the CRC-32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return F.expr(f"crc32(STRING(doc_id)) % {of} <=> {fold}").alias("held_out")
