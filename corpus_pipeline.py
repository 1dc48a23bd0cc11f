"""From raw documents to token ids: keep known languages, drop near copies, cut repeats, drop leaks, tokenise.

Each stage takes a SparkSession, the output of the previous stage and the input table directory. All stages except
the last return the `documents` schema. Extra columns are passed through, all columns are nullable, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchback.llm import bpe
from switchback.llm.decontamination import decontaminate
from switchback.llm.jaccard_join import drop_near_duplicates
from switchback.llm.language_id import fit_language_filters, filter_known_languages
from switchback.llm.queries import read_corpus_table, read_vocabulary
from switchback.llm.substring_dedup import remove_duplicate_spans
from switchback.scratch import new_scratch_path, temporary_tables
from switchback.session import build_session
from switchback.sources.tables import repartition_if_small


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score too low for every language labelled in the corpus.

    Null and empty texts are dropped. Rows with a null `lang` are scored normally, and duplicate rows are kept or
    dropped together. If no language can be fitted (e.g. an unlabelled corpus), every text with a letter is kept.
    """
    filters = fit_language_filters(docs)
    return (
        filter_known_languages(docs, filters)
        if filters.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and duplicate rows collapse to one. Null or blank texts never match another document.
    """
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove any remaining long duplicate passages, and drop documents that become empty as a result.

    All occurrences are removed, including those in duplicate rows. Null, empty and short texts are kept.
    `n_chars` is recomputed.
    """
    return remove_duplicate_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`. `round_trips` flags whether the tokens decode back to the original text.

    All rows are kept, and null or empty texts produce no tokens. Existing `token_ids`, `n_tokens` and `round_trips`
    columns are overwritten, and any `decoded` column is dropped.
    """
    tokenised = bpe.round_trip(docs, read_vocabulary())
    return tokenised.withColumn(
        "round_trips", F.expr("decoded = BINARY(coalesce(text, ''))")
    ).drop("text", "decoded")


STAGES = [
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to Parquet and dropping its temporary tables."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with temporary_tables(spark):
            stage(spark, repartition_if_small(docs), sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the table of token ids")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_tables(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
