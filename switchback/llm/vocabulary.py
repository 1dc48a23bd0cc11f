"""Encode texts as token IDs using a sharded vocabulary that grows with the corpus and is never collected.

1. Each chunk of texts assigns local IDs to its words, and sends the distinct words and their counts to the shards.
2. Each shard sums the counts, assigns global IDs to its words, and responds to each chunk in request order.
3. Each chunk replaces its local IDs with the global IDs.

A word is shuffled as a 64-bit hash, once per chunk that contains it. Frequent words get small IDs, which encode
as short varints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays, varints
from switchback.llm.columns import flat_map_texts
from switchback.llm.words import CASELESS, Words
from switchback.scratch import materialize

MIN_WORD_COUNT = 2
# Token 0 is left unused so that n-grams of different orders have distinct encodings.
START, END, UNKNOWN, FIRST_WORD = 1, 2, 3, 4

_BYTES_PER_WORD = 8
_CHUNKS_PER_SHARD = 4
_INDEXED_SCHEMA = (
    "place INT, n_words BIGINT, ranks BINARY, words ARRAY<BIGINT>, counts BINARY"
)
_REQUEST_SCHEMA = "chunk BIGINT, shard INT, words ARRAY<BIGINT>, counts BINARY"
_RESPONSE_SCHEMA = "chunk BIGINT, shard INT, ids BINARY, n_known BIGINT"


class EncodedTexts(NamedTuple):
    """A tokenized corpus of `total_length` tokens.

    `rows` has the columns `doc_id`, `n_words` and `tokens` (varint-encoded, from `START` to `END`). The vocabulary
    has `n_known` words. All IDs are below `n_ids`, but they are not contiguous.
    """

    rows: DataFrame
    total_length: int
    n_known: int
    n_ids: int


def encode_texts(
    docs: DataFrame, min_word_share: float, chunk_words: int, doc_id: str, text: str
) -> EncodedTexts:
    """Build the vocabulary and encode each text as token IDs.

    A word gets its own ID if it occurs at least `MIN_WORD_COUNT` times and makes up at least `min_word_share` of
    all words.
    """
    id_field = f"doc_id {docs.select(doc_id).schema[0].dataType.simpleString()}"
    indexed_df = flat_map_texts(
        docs,
        _index_chunk,
        f"{id_field}, {_INDEXED_SCHEMA}",
        text,
        F.col(doc_id),
        chunk_bytes=_BYTES_PER_WORD * chunk_words,
    )
    # A chunk's ID is the ID of its first row. Materialize it so that retried tasks see the same chunks.
    indexed_df = materialize(
        indexed_df.select(
            "*", *alias_columns(chunk="monotonically_increasing_id() - place")
        ),
        "chunk-words",
    )
    n_rows, n_words = indexed_df.selectExpr(
        "count(*)", "coalesce(sum(n_words), 0)"
    ).first()
    n_shards = max(math.ceil(n_words / (_CHUNKS_PER_SHARD * chunk_words)), 1)
    min_count = max(MIN_WORD_COUNT, min_word_share * n_words)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_shard_requests(batch.slice(row, 1), n_shards)
                for row in range(len(batch))
            )

    def assign_ids(requests: pa.Table) -> pa.Table:
        return _assign_word_ids(requests, n_shards, min_count)

    def encode(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return _encode_chunk(chunk, responses)

    requests_df = (
        indexed_df.filter("place = 0")
        .select("chunk", "words", "counts")
        .mapInArrow(build_requests, _REQUEST_SCHEMA)
    )
    responses_df = materialize(
        group_round_robin(requests_df, "shard").applyInArrow(
            assign_ids, _RESPONSE_SCHEMA
        ),
        "word-ids",
    )
    shard_sizes_df = responses_df.select("shard", "n_known").distinct()
    n_known, max_shard_size = shard_sizes_df.selectExpr(
        "coalesce(sum(n_known), 0)", "coalesce(max(n_known), 0)"
    ).first()
    cogrouped_chunks = (
        indexed_df.drop("words")
        .groupBy("chunk")
        .cogroup(responses_df.drop("n_known").groupBy("chunk"))
    )
    encoded_df = cogrouped_chunks.applyInArrow(
        encode, f"{id_field}, n_words BIGINT, tokens BINARY"
    )
    return EncodedTexts(
        encoded_df,
        n_words + 2 * n_rows,
        n_known,
        FIRST_WORD + max_shard_size * n_shards,
    )


def group_round_robin(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by `group_id_col`, partitioning equal-sized groups round-robin to avoid the skew of hash partitioning."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(n_partitions, group_id_col).groupBy(group_id_col)


def _rank_by_count(counts: np.ndarray) -> np.ndarray:
    """Return each count's 0-based rank in descending order. Ties keep their input order."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _index_chunk(texts: pa.Array, doc_ids: pa.Array) -> list:
    """Encode words as chunk-local frequency ranks. The first row also holds the sorted distinct hashes and counts."""
    words = Words(texts, CASELESS)
    unique_hashes, inverse, counts = np.unique(
        words.hashes(), return_inverse=True, return_counts=True
    )
    vocab_bounds = np.append(0, np.full(len(texts), len(unique_hashes)))
    return [
        doc_ids,
        np.arange(len(texts), dtype=np.int32),
        words.counts,
        varints.pack(_rank_by_count(counts)[inverse], words.bounds),
        arrays.to_list_array(unique_hashes.view(np.int64), vocab_bounds),
        varints.pack(counts, vocab_bounds),
    ]


def _build_shard_requests(first_row: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Split a chunk's sorted word hashes by shard. Shards are hash ranges, so each request is a contiguous slice."""
    words = first_row["words"].flatten()
    counts = varints.unpack(first_row["counts"])[0]
    shard_ids = (words.to_numpy().view(np.uint64) >> np.uint64(32)).astype(
        np.int64
    ) * n_shards >> 32
    bounds = arrays.run_bounds(shard_ids)
    return pa.record_batch(
        {
            "chunk": pa.repeat(first_row["chunk"][0], len(bounds) - 1),
            "shard": shard_ids[bounds[:-1]].astype(np.int32),
        }
        | {
            "words": arrays.to_list_array(words, bounds),
            "counts": varints.pack(counts, bounds),
        }
    )


def _assign_word_ids(requests: pa.Table, n_shards: int, min_count: float) -> pa.Table:
    """Assign global IDs to one shard's words. IDs interleave across shards, so no shard needs the others' sizes."""
    words, bounds = arrays.from_list_array(requests["words"])
    unique_hashes, inverse = np.unique(words.to_numpy(), return_inverse=True)
    total_counts = np.zeros(len(unique_hashes), np.int64)
    np.add.at(total_counts, inverse, varints.unpack(requests["counts"])[0])
    is_known = total_counts >= min_count
    ids = np.where(
        is_known,
        FIRST_WORD
        + _rank_by_count(total_counts) * n_shards
        + requests["shard"][0].as_py(),
        UNKNOWN,
    )
    responses = requests.select(["chunk", "shard"]).append_column(
        "ids", varints.pack(ids[inverse], bounds)
    )
    return responses.append_column(
        "n_known", pa.repeat(int(is_known.sum()), len(responses))
    )


def _encode_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
    ids = varints.unpack(responses.sort_by("shard")["ids"])[0]
    ids_by_rank = np.empty_like(ids)
    ids_by_rank[_rank_by_count(varints.unpack(chunk["counts"])[0])] = ids
    n_words = chunk["n_words"].to_numpy()
    bounds = arrays.sizes_to_bounds(n_words + 2)
    tokens = np.full(bounds[-1], END, np.int64)
    tokens[bounds[:-1]] = START
    tokens[arrays.expand_ranges(bounds[:-1] + 1, n_words)[1]] = ids_by_rank[
        varints.unpack(chunk["ranks"])[0]
    ]
    return chunk.select(["doc_id", "n_words"]).append_column(
        "tokens", varints.pack(tokens, bounds)
    )
