"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a hash set. Tasks hash every sliding window of each document
and verify each hit against the benchmark's words, so hash collisions cannot cause false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays
from switchback.llm.columns import (
    ROW_KEY,
    ascii_lower,
    iter_chunk_slices,
    join_lookup,
    map_texts,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from switchback.llm.words import ALPHANUMERIC, SPANS_SCHEMA, Words
from switchback.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20

# Matches the same words as `ALPHANUMERIC`, provided A-Z have already been lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ENTRY_OVERHEAD_BYTES = 40
_HITS_PER_BATCH = 1 << 17


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans`, `item_ids` (sorted) and `contaminated` to each document.

    `benchmark` has the columns `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Each item is split into sliding windows of `window` words; a shorter item
    forms a single window. A document word counts as a hit if it falls within a match of any window.

    If the benchmark windows exceed `max_broadcast_bytes`, they are split into shards of that size and the
    documents are scanned once per shard. The result is the same, except that `hit_spans` may then overlap.

    Null or empty text has no words or windows. Duplicate items count once. An item with a null id still
    produces hits, but is omitted from `item_ids`.
    """
    scanned, hits_col = _match_benchmark(
        docs, benchmark, window, max_broadcast_bytes, doc_id, text
    )
    spans = F.col(hits_col)["spans"]
    hit_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["stop"] - 1))
    )
    result_cols = alias_columns(
        n_words=F.col(hits_col)["n_words"],
        n_hit=F.size(F.array_distinct(hit_positions)).cast("long"),
        hit_spans=F.array_sort(spans),
        item_ids=F.array_sort(F.array_distinct(F.col(hits_col)["items"])),
        contaminated=F.size(spans) > 0,
    )
    return with_struct_fields(scanned, F.struct(*result_cols)).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    remove: str = "documents",
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop contaminated rows (`remove="documents"`) or strip the matched spans from their text (`remove="spans"`).

    Matching follows `find_contamination`. Clean rows, including those with null text, are left unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned, hits_col = _match_benchmark(
        docs, benchmark, window, max_broadcast_bytes, doc_id, text
    )
    spans = F.col(hits_col)["spans"]
    if remove == "documents":
        return scanned.filter(F.size(spans) == 0).drop(hits_col)
    cleaned_text = map_texts(_remove_spans, "rest STRING", text, spans)["rest"]
    return scanned.withColumn(
        text, F.when(F.size(spans) > 0, cleaned_text).otherwise(F.col(text))
    ).drop(hits_col)


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    max_broadcast_bytes: int,
    doc_id: str,
    text: str,
) -> tuple[DataFrame, str]:
    """Add a struct column of `n_words`, `spans` and `items` to `docs`. Return the result and that column's name."""
    windows = _benchmark_windows(benchmark, window)
    entry_bytes_sql = f"octet_length(phrase) + coalesce(octet_length(STRING(item_id)), 0) + {_ENTRY_OVERHEAD_BYTES}"
    total_bytes = windows.selectExpr(f"sum({entry_bytes_sql})").first()[0] or 1
    n_shards = math.ceil(total_bytes / max_broadcast_bytes)
    schema = f"n_words BIGINT, spans {SPANS_SCHEMA}, items ARRAY<{windows.schema['item_id'].dataType.simpleString()}>"

    def match_shard(shard: int) -> Column:
        shard_windows = windows.filter(
            f"pmod(xxhash64(phrase, item_id), {n_shards}) = {shard}"
        )
        entries = shard_windows.groupBy("phrase", "n").agg(
            F.collect_set("item_id").alias("items")
        )
        # Broadcast a plain tuple so executors can deserialize it without this package installed.
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_WindowIndex.of(entries.toArrow()))
        )
        return map_texts(
            lambda texts: _WindowIndex(*broadcast_index.value).scan(texts), schema, text
        )

    hits_col = unique_column_name(docs, "_hits")
    if n_shards == 1:
        return docs.withColumn(hits_col, match_shard(0)), hits_col

    join_keys = row_key(doc_id, text)
    shard_hits = (
        docs.select(*alias_columns(**join_keys, hits=match_shard(shard)))
        for shard in range(1, n_shards)
    )
    hits = reduce(
        DataFrame.union,
        (materialize(df.filter("size(hits.spans) > 0"), "hits") for df in shard_hits),
    )
    agg_exprs = {
        name: f"flatten(collect_set(hits.{name}))" for name in ("spans", "items")
    }
    joined, lookup_col = join_lookup(
        docs,
        join_keys,
        materialize(hits.groupBy(*ROW_KEY).agg(*alias_columns(**agg_exprs)), "hits"),
    )
    merged = F.col(hits_col)
    for name in agg_exprs:
        merged = merged.withField(
            name,
            F.concat(
                F.col(hits_col)[name], F.coalesce(F.col(lookup_col)[name], F.array())
            ),
        )
    return (
        joined.withColumn(hits_col, match_shard(0))
        .withColumn(hits_col, merged)
        .drop(lookup_col),
        hits_col,
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its `item_id`, word count `n` and space-joined `phrase`."""
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    return (
        benchmark.select("item_id", words.alias("words"))
        .filter("size(words) > 0")
        .selectExpr("*", f"least(size(words), {window}) AS n")
        .selectExpr(
            "item_id",
            "n",
            "explode(transform(sequence(1, size(words) - n + 1), i -> BINARY(array_join(slice(words, i, n), ' '))))"
            " AS phrase",
        )
    )


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, with a bitmap prefilter on the low bits of the hashes."""

    lengths: list[int]
    hashes: np.ndarray
    phrases: pa.Array
    items: pa.Array
    occupied: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> _WindowIndex:
        phrases = entries["phrase"].combine_chunks()
        n_words = entries["n"].to_numpy()
        lengths = np.unique(n_words).tolist()
        hashes = np.zeros(len(phrases), np.uint64)
        for chunk in iter_chunk_slices(phrases):
            words = Words(phrases[chunk], ALPHANUMERIC)
            word_hashes = words.hashes()
            for n in lengths:
                row_idx = np.flatnonzero(n_words[chunk] == n)
                hashes[chunk][row_idx] = arrays.ngram_hashes(word_hashes, n)[
                    words.bounds[row_idx]
                ]
        occupied = np.zeros(1 << max(len(hashes).bit_length() + 3, 18), bool)
        occupied[hashes.view(np.int64) & len(occupied) - 1] = True
        order = np.argsort(hashes)
        return cls(
            lengths,
            hashes[order],
            phrases.take(order),
            entries["items"].combine_chunks().take(order),
            occupied,
        )

    def scan(self, texts: pa.Array) -> tuple:
        words = Words(texts, ALPHANUMERIC)
        is_hit = np.zeros(len(words), bool)
        packed_hits = [np.empty(0, np.int64)]
        for n, starts, text_idx, entry_idx in self._occurrences(words):
            is_hit |= arrays.coverage(starts, starts + n, len(words)) > 0
            packed_hits.append(text_idx << 32 | entry_idx)
        text_idx, entry_idx = np.divmod(np.unique(np.concatenate(packed_hits)), 1 << 32)
        items, item_bounds = arrays.from_list_array(self.items.take(entry_idx))
        text_bounds = item_bounds[arrays.group_bounds(text_idx, len(texts))]
        return (
            words.counts,
            words.spans_of(is_hit),
            arrays.to_list_array(items, text_bounds),
        )

    def _occurrences(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of verified hits as (window length, start word indices, text indices, entry indices)."""
        word_hashes = words.hashes()
        for n in self.lengths:
            hashes = arrays.ngram_hashes(word_hashes, n)
            candidates = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & len(self.occupied) - 1]
            )
            for starts in np.array_split(
                candidates, len(candidates) // _HITS_PER_BATCH + 1
            ):
                yield n, *self._verified(words, n, starts, hashes[starts])

    def _verified(
        self, words: Words, n: int, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        low, high = (
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        )
        candidate_idx, entry_idx = arrays.expand_ranges(low, high - low)
        starts = starts[candidate_idx]
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        same_words = pc.equal(
            words.phrases(starts, n), self.phrases.take(entry_idx)
        ).to_numpy(zero_copy_only=False)
        is_match = same_words & (starts + n <= words.bounds[text_idx + 1])
        return starts[is_match], text_idx[is_match], entry_idx[is_match]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    words = Words(texts, ALPHANUMERIC)
    return [words.without(words.marked_by(spans))]
