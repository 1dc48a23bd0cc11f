"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

Recompression assigns each window of words an anchor: a high-level symbol shared by all identical windows. About
eight consecutive windows have the same anchor. They form an anchor span, which is the unit that gets shuffled.

1. Find candidates. Count anchors across the corpus. Only a span with a shared anchor can contain a duplicate window.
2. Verify spans. If an entire span occurs twice, all its windows are duplicates. This covers passage interiors.
3. Verify windows. If a candidate span occurs once, at a passage boundary or by chance, count its windows together
   with those of one copy of each span with that anchor. Windows that occur once are marked as unique.

All three steps use partial aggregation before the shuffle, so a passage found in every document causes no skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays
from switchback.llm.columns import (
    ROW_KEY,
    flat_map_texts,
    join_lookup,
    map_texts,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from switchback.llm.recompression import window_anchors
from switchback.llm.words import SPANS_SCHEMA, VERBATIM, Words
from switchback.scratch import materialize

WINDOW_WORDS = 35

# Windows are indexed by their first word; `content` is a hash of the words that they cover.
_OCCURRENCE_SCHEMA = (
    "anchor BIGINT, content BIGINT, key_a BIGINT, key_b BIGINT, start INT"
)
_RESULT_SCHEMA = (
    f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_SCHEMA}, kept_text STRING"
)


def find_duplicate_spans(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` and `kept_text` to each document.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    `window` consecutive words that also occur at another position, in the same document or any other. All
    occurrences are removed, including the first. Windows are equal if their 64-bit anchor and content hashes match.

    `kept_text` omits the removed words and their trailing whitespace, and is otherwise unchanged. A null text has
    no words and an empty `kept_text`. Duplicate rows count as duplicate text. IDs may be null or non-unique.
    """
    annotated_df, spans_col, result = _annotate_duplicates(docs, window, doc_id, text)
    return with_struct_fields(annotated_df, result).drop(spans_col)


def remove_duplicate_spans(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from each text, and drop rows whose words are all removed.

    Rows without duplicate spans, including those with a null or empty text, are returned unchanged.
    """
    annotated_df, spans_col, result = _annotate_duplicates(docs, window, doc_id, text)
    result_name = unique_column_name(annotated_df, "_cut")
    result_col = F.col(result_name)
    is_unchanged = result_col["n_removed"] == 0
    filtered_df = annotated_df.withColumn(result_name, result).filter(
        is_unchanged | (result_col["n_removed"] < result_col["n_words"])
    )
    return filtered_df.withColumn(
        text, F.when(is_unchanged, F.col(text)).otherwise(result_col["kept_text"])
    ).drop(spans_col, result_name)


def _annotate_duplicates(
    docs: DataFrame, window: int, doc_id: str, text: str
) -> tuple[DataFrame, str, Column]:
    """Return `docs` with a temporary spans column, its name, and the `_RESULT_SCHEMA` struct derived from it."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    join_key = row_key(doc_id, text)
    texts = docs.select(*alias_columns(**join_key, text=F.col(text)))
    candidates_df = _find_candidate_spans(texts, window)
    spans_df = candidates_df.selectExpr(
        *ROW_KEY, "struct(start, stop) AS suspect"
    ).unionByName(
        _find_unique_windows(texts, candidates_df, window).selectExpr(
            *ROW_KEY, "struct(start, start + 1 AS stop) AS cleared"
        ),
        allowMissingColumns=True,
    )
    spans_by_row_df = spans_df.groupBy(*ROW_KEY).agg(
        *alias_columns(suspect="collect_set(suspect)", cleared="collect_list(cleared)")
    )
    annotated_df, spans_col = join_lookup(
        docs, join_key, materialize(spans_by_row_df, "repeat-marks")
    )
    result = map_texts(
        partial(_cut, window=window),
        _RESULT_SCHEMA,
        text,
        F.col(spans_col)["suspect"],
        F.col(spans_col)["cleared"],
    )
    return annotated_df, spans_col, result


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once."""
    schema = f"{_OCCURRENCE_SCHEMA}, stop INT, n_anchors INT"
    spans_df = flat_map_texts(
        texts,
        partial(_extract_anchor_spans, window=window),
        schema,
        "text",
        *map(F.col, ROW_KEY),
    )
    spans_df = materialize(spans_df, "stretches")
    shared_anchors_df = (
        spans_df.groupBy("anchor")
        .agg(*alias_columns(n="sum(n_anchors)"))
        .filter("n > 1")
        .select("anchor")
    )
    candidates_df = spans_df.drop("n_anchors").join(
        materialize(shared_anchors_df, "shared-anchors"), "anchor", "left_semi"
    )
    return materialize(candidates_df, "suspects")


def _find_unique_windows(
    texts: DataFrame, candidates_df: DataFrame, window: int
) -> DataFrame:
    """Return the windows within candidate spans that occur only once."""
    variants_df = candidates_df.groupBy("anchor", "content").agg(
        *alias_columns(
            copies="least(count(*), 2)", place="min(struct(key_a, key_b, start, stop))"
        )
    )
    variants_df = materialize(
        variants_df.select("anchor", "copies", "place.*"), "variants"
    )
    unresolved_anchors_df = materialize(
        variants_df.filter("copies = 1").select("anchor").distinct(), "anchors-in-doubt"
    )
    unresolved_spans_df = (
        variants_df.join(unresolved_anchors_df, "anchor", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(
            *alias_columns(
                stretches="collect_list(struct(anchor, copies, start, stop))"
            )
        )
    )
    unresolved_texts_df = texts.join(
        materialize(unresolved_spans_df, "stretches-in-doubt"), ROW_KEY
    )
    extra_cols = map(F.col, [*ROW_KEY, "stretches"])
    windows_df = flat_map_texts(
        unresolved_texts_df,
        partial(_extract_windows, window=window),
        f"{_OCCURRENCE_SCHEMA}, copies BIGINT",
        "text",
        *extra_cols,
    )
    # A single-row group keeps its position through `min`, which avoids joining counts back to frequent windows.
    counts_df = windows_df.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"),
        *(F.min(name).alias(name) for name in [*ROW_KEY, "start"]),
    )
    return counts_df.filter("copies = 1")


def _extract_anchor_spans(texts: pa.Array, *keys: pa.Array, window: int) -> tuple:
    """Return one row for each run of consecutive windows with the same anchor hash."""
    words = Words(texts, VERBATIM)
    word_hashes = words.hashes()
    text_idx, window_starts = arrays.ngram_starts(words.bounds, window)
    anchors, anchor_hashes = window_anchors(word_hashes, window)
    anchors = anchors[window_starts]
    bounds = arrays.run_bounds(text_idx, anchor_hashes[anchors])
    first_window = bounds[:-1]
    span_text_idx = text_idx[bounds[:-1]]

    # Several spans may share one anchor occurrence. Count it only in the first span.
    run_starts = arrays.run_bounds(anchors)[:-1]
    is_new_anchor = np.zeros(len(anchors), np.int32)
    is_new_anchor[run_starts[np.unique(anchors[run_starts], return_index=True)[1]]] = 1

    content_hashes = arrays.row_sums(
        arrays.ngram_hashes(word_hashes, window)[window_starts], bounds
    )
    span_starts = window_starts[first_window] - words.bounds[span_text_idx]
    location = (
        *(key.take(span_text_idx) for key in keys),
        span_starts,
        span_starts + np.diff(bounds),
    )
    return (
        anchor_hashes[anchors[first_window]],
        content_hashes,
        *location,
        arrays.row_sums(is_new_anchor, bounds),
    )


def _extract_windows(
    texts: pa.Array,
    key_a: pa.Array,
    key_b: pa.Array,
    stretches: pa.Array,
    *,
    window: int,
) -> tuple:
    """Explode the anchor spans in `stretches` into one row per window."""
    words = Words(texts, VERBATIM)
    spans, bounds = arrays.from_list_array(stretches)
    anchor, copies, start, stop = (field.to_numpy() for field in spans.flatten())
    span_idx, window_starts = arrays.expand_ranges(start, stop - start)
    text_idx = arrays.owners(bounds)[span_idx]
    content_hashes = arrays.ngram_hashes(words.hashes(), window)[
        words.bounds[text_idx] + window_starts
    ]
    return (
        anchor[span_idx],
        content_hashes,
        key_a.take(text_idx),
        key_b.take(text_idx),
        window_starts,
        copies[span_idx],
    )


def _cut(
    texts: pa.Array, suspect: pa.Array, cleared: pa.Array, *, window: int
) -> tuple:
    words = Words(texts, VERBATIM)
    duplicate_starts = np.flatnonzero(
        words.marked_by(suspect) & ~words.marked_by(cleared)
    )
    is_removed = (
        arrays.coverage(duplicate_starts, duplicate_starts + window, len(words)) > 0
    )
    n_removed = arrays.row_sums(is_removed, words.bounds, np.int64)
    return (
        words.counts,
        n_removed,
        words.spans_of(is_removed),
        words.without(is_removed),
    )
