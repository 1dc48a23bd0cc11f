"""Tests for word tokenization, hashing and removal, with regular expressions as the reference tokenizer."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from switchback.llm import arrays
from switchback.llm.columns import iter_chunk_slices
from switchback.llm.words import ALPHANUMERIC, VERBATIM, Words
from tests.llm.corpus import to_binary_array

TEXTS = st.lists(st.text("aaaaaaabB é\u00a0\x00\t\n-_7", max_size=40), max_size=6)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        word.decode() for word in words.phrases(np.arange(len(words)), 1).to_pylist()
    ]
    return [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_tokenization_matches_regex(texts):
    assert to_word_lists(Words(to_binary_array(texts), VERBATIM)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    assert to_word_lists(Words(to_binary_array(texts), ALPHANUMERIC)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))
        for text in texts
    ]


@given(TEXTS, st.integers(1, 7))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = Words(to_binary_array(texts), VERBATIM)
    starts = arrays.ngram_starts(words.bounds, n)[1]
    hashes = arrays.ngram_hashes(words.hashes(), n)[starts].tolist()
    phrases = words.phrases(starts, n).to_pylist()
    assert len(set(hashes)) == len(set(phrases)) == len(set(zip(hashes, phrases)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)] + [
        "a" * n for n in range(1, 101)
    ]
    assert len(
        set(Words(to_binary_array(variants), VERBATIM).hashes().tolist())
    ) == len(variants)


def test_removal_preserves_whitespace_and_spans_stop_at_document_boundaries():
    words = Words(to_binary_array([" a  b\nc\td ", "e f", "", "g"]), VERBATIM)
    mask = np.array([0, 1, 0, 1, 1, 0, 1], bool)
    assert words.without(mask).to_pylist() == [" a  c\t", "f", "", ""]
    spans = words.spans_of(mask)
    assert [[tuple(span.values()) for span in row] for row in spans.to_pylist()] == [
        [(1, 2), (3, 4)],
        [(0, 1)],
        [],
        [(0, 1)],
    ]
    assert (words.marked_by(spans) == mask).all()


def test_chunks_cover_all_texts_with_bounded_size():
    texts = to_binary_array(["x" * n for n in (3, 3, 3, 50, 0, 0, 4, 9)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 10 for chunk in chunks)
    assert not list(iter_chunk_slices(texts[:0]))
