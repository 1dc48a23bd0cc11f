"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

from __future__ import annotations

import base64
import heapq
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from switchback.llm import bpe
from switchback.llm.queries import RANK_FILE, read_vocabulary
from switchback.llm.rank_queue import RankQueue
from tests.comparing import collect_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
EDGE_CASE_CHARS = "ab st'lrevmd  \n\t\r\x1c\x85\u00a0\u2028\u300019½é漢🚲!\x00"


def make_tiktoken_encoder(
    ranks: dict[bytes, int] | None = None, pattern: str = bpe.SPLIT_PATTERN
):
    if ranks is None:
        lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1, max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    token_ids = vocabulary.encode(to_binary_array(texts))
    assert token_ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(token_ids) == to_binary_array(texts)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=40), min_size=1),
)
def test_supports_arbitrary_rank_order_and_custom_split_pattern(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*map(str.encode, tokens), *SINGLE_BYTES])
    }
    encode = make_tiktoken_encoder(ranks, r"\S+ ?| ")
    assert bpe.Vocabulary(ranks, r"\S+ ?| ").encode(
        to_binary_array(texts)
    ).to_pylist() == [encode(text) for text in texts]


def test_pre_tokenizer_matches_tiktoken_on_unicode_planes_with_letters():
    # A letter or digit merges with any first byte, so the token IDs show whether the next character shares its pre-token.
    tokens = [
        *SINGLE_BYTES,
        *(prefix + byte for prefix in (b"a", b"1") for byte in SINGLE_BYTES),
    ]
    encode = make_tiktoken_encoder({token: rank for rank, token in enumerate(tokens)})
    pre_tokenize = bpe.make_pre_tokenizer(bpe.SPLIT_PATTERN)
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    pairs = (prefix + character for prefix in "a1" for character in characters)
    assert [
        pair
        for pair in pairs
        if (len(pre_tokenize(pair)) == 1) != (encode(pair)[0] >= len(SINGLE_BYTES))
    ] == []


def test_contraction_after_new_unicode_character_matches_tiktoken(
    vocabulary, expected_ids
):
    texts = ["it\u088f's", "\U000323b0'll go", "7\U00011de0't"]
    assert vocabulary.encode(to_binary_array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_encodes_very_long_pre_tokens(vocabulary, expected_ids):
    letters = "".join(random.Random(1).choices("etaoinshrdlu", k=1_000_000))
    texts = [
        letters[:20_000],
        "a" * 20_001,
        "ab" * 9_000,
        " " * 10_000 + "x",
        "7" * 9_999,
        "漢" * 5_000,
    ]
    assert vocabulary.encode(to_binary_array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]
    assert vocabulary.decode(
        vocabulary.encode(to_binary_array([letters]))
    ) == to_binary_array([letters])


@given(st.lists(st.lists(st.integers(0, 299_999), max_size=5)))
def test_rank_queue_pops_buckets_in_min_heap_order(batches):
    queue, heap = RankQueue(300_000), []
    for ranks in batches + [[]] * sum(map(len, batches)):
        queue.push(np.array([*ranks, 300_000]), np.array([*ranks, 0]))
        for rank in ranks:
            heapq.heappush(heap, rank)
        assert bool(queue) == bool(heap)
        if heap:
            rank, positions = queue.pop()
            assert (
                positions.tolist()
                == [heapq.heappop(heap) for _ in positions]
                == [rank] * len(positions)
            )
            assert rank not in heap


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "one"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "token_ids", "decoded"
    )
    for result_df in (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        bpe.round_trip(docs, vocabulary),
    ):
        actual_rows = collect_rows(result_df)
        assert len(actual_rows) == len(texts)
        assert all(
            row["token_ids"] == expected_ids(row["text"] or "") for row in actual_rows
        )
        assert all(row["n_tokens"] == len(row["token_ids"]) for row in actual_rows)
        assert all(
            row["decoded"].decode() == (row["text"] or "") for row in actual_rows
        )
        assert_conflicting_columns_preserved(actual_rows)
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_decode_to_null_and_vocabulary_requires_all_bytes(
    spark, vocabulary
):
    token_table = pa.table(
        {"n": range(5), "token_ids": [[64], None, [64, -1], [None], [10**6]]}
    )
    assert values(
        bpe.decode(spark.createDataFrame(token_table), vocabulary), "decoded", "n"
    ) == [b"a", b"", None, None, None]
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
