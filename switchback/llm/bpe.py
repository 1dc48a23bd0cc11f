"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Each task pre-tokenizes its texts and stores the distinct pre-tokens in a single linked list of bytes. Mergeable
pairs are queued in a `RankQueue` and merged one rank bucket at a time. Runtime is therefore near linear in the
input size, whether the input is many words or one multi-megabyte pre-token. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.llm import arrays
from switchback.llm.columns import iter_chunk_slices, map_texts, with_struct_fields
from switchback.llm.rank_queue import RankQueue

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points that became letters or numbers after Unicode 16. tiktoken uses Unicode 16, so it treats them as neither.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Large chunks amortize the per-chunk cost of each rank and each distinct pre-token.
_CHUNK_BYTES = 8 << 20
_PAIRS_PER_BATCH = 1 << 17
_ENCODED_SCHEMA = "token_ids ARRAY<INT>, n_tokens BIGINT"


class Vocabulary:
    """A BPE vocabulary. A token's rank is both its id and its merge priority (lowest first)."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.size = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array(
            [*sorted(merges), (self.size, self.size, self.size)]
        ).T
        self._pairs = left << 32 | right
        self._pair_ranks = merged.astype(np.int32)

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Executors do not need access to the file."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        if self.pattern == SPLIT_PATTERN:
            return _encode_distinct(*_split_before_words(texts), self._encode_texts)
        return self._encode_texts(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        ids, bounds = arrays.from_list_array(token_ids)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size))
        return pc.binary_join(
            arrays.to_list_array(
                self._tokens.take(pc.if_else(in_range, ids, None)), bounds
            ),
            b"",
        )

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `size` if the pair cannot be merged."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self.size
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        split = make_pre_tokenizer(self.pattern)
        batches = (
            [split(text.decode(errors="replace")) for text in texts[chunk].to_pylist()]
            for chunk in iter_chunk_slices(texts)
        )
        pre_tokens = pa.chunked_array(batches, pa.list_(pa.binary()))
        return _encode_distinct(
            *arrays.from_list_array(pre_tokens), self._encode_pieces
        )

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as token ids. Pre-tokens already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens).fill_null(-1).to_numpy()
        sizes = np.where(vocab_ids < 0, pc.binary_length(pre_tokens).to_numpy(), 1)
        sentinel_positions = arrays.sizes_to_bounds(sizes + 1)
        ids = np.full(sentinel_positions[-1] + 1, -1, np.int32)
        ids[sentinel_positions] = self.size
        ids[sentinel_positions[:-1][vocab_ids >= 0] + 1] = vocab_ids[vocab_ids >= 0]
        ids[ids < 0] = self._byte_ids[
            np.frombuffer(
                b"".join(pre_tokens.filter(vocab_ids < 0).to_pylist()), np.uint8
            )
        ]
        merged = _TokenLinkedList(ids, self).merge_all()
        is_sentinel = merged == self.size
        return arrays.to_list_array(
            merged[~is_sentinel],
            np.flatnonzero(is_sentinel) - np.arange(len(sentinel_positions)),
        )


def make_pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a function that splits text into pre-tokens. `SPLIT_PATTERN` is pinned to Unicode 16 letters and numbers."""
    split = regex.compile(pattern).findall
    if pattern != SPLIT_PATTERN:
        return split
    excluded = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    pinned = regex.compile(
        regex.sub(r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", pattern),
        regex.V1,
    )
    return lambda text: split(text) if text.isascii() else pinned.findall(text)


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by a visible ASCII character. Return the segments and per-text bounds.

    `SPLIT_PATTERN` always starts a match at these positions, so it only needs to run once per distinct segment.
    """
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    text_bounds = arrays.sizes_to_bounds(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) & (data[1:] >= ord("!")) & (data[1:] <= ord("~"))
    )
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_bounds)


def _encode_distinct(
    segments: pa.Array,
    bounds: np.ndarray,
    encode_fn: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Encode each distinct segment once and return the concatenated token ids for each row."""
    segments = segments.dictionary_encode()
    ids, id_bounds = arrays.from_list_array(
        encode_fn(segments.dictionary).take(segments.indices)
    )
    return arrays.to_list_array(ids, id_bounds[bounds])


class _TokenLinkedList:
    """A doubly linked list of tokens. Pre-tokens are delimited by sentinels, which never merge."""

    def __init__(self, tokens: np.ndarray, vocabulary: Vocabulary):
        positions = np.arange(len(tokens), dtype=np.int32)
        self.vocabulary = vocabulary
        self.tokens = tokens
        self.previous = positions - 1
        self.next = positions + 1
        # Current rank of the pair starting at each position. Queue entries with a different rank are stale.
        self.ranks = np.full_like(positions, vocabulary.size)
        self.queue = RankQueue(vocabulary.size)
        for batch in np.array_split(
            positions[:-1], len(tokens) // _PAIRS_PER_BATCH + 1
        ):
            self.ranks[batch] = vocabulary.rank_of_pairs(
                tokens[batch], tokens[batch + 1]
            )
            self.queue.push(self.ranks[batch], batch)

    def merge_all(self) -> np.ndarray:
        """Apply all merges in rank order, left to right within a rank, and return the remaining tokens."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.ranks[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions).astype(np.intp))
        return self.tokens[self.tokens >= 0]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        pos = self._without_overlaps(candidates)
        removed_pos = self.next[pos]
        prev_pos = self.previous[pos]
        next_pos = self.next[removed_pos]
        left = self.tokens[prev_pos]
        merged = np.full(len(pos), rank)
        follows_merge = np.flatnonzero(next_pos[:-1] == pos[1:]) + 1
        prev_pos[follows_merge], left[follows_merge] = pos[follows_merge - 1], rank
        left_ranks = self.vocabulary.rank_of_pairs(left, merged)
        right_ranks = self.vocabulary.rank_of_pairs(merged, self.tokens[next_pos])

        # A merge can create a lower-rank pair, which must be merged before the rest of this bucket.
        creates_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if creates_lower_rank.any():
            prefix = slice(creates_lower_rank.argmax() + 1)
            pos = pos[prefix]
            removed_pos = removed_pos[prefix]
            prev_pos = prev_pos[prefix]
            next_pos = next_pos[prefix]
            left_ranks = left_ranks[prefix]
            right_ranks = right_ranks[prefix]
            self.queue.push(self.ranks[candidates], candidates)

        self.tokens[pos], self.tokens[removed_pos] = rank, -1
        self.next[pos], self.previous[next_pos] = next_pos, pos
        self.ranks[removed_pos] = self.vocabulary.size
        self.ranks[pos] = right_ranks
        self.ranks[prev_pos] = left_ranks
        self.queue.push(
            np.concatenate([left_ranks, right_ranks]), np.concatenate([prev_pos, pos])
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (e.g. "aaaa"), starting with the first."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]


def encode(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add `token_ids` and `n_tokens` to each row.

    Special token strings are encoded as ordinary text. Null or empty text produces no tokens. Invalid UTF-8
    bytes are encoded as U+FFFD.
    """

    def encode_chunk(texts: pa.Array) -> tuple:
        ids = vocabulary.encode(texts)
        return ids, pc.list_value_length(ids)

    return with_struct_fields(
        docs, map_texts(encode_chunk, _ENCODED_SCHEMA, text, chunk_bytes=_CHUNK_BYTES)
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a binary `decoded` column, which may contain incomplete UTF-8 sequences.

    A null or empty list produces no bytes. A list containing a null or unknown id produces null.
    """
    return df.withColumn(
        "decoded", F.arrow_udf(lambda ids: vocabulary.decode(ids), "BINARY")(token_ids)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single UDF, so rows are exchanged between the JVM and Python only once."""

    def round_trip_chunk(texts: pa.Array) -> tuple:
        ids = vocabulary.encode(texts)
        return ids, pc.list_value_length(ids), vocabulary.decode(ids)

    return with_struct_fields(
        docs,
        map_texts(
            round_trip_chunk,
            f"{_ENCODED_SCHEMA}, decoded BINARY",
            text,
            chunk_bytes=_CHUNK_BYTES,
        ),
    )
