"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from switchback.llm import arrays


@dataclass(frozen=True)
class WordRule:
    """Tokenisation settings: split on `separators` and, if `lower_case` is set, lowercase ASCII letters."""

    separators: bytes
    lower_case: bool


VERBATIM = WordRule(b" \t\n\v\f\r", lower_case=False)
CASELESS = WordRule(VERBATIM.separators, lower_case=True)
ALPHANUMERIC = WordRule(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

# Zero-based ranges of word indices within one text. `stop` is exclusive.
SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, stop: INT>>"


class Words:
    """A tokenised batch of texts, stored as offsets into one byte buffer.

    Word j is `data[starts[j]:ends[j]]`, and text i contains words `bounds[i]:bounds[i + 1]`.
    In `data`, text i starts at `offsets[i]` and has a newline on either side.
    """

    def __init__(self, texts: pa.Array, rule: WordRule):
        self.texts = texts.to_pylist()
        joined = b"\n".join([b"", *self.texts, b" " * 8])
        joined = joined.lower() if rule.lower_case else joined
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(rule.separators)] = False
        self.data = np.frombuffer(joined, np.uint8)
        self.in_word = np.frombuffer(joined.translate(is_word_byte.tobytes()), bool)
        transitions = np.flatnonzero(self.in_word[1:] != self.in_word[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.offsets = (
            arrays.sizes_to_bounds([len(text) + 1 for text in self.texts]) + 1
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def eight_bytes(self) -> np.ndarray:
        """Return a sliding eight-byte view of `data`, with one little-endian uint64 per byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` (at most eight) of each word, packed into a uint64."""
        shift_bits = 64 - 8 * np.minimum(self.ends - self.starts, n_bytes)
        return self.eight_bytes()[self.starts] << shift_bits.view(np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte blocks."""
        lengths = self.ends - self.starts
        hashes = arrays.hash_pairs(lengths.view(np.uint64), self.beginnings(8))
        long_words = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = arrays.expand_ranges(np.ones_like(long_words), n_blocks)
        block_hashes = arrays.hash_pairs(
            arrays.hash_integers(
                self.eight_bytes()[self.ends[long_words][word_idx] - 8 * block_idx]
            ),
            block_idx,
        )
        hashes[long_words] += arrays.row_sums(
            block_hashes, arrays.sizes_to_bounds(n_blocks)
        )
        return hashes

    def phrases(self, start_indices: np.ndarray, n: int) -> pa.Array:
        """Return the space-joined n-gram starting at each word index in `start_indices`."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        ngram_words = words_and_separators.take(
            2 * (start_indices[:, None] + np.arange(n)).ravel()
        )
        return pc.binary_join(
            arrays.to_list_array(ngram_words, n * np.arange(len(start_indices) + 1)),
            b" ",
        )

    def marked_by(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text spans (`SPANS_SCHEMA`) to a boolean mask of the words they cover."""
        flat_spans, bounds = arrays.from_list_array(spans)
        word_offsets = self.bounds[arrays.owners(bounds)]
        starts, stops = (
            word_offsets + field.to_numpy() for field in flat_spans.flatten()
        )
        return arrays.coverage(starts, stops, len(self)) > 0

    def spans_of(self, mask: np.ndarray) -> pa.Array:
        """Convert a word mask to per-text spans (`SPANS_SCHEMA`), one per maximal run of selected words."""
        text_idx, starts, stops = self._runs(mask)
        fields = [
            (word_idx - self.bounds[text_idx]).astype(np.int32)
            for word_idx in (starts, stops)
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "stop"])
        return arrays.to_list_array(
            spans, arrays.group_bounds(text_idx, len(self.texts))
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with the words selected by `mask` and their trailing separators removed."""
        text_idx, starts, stops = self._runs(mask)
        next_word_starts = np.append(self.starts, len(self.data))[stops]
        removed_ranges = (
            np.column_stack([self.starts[starts], next_word_starts])
            - self.offsets[text_idx, None]
        )
        cleaned_texts = list(self.texts)
        bounds = arrays.run_bounds(text_idx)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            text, slice_bounds = cleaned_texts[text_idx[lo]], [
                0,
                *removed_ranges[lo:hi].ravel().tolist(),
                None,
            ]
            cleaned_texts[text_idx[lo]] = b"".join(
                text[start:stop]
                for start, stop in zip(slice_bounds[::2], slice_bounds[1::2])
            )
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_idx = arrays.owners(self.bounds)
        run_bounds = arrays.run_bounds(text_idx, mask)
        is_selected = mask[run_bounds[:-1]]
        return (
            text_idx[run_bounds[:-1][is_selected]],
            run_bounds[:-1][is_selected],
            run_bounds[1:][is_selected],
        )
