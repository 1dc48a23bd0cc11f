"""Recompression (Jeż, 2015): repeatedly replace runs, and then pairs, of symbols with new symbols.

A new symbol's id is a hash of the symbols it replaces, and a hash of that id determines whether it can be the left
or the right half of a pair. All tasks therefore assign the same ids without needing a shared dictionary.

Each symbol tracks its context: the range of words that its creation depended on. A symbol is interior to any window
that contains its context. Identical windows have the same interior symbols at the same offsets, regardless of the
surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from switchback.llm import arrays

# Run compression extends every context to both neighbours, so do several pair steps for each run step.
_PAIR_STEPS = 3
_UNBOUNDED_CONTEXT = 1 << 30
_SEGMENT_WORDS = 100_000


class Symbols(NamedTuple):
    """A sequence of symbols, stored as parallel arrays of ids (`names`), lengths in words and context bounds."""

    names: np.ndarray
    n_words: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))

    def fit_in(self, window: int) -> np.ndarray:
        return self.context_stop <= self.context_start + window


def window_anchors(word_ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the anchor (longest interior symbol) of the window starting at each word.

    Returns the occurrence index of each window's anchor, and the symbol id of each occurrence. Every window has an
    anchor, since its own words are interior to it. An anchor depends only on its window, so very long texts are
    processed in overlapping segments; an occurrence in an overlap then has two indices.
    """
    anchors, symbol_ids = [], []
    for start in range(0, max(len(word_ids), 1), _SEGMENT_WORDS):
        local_anchors, local_ids = _segment_anchors(
            word_ids[start : start + _SEGMENT_WORDS + window - 1], window
        )
        anchors.append(sum(map(len, symbol_ids)) + local_anchors[:_SEGMENT_WORDS])
        symbol_ids.append(local_ids)
    return np.concatenate(anchors), np.concatenate(symbol_ids)


def _segment_anchors(
    word_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = Symbols(*map(np.concatenate, zip(*_interior_symbols(word_ids, window))))
    # Break ties by symbol id, then by step and position. None of these depends on anything outside the window.
    priority = np.minimum(symbols.n_words, 2047).astype(np.int64) << 52
    priority |= (symbols.names >> np.uint64(44)).view(np.int64) << 32
    priority |= np.arange(len(priority))
    first_window = np.maximum(symbols.context_stop - window, 0)
    max_priority = _max_over_covering_ranges(
        first_window, symbols.context_start + 1, priority, len(word_ids), window
    )
    return max_priority & 0xFFFFFFFF, symbols.names


def _interior_symbols(word_ids: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the word-level symbols, then each step's new symbols whose context fits in a window."""
    positions = np.arange(len(word_ids), dtype=np.int32)
    symbols = Symbols(word_ids, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for step in count():
        if not symbols.fit_in(window).any():
            return
        symbols, new_idx = (
            _compress_pairs(symbols, step)
            if step % (_PAIR_STEPS + 1)
            else _compress_runs(symbols)
        )
        yield symbols.take(new_idx[symbols.fit_in(window)[new_idx]])


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run of equal symbols into one. Its context includes both neighbours, which delimit the run."""
    bounds = arrays.run_bounds(symbols.names)
    merged = _merge(symbols, bounds, bounds[:-1] - 1, bounds[1:])
    lengths = np.diff(bounds)
    new_idx = np.flatnonzero(lengths > 1)
    merged.names[new_idx] = arrays.hash_pairs(merged.names[new_idx], lengths[new_idx])
    return merged, new_idx


def _compress_pairs(symbols: Symbols, step: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. An unpaired symbol's context includes the neighbour it failed to pair with."""
    multiplier = arrays.hash_integers(np.array([step])) | np.uint64(1)
    is_left = (symbols.names * multiplier).view(np.int64) < 0
    bounds = np.flatnonzero(
        np.concatenate([[True], is_left[1:] | ~is_left[:-1], [True]])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    merged = _merge(symbols, bounds, first - ~is_left[first], last + is_left[last])
    new_idx = np.flatnonzero(last > first)
    merged.names[new_idx] = arrays.hash_pairs(
        merged.names[new_idx], symbols.names[last[new_idx]]
    )
    return merged, new_idx


def _merge(
    symbols: Symbols,
    bounds: np.ndarray,
    first_context_idx: np.ndarray,
    last_context_idx: np.ndarray,
) -> Symbols:
    """Merge each group into one symbol with its first member's id and the combined context of its dependencies."""
    context_start = symbols.context_start.take(first_context_idx, mode="clip")
    context_stop = symbols.context_stop.take(last_context_idx, mode="clip")
    if first_context_idx[0] < 0:
        context_start[0] = -_UNBOUNDED_CONTEXT
    if last_context_idx[-1] == len(symbols.names):
        context_stop[-1] = _UNBOUNDED_CONTEXT
    n_words = np.diff(
        np.cumsum(symbols.n_words, dtype=np.int32)[bounds[1:] - 1], prepend=np.int32(0)
    )
    return Symbols(symbols.names[bounds[:-1]], n_words, context_start, context_stop)


def _max_over_covering_ranges(
    starts: np.ndarray,
    stops: np.ndarray,
    values: np.ndarray,
    size: int,
    max_length: int,
) -> np.ndarray:
    """Return the maximum value among the ranges covering each of `size` positions.

    Uses a reverse sparse table: each range is written as two blocks of power-of-two length, and each block's
    value is then propagated down to its two halves.
    """
    levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
    blocks = np.zeros((max_length.bit_length(), size), np.int64)
    for block_start in (starts, stops - (1 << levels)):
        np.maximum.at(blocks.ravel(), levels * size + block_start, values)
    for level in range(len(blocks) - 1, 0, -1):
        half_length = 1 << (level - 1)
        parents = blocks[level]
        children = blocks[level - 1]
        np.maximum(children, parents, out=children)
        np.maximum(
            children[half_length:], parents[:-half_length], out=children[half_length:]
        )
    return blocks[0]
