"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile is a contiguous run of tokens shared by two sequences. Tiles are selected longest first and never overlap.
They can appear in any order, so a passage with reordered sentences is covered as well as a verbatim copy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cartferry.llm.blocks import lengths_to_offsets

# The base must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class RollingHash:
    """A Karp-Rabin rolling hash over 64-bit tokens that uses prefix sums to hash windows of any width."""

    def __init__(self, tokens: np.ndarray):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(tokens), base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        self._prefix = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        return (
            self._prefix[starts + width] - self._prefix[starts]
        ) * self._inverse_powers[starts]


class _TiledSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.hashes = RollingHash(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        marked_cumsum = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[:-width])
        return starts, self.hashes.windows(starts, width)


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Return tiles of at least ``min_length`` tokens, longest first, breaking ties by pattern then text position.

    Each pass binary-searches for the longest unmarked match and marks all tiles of that length.
    Pairs of matching windows are never enumerated, so highly repetitive inputs cost no more than other text.
    """
    sequences = (_TiledSequence(pattern), _TiledSequence(text))
    tiles = []
    length = _longest_match_length(*sequences, min_length, min(len(pattern), len(text)))
    while length >= min_length:
        tiles += _mark_tiles(*sequences, length)
        n_unmarked = len(pattern) - int(sequences[0].marked.sum())
        length = _longest_match_length(
            *sequences, min_length, min(length - 1, n_unmarked)
        )
    return tiles


def _longest_match_length(
    pattern: _TiledSequence, text: _TiledSequence, min_length: int, max_length: int
) -> int:
    """Return the longest length in range at which unmarked windows share a hash, or below ``min_length`` if none."""
    while min_length <= max_length:
        length = (min_length + max_length + 1) // 2
        if set(pattern.free_windows(length)[1].tolist()).isdisjoint(
            text.free_windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            min_length = length + 1
    return max_length


def _mark_tiles(
    pattern: _TiledSequence, text: _TiledSequence, length: int
) -> list[Tile]:
    starts_by_hash: dict[int, list[int]] = {}
    for start, window_hash in zip(
        *(values[::-1].tolist() for values in text.free_windows(length))
    ):
        starts_by_hash.setdefault(window_hash, []).append(start)
    tiles = []
    for start, window_hash in zip(
        *(values.tolist() for values in pattern.free_windows(length))
    ):
        pattern_span = slice(start, start + length)
        text_starts_desc = starts_by_hash.get(window_hash, [])
        while (
            text_starts_desc
            and text.marked[text_starts_desc[-1] : text_starts_desc[-1] + length].any()
        ):
            text_starts_desc.pop()
        if pattern.marked[start]:
            continue
        for text_start in reversed(text_starts_desc):
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                pattern.tokens[pattern_span], text.tokens[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles
