"""Vectorized path search over the tokenization automaton, with its tables stored as flat arrays.

This is the batched form of ``TokenAutomaton.path``. In each step, every active word follows an arc, tries a shorter
label, or backtracks, so a step takes a few array operations regardless of the number of words.
"""

from __future__ import annotations

import numpy as np

from cartferry.llm.blocks import lengths_to_offsets
from cartferry.llm.tokens.automaton import NO_TOKEN, ROOT, START, TokenAutomaton

# With this many active words or fewer, searching them individually is faster than a vectorized step.
STRAGGLERS = 24


class PathSearch:
    """Stores the transition table as a sorted array of gap bounds, and the trie as a bitmap of edges."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton
        self._lengths = np.array([len(label) for label in automaton.labels])
        self._next_shorter = np.array(automaton.next_shorter)
        self._token_at = np.array(automaton.token_at)

        width = len(automaton.labels) + 1
        rows = [
            state * width + np.array(gaps, np.int64)
            for state, gaps in sorted(automaton.gaps.items())
        ]
        self._gap_bounds = np.concatenate(rows)
        self._column = np.array(automaton.column)
        # The last entry is for NO_TOKEN, which precedes the first token of a word.
        self._row_after = np.array([*automaton.successor, START], np.int64) * width

        edges, self._children = np.array(sorted(automaton.child.items())).T.copy()
        self._edge_bits = np.zeros(len(automaton.token_at) * 4, np.int64)
        np.bitwise_or.at(self._edge_bits, edges >> 6, 1 << (edges & 63))
        self._edges_before = lengths_to_offsets(_popcount(self._edge_bits)).astype(
            np.int32
        )

    def token_ends(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token ending at each byte, or ``NO_TOKEN``. Words must be disjoint and non-empty."""
        longest_match = self._longest_labels(data, ends)
        token_by_end = np.full(len(data), NO_TOKEN, np.int32)
        position, token = starts, longest_match[starts]
        while len(starts) > STRAGGLERS:
            previous = np.where(position > starts, token_by_end[position - 1], NO_TOKEN)
            must_backtrack = token == NO_TOKEN
            can_advance = ~must_backtrack & self._may_follow(previous, token)
            token_by_end[position[must_backtrack] - 1] = NO_TOKEN
            token = np.where(must_backtrack, previous, token)
            position = (
                position
                + (can_advance.astype(np.int64) - must_backtrack) * self._lengths[token]
            )
            token_by_end[position[can_advance] - 1] = token[can_advance]
            token = np.where(
                can_advance,
                longest_match.take(position, mode="clip"),
                self._next_shorter[token],
            )
            active = np.flatnonzero(position < ends)
            starts, ends, position, token = (
                values[active] for values in (starts, ends, position, token)
            )
        for start, end in zip(starts.tolist(), ends.tolist()):
            tokens = self._automaton.path(data[start:end])
            token_by_end[start:end] = NO_TOKEN
            token_by_end[start - 1 + np.cumsum(self._lengths[tokens])] = tokens
        return token_by_end

    def _may_follow(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether each ``token`` is allowed after ``previous``.

        Every row has an even number of bounds, so a cell is in a gap if the total number preceding it is odd.
        """
        cells = self._row_after[previous] + self._column[token]
        # Search in ascending order for CPU cache locality.
        order = np.argsort(cells)
        bounds_before = np.empty_like(cells)
        bounds_before[order] = np.searchsorted(
            self._gap_bounds, cells[order], side="right"
        )
        return bounds_before & 1 == 0

    def _longest_labels(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        symbols = np.frombuffer(data, np.uint8)
        longest_match = np.full(len(data), NO_TOKEN, np.int32)
        word_continues = np.arange(len(data)) < len(data) - 1
        word_continues[ends - 1] = False
        position = np.arange(len(data))
        node = np.full(len(data), ROOT)
        depth = 0
        while len(position):
            matched, node = self._descend(node << 8 | symbols[position])
            position = position[matched]
            token = self._token_at[node]
            terminal_idx = np.flatnonzero(token != NO_TOKEN)
            longest_match[position[terminal_idx] - depth] = token[terminal_idx]
            active = np.flatnonzero(word_continues[position])
            position = position[active] + 1
            node = node[active]
            depth = depth + 1
        return longest_match

    def _descend(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the edges found in the trie, and their child nodes, looked up by bitmap rank."""
        prefix_bits = self._edge_bits[edges >> 6] << (~edges & 63)
        found = np.flatnonzero(prefix_bits < 0)
        return (
            found,
            self._children[
                self._edges_before[edges[found] >> 6]
                + _popcount(prefix_bits[found])
                - 1
            ],
        )


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits.view(np.uint64))
