"""Data-parallel execution of a finite-state machine over chunks of its input.

A chunk's state map gives the exit state and output count for each possible entry state. Map composition is
associative, so a prefix scan (Hillis and Steele, 1986) resolves the actual entry state of every chunk in a
logarithmic number of vectorized steps.
"""

from __future__ import annotations

import numpy as np

CHUNK_LENGTH = 64


def to_chunks(symbols: np.ndarray, padding: int) -> np.ndarray:
    """Pad and reshape symbols so that row ``i`` holds the ``i``-th symbol of every chunk."""
    padded = np.pad(symbols, (0, -len(symbols) % CHUNK_LENGTH), constant_values=padding)
    return np.ascontiguousarray(padded.reshape(-1, CHUNK_LENGTH).T)


def scan_state_maps(
    exit_states: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative output count before each chunk and after the last, starting from state 0.

    Both arguments have one row per chunk and one column per entry state.
    """
    exit_states = exit_states.astype(np.intp)
    counts = counts.astype(np.int64)
    stride = 1
    row_starts = np.arange(len(exit_states))[:, None] * exit_states.shape[1]
    while stride < len(exit_states):
        flat_indices = row_starts[stride:] + exit_states[:-stride]
        counts[stride:] = counts[:-stride] + counts.take(flat_indices)
        exit_states[stride:] = exit_states.take(flat_indices)
        stride *= 2
    return np.append(0, exit_states[:, 0]), np.append(0, counts[:, 0])
