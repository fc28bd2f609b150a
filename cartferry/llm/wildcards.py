"""Multi-pattern glob matching with the Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern position is one bit in a state vector that spans as many 64-bit words as needed. Each input symbol
advances all patterns with one shift and one mask, and ``*`` is a self-loop that lets a bit stay set.

Patterns and inputs have the same number of fields, such as host and path. ``*`` matches any sequence of bytes
and ``?`` any single byte, but neither crosses a field boundary. A pattern must match the entire input.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartferry.llm.blocks import TextBlock

# Delimits the fields of an input. This byte never occurs in valid UTF-8.
FIELD_SEPARATOR = b"\xff"

_WORD_BITS = 64


class WildcardAutomaton:
    """Glob patterns compiled to bitmasks. Each pattern has a start bit, then one bit per literal byte or ``?``."""

    def __init__(self, patterns: Sequence[Sequence[str]]):
        byte_masks, any_mask, loop_mask, start_mask, final_bits, bit = (
            [0] * 256,
            0,
            0,
            0,
            [],
            0,
        )
        for fields in patterns:
            start_mask |= 1 << bit
            for byte in FIELD_SEPARATOR.join(field.encode() for field in fields):
                if byte == ord("*"):
                    loop_mask |= 1 << bit
                    continue
                bit += 1
                if byte == ord("?"):
                    any_mask |= 1 << bit
                else:
                    byte_masks[byte] |= 1 << bit
            final_bits.append(bit)
            bit += 1
        self._words = bit // _WORD_BITS + 1
        self._final_bits = np.array(final_bits, np.int64)
        within_field = [byte != ord(FIELD_SEPARATOR) for byte in range(256)]
        self._advancing = self._as_words(
            [mask | any_mask * inside for mask, inside in zip(byte_masks, within_field)]
        )
        self._looping = self._as_words([loop_mask * inside for inside in within_field])
        self._starts, self._finals = self._as_words(
            [start_mask, sum(1 << bit for bit in final_bits)]
        )

    def first_match(self, inputs: pa.Array) -> pa.Array:
        """Return the index of the first matching pattern for each input, or null if none matches."""
        accepted = self._run(inputs) & self._finals
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_idx]
        lowest_bit = word_idx * _WORD_BITS + np.bitwise_count(~bits & (bits - 1))
        return pa.array(np.searchsorted(self._final_bits, lowest_bit), mask=bits == 0)

    def _run(self, inputs: pa.Array) -> np.ndarray:
        """Return each input's final state. Inputs advance in lockstep, longest first, so active ones form a prefix."""
        block = TextBlock.of(inputs)
        lengths = pc.binary_length(inputs).to_numpy()
        order = np.argsort(-lengths)
        data = np.frombuffer(block.data, np.uint8)
        starts = block.offsets[order]
        states = np.tile(self._starts, (len(block), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ):
            state = states[:n_active]
            symbols = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (_WORD_BITS - 1)
            state &= self._looping.take(symbols, axis=0)
            state |= shifted & self._advancing.take(symbols, axis=0)
        return states[np.argsort(order)]

    def _as_words(self, masks: Sequence[int]) -> np.ndarray:
        packed = b"".join(mask.to_bytes(8 * self._words, "little") for mask in masks)
        return np.frombuffer(packed, "<u8").reshape(len(masks), self._words)
