r"""Pre-tokenization for byte-level BPE: a deterministic transducer that splits text into words.

It produces the same boundaries as the tokenizers' split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Where the pattern uses lookahead or backtracking, a transition marks the previous character instead.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
from tokenizers import pre_tokenizers

from cartferry.llm.blocks import (
    CHARACTER_START,
    TextBlock,
    expand_ranges,
    lengths_to_offsets,
)
from cartferry.llm.tokens.scan import to_chunks, scan_state_maps

# Character classes. BORDER covers the end of a text and the characters of a special token.
CLASSES = (
    BORDER,
    SPACE,
    OTHER_WHITE,
    DIGIT,
    SIGN,
    APOSTROPHE,
    LETTER,
    S_T_M_D,
    R_V,
    E,
    L,
) = range(11)
STATES = (
    FRESH,
    AFTER_SPACE,
    AFTER_WHITE,
    IN_DIGITS,
    IN_SIGNS,
    AFTER_APOSTROPHE,
    IN_LETTERS,
    WANTS_E,
    WANTS_L,
) = range(9)
# Transition output flags: a word starts at the current character, the previous one, or both.
HERE, BEFORE = 1, 2

_UNCLASSIFIED = 255
_NAMED_CLASSES = {
    " ": SPACE,
    "'": APOSTROPHE,
    "stmd": S_T_M_D,
    "rv": R_V,
    "e": E,
    "l": L,
}
_OPENING_STATE = {
    BORDER: FRESH,
    SPACE: AFTER_SPACE,
    OTHER_WHITE: AFTER_WHITE,
    DIGIT: IN_DIGITS,
    SIGN: IN_SIGNS,
    APOSTROPHE: AFTER_APOSTROPHE,
}
_CONTRACTIONS = {
    (AFTER_APOSTROPHE, S_T_M_D): FRESH,
    (AFTER_APOSTROPHE, R_V): WANTS_E,
    (AFTER_APOSTROPHE, L): WANTS_L,
    (WANTS_E, E): FRESH,
    (WANTS_L, L): FRESH,
}


def _transition(state: int, char_class: int) -> tuple[int, int]:
    """Return the next state and the word-start flags to emit."""
    opening_state = _OPENING_STATE.get(char_class, IN_LETTERS)
    run_state = IN_SIGNS if char_class == APOSTROPHE else opening_state
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (WANTS_E, WANTS_L):
        next_state, flags = _transition(IN_LETTERS, char_class)
        return next_state, flags | BEFORE
    if state == AFTER_APOSTROPHE:
        return _transition(IN_SIGNS, char_class)
    if char_class == BORDER:
        return FRESH, HERE
    if state in (AFTER_SPACE, AFTER_WHITE):
        if char_class in (SPACE, OTHER_WHITE):
            return opening_state, 0
        return (
            (run_state, BEFORE)
            if state == AFTER_SPACE
            else (opening_state, BEFORE | HERE)
        )
    return (state, 0) if state == run_state else (opening_state, HERE)


class SplitBlock(NamedTuple):
    """Word boundaries of a block. Each special token counts as one word, as does the line feed after each text."""

    is_start: np.ndarray
    special_starts: np.ndarray
    special_bytes: np.ndarray


class WordSplitter:
    """Table-driven word splitter. Chunks have only a few possible state maps, so these are precomputed too."""

    def __init__(self, special: Collection[bytes]):
        longest_first = sorted(special, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first))) if special else None
        )
        table = np.array(
            [
                [_transition(state, char_class) for char_class in CLASSES]
                for state in STATES
            ],
            np.uint8,
        )
        self._next = table[..., 0].copy()
        self._marks = table[..., 1].copy()
        self._maps, self._extended_map = _enumerate_state_maps(self._next)
        self._class_of = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        for characters, char_class in _NAMED_CLASSES.items():
            self._class_of[list(characters.encode())] = char_class

    def split(self, block: TextBlock) -> SplitBlock:
        matches = self._special.finditer(block.data) if self._special else ()
        special_starts, special_ends = (
            np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
        )
        special_bytes = expand_ranges(special_starts, special_ends)[1]
        is_char_start = block.mask(CHARACTER_START)
        classes = self._classes(block)
        classes[lengths_to_offsets(block.count(CHARACTER_START))[1:] - 1] = BORDER
        if len(special_bytes):
            classes[np.cumsum(is_char_start)[special_bytes] - 1] = BORDER
        is_start = np.zeros(len(block.data), bool)
        is_start[is_char_start] = self._word_starts(classes)
        is_start[special_bytes] = False
        is_start[special_starts] = True
        return SplitBlock(is_start, special_starts, special_bytes)

    def _word_starts(self, classes: np.ndarray) -> np.ndarray:
        chunks = to_chunks(classes, BORDER)
        map_ids = np.zeros(chunks.shape[1], np.intp)
        for step_classes in chunks:
            map_ids = self._extended_map.take(map_ids * len(CLASSES) + step_classes)
        exit_states = self._maps[map_ids]
        state = scan_state_maps(exit_states, np.zeros_like(exit_states))[0][:-1]
        flags = np.empty_like(chunks)
        for step, step_classes in enumerate(chunks):
            arc = (state * len(CLASSES) + step_classes).astype(np.intp)
            state, flags[step] = self._next.take(arc), self._marks.take(arc)
        flags = flags.T.ravel()[: len(classes)]
        is_start = (flags & HERE) > 0
        is_start[:-1] |= (flags[1:] & BEFORE) > 0
        return is_start

    def _classes(self, block: TextBlock) -> np.ndarray:
        code_points = np.frombuffer(block.data.decode().encode("utf-32-le"), "<u4")
        classes = self._class_of.take(code_points)
        is_unclassified = classes == _UNCLASSIFIED
        for code_point in np.unique(code_points[is_unclassified]).tolist():
            self._class_of[code_point] = _classify(chr(code_point))
        classes[is_unclassified] = self._class_of[code_points[is_unclassified]]
        return classes


def _enumerate_state_maps(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all reachable state maps (identity first) and the next map id for each map and character class."""
    maps, next_map_ids = [list(STATES)], []
    for state_map in maps:
        for next_map in transitions[state_map].T.tolist():
            if next_map not in maps:
                maps.append(next_map)
            next_map_ids.append(maps.index(next_map))
    return np.array(maps, np.uint8), np.array(next_map_ids, np.intp)


def _classify(character: str) -> int:
    """Classify a character using the ``tokenizers`` library, whose Unicode version may differ from Python's."""
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for sample_char, char_class in (("a", LETTER), ("1", DIGIT), ("!", SIGN)):
        if len(splitter.pre_tokenize_str(sample_char + character)) == 1:
            return char_class
    return OTHER_WHITE
