"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by a list of BPE merges.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with one state that has an arc for every byte. Each merge of ``left`` and ``right`` then adds a gadget:

* every path ``left``, ``right`` gets a parallel arc labelled with the merged token, and
* arcs labelled ``left`` are redirected to a copy of their target state that has no ``right`` arc.

All arcs for a token share a target state, so the transition table only needs to record which arcs exist. A merged
token has an arc wherever its left token had one at merge time. Placing their columns next to each other keeps the
tokens excluded by a gadget contiguous, even after later merges, so each row is a short list of excluded ranges.
"""

from __future__ import annotations

import json
import os
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

START = 0
ROOT = 0
NO_TOKEN = -1


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


class TokenAutomaton:
    """A BPE automaton with a transition table, a byte label per token and a trie for matching labels in a word.

    ``special`` maps special tokens, which match in any context, to their ids. For each token, ``successor`` holds its
    target state, ``column`` its table column, and ``next_shorter`` the longest token that is a proper prefix of it.
    For each state, ``gaps`` holds the sorted bounds of the column ranges that have no arc.
    """

    def __init__(
        self,
        labels: Sequence[bytes],
        merges: Sequence[Merge],
        special: Mapping[bytes, int],
    ):
        self.labels = list(labels)
        self.special = dict(special)
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        if len({labels[token] for token in byte_tokens}) < 256:
            raise ValueError("the vocabulary must have a token for every byte")
        _validate_merge_order(byte_tokens, merges)
        self.successor = array("i", [START]) * len(labels)
        self.column, widths = _arrange_columns(len(labels), byte_tokens, merges)
        self.gaps = {START: array("H" if len(labels) < 1 << 16 else "I")}
        reachable = set(byte_tokens)
        for merge, width in zip(merges, widths):
            if {merge.left, merge.right} <= reachable and self.has_arc(
                self.successor[merge.left], merge.right
            ):
                self._add_gadget(merge, width)
                reachable.add(merge.merged)
        self.gaps = {state: self.gaps[state] for state in {START, *self.successor}}
        self._index_labels(reachable)

    def has_arc(self, state: int, token: int) -> bool:
        return not bisect_right(self.gaps[state], self.column[token]) & 1

    def path(self, word: bytes) -> list[int]:
        """Return the tokens on the unique path from the start state whose labels concatenate to ``word``.

        The search tries longer labels first and backtracks. Every prefix also has a unique path, so no position
        is entered twice and the search runs in linear time.
        """
        if word in self.special:
            return [self.special[word]]
        tokens = []
        position = 0
        token = self._longest_label(word, 0)
        while position < len(word):
            if token == NO_TOKEN:
                rejected_token = tokens.pop()
                position -= len(self.labels[rejected_token])
                token = self.next_shorter[rejected_token]
            elif not tokens or self.has_arc(self.successor[tokens[-1]], token):
                tokens.append(token)
                position += len(self.labels[token])
                token = self._longest_label(word, position)
            else:
                token = self.next_shorter[token]
        return tokens

    def _add_gadget(self, merge: Merge, width: int) -> None:
        gaps = self.gaps[self.successor[merge.left]]
        low = self.column[merge.right]
        first = bisect_left(gaps, low)
        last = bisect_right(gaps, low + width)
        new_bounds = [
            bound
            for bound, position in ((low, first), (low + width, last))
            if position % 2 == 0
        ]
        new_state = len(self.gaps)
        self.gaps[new_state] = (
            gaps[:first] + array(gaps.typecode, new_bounds) + gaps[last:]
        )
        self.successor[merge.merged] = self.successor[merge.right]
        self.successor[merge.left] = new_state

    def _index_labels(self, tokens: set[int]) -> None:
        """Build the trie. ``child`` is keyed by ``node << 8 | byte``, and ``token_at`` holds each node's token."""
        self.child: dict[int, int] = {}
        self.token_at = array("i", [NO_TOKEN])
        self.next_shorter = array("i", [NO_TOKEN]) * len(self.labels)
        for token in sorted(tokens, key=self.labels.__getitem__):
            node = ROOT
            for byte in self.labels[token]:
                if self.token_at[node] != NO_TOKEN:
                    self.next_shorter[token] = self.token_at[node]
                node = self.child.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(NO_TOKEN)
            self.token_at[node] = token

    def _longest_label(self, word: bytes, start: int) -> int:
        child = self.child
        token_at = self.token_at
        node = ROOT
        longest_match = NO_TOKEN
        for position in range(start, len(word)):
            node = child.get(node << 8 | word[position])
            if node is None:
                break
            if token_at[node] != NO_TOKEN:
                longest_match = token_at[node]
        return longest_match


def load_automaton(path: str | None = None) -> TokenAutomaton:
    """Compile a byte-level BPE file in ``tokenizers`` format, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return _compile(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
            encoding="utf-8"
        )
    )


@lru_cache(maxsize=1)
def _compile(definition: str) -> TokenAutomaton:
    tokenizer = json.loads(definition)
    _require_plain_byte_level(tokenizer)
    vocab = tokenizer["model"]["vocab"]
    alphabet = _byte_alphabet()
    special = {
        added["content"].encode(): added["id"] for added in tokenizer["added_tokens"]
    }
    labels = {token: content for content, token in special.items()}
    labels |= {
        token: bytes(map(alphabet.get, text))
        for text, token in vocab.items()
        if token not in labels
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in tokenizer["model"]["merges"]
    )
    merges = [
        Merge(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
    ]
    return TokenAutomaton(
        [labels.get(token, b"") for token in range(max(labels) + 1)], merges, special
    )


def _require_plain_byte_level(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_features = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": tokenizer["normalizer"],
        "another way to split words": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token[option] for token in added_tokens)
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    if found := [name for name, present in unsupported_features.items() if present]:
        raise ValueError(
            f"only plain byte-level BPE is supported, and this tokenizer has {', '.join(found)}"
        )


def _validate_merge_order(byte_tokens: Sequence[int], merges: Sequence[Merge]) -> None:
    known_tokens = set(byte_tokens)
    for merge in merges:
        if (
            merge.merged in known_tokens
            or not {merge.left, merge.right} <= known_tokens
        ):
            raise ValueError(f"{merge} must make a new token from two earlier ones")
        known_tokens.add(merge.merged)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _arrange_columns(
    vocab_size: int, byte_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[array, list[int]]:
    """Return each token's column and the width of each merge's excluded column range, which starts at ``right``.

    Columns are in preorder: a token is followed by the subtrees of tokens that use it as ``left``, latest merge first.
    """
    subtree_sizes = [1] * vocab_size
    offsets = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    column = array("i", [0]) * vocab_size
    for token, start in zip(
        byte_tokens,
        accumulate((subtree_sizes[token] for token in byte_tokens), initial=0),
    ):
        column[token] = start
    for left, _, merged in merges:
        column[merged] = column[left] + offsets[merged]
    return column, widths[::-1]
