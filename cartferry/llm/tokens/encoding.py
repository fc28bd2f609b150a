"""Encode text to token ids and decode it back using the tokenization automaton.

Ids match the ``tokenizers`` library with no BOS/EOS tokens, truncation or padding. A special token's string in
the text is encoded as that token. Each operator runs in a single pass without a shuffle, and the broadcast data
depends only on the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.blocks import (
    TextBlock,
    to_binary_array,
    from_binary_array,
    dictionary_encode,
    lengths_to_offsets,
)
from cartferry.llm.columns import sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.tokens.automaton import NO_TOKEN, TokenAutomaton
from cartferry.llm.tokens.paths import PathSearch
from cartferry.llm.tokens.splitting import WordSplitter

# Sentinel byte that never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_ID_BYTES = 4


def encode(
    docs: DataFrame, automaton: TokenAutomaton, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, which is empty for null or empty text. Long texts and words are never truncated."""
    encoder = Encoder(automaton)
    return with_kernel_columns(
        docs,
        sanitize_text(text_column),
        lambda texts: {"token_ids": encoder(texts)},
        "token_ids array<int>",
    )


def decode(
    df: DataFrame, automaton: TokenAutomaton, ids_column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the concatenated token labels as text, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    decoder = Decoder(automaton)
    ids = F.coalesce(F.col(ids_column).cast("array<long>"), F.array())
    return with_kernel_columns(
        df, ids, lambda id_lists: {"decoded": decoder(id_lists)}, "decoded string"
    )


def encode_and_decode(
    docs: DataFrame, automaton: TokenAutomaton, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single round trip to the Python worker."""
    encoder = Encoder(automaton)
    decoder = Decoder(automaton)

    def round_trip(texts: pa.Array) -> dict:
        ids = encoder(texts)
        return {"token_ids": ids, "decoded": decoder(ids)}

    return with_kernel_columns(
        docs,
        sanitize_text(text_column),
        round_trip,
        "token_ids array<int>, decoded string",
    )


class Encoder:
    """Splits texts into words and tokenizes each distinct word once."""

    def __init__(self, automaton: TokenAutomaton):
        self._splitter = WordSplitter(automaton.special)
        self._search = PathSearch(automaton)
        self._reserved_words = pa.array(
            [_END_OF_TEXT, *automaton.special], pa.large_binary()
        )
        self._reserved_ids = np.array([NO_TOKEN, *automaton.special.values()])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        block = TextBlock.of(texts)
        word_offsets = np.append(
            np.flatnonzero(self._splitter.split(block).is_start), len(block.data)
        )
        data = np.frombuffer(block.data, np.uint8).copy()
        data[block.offsets[1:] - 1] = ord(_END_OF_TEXT)
        word_indices, distinct_words = dictionary_encode(
            to_binary_array(data, word_offsets)
        )
        ids, id_offsets = from_binary_array(
            self._paths_of(distinct_words).take(word_indices)
        )
        text_offsets = (
            id_offsets[np.searchsorted(word_offsets, block.offsets)] // _ID_BYTES
        )
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), np.frombuffer(ids, np.int32)
        )

    def _paths_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as bytes."""
        data, offsets = from_binary_array(words)
        reserved_idx = pc.index_in(words, self._reserved_words).fill_null(-1).to_numpy()
        starts = offsets[:-1]
        ends = offsets[1:]
        is_regular = reserved_idx < 0
        token_by_end = self._search.token_ends(
            data, starts[is_regular], ends[is_regular]
        )
        token_by_end[ends[~is_regular] - 1] = self._reserved_ids[
            reserved_idx[~is_regular]
        ]
        is_token_end = token_by_end != NO_TOKEN
        return to_binary_array(
            token_by_end[is_token_end],
            lengths_to_offsets(is_token_end)[offsets] * _ID_BYTES,
        )


class Decoder:
    """Decodes token ids to text by concatenating their byte labels."""

    def __init__(self, automaton: TokenAutomaton):
        self._unknown = len(automaton.labels)
        self._labels = pa.array([*automaton.labels, b""], pa.large_binary())

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        label_indices = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, label_offsets = from_binary_array(self._labels.take(label_indices))
        texts = to_binary_array(
            data,
            label_offsets[
                lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
            ],
        )
        return [
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
