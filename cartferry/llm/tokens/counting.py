"""Exact token counting without materializing token ids.

Two deterministic transducers run in sequence. The first marks word boundaries. The second consumes the marked
bytes, with each transition weighted by the number of tokens it emits. Both are vectorized across all chunks of
a block, and a prefix scan composes the per-chunk state maps.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartferry.llm.blocks import TextBlock, expand_ranges, lengths_to_offsets
from cartferry.llm.columns import sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.tokens.automaton import NO_TOKEN, ROOT, START, TokenAutomaton
from cartferry.llm.tokens.scan import CHUNK_LENGTH, to_chunks, scan_state_maps
from cartferry.llm.tokens.splitting import WordSplitter

# Input alphabet: a raw byte, a word-final byte (offset by ENDS_WORD), padding, or a special token.
ENDS_WORD, PADDING, SPECIAL = 256, 512, 513
_SYMBOL_BITS = 10

# A worker's transition cache is reset once it exceeds this many states.
MAX_STATES = 250_000
_SLOT_BITS = 21
_HASH_MULTIPLIER = 0x61C8864680B583EB
_COUNT_BITS = 16
_NO_STATE = -1


def count_tokens(
    docs: DataFrame, automaton: TokenAutomaton, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (the number of ids ``encoding.encode`` would produce).

    Both are 0 for null or empty text. Runs in a single pass without a shuffle and never truncates long texts or
    words.
    """
    counter = TokenCounter(automaton)
    return with_kernel_columns(
        docs, sanitize_text(text_column), counter, "n_bytes long, n_tokens long"
    )


class CountingTransducer:
    """Byte-level form of the tokenization automaton, built by weighted determinization (Mohri, 1997).

    A state is a set of active hypotheses about where the current token starts. Each hypothesis holds the automaton
    state at that position, the trie node for the bytes read since, and the number of earlier tokens not yet
    emitted. A transition emits the minimum pending count across all hypotheses.

    A large vocabulary has far more states than any text visits, so transitions are compiled lazily. Each is cached
    in a fixed-size, two-way hash table and evicted once two other transitions have taken its pair of slots.
    """

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton
        self._has_children = bytearray(len(automaton.token_at))
        for edge in automaton.child:
            self._has_children[edge >> 8] = True
        self._guesses = [array("i", (START, ROOT, 0)).tobytes()]
        self._numbers = {self._guesses[START]: START}
        self._keys = np.full(1 << _SLOT_BITS, -1)
        self._arcs = np.zeros(1 << _SLOT_BITS, np.int64)

    def __len__(self) -> int:
        return len(self._guesses)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in chunks:
            arcs = self._look_up(states << _SYMBOL_BITS | symbols)
            states = arcs >> _COUNT_BITS
            token_counts += arcs & ((1 << _COUNT_BITS) - 1)
        return states, token_counts

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys * _HASH_MULTIPLIER >> (64 - _SLOT_BITS)) & ((1 << _SLOT_BITS) - 1)
        arcs = self._arcs.take(slots)
        misses = np.flatnonzero(self._keys.take(slots) != keys)
        arcs[misses] = self._arcs[slots[misses] ^ 1]
        misses = misses[self._keys[slots[misses] ^ 1] != keys[misses]]
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            new_arcs = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            arcs[misses] = new_arcs[inverse]
            target_slots = slots[misses[first_indices]]
            occupied_slots = target_slots[self._keys[target_slots] >= 0]
            for table, values in ((self._keys, new_keys), (self._arcs, new_arcs)):
                table[occupied_slots ^ 1] = table[occupied_slots]
                table[target_slots] = values
        return arcs

    def _compile(self, state: int, symbol: int) -> int:
        """Return the next state and the emitted token count, packed into one integer."""
        if symbol >= PADDING:
            return state << _COUNT_BITS | (symbol == SPECIAL)
        automaton, hypotheses, fields = (
            self._automaton,
            [],
            iter(array("i", self._guesses[state])),
        )
        for source_state, node, pending in zip(fields, fields, fields):
            node = automaton.child.get(node << 8 | symbol % ENDS_WORD)
            if node is None:
                continue
            if self._has_children[node]:
                hypotheses += source_state, node, pending
            # The bytes read so far have a unique tokenization, so exactly one hypothesis completes a token here.
            token = automaton.token_at[node]
            if token != NO_TOKEN and automaton.has_arc(source_state, token):
                next_state = automaton.successor[token]
                total = pending + 1
        if symbol >= ENDS_WORD:
            return START << _COUNT_BITS | total
        hypotheses += next_state, ROOT, total
        min_pending = min(hypotheses[2::3])
        hypotheses[2::3] = [pending - min_pending for pending in hypotheses[2::3]]
        packed = array("i", hypotheses).tobytes()
        if packed not in self._numbers:
            self._numbers[packed] = len(self._guesses)
            self._guesses.append(packed)
        return self._numbers[packed] << _COUNT_BITS | min_pending


class TokenCounter:
    """Counts the bytes and tokens of each text in a batch."""

    def __init__(self, automaton: TokenAutomaton):
        self._automaton = automaton
        self._splitter = WordSplitter(automaton.special)
        self._transducer: CountingTransducer | None = None

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        if self._transducer is None or len(self._transducer) > MAX_STATES:
            self._transducer = CountingTransducer(self._automaton)
        block = TextBlock.of(texts)
        lengths = np.diff(block.offsets)
        # Pad each text to a chunk boundary so that its token count is the difference of two prefix sums.
        padded_offsets = lengths_to_offsets(lengths + -lengths % CHUNK_LENGTH)
        is_text = np.ones(padded_offsets[-1], bool)
        is_text[expand_ranges(padded_offsets[:-1] + lengths, padded_offsets[1:])[1]] = (
            False
        )
        symbols = np.full(len(is_text), PADDING, np.uint16)
        symbols[is_text] = self._symbols(block)
        _, prefix_sums = scan_state_maps(
            *compute_state_maps(self._transducer, to_chunks(symbols, PADDING))
        )
        return {
            "n_bytes": lengths - 1,
            "n_tokens": np.diff(prefix_sums[padded_offsets // CHUNK_LENGTH]),
        }

    def _symbols(self, block: TextBlock) -> np.ndarray:
        split = self._splitter.split(block)
        symbols = np.frombuffer(block.data, np.uint8).astype(np.uint16)
        symbols[:-1] += split.is_start[1:] * np.uint16(ENDS_WORD)
        symbols[block.offsets[1:] - 1] = symbols[split.special_bytes] = PADDING
        symbols[split.special_starts] = SPECIAL
        return symbols


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's exit states and token counts for the few possible exit states of the previous chunk.

    Entry states are indexed per chunk. The first comes from running the previous chunk's trailing partial word,
    and is the only one unless that word spans the whole chunk. Others are added until a fixed point is reached.
    """
    n_chunks = chunks.shape[1]
    entries = np.append(
        START,
        transducer.run(np.full(n_chunks, START), _trailing_partial_words(chunks))[0],
    )[:, None]
    exits, counts = np.zeros_like(entries), np.zeros_like(entries)
    chunk_idx = np.arange(n_chunks)
    entry_idx = np.zeros(n_chunks, np.intp)
    while len(chunk_idx):
        exit_states, counts[chunk_idx, entry_idx] = transducer.run(
            entries[chunk_idx, entry_idx], chunks[:, chunk_idx]
        )
        known_states = entries[chunk_idx + 1]
        is_match = known_states == exit_states[:, None]
        is_new = ~is_match.any(axis=1)
        next_entry_idx = np.where(
            is_new, (known_states != _NO_STATE).sum(axis=1), is_match.argmax(axis=1)
        )
        exits[chunk_idx, entry_idx] = next_entry_idx
        if next_entry_idx.max() == entries.shape[1]:
            entries = np.pad(entries, ((0, 0), (0, 1)), constant_values=_NO_STATE)
            exits, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (exits, counts)
            )
        chunk_idx = chunk_idx[is_new] + 1
        entry_idx = next_entry_idx[is_new]
        entries[chunk_idx, entry_idx] = exit_states[is_new]
    return exits[:-1], counts[:-1]


def _trailing_partial_words(chunks: np.ndarray) -> np.ndarray:
    """Return the symbols after the last word boundary of each chunk, left-padded."""
    is_complete = np.logical_or.accumulate(chunks[::-1] >= ENDS_WORD)[::-1]
    return np.where(is_complete, PADDING, chunks)[~is_complete.all(axis=1)]
