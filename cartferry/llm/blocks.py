"""Batches of texts stored as flat arrays for vectorized byte and word operations within a task."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(*patterns: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    regex = re.compile(b"|".join(b"(%s)" % pattern for pattern in patterns))
    return bytes(
        match.lastindex if (match := regex.fullmatch(bytes([value]))) else 0
        for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII bytes are treated as letters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets of an array, inverting :func:`to_binary_array`. The array must not be a slice."""
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1)
    return data[: offsets[-1]].to_pybytes(), offsets


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values, returning the indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class TextBlock:
    """A batch of UTF-8 texts, each terminated by a line feed so that none is empty and no word or line spans two."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        return cls(
            *from_binary_array(pc.binary_join_element_wise(filled, empty, line_feed))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBlock:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBlock(self.data.lower(), self.offsets)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in a single-pattern :func:`byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes of each text that belong to a :func:`byte_class`."""
        return np.add.reduceat(
            self.mask(class_table), self.offsets[:-1], dtype=np.int32
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, class_table: bytes) -> Words:
        """Tokenize into maximal byte runs matching one :func:`byte_class` pattern. No pattern may match a line feed."""
        classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(classes, prepend=np.uint8(0)) != 0)
        start_indices = np.flatnonzero(classes[boundaries] != 0)
        starts = boundaries[start_indices]
        ends = boundaries[start_indices + 1]
        strings = to_binary_array(
            np.frombuffer(self.data, np.uint8)[classes != 0],
            lengths_to_offsets(ends - starts),
        )
        return Words(strings, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """The words of a block and their byte spans. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.strings)

    def per_text(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.per_text())

    def of_text(self, index: int) -> list[bytes]:
        return (
            self.strings[self.offsets[index] : self.offsets[index + 1]]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        indices, vocabulary = dictionary_encode(self.strings)
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(vocabulary))[indices]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start indices of all sliding windows of ``window_size`` words that fit within one text."""
        text_ends = np.repeat(self.offsets[1:], self.per_text())
        return np.flatnonzero(np.arange(len(self)) + window_size <= text_ends)
