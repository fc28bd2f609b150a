"""Word vectors from random indexing (Kanerva, Kristofersson and Holst, 2000), and pooled document vectors.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its neighbours'
index vectors across the corpus, so words used in similar contexts get similar vectors. Training takes one scan,
and partial sums merge by addition. Case is preserved and runs of punctuation count as words, since both are strong
quality signals. Words are hashed into a fixed number of buckets, so table sizes do not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.blocks import TextBlock, byte_class
from cartferry.llm.columns import sanitize_text
from cartferry.llm.kernels import iter_slices
from cartferry.runtime import limit_scan_partitions

HASH_BUCKETS = 1 << 16
DIMENSIONS = 32
# The number of nonzero (1 or -1) entries per index vector, and the context window size on each side of a word.
NONZEROS = 2
WINDOW = 2
POOLED_DIMENSIONS = 2 * DIMENSIONS + WINDOW + 1

_WORDS = byte_class(rb"[0-9A-Za-z\x80-\xFF]", rb"\S")
_SUM_COLUMNS = [f"sum_{dimension}" for dimension in range(DIMENSIONS)]


@dataclass(frozen=True)
class WordVectors:
    """A unit vector for each occupied hash bucket, stored in dimension-major order."""

    by_dimension: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each text's word vectors into mean, variance and similarity features.

        Similarity is the mean dot product of words at each distance within the window, and over all word pairs.
        All features are zero for a text with no words.
        """
        words = TextBlock.of(texts).words(_WORDS)
        buckets = _hash_to_bucket(words.hashes())
        text_ids = words.owners()
        nonempty = np.flatnonzero(words.per_text())
        starts = words.offsets[nonempty]
        counts = words.per_text()[nonempty]

        def mean_pool(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts, dtype=np.float64) / counts

        means = []
        variances = []
        products = np.zeros((WINDOW, len(words)), np.float32)
        for dimension in self.by_dimension:
            values = dimension.take(buckets)
            means.append(mean_pool(values))
            variances.append(mean_pool(values * values) - means[-1] ** 2)
            for lag, product in enumerate(products, 1):
                product[lag:] += values[lag:] * values[:-lag]
        for lag, product in enumerate(products, 1):
            product[lag:] *= text_ids[lag:] == text_ids[:-lag]
        pooled = np.zeros((len(texts), POOLED_DIMENSIONS))
        pooled[nonempty] = np.stack(
            [
                *means,
                *variances,
                *map(mean_pool, products),
                np.square(means).sum(axis=0),
            ],
            axis=1,
        )
        return pooled


def learn_word_vectors(docs: DataFrame, text_column: str = "text") -> WordVectors:
    """Learn word vectors by summing context vectors over the corpus. Integer sums make this order-independent."""
    schema = ", ".join(f"{name} long" for name in ("word_row", *_SUM_COLUMNS))
    partial_sums = limit_scan_partitions(
        docs.select(sanitize_text(text_column).alias("text"))
    ).mapInArrow(_sum_context_vectors, schema)
    totals = (
        partial_sums.groupBy("word_row")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .toArrow()
    )
    sums = np.zeros((DIMENSIONS, HASH_BUCKETS))
    sums[:, totals["word_row"].to_numpy()] = [
        totals[name].to_numpy() for name in _SUM_COLUMNS
    ]
    # Frequent words co-occur with everything, so subtract the mean direction to make the vectors discriminative.
    mean_direction = _l2_normalize(sums.sum(axis=1, keepdims=True))
    return WordVectors(
        _l2_normalize(_l2_normalize(sums) - mean_direction * sums.any(axis=0)).astype(
            np.float32
        )
    )


def _l2_normalize(columns: np.ndarray) -> np.ndarray:
    return columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-9)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % HASH_BUCKETS).astype(np.intp)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(HASH_BUCKETS * DIMENSIONS, np.int64)
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch.column(0))):
        words = TextBlock.of(chunk).words(_WORDS)
        hashes, text_ids = words.hashes(), words.owners()
        row_start = _hash_to_bucket(hashes) * DIMENSIONS
        hash_bits = (hashes // HASH_BUCKETS).astype(np.int64)
        for _ in range(NONZEROS):
            hash_bits, entry = np.divmod(hash_bits, 2 * DIMENSIONS)
            dimension, sign = entry >> 1, 1 - 2 * (entry & 1)
            for lag in range(1, WINDOW + 1):
                same_text = text_ids[lag:] == text_ids[:-lag]
                np.add.at(
                    sums, row_start[lag:] + dimension[:-lag], sign[:-lag] * same_text
                )
                np.add.at(
                    sums, row_start[:-lag] + dimension[lag:], sign[lag:] * same_text
                )
    sums = sums.reshape(HASH_BUCKETS, DIMENSIONS)
    used_buckets = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [used_buckets, *np.ascontiguousarray(sums[used_buckets].T)],
        names=["word_row", *_SUM_COLUMNS],
    )
