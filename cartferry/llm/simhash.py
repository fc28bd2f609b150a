"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Fingerprints are deduplicated before comparison, so exact duplicates add no search cost. A vantage-point tree then
partitions the distinct fingerprints into shards and replicates those near a boundary to the neighbouring shards,
flagged as ``is_visitor``. Each shard is searched with its own local tree. The search finds every matching pair,
and the pairs are grouped using distributed connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.blocks import (
    NOT_SPACE,
    TextBlock,
    expand_ranges,
    from_binary_array,
    lengths_to_offsets,
)
from cartferry.llm.columns import pack_rows, row_identity, sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.vantage_tree import BITS, NeighbourIndex, VantageTree
from cartferry.operators.components import connected_components
from cartferry.operators.kernels import shorten_links
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Target number of fingerprints per shard.
SHARD_SIZE = 1 << 15
# The shard tree is fitted to a sample. Sampling affects shard balance but never which pairs are found.
SAMPLE_PER_SHARD = 64
MIN_SAMPLE = 1 << 13
MAX_SHARDS = 1 << 16


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a long whose bits are those set in more than half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined by spaces,
    and every occurrence counts. A shorter text forms a single shingle, and a text with no words has fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_kernel_columns(
        docs, sanitize_text(text_column), kernel, "fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct fingerprints within Hamming distance ``max_distance`` exactly once.

    ``fingerprints`` must have one column of distinct longs and is scanned several times. Matches per fingerprint are
    bounded by the number of ways to flip up to ``max_distance`` bits, so the output is at most linear in the input.
    """
    tree = fingerprints.sparkSession.sparkContext.broadcast(
        vars(_fit_shard_tree(fingerprints, max_distance, shard_size))
    )
    routed_df = fingerprints.mapInArrow(
        lambda batches: _route_to_shards(
            batches, VantageTree(**tree.value), max_distance
        ),
        "shard long, is_visitor boolean, fingerprint long",
    )
    sharded_df = routed_df.repartition(
        len(tree.value["vantage"]), "shard"
    ).sortWithinPartitions("shard", "is_visitor")
    return sharded_df.mapInArrow(
        partial(_search_shards, max_distance=max_distance), "a long, b long"
    )


def group_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null id still connect other
    rows, and ``component_id`` is null only if every id in the component is null.
    """
    grouped_df = _with_component_representative(
        docs, id_column, text_column, shingle_words, max_distance
    )
    return grouped_df.select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group, choosing the lowest id (nulls last) and breaking ties by text hash."""
    grouped_df = _with_component_representative(
        docs, id_column, text_column, shingle_words, max_distance
    )
    representatives = materialize(
        grouped_df.where(F.col("document") == F.col("first")).select("document")
    )
    # Map-side deduplication prevents hot keys in the shuffle. The join can reuse that shuffle only
    # if the join key already has the materialized type, whose fields are nullable.
    document_key = row_identity(id_column, text_column).cast(
        representatives.schema["document"].dataType
    )
    distinct_df = pack_rows(docs, document=document_key).dropDuplicates(["document"])
    return distinct_df.join(representatives, "document", "semi").select("row.*")


def _with_component_representative(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    texts = docs.select(
        row_identity(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    pairs = materialize(
        find_near_duplicate_pairs(distinct_df.select("fingerprint"), max_distance)
    )
    # Pairs are still co-located by shard, so dense clusters reduce locally to one edge per fingerprint.
    star_edges = (
        pairs.toDF("high", "low")
        .mapInPandas(shorten_links, "high long, low long")
        .toDF("a", "b")
    )
    members = connected_components(star_edges).withColumnRenamed("id", "fingerprint")
    component_reps = (
        members.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    member_reps = skew_join(
        members, materialize(component_reps), "component", spread_by="fingerprint"
    )
    representative = F.coalesce("leader", "first").alias("first")
    representatives = distinct_df.join(member_reps, "fingerprint", "left").select(
        "fingerprint", representative
    )
    return skew_join(fingerprints, representatives, "fingerprint", spread_by="document")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words = TextBlock.of(texts).lower().words(NOT_SPACE)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    buffer, word_offsets = from_binary_array(
        pc.binary_join_element_wise(words.strings, empty, space)
    )
    shingle_counts = np.maximum(
        words.per_text() - shingle_words + 1, np.minimum(words.per_text(), 1)
    )
    text_ids, starts = expand_ranges(
        words.offsets[:-1], words.offsets[:-1] + shingle_counts
    )
    ends = np.minimum(starts + shingle_words, words.offsets[text_ids + 1])
    spans = zip(memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(buffer[start:end], HASH_SEED) for start, end in spans),
        np.uint64,
        len(starts),
    )

    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    nonempty = np.flatnonzero(shingle_counts)
    for bit in map(np.uint64, range(BITS)):
        set_bit_counts = np.add.reduceat(
            hashes >> bit & 1, lengths_to_offsets(shingle_counts)[nonempty]
        )
        fingerprints[nonempty] |= (
            2 * set_bit_counts > shingle_counts[nonempty]
        ).astype(np.uint64) << bit
    return {"fingerprint": fingerprints.view(np.int64)}


def _fit_shard_tree(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> VantageTree:
    n_fingerprints = fingerprints.count()
    n_shards = min(math.ceil(n_fingerprints / shard_size), MAX_SHARDS)
    sample = np.zeros(0, np.int64)
    if n_shards > 1:
        fraction = min(
            1.0, max(n_shards * SAMPLE_PER_SHARD, MIN_SAMPLE) / n_fingerprints
        )
        sample = np.sort(
            fingerprints.sample(fraction, seed=0).toArrow().column(0).to_numpy()
        )
    return VantageTree.fit(sample, max(n_shards - 1, 0).bit_length(), max_distance)


def _route_to_shards(
    batches: Iterator[pa.RecordBatch], tree: VantageTree, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route fingerprints to shards. Matching is symmetric, so only higher-numbered shards need replicas."""
    for batch in batches:
        for points, shard in tree.reach(batch.column(0).to_numpy(), max_distance):
            primary_shard = tree.home(points)
            routed_batch = pa.record_batch(
                {
                    "shard": shard,
                    "is_visitor": shard != primary_shard,
                    "fingerprint": points,
                }
            )
            yield routed_batch.filter(shard >= primary_shard)


class _ShardSegment(NamedTuple):
    shard: int
    is_visitor: bool
    points: np.ndarray


def _iter_shard_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShardSegment]:
    for batch in batches:
        shard, is_visitor, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(2 * shard + is_visitor, prepend=-1)), len(points)]
        ):
            yield _ShardSegment(shard[start], is_visitor[start], points[start:end])


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard's own fingerprints (sorted first) in memory, then stream the replicas to probe the index."""
    indexed_shard = None
    for (shard, is_visitor), segments in groupby(
        _iter_shard_segments(batches), lambda seg: seg[:2]
    ):
        if not is_visitor:
            local_points = np.concatenate([seg.points for seg in segments])
            index, indexed_shard = NeighbourIndex(local_points, max_distance), shard
            pairs = ((a[a < b], b[a < b]) for a, b in index.neighbours(local_points))
        else:
            pairs = (
                chain.from_iterable(index.neighbours(seg.points) for seg in segments)
                if shard == indexed_shard
                else ()
            )
        yield from (pa.record_batch({"a": a, "b": b}) for a, b in pairs if len(a))
