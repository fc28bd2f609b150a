"""Detect documents that leak a benchmark item, even if its sentences are reordered or interleaved with other text.

Tokens are runs of digits, letters and non-ASCII characters, with A to Z lowercased, and are compared by 64-bit
hash. A seed is an n-gram of ``min_tile`` tokens. The corpus is joined with the benchmark on shared seeds, and greedy
string tiling runs on the pairs that could reach the coverage threshold. An item's coverage is the fraction of its
tokens covered by tiles.

The benchmark is the build side of the join. It is split into blocks of bounded size, and each block is broadcast
for one scan of the corpus, so seeds are never shuffled and frequent seeds cause no task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartferry.functions.numbers import hash_bucket, total
from cartferry.llm.blocks import (
    ALPHANUMERIC,
    TextBlock,
    expand_ranges,
    dictionary_encode,
    lengths_to_offsets,
)
from cartferry.llm.columns import pack_rows, unpack_rows, sanitize_text
from cartferry.llm.kernels import with_kernel_columns
from cartferry.llm.tiling import RollingHash, Tile, find_greedy_tiles
from cartferry.operators.frames import union_all
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize

# Bytes of benchmark text per block. A block's index uses about five times as much memory.
BLOCK_BYTES = 8 << 20
# A seed is considered common if it occurs more than this many times in a block.
COMMON_SEED_USES = 8

_FILTER_BITS = 22
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id long, coverage double, "
    "tiles array<struct<item_token long, document_token long, length long>>>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Leak detection thresholds: the minimum tile length in tokens and the minimum item coverage."""

    min_tile: int = 4
    min_coverage: float = 0.5


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``, each leaked item's coverage and tiles sorted by ``item_id``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Items are deduplicated by text, keeping the
    lowest id. Null items, items shorter than the minimum tile length, and null or empty documents never match. The
    coverage threshold is inclusive.
    """
    blocks = split_benchmark(benchmark, block_bytes)
    indexes = (SeedIndex(block.toArrow(), rule) for block in blocks)
    scans = (
        with_kernel_columns(docs, sanitize_text(text_column), index, _LEAKS_SCHEMA)
        for index in indexes
    )
    scanned_df = (
        next(scans) if len(blocks) == 1 else _run_scans(docs, scans, text_column)
    )
    return scanned_df.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that leak a benchmark item and return the rest unchanged."""
    flagged_df = with_leaks(pack_rows(docs, text=F.col(text_column)), benchmark, rule)
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def split_benchmark(
    benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> list[DataFrame]:
    """Deduplicate items and split them into blocks of ``block_bytes``. Only a block's last item can overflow it."""
    items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    size = F.octet_length("text")
    n_blocks = math.ceil(items.agg(total(size)).first()[0] / block_bytes)
    if n_blocks <= 1:
        return [items]
    # Add the bucket's offset to the item's offset within it, to avoid sorting the whole benchmark in one task.
    bucketed_df = materialize(items.withColumn("bucket", hash_bucket("text", n_blocks)))
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed_df.groupBy("bucket").agg(
        F.sum(F.sum(size)).over(preceding.orderBy("bucket")).alias("start")
    )
    offset_in_bucket = F.sum(size).over(preceding.partitionBy("bucket").orderBy("text"))
    block = F.floor(
        (F.zeroifnull("start") + F.zeroifnull(offset_in_bucket)) / block_bytes
    )
    assigned_df = materialize(
        bucketed_df.join(offsets, "bucket").select(
            "item_id", "text", block.alias("block")
        )
    )
    return [
        assigned_df.filter(F.col("block") == block_id).drop("block")
        for block_id in range(n_blocks)
    ]


def _run_scans(
    docs: DataFrame, scans: Iterator[DataFrame], text_column: str
) -> DataFrame:
    """Run the scans sequentially, materialize only their leaks, and join those back to ``docs`` on the text hash."""
    digest = F.sha2(sanitize_text(text_column), 256)
    leak_dfs = [
        materialize(
            scan.filter(F.size("leaks") > 0).select(digest.alias("digest"), "leaks")
        )
        for scan in scans
    ]
    merged_leaks = F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks")
    leaks = materialize(
        union_all(leak_dfs).distinct().groupBy("digest").agg(merged_leaks)
    )
    keyed_df = pack_rows(docs, digest=digest).withColumn(
        "spread", F.xxhash64(F.col("row").cast("string"))
    )
    return unpack_rows(
        skew_join(keyed_df, leaks, "digest", spread_by="spread"),
        leaks=F.coalesce("leaks", F.array()),
    )


class SeedIndex:
    """Sorted seed index for one benchmark block. Call it with an array of texts to get their leaks.

    A boilerplate phrase would pair a document with every item that contains it. To avoid this, common seeds are
    excluded from the join and assumed to match, unless they alone could reach the item's coverage threshold. This
    introduces no false negatives.
    """

    def __init__(self, items: pa.Table, rule: LeakRule):
        items = items.sort_by("item_id", null_placement="at_start")
        words = TextBlock.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC)
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._tokens = words.hashes()
        self._offsets = words.offsets
        self._lengths = words.per_text()
        starts = words.window_starts(rule.min_tile)
        seeds = RollingHash(self._tokens).windows(starts, rule.min_tile)
        # Prefilter on the hash prefix, which rejects most document seeds more cheaply than a binary search.
        self._may_have = np.zeros(1 << _FILTER_BITS, bool)
        self._may_have[seeds >> (64 - _FILTER_BITS)] = True

        seed_ids = dictionary_encode(seeds)[0]
        item_indices = self._item_at(starts)
        is_common = np.bincount(seed_ids)[seed_ids] > COMMON_SEED_USES
        self._under_common = np.bincount(
            self._item_at(self._under_seeds(starts[is_common])), minlength=len(items)
        )
        is_indexed = ~is_common | self._is_enough(
            item_indices, self._under_common[item_indices]
        )
        order = np.argsort(seeds[is_indexed])
        self._seeds = seeds[is_indexed][order]
        self._seed_starts = starts[is_indexed][order]

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        words = TextBlock.of(texts).lower().words(ALPHANUMERIC)
        tokens = words.hashes()
        starts = words.window_starts(self._rule.min_tile)
        seeds = RollingHash(tokens).windows(starts, self._rule.min_tile)
        passes_filter = self._may_have[seeds >> (64 - _FILTER_BITS)]
        starts = starts[passes_filter]
        seeds = seeds[passes_filter]
        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        bounds = np.searchsorted(starts, words.offsets)
        cumulative_hits = lengths_to_offsets(np.less(*self._postings(seeds)))
        for text_idx in np.flatnonzero(np.diff(cumulative_hits[bounds])):
            span, (start, end) = (
                slice(bounds[text_idx], bounds[text_idx + 1]),
                words.offsets[text_idx : text_idx + 2],
            )
            for item in self._candidates(seeds[span]):
                tiles = self._tiles(
                    item, tokens[start:end], starts[span] - start, seeds[span]
                )
                if self._is_enough(
                    item, n_covered := sum(tile.length for tile in tiles)
                ):
                    leaks[text_idx].append(
                        (self._item_ids[item], n_covered / self._lengths[item], tiles)
                    )
        return {"leaks": leaks}

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items that could reach the coverage threshold given a document's seeds."""
        postings = expand_ranges(*self._postings(np.unique(seeds)))[1]
        items, n_covered = np.unique(
            self._item_at(self._under_seeds(self._seed_starts[postings])),
            return_counts=True,
        )
        return items[self._is_enough(items, n_covered + self._under_common[items])]

    def _tiles(
        self, item: int, tokens: np.ndarray, starts: np.ndarray, seeds: np.ndarray
    ) -> list[Tile]:
        """Tile the document spans covered by shared seeds, separated by a zero token. No tile can occur elsewhere."""
        pattern = self._tokens[self._offsets[item] : self._offsets[item + 1]]
        width = self._rule.min_tile
        item_seeds = RollingHash(pattern).windows(
            np.arange(len(pattern) - width + 1), width
        )
        covered_positions = self._under_seeds(starts[np.isin(seeds, item_seeds)])
        positions = np.union1d(covered_positions, covered_positions + 1)[:-1]
        tiles = find_greedy_tiles(
            pattern, tokens[positions] * np.isin(positions, covered_positions), width
        )
        return [tile._replace(text_start=positions[tile.text_start]) for tile in tiles]

    def _is_enough(self, item: np.ndarray, n_covered: np.ndarray) -> np.ndarray:
        return n_covered / self._lengths[item] >= self._rule.min_coverage

    def _postings(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self._seeds, seeds), np.searchsorted(
            self._seeds, seeds, side="right"
        )

    def _under_seeds(self, starts: np.ndarray) -> np.ndarray:
        return np.unique(starts[:, None] + np.arange(self._rule.min_tile))

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, side="right") - 1
