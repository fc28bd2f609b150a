from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartferry.llm import decontamination, jobs
from cartferry.llm.decontamination import (
    LeakRule,
    split_benchmark,
    drop_contaminated,
    with_leaks,
)
from cartferry.llm.tiling import find_greedy_tiles
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpora import (
    CORPUS_SCHEMAS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)


def reference_greedy_tiling(pattern: list, text: list, min_length: int) -> list[tuple]:
    """Repeatedly tile the longest unmarked match (earliest on ties) until none reaches ``min_length``."""
    pattern = [*pattern, "pattern ends"]
    text = [*text, "text ends"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for pattern_pos, text_pos in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[pattern_pos + length] == text[text_pos + length]:
                length += 1
            longest_match = (
                (pattern_pos, text_pos, length)
                if length > longest_match[2]
                else longest_match
            )
        pattern_pos, text_pos, length = longest_match
        if length < min_length:
            return tiles
        tiles.append(longest_match)
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = ["pattern tiled"] * length, ["text tiled"] * length


def test_greedy_tiling_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            [rng.randrange(1, 4) for _ in range(rng.randrange(30))] for _ in range(2)
        )
        min_length = rng.randrange(1, 5)
        actual = find_greedy_tiles(
            np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
        )
        assert actual == reference_greedy_tiling(pattern, text, min_length)


def test_tiles_long_repeated_runs_without_pairwise_comparison():
    assert find_greedy_tiles(
        np.ones(20_000, np.uint64), np.ones(200_000, np.uint64), 4
    ) == [(0, 0, 20_000)]


@pytest.mark.parametrize(
    ("block_bytes", "common_uses"),
    [(1 << 20, 2), (150, 8)],
    ids=["one block with common seeds", "several blocks"],
)
def test_leaks_match_all_pairs_tiling(spark, monkeypatch, block_bytes, common_uses):
    monkeypatch.setattr(decontamination, "COMMON_SEED_USES", common_uses)
    rng = random.Random(1)
    rule = LeakRule(min_tile=3, min_coverage=0.5)
    items = [" ".join(rng.choices("abcd", k=rng.randrange(5, 16))) for _ in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(", ".join(rng.choices("ABcde", k=rng.randrange(50))) for _ in range(40)),
    ] * 2
    expected = []
    for text in texts:
        tokens = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        tilings = (
            (item_id, item.split(), reference_greedy_tiling(item.split(), tokens, 3))
            for item_id, item in enumerate(items)
        )
        leaks = (
            (item_id, sum(tile[2] for tile in tiles) / len(item_tokens), tiles)
            for item_id, item_tokens, tiles in tilings
        )
        expected.append([leak for leak in leaks if leak[1] >= 0.5])
    benchmark_df = create_df(spark, CORPUS_SCHEMAS["benchmark"], enumerate(items))
    actual = collect_sorted_rows(
        with_leaks(
            create_documents_df(spark, texts),
            benchmark_df,
            rule,
            block_bytes=block_bytes,
        ),
        "doc_id",
        "leaks",
    )
    assert any(expected) and [leaks for _, leaks in actual] == expected


def test_blocks_respect_size_limit_under_hash_skew(spark):
    candidates_df = create_df(
        spark,
        CORPUS_SCHEMAS["benchmark"],
        ((item_id, f"item: {item_id}") for item_id in range(1000, 2000)),
    )
    items = collect_sorted_rows(
        candidates_df.filter(F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    )[:40]
    blocks = [
        collect_sorted_rows(block)
        for block in split_benchmark(
            create_df(spark, CORPUS_SCHEMAS["benchmark"], items), 100
        )
    ]
    assert [len(block) for block in blocks] == [10] * 4
    assert sorted(item for block in blocks for item in block) == items


def test_item_exceeding_block_size_is_fully_matched(spark):
    item = prose(1, words=60)
    benchmark_df = create_df(
        spark, CORPUS_SCHEMAS["benchmark"], [(1, item), (2, ""), (3, None)]
    )
    leaks_df = with_leaks(
        create_documents_df(spark, [prose(2), item]),
        benchmark_df,
        block_bytes=len(item) // 3,
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "leaks.item_id", "leaks.coverage"
    ) == [(0, [], []), (1, [1], [1.0])]


def test_detects_reordered_and_scattered_items_but_not_short_quotes(spark):
    item = prose(1, words=48, line_words=6)
    sentences = item.split("\n")
    texts = [
        f"{prose(2)} {item.upper()} {prose(3)}",
        " ".join(reversed(sentences)),
        " ".join(
            f"{sentence} {prose(10 + i)}" for i, sentence in enumerate(sentences[::2])
        ),
        f"{prose(4)} {' '.join(sentences[:3])}",
        " ".join([sentences[0]] * 8),
        prose(5),
    ]
    benchmark_df = create_df(
        spark,
        CORPUS_SCHEMAS["benchmark"],
        [(7, item), (3, item), (None, None), (4, ""), (5, prose(5)[:9])],
    )
    docs = create_documents_df(spark, texts)
    contaminated_df = (
        with_leaks(docs, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "leaks.item_id", "leaks.coverage")
    )
    assert collect_sorted_rows(contaminated_df) == [
        (0, [3], [1.0]),
        (1, [3], [1.0]),
        (2, [3], [0.5]),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(docs.filter("doc_id > 2"))


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, data_dir):
    corpus = str(data_dir / "sf0.01")
    items = [
        " ".join(text.split())
        for (text,) in collect_sorted_rows(
            jobs.read_corpus(spark, corpus, "benchmark"), "text"
        )
    ]
    doc_rows = collect_sorted_rows(jobs.read_corpus(spark, corpus), "doc_id", "text")
    expected = [
        (doc_id,)
        for doc_id, text in doc_rows
        if any(map(" ".join(text.split()).__contains__, items))
    ]
    assert (
        expected
        and collect_sorted_rows(
            jobs.benchmark_leaks(spark, corpus).filter("contaminated"), "doc_id"
        )
        == expected
    )
