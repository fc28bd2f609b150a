from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.errors import AnalysisException

from cartferry.llm import jobs
from cartferry.llm.sharding import TABLE_SIZE, assign_shards, build_slot_table
from tests.helpers import collect_multiset, get_query_plan, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_document_rows, create_documents_df


def test_slot_counts_per_shard_differ_by_at_most_one():
    slot_counts = Counter(build_slot_table(range(100)))
    assert (
        len(slot_counts),
        sum(slot_counts.values()),
        max(slot_counts.values()) - min(slot_counts.values()),
    ) == (100, TABLE_SIZE, 1)


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(range(50))
    after = build_slot_table(set(range(50)) - {17})
    assert (
        sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 100), (0, 101), (102, 101), (3, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(range(shards), size)


def test_assigns_shards_by_hash_without_python_udf_or_shuffle(spark):
    slot_table = build_slot_table([3, 5, 8], 101)
    assigned_df = assign_shards(
        create_documents_df(spark, ["x"] * 300), [8, 5, 3], table_size=101
    )
    hashes = (
        xxhash.xxh64_digest(doc_id.to_bytes(8, "little"), 42) for doc_id in range(300)
    )
    slots = [int.from_bytes(digest, signed=True) % 101 for digest in hashes]
    assert collect_sorted_rows(assigned_df, "doc_id", "slot", "shard") == [
        (doc_id, slot, slot_table[slot]) for doc_id, slot in enumerate(slots)
    ]
    assert not any(
        operator in get_query_plan(assigned_df)
        for operator in ("Python", "Arrow", "hashpartitioning", "NestedLoop")
    )


def test_written_shards_contain_each_row_once_and_cannot_be_overwritten(
    spark, make_corpus, target
):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS),
        *[(None, "no id", None, None, None)] * 2,
    ]
    corpus = make_corpus(documents=rows)
    sharded_df = jobs.shard_documents(spark, corpus, target, shards=3)
    assert collect_multiset(sharded_df.drop("slot", "shard")) == Counter(rows)
    assert sorted(
        partition_dir.name for partition_dir in Path(target).glob("shard=*")
    ) == ["shard=0", "shard=1", "shard=2"]
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.shard_documents(spark, corpus, target)
