"""Document sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled round-robin,
with each shard taking its next free slot. Slot counts therefore differ by at most one, and adding or removing a shard
moves few documents between the others. Assignment takes one hash and one lookup, independent of other documents.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import array_literal
from cartferry.functions.numbers import hash_bucket
from cartferry.llm.columns import pack_rows, unpack_rows

# Balances slot counts to within 1% for up to 655 shards. Assignments are only comparable at the same table size.
TABLE_SIZE = 65_537
# The table is broadcast, so its size is capped. The size does not depend on the data.
MAX_TABLE_SIZE = 2_000_003


def build_slot_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    shards = sorted(set(shards))
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime, not {size}")
    if not 1 <= len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"need 1 <= shards ({len(shards)}) <= table size ({size}) <= {MAX_TABLE_SIZE}"
        )
    shard_by_slot: dict[int, int] = {}
    for shard, permutation in islice(
        cycle([(shard, _slot_permutation(shard, size)) for shard in shards]), size
    ):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int],
    key_column: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` without a shuffle. ``shards`` is a shard count or an iterable of shard ids.

    Rows with the same key, including null, go to the same shard. The text is ignored unless it is the key.
    """
    slot_table = build_slot_table(
        range(shards) if isinstance(shards, int) else shards, table_size
    )
    lookup_df = F.broadcast(_slot_table_to_df(docs.sparkSession, slot_table))
    assigned_df = pack_rows(docs, slot=hash_bucket(key_column, table_size)).join(
        lookup_df, "slot", "left"
    )
    return unpack_rows(assigned_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(assigned_df: DataFrame, output_path: str) -> DataFrame:
    """Write Parquet to a new path, partitioned as ``shard=<id>``, and return the written rows.

    Spark splits a large shard across multiple tasks and files, even if all of its rows have the same key.
    """
    assigned_df.hint("rebalance", "shard").write.parquet(
        output_path, partitionBy="shard"
    )
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(output_path)


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Cycle through slots with a shard-specific offset and stride. ``size`` is prime, so any stride covers them all."""
    digest = hashlib.sha256(f"shard {shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))


def _slot_table_to_df(spark: SparkSession, slot_table: list[int]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.posexplode(array_literal(slot_table, "int")).alias("slot", "shard")
    )
