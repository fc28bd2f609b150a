"""Partition streaming state tables by key bucket, so that a micro-batch reads only the buckets it needs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.functions.numbers import hash_bucket
from cartferry.operators.layout import TEXT, column
from cartferry.sources.warehouse import Commit

BUCKET_COLUMN = "bucket"

# Bucket ids in ranges of 2 ** 20 to co-locate recent ids. Ranges are assigned round-robin to a fixed set of buckets.
ID_RANGE_BITS = 20
NUM_ID_BUCKETS = 1 << 16


def bucketed_schema(schema: StructType) -> StructType:
    """Add the bucket column to a schema, so that ``apply_batches`` partitions the table by it."""
    return StructType([*schema, column(BUCKET_COLUMN, TEXT, working=True)])


def fix_hash_buckets(commit: Commit, name: str, buckets: int | None) -> None:
    """Set a new table's permanent bucket count. Defaults to one bucket per cluster core."""
    commit.record(
        name, buckets=buckets or commit.target.spark.sparkContext.defaultParallelism
    )


def with_hash_bucket(commit: Commit, name: str, df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(
        BUCKET_COLUMN,
        hash_bucket(key, commit.table(name).progress["buckets"]).cast("string"),
    )


def id_bucket(key: str) -> Column:
    return (
        F.pmod(F.shiftright(key, ID_RANGE_BITS), F.lit(NUM_ID_BUCKETS))
        .cast("string")
        .alias(BUCKET_COLUMN)
    )


def collect_buckets(df: DataFrame) -> set[str]:
    return {bucket for (bucket,) in df.select(BUCKET_COLUMN).distinct().collect()}


def append_to_buckets(commit: Commit, name: str, df: DataFrame) -> None:
    """Append rows as one file per bucket, unless a bucket is large enough for Spark to split it."""
    commit.append(name, df.hint("rebalance", BUCKET_COLUMN))


def merge_into_buckets(
    commit: Commit,
    name: str,
    buckets: Collection[str],
    removed_keys: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Rewrite the given buckets, deleting ``removed_keys`` and inserting ``new_rows``. No other bucket is read."""
    retained_rows = commit.take_partitions(name, buckets).join(
        removed_keys, removed_keys.columns, "anti"
    )
    append_to_buckets(commit, name, retained_rows.unionByName(new_rows))
