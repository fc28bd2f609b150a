"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.columns import array_literal
from cartferry.functions.numbers import hash_bucket
from cartferry.operators.key_ranges import filter_to_key_range
from cartferry.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    materialize,
    get_shuffle_parallelism,
)

SAMPLE_BYTES = 1 << 20
MIN_SAMPLE_FRACTION = 0.001
MIN_SAMPLE_HITS = 10

# Approximate size of a narrow row in a join's hash table, regardless of on-disk compression.
HASHED_ROW_BYTES = 64


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each key that would fill over half a shuffle partition to its number of splits.

    Null counts as a key. Both the number of hot keys and the total number of splits are bounded by a small
    multiple of the shuffle parallelism, regardless of data size. The counts come from a sample, which only
    affects load balancing, never correctness.
    """
    target_splits = 2 * get_shuffle_parallelism(df.sparkSession)
    keys_df = df.select(*keys)
    fraction = min(
        1.0,
        max(MIN_SAMPLE_FRACTION, SAMPLE_BYTES / max(estimate_size_bytes(keys_df), 1)),
    )
    counts_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    sample_size = counts_df.agg(F.sum("count")).scalar()
    num_splits = F.ceil(F.col("count") * target_splits / sample_size).alias("pieces")
    frequent_keys_df = counts_df.filter(F.col("count") >= MIN_SAMPLE_HITS).select(
        "hash", num_splits
    )
    return dict(frequent_keys_df.filter(F.col("pieces") > 1).collect())


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to a small ``keys_df``, dropping unmatched rows during the scan ahead of a join.

    Returns ``df`` unchanged if this would not avoid a shuffle.
    """
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return filter_to_key_range(df, keys_df).join(keys_df, keys_df.columns, "semi")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "id",
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a ``lookup_df`` of any size.

    The result equals ``df.join(lookup_df, on, how)`` for an inner, left, semi or anti join.

    * If ``lookup_df`` is within the broadcast threshold, a plain join is used and ``df`` is not shuffled.
    * If only the join keys of ``df`` are within the threshold, they prefilter ``lookup_df`` during the scan.
    * Unless all of ``df`` is within the threshold, hot keys are salted with the hash of ``spread_by``, and
      the matching lookup rows are replicated for each salt. Unlike AQE skew join handling, this also works
      when ``lookup_df`` is the result of an aggregation.

    Hot key detection scans ``df`` an extra time; set ``costly_rows`` to materialize it and avoid recomputation.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if costly_rows:
        df = materialize(df)
    lookup_df = prefilter_by_keys(lookup_df, df.select(*join_keys))
    hot_keys = {} if fits_broadcast(df) else detect_hot_keys(df, join_keys)
    df, lookup_df, join_keys = _salt_join_inputs(
        df, lookup_df, join_keys, spread_by, hot_keys
    )
    return df.join(lookup_df, join_keys, how).drop("_salt")


def join_exploded(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    *,
    spread_by: str,
    costly_rows: bool = False,
) -> DataFrame:
    """Inner-join an exploded ``df`` to a materialized ``lookup_df``, salting hot keys as in :func:`skew_join`.

    Spark estimates exploded data at its pre-explode row count, and would collect the rows or their keys for a
    broadcast. Here only ``lookup_df`` can be broadcast, and only if its actual row count is also small enough.
    """
    if fits_broadcast(
        lookup_df
    ) and lookup_df.count() * HASHED_ROW_BYTES <= get_broadcast_threshold(
        lookup_df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), join_keys)
    if costly_rows:
        df = materialize(df)
    df, lookup_df, join_keys = _salt_join_inputs(
        df, lookup_df, join_keys, spread_by, detect_hot_keys(df, join_keys)
    )
    return df.join(lookup_df.hint("merge"), join_keys).drop("_salt")


def _salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: str,
    hot_keys: dict[int, int],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, with ``_salt`` added to each if there are any hot keys."""
    if not hot_keys:
        return df, lookup_df, join_keys
    entries = F.arrays_zip(
        array_literal(list(hot_keys), "bigint"),
        array_literal(list(hot_keys.values()), "bigint"),
    )
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    hot_keys_df = F.broadcast(
        single_row_df.select(F.inline(entries).alias("_hash", "_pieces"))
    )
    is_hot = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    ) == F.col("_hash")
    num_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", hash_bucket(spread_by, num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys_df, is_hot, "left").withColumn(
        "_salt", all_salts
    )
    left_df, right_df = (
        side_df.drop("_hash", "_pieces") for side_df in (salted_df, replicated_df)
    )
    return left_df, right_df, [*join_keys, "_salt"]
