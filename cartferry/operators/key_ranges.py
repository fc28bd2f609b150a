"""Balanced range partitioning of a sparse id space, and key range filters for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartferry.functions.columns import array_literal
from cartferry.runtime import limit_scan_partitions

# A KLL sketch of this size has a rank error of at most 0.04% with high probability.
SKETCH_SIZE = 8192


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of ``num_ranges`` balanced ranges, or an empty list for an empty table.

    Every bound is an existing key and the last is the maximum. A single scan builds a mergeable sketch that
    preserves 64-bit keys exactly, whereas ``percentile_approx`` would convert them to floating point.
    """
    probabilities = array_literal(
        [i / num_ranges for i in range(1, num_ranges + 1)], "double"
    )
    sketch = F.kll_sketch_agg_bigint(key, SKETCH_SIZE)
    summary_df = limit_scan_partitions(df).agg(
        sketch.alias("sketch"), F.max(key).alias("highest")
    )
    quantiles = F.when(
        F.isnotnull("highest"),
        F.kll_sketch_get_quantile_bigint("sketch", probabilities),
    )
    [(upper_bounds, max_key)] = summary_df.select(quantiles, "highest").collect()
    return [] if max_key is None else [*upper_bounds[:-1], max_key]


def range_index(key: Column, upper_bounds: Sequence[int], start: int = 1) -> Column:
    """Return the index of the first range whose upper bound is at least ``key``, using binary search."""
    if len(upper_bounds) == 1:
        return F.lit(start)
    mid = len(upper_bounds) // 2
    lower = range_index(key, upper_bounds[:mid], start)
    upper = range_index(key, upper_bounds[mid:], start + mid)
    return F.when(key <= upper_bounds[mid - 1], lower).otherwise(upper)


def filter_to_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the min/max range of ``keys_df`` before joining the two.

    Unlike the join, this filter is pushed down to the scan, which then skips the row groups of older ids. This
    only pays off for a single integer key; for any other key ``df`` is returned unchanged.
    """
    key_field, *other_fields = keys_df.schema
    if other_fields or not isinstance(key_field.dataType, IntegralType):
        return df
    [(min_key, max_key)] = keys_df.agg(
        F.min(key_field.name), F.max(key_field.name)
    ).collect()
    return df.filter(F.col(key_field.name).between(min_key, max_key))
