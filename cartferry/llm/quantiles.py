"""Mergeable quantile sketches stored as DataFrames, using DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets, and sketches are merged by summing their counts. Sketch
size depends on the value range rather than the row count. Unlike a sampling sketch, it is independent of row order,
so task retries and repartitioning produce the same quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values, including zero, are clamped to this minimum.
SMALLEST_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch per key as ``bucket`` and ``count`` rows. Each task pre-aggregates before the shuffle."""
    bucket = F.ceil(
        F.log(_BUCKET_GROWTH_FACTOR, F.greatest(value_column, F.lit(SMALLEST_VALUE)))
    )
    return (
        df.filter(F.isnotnull(value_column))
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return the value ``count`` and a ``quantiles`` array per key, accurate to within ``RELATIVE_ERROR``."""
    bucket_value = (
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = F.percentile(bucket_value, list(probabilities), F.col("count"))
    return sketches.groupBy(*keys).agg(
        F.sum("count").alias("count"), estimates.alias("quantiles")
    )
