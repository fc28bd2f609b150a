"""Row numbering and ordered windows that avoid moving a whole table or hot group into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartferry.functions.columns import array_literal
from cartferry.operators.skew import detect_hot_keys
from cartferry.runtime import fits_broadcast, materialize

SPLIT_ID_COLUMN = "_piece"
SAMPLE_ROWS_PER_SPLIT = 500


def with_sequence(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``, in ascending order with nulls first.

    ``order_by`` must uniquely identify a row. Rows are range-partitioned, sorted and numbered within each
    partition, then materialized so the sampled boundaries cannot change. Only one row per partition is
    collected, to compute offsets that make the final numbers independent of the partitioning.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets, next_number = {}, after + 1
    for partition_id, row_count, first_position in partition_stats:
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset_array = array_literal(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "bigint",
    )
    return sorted_df.withColumn(
        name, F.col("_place") + F.get(offset_array, "_part")
    ).drop(*position_cols)


def with_bucket(
    df: DataFrame, input_col: str, boundaries: Sequence[float], name: str
) -> DataFrame:
    """Add the bucket index of a numeric column, using binary search over the distinct boundaries."""
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=name
    ).transform(df)
    return bucketed_df.withColumn(name, F.col(name).cast("int"))


def estimate_quantile_boundaries(
    df: DataFrame, row_count: int, columns: Sequence[str], num_splits: int
) -> list[list[float]]:
    """Estimate the boundaries that divide each numeric column into splits of roughly equal row counts.

    The boundaries come from a sample, which only affects load balancing.
    """
    sample_df = df.sample(
        min(1.0, SAMPLE_ROWS_PER_SPLIT * num_splits / max(row_count, 1)), seed=0
    )
    return sample_df.approxQuantile(
        list(columns), [i / num_splits for i in range(1, num_splits)], 0.1 / num_splits
    )


def split_hot_groups(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Split each hot group into consecutive ranges, in preparation for :func:`with_group_window_columns`.

    ``key`` and the numeric ``order_col`` must be non-null, and rows that match on both must be duplicates.
    :data:`SPLIT_ID_COLUMN` is added only if there is a hot group, and is null in all other groups.
    """
    hot_keys = {} if fits_broadcast(df) else detect_hot_keys(df, [key])
    if not hot_keys:
        return df
    is_hot = F.xxhash64(key).isin(*hot_keys)
    hot_df = df.filter(is_hot)
    [boundaries] = estimate_quantile_boundaries(
        hot_df, hot_df.count(), [order_col], sum(hot_keys.values())
    )
    return with_bucket(df, order_col, boundaries, SPLIT_ID_COLUMN).withColumn(
        SPLIT_ID_COLUMN, F.when(is_hot, F.col(SPLIT_ID_COLUMN))
    )


def with_group_window_columns(
    df: DataFrame,
    key: str,
    order_col: str,
    *,
    running: Sequence[str] = (),
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` (cumulative sum), ``previous_<c>`` (lag) and ``following_<c>`` (lead) per group.

    ``df`` is the output of :func:`split_hot_groups`, optionally filtered. Windows are evaluated within each
    split, and values that cross split boundaries are computed from one summary row per split. The number of
    summary rows depends on the shuffle parallelism rather than the data size, so they are broadcast.
    """
    is_split = SPLIT_ID_COLUMN in df.columns
    window = Window.partitionBy([key, SPLIT_ID_COLUMN] if is_split else [key]).orderBy(
        order_col
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {f"running_{name}": F.sum(name).over(running_window) for name in running}
    lags = {f"previous_{name}": F.lag(name).over(window) for name in previous}
    leads = {f"following_{name}": F.lead(name).over(window) for name in following}
    if not is_split:
        return df.withColumns(sums | lags | leads)

    boundary_values = F.col("_handed")
    is_first = F.lag(order_col).over(window).isNull()
    is_last = F.lead(order_col).over(window).isNull()
    adjusted_cols = (
        {
            name: value + F.zeroifnull(boundary_values[name])
            for name, value in sums.items()
        }
        | {
            name: F.when(is_first, boundary_values[name]).otherwise(value)
            for name, value in lags.items()
        }
        | {
            name: F.when(is_last, boundary_values[name]).otherwise(value)
            for name, value in leads.items()
        }
    )
    boundary_df = _compute_split_boundary_values(
        df, key, order_col, running, previous, following
    )
    return (
        df.join(F.broadcast(boundary_df), [key, SPLIT_ID_COLUMN], "left")
        .withColumns(adjusted_cols)
        .drop("_handed")
    )


def _compute_split_boundary_values(
    df: DataFrame,
    key: str,
    order_col: str,
    running: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """For each split, compute the sums of earlier splits, the last values before it and the first values after it."""
    split_window = Window.partitionBy(key).orderBy(SPLIT_ID_COLUMN)
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_values = F.struct(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(f"running_{name}")
            for name in running
        ),
        *(
            F.lag(F.max_by(name, order_col))
            .over(split_window)
            .alias(f"previous_{name}")
            for name in previous
        ),
        *(
            F.lead(F.min_by(name, order_col))
            .over(split_window)
            .alias(f"following_{name}")
            for name in following
        ),
    )
    return (
        df.filter(F.isnotnull(SPLIT_ID_COLUMN))
        .groupBy(key, SPLIT_ID_COLUMN)
        .agg(boundary_values.alias("_handed"))
    )
