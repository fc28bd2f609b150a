"""An interval containment join implemented with equi-joins, at a cost roughly proportional to its output.

If ``a < b``, rounding ``a`` up and ``b`` down to multiples of powers of two yields exactly one common value,
at the highest bit where they differ. An equi-join on these *split points* is therefore equivalent to the
inequality join, with one row per bit and no duplicate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.operators.skew import join_exploded
from cartferry.runtime import materialize

# With at most this many outer intervals at a split point, checking every pair is cheaper than splitting again.
MAX_CANDIDATE_RATIO = 8


def join_enclosing(inner_df: DataFrame, outer_df: DataFrame) -> DataFrame:
    """Join ``inner_df`` to ``outer_df`` on ``opens <= low`` and ``high <= closes``.

    The four bounds are non-null 32-bit integers, and may be equal, reversed or overlapping. The first column of
    each side is a key used to salt the rows of a hot split point.
    """
    return find_enclosing_candidates(inner_df, outer_df).filter(
        F.col("high") <= F.col("closes")
    )


def find_enclosing_candidates(inner_df: DataFrame, outer_df: DataFrame) -> DataFrame:
    """Return a superset of the enclosing pairs that is at most ``MAX_CANDIDATE_RATIO`` times as large.

    Both sides are joined on the split points of their lower bounds and pruned to the rows that have a match
    there. Where many outer intervals remain, the split points of the upper bounds are added to the join key.
    """
    inner_key = inner_df.columns[0]
    outer_key = outer_df.columns[0]
    bounds_df = inner_df.select(F.array("low", "high").alias("both")).union(
        outer_df.select(F.array("opens", "closes"))
    )
    [(min_bound, max_bound)] = bounds_df.agg(
        F.min(F.array_min("both")), F.max(F.array_max("both"))
    ).collect()
    splits = _SplitPoints(min_bound or 0, max_bound or 0)

    probes_df = splits.of_greater(inner_df, "low", "_split")
    min_high_df = materialize(
        probes_df.groupBy("_split").agg(F.min("high").alias("_lowest"))
    )
    index_df = join_exploded(
        splits.of_lesser(outer_df, "opens", "_split"),
        min_high_df,
        ["_split"],
        spread_by=outer_key,
    )
    index_df = materialize(
        index_df.filter(F.col("_lowest") <= F.col("closes")).drop("_lowest")
    )
    needs_upper_split = (F.count("*") > MAX_CANDIDATE_RATIO).alias("_is_crowded")
    stats_df = materialize(
        index_df.groupBy("_split").agg(
            F.max("closes").alias("_highest"), needs_upper_split
        )
    )

    probes_df = join_exploded(
        probes_df, stats_df, ["_split"], spread_by=inner_key
    ).filter(F.col("high") <= F.col("_highest"))
    index_df = join_exploded(index_df, stats_df, ["_split"], spread_by=outer_key)
    left_df = splits.of_lesser(
        probes_df, "high", "_upper_split", F.col("_is_crowded")
    ).drop("_highest", "_is_crowded")
    right_df = splits.of_greater(
        index_df, "closes", "_upper_split", F.col("_is_crowded")
    ).drop("_highest", "_is_crowded")
    join_keys = ["_split", "_upper_split"]
    return join_exploded(
        left_df, materialize(right_df), join_keys, spread_by=inner_key, costly_rows=True
    ).drop(*join_keys)


class _SplitPoints:
    """Explodes rows into their split points for ``lesser <= greater``, or a single 0 where ``enabled`` is false."""

    def __init__(self, min_bound: int, max_bound: int):
        self._least = min_bound
        self._digits = (max_bound - min_bound + 1).bit_length()

    def of_lesser(
        self, df: DataFrame, bound_col: str, name: str, enabled: Column | bool = True
    ) -> DataFrame:
        return self._exploded(
            df, F.col(bound_col).cast("bigint") - self._least, 0, name, F.lit(enabled)
        )

    def of_greater(
        self, df: DataFrame, bound_col: str, name: str, enabled: Column | bool = True
    ) -> DataFrame:
        return self._exploded(
            df,
            F.col(bound_col).cast("bigint") - self._least + 1,
            1,
            name,
            F.lit(enabled),
        )

    def _exploded(
        self,
        df: DataFrame,
        value: Column,
        expected_bit: int,
        name: str,
        enabled: Column,
    ) -> DataFrame:
        bit_index = F.col("_place")
        max_bit_index = F.when(enabled, self._digits - 1).otherwise(0)
        exploded_df = df.withColumn(
            "_place", F.explode(F.sequence(F.lit(0), max_bit_index))
        )
        split_point = F.call_function(
            "shiftleft",
            F.call_function("shiftright", value, bit_index).bitwiseOR(1),
            bit_index,
        )
        matched_df = exploded_df.filter(
            ~enabled | (F.bit_get(value, bit_index) == expected_bit)
        )
        return matched_df.withColumn(
            name, F.when(enabled, split_point).otherwise(0)
        ).drop("_place")
