"""2D dominance aggregation: aggregate all points with x and y at most those of a probe, without a pairwise join.

A join would be quadratic: n nested intervals, or n duplicates of one interval, produce n^2/2 pairs.
Instead, both axes are range-partitioned into strips of equal row counts, and the result is computed in
two shuffles:

1. Each vertical strip computes partial results from its own points. For every horizontal strip it also emits
   one summary point that aggregates its points below that strip.
2. Each horizontal strip merges in the points and summary points from vertical strips further left.

The cost is O(n log n) plus one row per pair of strips, regardless of the data distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.columns import array_literal
from cartferry.functions.numbers import hash_bucket
from cartferry.operators.kernels import AGGREGATE_IDENTITIES, StripSolver
from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import estimate_quantile_boundaries, with_bucket

MIN_STRIP_ROWS = 10_000
MAX_STRIP_ROWS = 1_000_000

# Maximum integer coordinate, chosen so that a double has enough precision left for the tie-breaking fraction.
UNBOUNDED_COORDINATE = 1 << 33
TIE_BREAK_STEPS = 1 << 18

_RESULT_SCHEMA = "id long, tag int, value long"
_PARTIAL_RESULT_SCHEMA = (
    f"{_RESULT_SCHEMA}, is_probe boolean, y double, vertical int, horizontal int"
)


class IntegerRange(NamedTuple):
    """The half-open integer range ``(above, up_to]``. ``None`` means unbounded on that side."""

    above: Column | None = None
    up_to: Column | None = None

    def signed_ends(self) -> Iterator[tuple[Column, int]]:
        """Yield ``(upper bound, sign)`` pairs that express the range as a signed sum of prefix ranges."""
        yield F.lit(UNBOUNDED_COORDINATE) if self.up_to is None else self.up_to, 1
        if self.above is not None:
            yield self.above, -1


def aggregate_dominated(
    points_df: DataFrame, probes_df: DataFrame, how: str
) -> DataFrame:
    """Compute the ``"sum"`` or ``"max"`` of ``value`` over the points that each probe dominates.

    ``points_df`` has columns ``id, x, y, value`` and ``probes_df`` has ``id, tag, x, y``, all non-null
    integers. Returns ``id, tag, value``, one row per probe; an empty sum is 0 and an empty maximum is null.
    Both inputs are scanned three times.
    """
    identity = F.lit(AGGREGATE_IDENTITIES[how])
    events_df = _to_sweep_events(
        points_df.withColumn("tag", F.lit(0)), is_probe=False
    ).unionByName(
        _to_sweep_events(probes_df.withColumn("value", identity), is_probe=True)
    )
    event_count = events_df.count()
    parallelism = min(
        points_df.sparkSession.sparkContext.defaultParallelism,
        event_count // MIN_STRIP_ROWS,
    )
    num_strips = max(2, parallelism, math.ceil(event_count / MAX_STRIP_ROWS))
    x_boundaries, y_boundaries = estimate_quantile_boundaries(
        events_df, event_count, ["x", "y"], num_strips
    )
    solver = StripSolver(how, np.unique(y_boundaries))
    result_df = (
        with_bucket(events_df, "x", x_boundaries, "vertical")
        .repartitionById(num_strips, "vertical")
        .groupBy("vertical")
        .applyInPandas(
            lambda strip: solver.within_vertical(strip), _PARTIAL_RESULT_SCHEMA
        )
        .repartitionById(num_strips, "horizontal")
        .groupBy("horizontal")
        .applyInPandas(lambda strip: solver.within_horizontal(strip), _RESULT_SCHEMA)
    )
    return (
        result_df
        if how == "sum"
        else result_df.withColumn("value", F.nullif("value", identity))
    )


def count_in_boxes(
    points_df: DataFrame,
    queries_df: DataFrame,
    **boxes: tuple[IntegerRange, IntegerRange],
) -> DataFrame:
    """Return each query row's ``id`` and the number of points in each named ``(x range, y range)`` box.

    Each box is computed by inclusion-exclusion from up to four dominance counts, all evaluated together.
    """
    corners = [
        (name, x, y, x_sign * y_sign)
        for name, ranges in boxes.items()
        for (x, x_sign), (y, y_sign) in product(
            *(axis_range.signed_ends() for axis_range in ranges)
        )
    ]
    corner_array = F.array(
        *(F.struct(x.alias("x"), y.alias("y")) for _, x, y, _ in corners)
    )
    probes_df = queries_df.select(
        "id", F.posexplode(corner_array).alias("tag", "corner")
    ).select("id", "tag", "corner.*")

    def build_box_count(box_name: str) -> Column:
        signs = array_literal(
            [sign if name == box_name else 0 for name, _, _, sign in corners], "int"
        )
        return F.sum(F.col("value") * F.get(signs, "tag")).alias(box_name)

    corner_counts_df = aggregate_dominated(
        points_df.withColumn("value", F.lit(1)), probes_df, "sum"
    )
    return corner_counts_df.groupBy("id").agg(*map(build_box_count, boxes))


def _to_sweep_events(df: DataFrame, is_probe: bool) -> DataFrame:
    """Add a fractional offset to the coordinates so ties can span strips, with points always before probes."""
    step = hash_bucket("id", TIE_BREAK_STEPS) + (TIE_BREAK_STEPS if is_probe else 0)
    offset = step / (2 * TIE_BREAK_STEPS)
    return map_columns(
        df,
        id="id",
        tag="tag",
        is_probe=F.lit(is_probe),
        value=F.col("value").cast("bigint"),
        x=F.col("x") + offset,
        y=F.col("y") + offset,
    )
