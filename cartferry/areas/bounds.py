"""Queries and validation for the area tree, based on its nested-set bounds.

One area encloses another if its ``lft`` is at most, and its ``rgt`` at least, the other's. The rule also
applies to equal, swapped, shared or crossing bounds, so nothing here assumes a valid tree.
An area with a null bound neither encloses nor is enclosed.

The helpers take a DataFrame with ``area_id``, ``lft`` and ``rgt``, such as the migrated or the stored areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.migration.loading import get_loaded_rows
from cartferry.operators.dominance import (
    IntegerRange,
    aggregate_dominated,
    count_in_boxes,
)
from cartferry.operators.frames import explode_violations, union_all
from cartferry.operators.intervals import join_enclosing
from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import with_sequence
from cartferry.operators.skew import skew_join
from cartferry.plans.mappings import map_areas
from cartferry.plans.targets import SHOP_AREAS
from cartferry.runtime import materialize_unless_small
from cartferry.sources.legacy import AREAS, Source, read_table

CITY_DEPTH = 2

_MIN_BOUND = -(2**31)


def _read_migrated_areas(spark: SparkSession, source: Source) -> DataFrame:
    return map_areas(read_table(spark, source, AREAS))


def _has_bounds() -> Column:
    return F.isnotnull("lft") & F.isnotnull("rgt")


def _to_points(areas: DataFrame) -> DataFrame:
    """Map each area to the point (lft, -rgt). Its enclosing areas are the points with no greater x or y."""
    x = F.col("lft").cast("bigint")
    y = -F.col("rgt").cast("bigint")
    return map_columns(
        areas.filter(_has_bounds()),
        id="area_id",
        x=x,
        y=y,
        tag=F.lit(0),
        value=F.lit(1),
    )


def descendant_count() -> Column:
    """Return ``(rgt - lft - 1) / 2``, floored so that an area with equal bounds is not mistaken for a leaf."""
    return F.shiftright(F.zeroifnull("rgt").cast("bigint") - F.zeroifnull("lft") - 1, 1)


def compute_depths(areas: DataFrame, subset: DataFrame | None = None) -> DataFrame:
    """Return ``area_id`` and ``depth`` (number of enclosing areas) for all areas with bounds, or only ``subset``."""
    points = _to_points(areas)
    enclosing_counts = aggregate_dominated(
        points, points if subset is None else _to_points(subset), "sum"
    )
    return map_columns(enclosing_counts, area_id="id", depth="value")


def get_leaf_areas(areas: DataFrame, depth: int = CITY_DEPTH) -> DataFrame:
    """Return the active leaf areas at ``depth``. Inactive ancestors count toward the depth."""
    leaves = areas.filter((F.col("active") == 1) & (descendant_count() == 0))
    at_depth = compute_depths(areas, leaves).filter(F.col("depth") == depth)
    return leaves.join(at_depth, "area_id").select("area_id", "area_name")


def audit_childless_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the active cities with no child areas, for which an address form would offer no district.

    With a ``target``, its stored ``shop_areas`` are audited and the source is not read. Rows are numbered in id order.
    """
    childless_cities = get_leaf_areas(
        get_loaded_rows(spark, source, target, SHOP_AREAS)
    )
    return with_sequence(childless_cities, ["area_id"], "position").select(
        "position", "area_id", "area_name"
    )


def area_depth_and_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return each area's depth (1 for a valid root, 0 without bounds) and descendant count."""
    areas = _read_migrated_areas(spark, source)
    return areas.join(compute_depths(areas), "area_id", "left").select(
        "area_id",
        F.zeroifnull("depth").alias("depth"),
        descendant_count().alias("descendant_count"),
    )


def area_enclosing_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Build the closure table: every area paired with each area that encloses it, including itself."""
    areas = _read_migrated_areas(spark, source).filter(_has_bounds())
    inner = map_columns(areas, area_id="area_id", low="lft", high="rgt")
    outer = map_columns(
        areas,
        enclosing_id="area_id",
        enclosing_name="area_name",
        opens="lft",
        closes="rgt",
    )
    return join_enclosing(inner, outer).select(
        "area_id", "enclosing_id", "enclosing_name"
    )


def area_parent_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find the areas whose parent link differs from the parent that the bounds imply.

    The implied parent is the strictly enclosing area with the greatest ``lft``, then the smallest ``rgt``,
    then the lowest id; it is 0 if there is none.
    """
    areas = _read_migrated_areas(spark, source)
    x, y = F.col("x"), F.col("y")
    # Pack both bounds into one sort key that is greatest for the innermost area. An area whose rgt is the minimum
    # possible bound cannot strictly enclose anything, and excluding it keeps the key within 64 bits.
    packed_bounds = F.shiftleft(x, 32) + (y - _MIN_BOUND)
    candidates = _to_points(areas.filter(F.col("rgt") > _MIN_BOUND)).withColumn(
        "value", packed_bounds
    )
    query_points = _to_points(areas).withColumns({"x": x - 1, "y": y - 1})
    innermost = aggregate_dominated(candidates, query_points, "max")
    id_lookup = candidates.groupBy("value").agg(F.min("id").alias("implied"))
    implied_parents = skew_join(
        innermost, id_lookup, "value", costly_rows=True
    ).withColumnRenamed("id", "area_id")
    comparison = map_columns(
        implied_parents.join(areas, "area_id"),
        area_id="area_id",
        stated_parent_id="parent_id",
        implied_parent_id=F.zeroifnull("implied"),
    )
    return comparison.filter(F.col("stated_parent_id") != F.col("implied_parent_id"))


def area_bound_faults(spark: SparkSession, source: Source) -> DataFrame:
    """List all nested-set violations in the area bounds; the result is empty for a valid nested set."""
    return find_bound_violations(_read_migrated_areas(spark, source))


def find_bound_violations(areas: DataFrame) -> DataFrame:
    """Validate the nested-set bounds and return one row per ``area_id`` and ``fault``.

    * ``null_bound``: a bound is null. The area is excluded from all other checks.
    * ``not_increasing``: ``lft`` is not less than ``rgt``.
    * ``shared_bound``: another area uses one of its bound values.
    * ``crossing``: it overlaps another area without either enclosing the other.
    * ``wrong_size``: its span is not twice the number of areas inside it.
    """
    row_checks = {
        "null_bound": ~_has_bounds(),
        "not_increasing": F.col("lft") >= F.col("rgt"),
    }
    return union_all(
        [
            explode_violations(areas, ["area_id"], row_checks),
            _find_duplicate_bounds(areas),
            _find_overlap_violations(areas),
        ]
    )


def _find_duplicate_bounds(areas: DataFrame) -> DataFrame:
    bound_col = F.explode(F.array_distinct(F.array("lft", "rgt"))).alias("bound")
    bounds = areas.filter(_has_bounds()).select("area_id", bound_col)
    duplicate_bounds = materialize_unless_small(
        bounds.groupBy("bound").count().filter(F.col("count") > 1)
    )
    affected_areas = skew_join(
        bounds, duplicate_bounds, "bound", "semi", spread_by="area_id"
    )
    return (
        affected_areas.select("area_id")
        .distinct()
        .withColumn("fault", F.lit("shared_bound"))
    )


def _find_overlap_violations(areas: DataFrame) -> DataFrame:
    valid_intervals = areas.filter(F.col("lft") < F.col("rgt"))
    lft, rgt = F.col("x"), -F.col("y")
    counts = count_in_boxes(
        _to_points(areas),
        _to_points(valid_intervals),
        opening_within_and_closing_later=(
            IntegerRange(above=lft, up_to=rgt - 1),
            IntegerRange(up_to=-rgt - 1),
        ),
        opening_earlier_and_closing_within=(
            IntegerRange(up_to=lft - 1),
            IntegerRange(above=-rgt, up_to=-lft - 1),
        ),
        inside=(IntegerRange(above=lft - 1), IntegerRange(above=-rgt - 1)),
    )
    crossing_count = F.col("opening_within_and_closing_later") + F.col(
        "opening_earlier_and_closing_within"
    )
    span = F.col("rgt").cast("bigint") - F.col("lft") + 1
    with_counts = counts.withColumnRenamed("id", "area_id").join(
        valid_intervals, "area_id"
    )
    return explode_violations(
        with_counts,
        ["area_id"],
        {"crossing": crossing_count > 0, "wrong_size": span != 2 * F.col("inside")},
    )
