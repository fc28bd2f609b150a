"""Area tree operations based on parent links. The existing nested-set bounds are ignored."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.forest import fold_from_root, compute_subtree_sizes
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import with_group_window_columns, split_hot_groups
from cartferry.plans.mappings import map_areas
from cartferry.runtime import materialize
from cartferry.sources.legacy import AREAS, Source, read_table
from cartferry.sources.warehouse import Warehouse

REBUILT_AREAS = "rebuilt_areas"
UNREACHED_AREAS = "unreached_areas"


def _parent_id_or_null() -> Column:
    return F.nullifzero("parent_id")


def area_root_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each area's root, depth, full path and whether every area on that path is active.

    ``status`` is ``rooted``, ``orphaned`` (an ancestor is missing) or ``cyclic``. The other columns
    are null unless the area is rooted.
    """
    nodes = map_columns(
        read_table(spark, source, AREAS),
        id="id",
        parent=_parent_id_or_null(),
        root_id="id",
        depth=F.lit(1),
        path=F.coalesce("name", F.lit("")),
        usable=F.col("active").eqNullSafe(1),
    )
    root_paths = fold_from_root(
        nodes,
        root_id=lambda ancestor, descendant: ancestor,
        depth=operator.add,
        path=lambda prefix, suffix: F.concat(prefix, F.lit("/"), suffix),
        usable=operator.and_,
    )
    return root_paths.select(
        F.col("id").alias("area_id"), "status", "root_id", "depth", "path", "usable"
    )


def compute_nested_set_bounds(nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``lft`` and ``rgt`` for the nodes reachable from a root, ordering siblings by ascending id.

    No depth-first traversal is needed. A node's ``lft`` is offset from its parent's by one, plus two for every
    node in an earlier sibling's subtree, so ``lft`` is the sum of those offsets along the path from the root.
    """
    size = F.col("size")
    # No node has parent 0, so 0 is safe to use as the group key for all roots.
    with_sizes = compute_subtree_sizes(nodes).withColumn(
        "siblings", F.zeroifnull("parent")
    )
    with_running_sizes = with_group_window_columns(
        split_hot_groups(with_sizes, "siblings", "id"),
        "siblings",
        "id",
        running=["size"],
    )
    offset = 1 + 2 * (F.col("running_size") - size)
    with_offsets = materialize(
        with_running_sizes.select("id", "parent", "size", offset.alias("lft"))
    )
    reachable = fold_from_root(with_offsets, lft=operator.add).filter(
        F.col("status") == "rooted"
    )
    return reachable.select("id", "lft", (F.col("lft") + 2 * size - 1).alias("rgt"))


def rebuild_area_bounds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the nested-set bounds from the parent links.

    The N areas reachable from a root get the bounds 1 to 2N and are written to ``rebuilt_areas``. Those cut off by
    a missing parent or a cycle are written to ``unreached_areas``, and are returned with null bounds.
    """
    legacy_areas = read_table(spark, source, AREAS)
    bounds = compute_nested_set_bounds(
        legacy_areas.select("id", _parent_id_or_null().alias("parent"))
    )
    bounds = bounds.withColumnRenamed("id", "area_id")
    areas = map_areas(legacy_areas).drop("lft", "rgt", "source_id")
    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.replace(REBUILT_AREAS, areas.join(bounds, "area_id"))
        commit.replace(UNREACHED_AREAS, areas.join(bounds, "area_id", "anti"))
    stored_areas = union_all(map(warehouse.read, (REBUILT_AREAS, UNREACHED_AREAS)))
    return stored_areas.select("area_id", "parent_id", "lft", "rgt")
