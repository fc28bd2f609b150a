"""Traversals of parent-child hierarchies of any depth that tolerate cycles and missing parents.

Both traversals use pointer jumping, which doubles the distance covered in each iteration, so a chain of a
million nodes takes twenty iterations. Each iteration resolves at least one node if any is still resolvable.
When an iteration makes no progress, the remaining nodes lead into a cycle.

Nodes have a unique ``id`` and a ``parent`` that is null for a root. They are read in every iteration, so the
input should be materialized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize


def fold_from_root(
    nodes_df: DataFrame, **folds: Callable[[Column, Column], Column]
) -> DataFrame:
    """Aggregate columns along the path from each node's root down to the node itself.

    Each fold is an associative function that combines a column's values for the upper and lower path segments.
    Other columns pass through. ``parent`` is replaced by ``status``: ``rooted``, ``orphaned`` if an ancestor
    is missing, or ``cyclic``. The folded columns are null unless the node is rooted.
    """
    ancestor = F.col("above")
    is_pending = F.isnotnull("parent")
    updates = {name: fold(ancestor[name], F.col(name)) for name, fold in folds.items()}
    updates |= {
        "parent": ancestor["parent"],
        "orphaned": ancestor.isNull() | ancestor["orphaned"],
    }
    current_df = nodes_df.withColumn("orphaned", F.lit(False))
    resolved_dfs, previous_pending_count = [], None
    while True:
        ancestors_df = map_columns(
            union_all([*resolved_dfs, current_df]),
            parent="id",
            above=F.struct(*updates),
        )
        resolved_dfs.append(current_df.filter(~is_pending))
        next_df = (
            skew_join(current_df.filter(is_pending), ancestors_df, "parent")
            .withColumns(updates)
            .drop("above")
        )
        current_df = materialize(next_df)
        pending_count = current_df.filter(is_pending).count()
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
    status = (
        F.when(is_pending, "cyclic")
        .when(F.col("orphaned"), "orphaned")
        .otherwise("rooted")
    )
    output_cols = {name: F.when(status == "rooted", F.col(name)) for name in folds} | {
        "status": status
    }
    return (
        union_all([*resolved_dfs, current_df])
        .withColumns(output_cols)
        .drop("parent", "orphaned")
    )


def compute_subtree_sizes(nodes_df: DataFrame) -> DataFrame:
    """Return ``id``, ``parent`` and ``size`` (the node plus its descendants), excluding cyclic nodes.

    After k iterations a node's size covers descendants fewer than 2**k levels down, and ``jump`` is its
    ancestor 2**k levels up, to which that size is propagated in the next iteration.
    """
    is_pending = F.isnotnull("jump")
    initial_cols = {
        "is_node": F.lit(True),
        "jump": F.col("parent"),
        "size": F.lit(1).cast("bigint"),
    }
    state_df = nodes_df.select("id", "parent").withColumns(initial_cols)
    previous_pending_count = None
    while True:
        pending_df = state_df.filter(is_pending)
        next_jumps_df = map_columns(pending_df, jump="id", further="jump")
        partial_dfs = [
            state_df.drop("jump"),
            map_columns(pending_df, id="jump", size="size"),
            map_columns(
                skew_join(
                    pending_df.select("id", "jump"), next_jumps_df, "jump", "inner"
                ),
                id="id",
                jump="further",
            ),
        ]
        state_aggs = (F.max(name).alias(name) for name in ("parent", "is_node", "jump"))
        merged_df = (
            union_all(partial_dfs)
            .groupBy("id")
            .agg(*state_aggs, F.sum("size").alias("size"))
            .filter("is_node")
        )
        state_df = materialize(merged_df)
        pending_count = state_df.filter(is_pending).count()
        if pending_count in (0, previous_pending_count):
            return state_df.filter(~is_pending).select("id", "parent", "size")
        previous_pending_count = pending_count
