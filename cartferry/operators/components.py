"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm never increases
the edge count and converges in few iterations, even for long chains. Each step is an aggregation and a lookup
join, so a node with millions of neighbours is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.operators.kernels import shorten_links
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum connected id) for every node with an edge to another node.

    ``edges_df`` must have two non-null BIGINT columns, ``a`` and ``b``. Each iteration starts with
    partition-local path compression, which eliminates most iterations.
    """
    non_loop_edges_df = edges_df.where(F.col("a") != F.col("b"))
    links_df = map_columns(
        non_loop_edges_df, high=F.greatest("a", "b"), low=F.least("a", "b")
    )
    while True:
        links_df = materialize(
            links_df.hint("rebalance", "high").mapInPandas(
                shorten_links, "high long, low long"
            )
        )
        # The graph has converged to stars once all links of each node have the same lower endpoint.
        nodes_df = materialize(
            links_df.select("low", F.explode(F.array("high", "low")).alias("id"))
            .groupBy("id")
            .agg(
                F.min("low").alias("component"),
                (F.min("low") < F.max("low")).alias("is_unsettled"),
            )
        )
        if nodes_df.where("is_unsettled").isEmpty():
            return nodes_df.select("id", "component")
        links_df = _small_star(materialize(_large_star(links_df, nodes_df).distinct()))


def _large_star(links_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbour_df = map_columns(nodes_df, low="id", component="component")
    return map_columns(
        skew_join(links_df, min_neighbour_df, "low", "inner", spread_by="high"),
        high="high",
        low="component",
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum id among them."""
    min_neighbour_df = links_df.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = skew_join(links_df, min_neighbour_df, "high", "inner", spread_by="low")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return map_columns(joined_df, high=new_high, low="lowest")
