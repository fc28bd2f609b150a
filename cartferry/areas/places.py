"""Resolve the place names in orders and addresses to area ids.

Names are matched top-down through province, city and district along the parent links. Matching stops at the
first level without a match, and siblings with the same name resolve to the lowest id. Inactive areas are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import array_literal, count_true
from cartferry.functions.numbers import money_total
from cartferry.functions.text import match_key, null_if_empty
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans.scope import is_migrated
from cartferry.runtime import materialize, materialize_unless_small
from cartferry.sources.legacy import AREAS, ORDERS, USERS, Source, read_tables

# Maps each level's id column to the order column that holds its name.
LEVEL_NAME_COLUMNS = {
    "province_id": "shipping_state",
    "city_id": "shipping_city",
    "district_id": "shipping_district",
}


def _build_child_lookup(areas: DataFrame, name_key: Column) -> DataFrame:
    """Deduplicate to one ``area_id`` per ``parent_id`` (0 for roots) and ``name``, so that joins never fan out."""
    keyed_areas = map_columns(
        areas, id="id", parent_id=F.zeroifnull("parent_id"), name=name_key
    )
    named_areas = keyed_areas.filter(F.isnotnull("name"))
    return materialize_unless_small(
        named_areas.groupBy("parent_id", "name").agg(F.min("id").alias("area_id"))
    )


def with_area_ids(orders: DataFrame, areas: DataFrame) -> DataFrame:
    """Replace the province, city and district names of legacy orders with their area ids.

    Only the distinct destinations are resolved against the tree. The result is then joined to the orders once.
    """
    # A join treats null names as unequal, but compares the nulls inside a struct as equal.
    keyed_orders = orders.withColumn(
        "destination", F.struct(*LEVEL_NAME_COLUMNS.values())
    ).drop(*LEVEL_NAME_COLUMNS.values())
    child_lookup = _build_child_lookup(areas, match_key("name"))
    destinations = keyed_orders.select("destination").distinct()
    parent_id = F.lit(0).cast("bigint")
    for id_col, name_col in LEVEL_NAME_COLUMNS.items():
        with_join_keys = destinations.withColumns(
            {"parent_id": parent_id, "name": match_key(f"destination.{name_col}")}
        )
        joined = skew_join(
            with_join_keys,
            child_lookup,
            ["parent_id", "name"],
            spread_by="destination",
            costly_rows=True,
        )
        destinations = joined.drop("parent_id", "name").withColumnRenamed(
            "area_id", id_col
        )
        parent_id = F.nullifzero(id_col)
    return skew_join(keyed_orders, materialize(destinations), "destination").drop(
        "destination"
    )


def resolve_order_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Match each migrated order's province, city and district names to ids in the area tree."""
    orders, areas = read_tables(spark, source, ORDERS, AREAS)
    resolved = with_area_ids(
        orders.filter(is_migrated(ORDERS)).select("id", *LEVEL_NAME_COLUMNS.values()),
        areas,
    )
    matched_levels = count_true(map(F.isnotnull, LEVEL_NAME_COLUMNS))
    return resolved.select(
        F.col("id").alias("order_id"),
        *LEVEL_NAME_COLUMNS,
        matched_levels.alias("matched_levels"),
    )


def area_order_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up migrated order counts, distinct buyers and amounts by area, to show which areas are in use.

    An order counts toward every area it matched, and as a direct order only for the deepest one.
    """
    orders, areas = read_tables(spark, source, ORDERS, AREAS)
    migrated_orders = orders.filter(is_migrated(ORDERS)).select(
        "id", "user_id", "total_price", *LEVEL_NAME_COLUMNS.values()
    )
    order_areas = with_area_ids(migrated_orders, areas).select(
        "user_id",
        "total_price",
        count_true(map(F.isnotnull, LEVEL_NAME_COLUMNS)).alias("deepest"),
        F.posexplode(F.array(*LEVEL_NAME_COLUMNS)).alias("position", "area_id"),
    )
    level = F.col("position") + 1
    totals = (
        order_areas.filter(F.isnotnull("area_id"))
        .groupBy("area_id")
        .agg(
            F.min(level).alias("level"),
            F.count("*").alias("order_count"),
            F.count_if(level == F.col("deepest")).alias("direct_orders"),
            F.count_distinct("user_id").alias("buyer_count"),
            money_total("total_price").alias("order_amount"),
        )
    )
    return totals.join(
        map_columns(areas, area_id="id", active="active"), "area_id"
    ).select(
        "area_id",
        "level",
        "active",
        "order_count",
        "direct_orders",
        "buyer_count",
        "order_amount",
    )


def backfill_member_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each member's province, city and district from the free-text address.

    Matching ignores case and spaces. Each level takes the longest name that is a prefix of the remaining address,
    without lookahead.

    The names on every path of up to three levels are concatenated. Each address is exploded into one prefix per
    distinct path text length, which turns prefix matching into an equi-join. A matching path's ancestors always
    match too, so the match with the greatest name lengths, compared level by level, equals the greedy result.
    """
    users, areas = read_tables(spark, source, USERS, AREAS)
    paths = materialize(_build_name_paths(areas))
    # Safe to collect: the number of distinct lengths is bounded by the character count of the longest path.
    lengths = sorted(
        length for (length,) in paths.select(F.char_length("text")).distinct().collect()
    )
    members = map_columns(
        users.filter(is_migrated(USERS)),
        user_id="id",
        address=_normalize_name("address"),
    )
    prefixes = (
        members.withColumn("length", F.explode(array_literal(lengths, "int")))
        .filter(F.col("length") <= F.char_length("address"))
        .select("user_id", F.left("address", "length").alias("text"))
    )
    matches = skew_join(prefixes, paths, "text", "inner", spread_by="user_id")
    best_match = F.max_by("area_ids", "name_lengths")
    return (
        union_all([matches, members.select("user_id")])
        .groupBy("user_id")
        .agg(
            *(
                F.get(best_match, position).alias(id_col)
                for position, id_col in enumerate(LEVEL_NAME_COLUMNS)
            )
        )
    )


def _normalize_name(col_name: str) -> Column:
    return F.replace(F.lower(col_name), F.lit(" "))


def _build_name_paths(areas: DataFrame) -> DataFrame:
    """Return ``area_ids``, ``name_lengths`` and the concatenated ``text`` of each root path of up to three levels."""
    children = _build_child_lookup(areas, null_if_empty(_normalize_name("name")))
    segment_cols = {
        "area_ids": F.array("area_id"),
        "name_lengths": F.array(F.char_length("name")),
        "text": "name",
    }
    paths = [map_columns(children.filter(F.col("parent_id") == 0), **segment_cols)]
    while len(paths) < len(LEVEL_NAME_COLUMNS):
        parents = paths[-1].withColumn(
            "parent_id", F.nullifzero(F.element_at("area_ids", -1))
        )
        joined = skew_join(children, parents, "parent_id", "inner", spread_by="area_id")
        paths.append(
            map_columns(
                joined,
                **{
                    name: F.concat(name, segment)
                    for name, segment in segment_cols.items()
                },
            )
        )
    return union_all(paths)
