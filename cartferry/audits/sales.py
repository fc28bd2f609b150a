"""Sales metrics that the business will reconcile before and after the migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.numbers import money_total, total
from cartferry.functions.times import local_time
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans.codes import SOLD_STATES
from cartferry.plans.mappings import comment_status
from cartferry.plans.scope import is_migrated
from cartferry.sources.legacy import (
    COMMENTS,
    ORDER_ITEMS,
    ORDERS,
    Source,
    read_table,
    read_tables,
)


def time_shift_daily_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare daily order counts and revenue before and after the conversion to local time.

    For every day, ``new_orders`` equals ``old_orders - moved_out + moved_in``, which reconciles the daily
    reports of the two shops.
    """
    created_at = F.col("created_at")
    unpivoted = (
        read_table(spark, source, ORDERS)
        .filter(is_migrated(ORDERS) & created_at.isNotNull())
        .groupBy(
            created_at.cast("date").alias("old"),
            local_time(created_at).cast("date").alias("new"),
        )
        .agg(F.count("*").alias("orders"), money_total("total_price").alias("amount"))
        .withColumn("moves", F.col("old") != F.col("new"))
        .unpivot(["orders", "amount", "moves"], ["old", "new"], "side", "day")
    )
    order_count = F.col("orders")
    amount = F.col("amount")
    date_changed = F.col("moves")
    is_old = F.col("side") == "old"
    return unpivoted.groupBy("day").agg(
        total(F.when(is_old, order_count)).alias("old_orders"),
        money_total(F.when(is_old, amount)).alias("old_amount"),
        total(F.when(~is_old, order_count)).alias("new_orders"),
        money_total(F.when(~is_old, amount)).alias("new_amount"),
        total(F.when(date_changed & is_old, order_count)).alias("moved_out"),
        total(F.when(date_changed & ~is_old, order_count)).alias("moved_in"),
    )


def goods_totals_after_load(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sold order items and visible comments per product, with exact distinct order and buyer counts.

    Items are aggregated by order, then by buyer, then by product. Each stage counts the rows of the previous
    one, so a best seller's distinct orders and buyers are never collected in a single task.
    """
    order_items, orders, comments = read_tables(
        spark, source, ORDER_ITEMS, ORDERS, COMMENTS
    )
    has_product = F.isnotnull("product_id")
    migrated_items = order_items.filter(is_migrated(ORDER_ITEMS) & has_product)
    sold_orders = orders.filter(is_migrated(ORDERS) & F.col("state").isin(*SOLD_STATES))
    buyer_totals = (
        skew_join(
            migrated_items,
            map_columns(sold_orders, order_id="id", user_id="user_id"),
            "order_id",
            "inner",
        )
        .groupBy("product_id", "user_id", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
        )
        .groupBy("product_id", "user_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "units", "revenue")),
            F.count("*").alias("orders"),
        )
    )
    visible_comments = comments.filter(has_product & (comment_status() == 1))
    like_flags = visible_comments.select(
        "product_id", F.col("is_like").eqNullSafe(1).alias("liked")
    )
    return (
        union_all([buyer_totals, like_flags])
        .groupBy(F.col("product_id").alias("goods_id"))
        .agg(
            total("lines").alias("line_count"),
            total("units").alias("units"),
            money_total("revenue").alias("revenue"),
            total("orders").alias("order_count"),
            F.count("user_id").alias("buyer_count"),
            F.count("liked").alias("comment_count"),
            F.count_if("liked").alias("like_count"),
        )
    )
