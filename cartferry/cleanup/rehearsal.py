"""Build a referentially consistent sample of the legacy data for migration rehearsals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize, materialize_unless_small
from cartferry.sources.legacy import (
    AREAS,
    COMMENTS,
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
    USERS,
    Source,
    read_shop,
)
from cartferry.sources.warehouse import Warehouse


def rehearsal_subset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    one_user_in: int = 20,
) -> DataFrame:
    """Write a sample of the seven legacy tables that preserves every valid foreign key reference.

    Samples users whose id is a multiple of ``one_user_in``, along with their orders, coupons and comments and any
    orders those reference. Each order's items, notifications and buyer are also included, but a buyer added this
    way does not pull in further rows. All areas are included. Returns the ids of the sampled rows.
    """
    source_tables = read_shop(spark, source)
    sampled_user_ids = materialize_unless_small(
        source_tables[USERS].filter(F.col("id") % one_user_in == 0).select("id")
    )

    def filter_by_sampled_users(name: str) -> DataFrame:
        return _filter_by_ids(
            source_tables[name].filter(F.col("user_id") % one_user_in == 0),
            "user_id",
            sampled_user_ids,
        )

    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.replace(AREAS, source_tables[AREAS])
        commit.replace(COUPONS, filter_by_sampled_users(COUPONS))
        commit.replace(COMMENTS, filter_by_sampled_users(COMMENTS))
        item_ids = _union_distinct_ids(commit.read(COMMENTS).select("order_item_id"))
        commented_items = materialize(
            _filter_by_ids(source_tables[ORDER_ITEMS], "id", item_ids)
        )
        order_ids = _union_distinct_ids(
            filter_by_sampled_users(ORDERS).select("id"),
            commit.read(COUPONS).select("order_id"),
            commented_items.select("order_id"),
        )
        commit.replace(ORDERS, _filter_by_ids(source_tables[ORDERS], "id", order_ids))

        orders = commit.read(ORDERS)
        sampled_order_ids = orders.select("id")
        orphaned_items = _filter_by_ids(
            commented_items, "order_id", sampled_order_ids, "anti"
        )
        commit.replace(
            ORDER_ITEMS,
            _filter_by_ids(
                source_tables[ORDER_ITEMS], "order_id", sampled_order_ids
            ).union(orphaned_items),
        )
        commit.replace(
            NOTIFIES,
            _filter_by_ids(source_tables[NOTIFIES], "order_id", sampled_order_ids),
        )
        commit.replace(
            USERS,
            _filter_by_ids(
                source_tables[USERS],
                "id",
                _union_distinct_ids(sampled_user_ids, orders.select("user_id")),
            ),
        )
    return union_all(
        map_columns(warehouse.read(name), source_table=F.lit(name), source_id="id")
        for name in SHOP_TABLES
    )


def _union_distinct_ids(*id_dfs: DataFrame) -> DataFrame:
    return materialize_unless_small(
        union_all(ids.toDF("id") for ids in id_dfs).distinct()
    )


def _filter_by_ids(
    df: DataFrame, column: str, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Semi-join or anti-join ``df`` to ``ids`` on ``column``, preserving its columns. ``ids`` must be unique."""
    return skew_join(df, ids.toDF(column), column, how).select(*df.columns)
