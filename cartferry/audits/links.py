"""Referential integrity audits: references that are orphaned or point to the wrong row after the migration."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label
from cartferry.functions.text import match_key
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans import targets
from cartferry.plans.mappings import select_order_item_keys
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import TargetTable
from cartferry.runtime import map_concurrently, materialize_unless_small
from cartferry.sources.legacy import (
    AREAS,
    COMMENTS,
    ORDER_ITEMS,
    ORDERS,
    USERS,
    Source,
    read_shop,
    read_tables,
)


class ForeignKey(NamedTuple):
    """A foreign key column of a target table, and the legacy column it is mapped from."""

    table: TargetTable
    column_name: str
    source_column: str
    zero_means_none: bool = False


FOREIGN_KEYS_BY_PARENT = {
    USERS: [
        ForeignKey(targets.SHOP_ORDER, "user_id", "user_id"),
        ForeignKey(targets.SHOP_COUPON_NUMBER, "userid", "user_id"),
        ForeignKey(targets.SHOP_COMMENT, "user_id", "user_id"),
    ],
    ORDERS: [
        ForeignKey(targets.SHOP_ORDER_GOODS, "order_id", "order_id"),
        ForeignKey(targets.SHOP_COLLECTION_DOC, "order_id", "order_id"),
        ForeignKey(
            targets.SHOP_COUPON_NUMBER, "order_id", "order_id", zero_means_none=True
        ),
    ],
    AREAS: [
        ForeignKey(targets.SHOP_AREAS, "parent_id", "parent_id", zero_means_none=True)
    ],
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """List the foreign key values in loaded rows whose parent row is not loaded.

    ``cause`` is ``absent`` if the reference was already broken in the legacy shop, and ``filtered`` if the migration
    breaks it by filtering out the parent row.
    """
    source_tables = read_shop(spark, source)

    def select_references(fk: ForeignKey, index: int) -> DataFrame:
        referenced_id = (
            F.nullifzero(fk.source_column)
            if fk.zero_means_none
            else F.col(fk.source_column)
        )
        loaded = source_tables[fk.table.source].filter(
            is_migrated(fk.table.source) & referenced_id.isNotNull()
        )
        return map_columns(
            loaded, link=F.lit(index), source_id="id", missing_id=referenced_id
        )

    def find_orphans(parent_table: str) -> DataFrame:
        foreign_keys = FOREIGN_KEYS_BY_PARENT[parent_table]
        # Add table and column names after the join, so that only three numbers per reference are shuffled.
        references = union_all(
            select_references(fk, index) for index, fk in enumerate(foreign_keys)
        )
        parent_keys = map_columns(
            source_tables[parent_table],
            missing_id="id",
            is_loaded=is_migrated(parent_table),
        )
        classified = map_columns(
            skew_join(references, parent_keys, "missing_id", spread_by="source_id"),
            target_table=F.get(F.lit([fk.table.name for fk in foreign_keys]), "link"),
            column_name=F.get(F.lit([fk.column_name for fk in foreign_keys]), "link"),
            source_id="source_id",
            missing_id="missing_id",
            cause=first_matching_label(
                {"absent": F.isnull("is_loaded"), "filtered": ~F.col("is_loaded")}
            ),
        )
        return classified.filter(F.isnotnull("cause"))

    return union_all(map_concurrently(spark, find_orphans, FOREIGN_KEYS_BY_PARENT))


def comment_link_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the comments that resolve to no order, or the wrong one, once they are linked only by order number.

    Each is reported with the first fault found when joining from the comment to its order line to its order.
    """
    comments, order_items, orders = read_tables(
        spark, source, COMMENTS, ORDER_ITEMS, ORDERS
    )
    orders = map_columns(
        orders,
        order_id="id",
        buyer_id="user_id",
        order_no=match_key("salt"),
        is_loaded=is_migrated(ORDERS),
    )
    is_loaded = F.col("is_loaded")
    order_no_counts = (
        orders.filter(is_loaded & F.isnotnull("order_no")).groupBy("order_no").count()
    )
    lines = select_order_item_keys(order_items).withColumn("has_line", F.lit(True))
    with_line = skew_join(
        comments.select("id", "user_id", "order_item_id"), lines, "order_item_id"
    )
    with_order = skew_join(with_line, orders, "order_id", costly_rows=True)
    joined = skew_join(
        with_order,
        materialize_unless_small(order_no_counts.filter(F.col("count") > 1)),
        "order_no",
        costly_rows=True,
    )
    fault = first_matching_label(
        {
            "no_line_id": F.isnull("order_item_id"),
            "line_missing": F.isnull("has_line"),
            "order_missing": is_loaded.isNull(),
            "order_not_migrated": ~is_loaded,
            "no_order_number": F.isnull("order_no"),
            "ambiguous_number": F.isnotnull("count"),
            "other_buyer": F.col("user_id") != F.col("buyer_id"),
        }
    )
    matched_order_id = F.when(is_loaded.isNotNull(), F.col("order_id"))
    return map_columns(
        joined, comment_id="id", fault=fault, order_id=matched_order_id
    ).filter(F.isnotnull("fault"))
