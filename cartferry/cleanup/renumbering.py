"""Reassign order ids to avoid collisions with the new shop's existing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import with_sequence
from cartferry.operators.rekeying import remap_foreign_key, with_reference_counts
from cartferry.plans.scope import is_migrated
from cartferry.sources.legacy import (
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    PRIOR_ORDERS,
    Source,
    read_shop,
)
from cartferry.sources.warehouse import Warehouse

ORDER_ID_MAP = "order_id_map"

_MOVED_COUNTS = {
    "lines_moved": ORDER_ITEMS,
    "notifies_moved": NOTIFIES,
    "coupons_moved": COUPONS,
}


def renumber_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign consecutive ids to the migrated orders by creation time, starting after the new shop's maximum id.

    Orders and their items, notifications and coupons are written with the new ids. A row that references an unmapped
    order is kept with a null foreign key, since the old id may now belong to another order. Table ``order_id_map``
    maps old ids to new ids. Returns that mapping with the counts of remapped rows.
    """
    source_tables = read_shop(
        spark, source, ORDERS, PRIOR_ORDERS, *_MOVED_COUNTS.values()
    )
    [(max_existing_id,)] = (
        source_tables[PRIOR_ORDERS].agg(F.zeroifnull(F.max("id"))).collect()
    )
    orders = source_tables[ORDERS].filter(is_migrated(ORDERS))
    numbered = with_sequence(
        orders.select("id", "created_at"),
        ["created_at", "id"],
        "new_id",
        max_existing_id,
    )
    id_map = map_columns(numbered, old_id="id", new_id="new_id")
    with Warehouse(spark, target).commit() as commit:
        commit.replace(ORDER_ID_MAP, id_map)
        commit.replace(
            ORDERS, remap_foreign_key(orders, "id", id_map, keep_unmapped=False)
        )
        for name in _MOVED_COUNTS.values():
            commit.replace(
                name,
                remap_foreign_key(
                    source_tables[name], "order_id", id_map, keep_unmapped=False
                ),
            )
    return with_reference_counts(
        id_map,
        "order_id",
        **{
            count_column: source_tables[name]
            for count_column, name in _MOVED_COUNTS.items()
        },
    )
