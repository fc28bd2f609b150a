"""Row filters that define the migration scope. Shared by loads and audits to keep them consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.columns import all_of
from cartferry.functions.text import collation_equals
from cartferry.sources.legacy import COUPONS, NOTIFIES, ORDER_ITEMS, ORDERS, USERS

# Tables loaded by positive id range. Ids of 0 and below are legacy system rows.
RANGED_TABLES = (USERS, ORDERS, ORDER_ITEMS, NOTIFIES)

FILTERED_TABLES = (*RANGED_TABLES, COUPONS)


def migration_conditions(table: str) -> dict[str, Column]:
    """Return the predicates a migrated row must satisfy, keyed by exclusion reason. They never evaluate to null."""
    conditions = {}
    if table in RANGED_TABLES:
        conditions["id_not_positive"] = F.col("id") > 0
    if table == ORDERS:
        conditions["no_item_total"] = F.isnotnull("items_total_price")
    if table == NOTIFIES:
        conditions["not_successful"] = collation_equals("trade_status", "TRADE_SUCCESS")
    if table == COUPONS:
        conditions["no_coupon_string"] = F.isnotnull("coupon_string")
        conditions["not_issued"] = F.isnotnull("user_id")
    return conditions


def is_migrated(table: str) -> Column:
    """Return a predicate for a legacy table's migrated rows. For coupons, it matches issued coupons only."""
    return all_of(migration_conditions(table).values())
