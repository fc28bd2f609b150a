"""Append to and update tables that already contain rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.functions.text import collation_equals
from cartferry.operators.layout import (
    BOOLEAN,
    TINYINT,
    column,
    conform_to_schema,
    map_columns,
    require_columns,
)
from cartferry.operators.updates import KeyedUpdate, update_where_in
from cartferry.plans.codes import MemberGroup, MemberStatus
from cartferry.plans.mappings import USER_TYPE_TO_GROUP, map_orders
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import SHOP_MEMBER, SHOP_ORDER
from cartferry.runtime import materialize_unless_small
from cartferry.sources.legacy import (
    ORDERS,
    PRIOR_ORDERS,
    USERS,
    Source,
    read_table,
    read_tables,
)
from cartferry.sources.warehouse import Warehouse

COMBINED_ORDERS = "combined_orders"

_SUPPLIED_ORDER_COLUMNS = (
    "id",
    "order_no",
    "user_id",
    "status",
    "order_amount",
    "create_time",
)

_COMBINED_ORDERS_SCHEMA = StructType(
    [
        *(SHOP_ORDER.layout[name] for name in ("id", "order_no", "user_id", "status")),
        *(column(flag, TINYINT, default=0) for flag in ("pay_status", "if_del")),
        *(
            SHOP_ORDER.installed[name]
            for name in ("distribution", "order_amount", "create_time")
        ),
        column("appended", BOOLEAN, default=False),
    ]
)


def append_new_keys(target: Warehouse, name: str, df: DataFrame, key: str) -> None:
    """Append rows by column name, filling missing columns with defaults. ``key`` must be unique on both sides.

    Rows whose key already exists go to ``<name>_refused`` instead. Only the key column of the existing rows is
    read, and no row is rewritten. Conflicts are detected on the keys alone; if there are few, no row is shuffled.
    """
    schema = target.table(name).schema
    require_columns(name, schema.names, df.columns)
    conflicting_keys_df = materialize_unless_small(
        target.read(name).select(key).join(df, key, "semi")
    )
    with target.commit() as commit:
        commit.append(
            name, conform_to_schema(df.join(conflicting_keys_df, key, "anti"), schema)
        )
        commit.replace(f"{name}_refused", df.join(conflicting_keys_df, key, "semi"))


def append_orders_with_defaults(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the legacy orders to the new shop's existing orders, rejecting those whose id already exists.

    Returns ``combined_orders``, where ``appended`` distinguishes new rows from existing ones. A rerun appends
    no rows.
    """
    prior_orders_df, orders_df = read_tables(spark, source, PRIOR_ORDERS, ORDERS)
    warehouse = Warehouse(spark, target)
    if COMBINED_ORDERS not in warehouse:
        warehouse.replace(
            COMBINED_ORDERS, conform_to_schema(prior_orders_df, _COMBINED_ORDERS_SCHEMA)
        )
    incoming_df = map_orders(orders_df).select(
        *_SUPPLIED_ORDER_COLUMNS, F.lit(True).alias("appended")
    )
    append_new_keys(warehouse, COMBINED_ORDERS, incoming_df, "id")
    return warehouse.read(COMBINED_ORDERS)


def update_members_by_keys(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the stored ``shop_member`` table to mark staff, partners and blocked accounts, in that order.

    A missing table is initialized with every account as an ordinary, unblocked member. The updates never insert
    or delete rows. Returns each member's group, status and number of updates applied.
    """
    users_df = read_table(spark, source, USERS)
    warehouse = Warehouse(spark, target)
    name = SHOP_MEMBER.name
    if name not in warehouse:
        initial_members_df = map_columns(
            users_df.filter(is_migrated(USERS)),
            user_id="id",
            group_id=F.lit(MemberGroup.ORDINARY),
            status=F.lit(MemberStatus.NORMAL),
        )
        warehouse.replace(
            name, conform_to_schema(initial_members_df, SHOP_MEMBER.layout)
        )
    group_updates = [
        KeyedUpdate(
            users_df.filter(collation_equals("user_type", user_type)).select("id"),
            {"group_id": group},
        )
        for user_type, group in USER_TYPE_TO_GROUP.items()
    ]
    status_update = KeyedUpdate(
        users_df.filter(F.isnotnull("blocked_at")).select("id"),
        {"status": MemberStatus.BLOCKED},
    )
    with warehouse.commit() as commit:
        commit.rewrite(
            name,
            update_where_in(
                warehouse.read(name), "user_id", [*group_updates, status_update]
            ),
        )
    return warehouse.read(name).select(
        "user_id", "group_id", "status", "updates_applied"
    )
