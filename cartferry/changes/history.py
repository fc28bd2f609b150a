"""Order history since the snapshot, derived from the change log. Covers all orders, migrated or not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.changes.merging import get_latest_changes, filter_upserts
from cartferry.functions.times import local_time
from cartferry.operators.differences import compare_rows
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import with_group_window_columns, split_hot_groups
from cartferry.sources.legacy import ORDER_CHANGES, ORDERS, Source, read_tables

_INITIAL_CHANGE_ID = -(2**63)


def order_drift_since_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """List the orders that have been added, removed or changed since the snapshot, and the changed columns.

    Only orders in the change log are compared. Orders inserted and then deleted, or with no net change, are omitted.
    """
    orders, changes = read_tables(spark, source, ORDERS, ORDER_CHANGES)
    logged_orders = orders.join(changes.select("id").distinct(), "id", "semi")
    compared = compare_rows(
        logged_orders, filter_upserts(get_latest_changes(changes)), "id"
    )
    return map_columns(
        compared.filter(F.col("kind") != "unchanged"),
        order_id="id",
        kind="kind",
        changed_columns=F.array_join("changed_columns", ","),
        changed_count=F.array_size("changed_columns"),
    )


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of order states and deletions from the snapshot and the change log.

    ``valid_from`` is null for the snapshot's period and ``valid_to`` is null for the current one. Duplicate events
    and updates that leave the state unchanged do not start a period. Frequently updated orders are processed in
    chunks to limit skew.
    """
    orders, changes = read_tables(spark, source, ORDERS, ORDER_CHANGES)
    is_delete = F.col("op") == "delete"
    snapshot = map_columns(
        orders,
        id="id",
        version=F.lit(_INITIAL_CHANGE_ID),
        status=F.struct("state", F.lit(False).alias("deleted")),
    )
    change_events = map_columns(
        changes,
        id="id",
        version="change_id",
        status=F.struct(
            F.when(~is_delete, F.col("state")).alias("state"),
            is_delete.alias("deleted"),
        ),
        start=local_time("changed_at"),
    )
    versions = split_hot_groups(union_all([snapshot, change_events]), "id", "version")
    transitions = (
        with_group_window_columns(versions, "id", "version", previous=["status"])
        .filter(~F.col("status").eqNullSafe(F.col("previous_status")))
        .withColumn("periods", F.lit(1))
    )
    return map_columns(
        with_group_window_columns(
            transitions, "id", "version", running=["periods"], following=["start"]
        ),
        order_id="id",
        period_no=F.col("running_periods").cast("int"),
        state="status.state",
        deleted="status.deleted",
        valid_from="start",
        valid_to="following_start",
        is_current=F.isnull("following_start"),
    )
