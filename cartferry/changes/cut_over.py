"""End-to-end cut-over on one target: load the snapshot with quarantine, then apply the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.changes.merging import (
    apply_changes,
    get_current_changes,
    prepare_for_changes,
    filter_upserts,
)
from cartferry.migration.quarantine import (
    QUARANTINE,
    is_guarded,
    load_with_quarantine,
    merge_checked,
)
from cartferry.operators.differences import row_hash
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans.mappings import (
    select_order_item_keys,
    map_enriched_comments,
    select_order_attributes,
)
from cartferry.plans.targets import LOADED_TABLES, SHOP_COMMENT, SHOP_ORDER, TargetTable
from cartferry.runtime import materialize
from cartferry.sources.legacy import (
    COMMENTS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    Source,
    read_table,
    read_tables,
)
from cartferry.sources.warehouse import Commit, Warehouse

# The order timestamp column of each table that the change log can modify.
_ORDER_TIME_COLUMNS = {SHOP_ORDER: "create_time", SHOP_COMMENT: "time"}


def apply_change_log(source: Source, changes: DataFrame, target: Warehouse) -> None:
    """Atomically apply the change log to the orders, their comments and the quarantine table."""
    prepare_for_changes(source, target, note_last_change=False)
    with target.commit() as commit:
        apply_changes(commit, changes)
        _update_comment_times(commit, source, changes)


def _update_comment_times(commit: Commit, source: Source, changes: DataFrame) -> None:
    """Update the order number and timestamp on the comments of changed orders.

    Includes changes already applied by another job, since that job did not update the comments.
    """
    comments, order_items = read_tables(
        commit.target.spark, source, COMMENTS, ORDER_ITEMS
    )
    attribute_changes = changes.select("id", "change_id", "op", "salt", "created_at")
    current_changes = materialize(get_current_changes(commit.target, attribute_changes))
    deleted_ids = map_columns(
        current_changes.filter(F.col("op") == "delete"), order_id="id"
    )
    order_attributes = union_all(
        [select_order_attributes(filter_upserts(current_changes)), deleted_ids]
    )
    affected_items = materialize(
        skew_join(
            select_order_item_keys(order_items),
            order_attributes,
            "order_id",
            "inner",
            spread_by="order_item_id",
        )
    )
    updated_comments = materialize(
        map_enriched_comments(
            skew_join(comments, affected_items, "order_item_id", "inner")
        )
    )
    merge_checked(commit, SHOP_COMMENT, updated_comments.select("id"), updated_comments)


def cut_over_shop(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    change_source: Source | None = None,
) -> DataFrame:
    """Load the snapshot with quarantine and apply the change log, matching a load of the final source state.

    A change can quarantine or release an order, and updates the order number and timestamp on its comments. The log
    is read from ``change_source`` if given. The initial load is skipped if the target was loaded with quarantine.

    Returns every order and comment with its location (``stored``, ``quarantined`` or ``absent``) before and after
    the changes, its final quarantine reason or main column values, and whether it changed.
    """
    changes = read_table(spark, change_source or source, ORDER_CHANGES)
    warehouse = Warehouse(spark, target)
    if QUARANTINE not in warehouse or not all(
        is_guarded(warehouse, table) for table in LOADED_TABLES
    ):
        load_with_quarantine(source, warehouse)
    before = Warehouse(spark, warehouse.location)
    apply_change_log(source, changes, warehouse)
    return union_all(
        _diff_row_locations(table, before, warehouse) for table in _ORDER_TIME_COLUMNS
    )


def _diff_row_locations(
    table: TargetTable, before: Warehouse, after: Warehouse
) -> DataFrame:
    old_locations = map_columns(
        _get_row_locations(table, before),
        source_id="source_id",
        old_place="place",
        old_values="values",
    )
    is_unchanged = F.col("old_place").eqNullSafe(F.col("place")) & F.col(
        "old_values"
    ).eqNullSafe(F.col("values"))
    return map_columns(
        old_locations.join(_get_row_locations(table, after), "source_id", "full"),
        target_table=F.lit(table.name),
        source_id="source_id",
        place_before=F.coalesce("old_place", F.lit("absent")),
        place_after=F.coalesce("place", F.lit("absent")),
        reason="reason",
        order_no="order_no",
        status="status",
        order_time=_ORDER_TIME_COLUMNS[table],
        changed=~is_unchanged,
    )


def _get_row_locations(table: TargetTable, target: Warehouse) -> DataFrame:
    stored = target.read(table.name).select(
        F.col(table.key).alias("source_id"),
        F.lit("stored").alias("place"),
        row_hash(table.layout_in(target).names).alias("values"),
        "order_no",
        "status",
        _ORDER_TIME_COLUMNS[table],
    )
    quarantined = target.read(QUARANTINE).filter(F.col("target_table") == table.name)
    return union_all(
        [
            stored,
            quarantined.select(
                "source_id", F.lit("quarantined").alias("place"), "reason"
            ),
        ]
    )
