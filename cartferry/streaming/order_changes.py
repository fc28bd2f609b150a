"""Keep the order table in sync with a live change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartferry.changes.merging import (
    APPLIED_CHANGES,
    APPLIED_CHANGES_SCHEMA,
    apply_changes,
    prepare_for_changes,
)
from cartferry.plans.targets import SHOP_ORDER
from cartferry.sources.legacy import ORDER_CHANGES, Source, read_table
from cartferry.sources.warehouse import Warehouse
from cartferry.streaming.batches import apply_batches
from cartferry.streaming.feeds import replay


def follow_order_changes(
    changes: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of the change log into ``shop_order``. Call ``prepare_for_changes`` first.

    The table is clustered by id, so a batch rewrites only the files covering the changed orders.
    """
    if not target.progress(SHOP_ORDER.name).get("follows_changes"):
        raise ValueError(
            f"{SHOP_ORDER.name} is not ready for changes; call prepare_for_changes first"
        )
    return apply_batches(
        changes,
        target,
        {APPLIED_CHANGES: APPLIED_CHANGES_SCHEMA},
        apply_changes,
        interval,
    )


def stream_order_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Sync ``shop_order`` from a stream with late and duplicate changes, restarting the stream once.

    An older change never overwrites a newer one or restores a deleted order.
    """
    changes = read_table(spark, source, ORDER_CHANGES)
    warehouse = Warehouse(spark, target)
    prepare_for_changes(source, warehouse)
    replay(
        follow_order_changes,
        warehouse,
        APPLIED_CHANGES,
        changes,
        stop_once=True,
        ignores_repeats=True,
    )
    return warehouse.read(SHOP_ORDER.name).select(
        "id",
        "order_no",
        "status",
        "real_amount",
        "order_amount",
        "updated_at",
        "last_change_id",
    )
