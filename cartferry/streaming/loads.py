"""Keep the migrated receipts, comments and campaign headers in sync with the legacy shop.

Streamed receipts and comments are validated as in a batch load, so a table populated by a guarded load stays guarded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartferry.migration.quarantine import append_checked
from cartferry.operators.layout import (
    BIGINT,
    MONEY,
    TEXT,
    TIME,
    conform_to_schema,
    layout,
)
from cartferry.plans.campaigns import summarize_campaigns
from cartferry.plans.mappings import map_campaigns, map_comments, map_receipts
from cartferry.plans.targets import SHOP_COLLECTION_DOC, SHOP_COMMENT
from cartferry.runtime import materialize
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    Source,
    read_table,
    read_tables,
)
from cartferry.sources.warehouse import Commit, Warehouse
from cartferry.streaming.batches import apply_batches
from cartferry.streaming.buckets import (
    bucketed_schema,
    collect_buckets,
    fix_hash_buckets,
    merge_into_buckets,
    with_hash_bucket,
)
from cartferry.streaming.feeds import replay

LIVE_HEADERS = "live_coupon_headers"

_LIVE_HEADERS_SCHEMA = layout(
    coupon_key=TEXT,
    old_string=TEXT,
    name=TEXT,
    money=MONEY,
    startTime=TIME,
    endTime=TIME,
    updateTime=TIME,
    coupon_count=BIGINT,
    issued_count=BIGINT,
    used_count=BIGINT,
)


def follow_receipts(
    notifies: DataFrame, target: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a receipt to ``shop_collection_doc`` for each successful notification."""

    def append_receipts(commit: Commit, receipts: DataFrame) -> None:
        append_checked(commit, SHOP_COLLECTION_DOC, receipts)

    table_schemas = {SHOP_COLLECTION_DOC.name: SHOP_COLLECTION_DOC.layout_in(target)}
    return apply_batches(
        map_receipts(notifies), target, table_schemas, append_receipts, interval
    )


def stream_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load receipts from a notification stream that is restarted once, without losing or duplicating rows."""
    warehouse = Warehouse(spark, target)
    name = SHOP_COLLECTION_DOC.name
    replay(
        follow_receipts,
        warehouse,
        name,
        read_table(spark, source, NOTIFIES),
        stop_once=True,
    )
    receipt_columns = (
        "id",
        "order_id",
        "amount",
        "time",
        "payment_id",
        "pay_status",
        "if_del",
    )
    return warehouse.read(name).select(
        *receipt_columns, "ali_notify_id", "ali_trade_no", "ali_notify_time"
    )


def follow_comments(
    comments: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append comments to ``shop_comment``, enriched with order details from the two static tables.

    The lookup is planned per micro-batch, so a small batch filters the large tables instead of shuffling them.
    """

    def append_comments(commit: Commit, batch: DataFrame) -> None:
        append_checked(
            commit, SHOP_COMMENT, materialize(map_comments(batch, order_items, orders))
        )

    return apply_batches(
        comments,
        target,
        {SHOP_COMMENT.name: SHOP_COMMENT.layout_in(target)},
        append_comments,
        interval,
    )


def stream_comments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Enrich streamed comments with their order's number and time. The result matches the batch load."""
    comments, order_items, orders = read_tables(
        spark, source, COMMENTS, ORDER_ITEMS, ORDERS
    )
    warehouse = Warehouse(spark, target)
    name = SHOP_COMMENT.name
    replay(
        lambda stream, sink: follow_comments(stream, order_items, orders, sink),
        warehouse,
        name,
        comments,
    )
    return warehouse.read(name).select(
        "id",
        "user_id",
        "goods_id",
        "order_no",
        "contents",
        "status",
        "is_like",
        "time",
        "comment_time",
    )


def follow_coupon_headers(
    coupons: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Upsert one header per campaign into ``live_coupon_headers``, rewriting only the affected ``buckets``.

    Spark's state store holds one aggregate per campaign and emits those updated by each micro-batch. They
    are materialized first, because computing them twice would update the state twice.
    """
    count_columns = ("coupon_count", "issued_count", "used_count")
    headers = conform_to_schema(
        map_campaigns(summarize_campaigns(coupons), "coupon_key", *count_columns),
        _LIVE_HEADERS_SCHEMA,
    )

    def upsert_headers(commit: Commit, batch: DataFrame) -> None:
        updates = materialize(
            with_hash_bucket(commit, LIVE_HEADERS, batch, "coupon_key")
        )
        merge_into_buckets(
            commit,
            LIVE_HEADERS,
            collect_buckets(updates),
            updates.select("coupon_key"),
            updates,
        )

    table_schemas = {LIVE_HEADERS: bucketed_schema(_LIVE_HEADERS_SCHEMA)}
    initialize_buckets = partial(fix_hash_buckets, name=LIVE_HEADERS, buckets=buckets)
    return apply_batches(
        headers,
        target,
        table_schemas,
        upsert_headers,
        interval,
        "update",
        initialize_buckets,
    )


def stream_coupon_headers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Maintain each campaign's header and its total, issued and used coupon counts from a coupon stream.

    The stream is restarted once, and the counts resume from checkpointed state.
    """
    warehouse = Warehouse(spark, target)
    replay(
        follow_coupon_headers,
        warehouse,
        LIVE_HEADERS,
        read_table(spark, source, COUPONS),
        stop_once=True,
    )
    return warehouse.read(LIVE_HEADERS).select(*_LIVE_HEADERS_SCHEMA.names)
