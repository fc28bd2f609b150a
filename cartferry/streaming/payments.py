"""Monitor payments during the cutover: hourly totals and orders that are not paid on time.

Spark's stream-stream joins and streaming deduplication would need a watermark to retract results, and would
process all rows of a key in a single task. State is therefore stored in narrow tables, and each micro-batch
reads only the buckets that contain its keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartferry.functions.numbers import money_total, total
from cartferry.functions.times import (
    hours_interval,
    local_time,
    seconds_between,
    start_of_hour,
)
from cartferry.operators.frames import union_all
from cartferry.operators.layout import (
    BIGINT,
    BOOLEAN,
    MONEY_TOTAL,
    TIME,
    layout,
    map_columns,
)
from cartferry.operators.skew import skew_join, prefilter_by_keys
from cartferry.plans.payments import PAYMENT_KEY, select_keyed_receipts
from cartferry.plans.scope import is_migrated
from cartferry.runtime import materialize
from cartferry.sources.legacy import NOTIFIES, ORDERS, Source, read_table, read_tables
from cartferry.sources.warehouse import Commit, Warehouse
from cartferry.streaming.batches import apply_batches
from cartferry.streaming.buckets import (
    BUCKET_COLUMN,
    append_to_buckets,
    bucketed_schema,
    collect_buckets,
    fix_hash_buckets,
    id_bucket,
    merge_into_buckets,
    with_hash_bucket,
)
from cartferry.streaming.feeds import replay

HOURLY_RECEIPTS = "hourly_receipts"
# The earliest known notification of each payment.
EARLIEST_NOTIFIES = "earliest_notifies"

PAYMENT_MATCHES = "payment_matches"
UNPAID_ORDERS = "unpaid_orders"
SEEN_ORDERS = "seen_orders"
SEEN_RECEIPTS = "seen_receipts"

HOURS_TO_PAY = 24

_HOURLY_SCHEMA = layout(
    hour_start=TIME, receipt_count=BIGINT, payment_count=BIGINT, paid_amount=MONEY_TOTAL
)
_MATCH_SCHEMA = layout(
    order_id=BIGINT, receipt_id=BIGINT, delay_seconds=BIGINT, amount_agrees=BOOLEAN
)
_REPLAYED_NOTIFY_COLUMNS = (
    "id",
    "order_id",
    "total_fee",
    "notify_time",
    "trade_status",
    "trade_no",
)


def _select_timestamped_receipts(notifies: DataFrame) -> DataFrame:
    return select_keyed_receipts(notifies).filter(F.isnotnull("notify_time"))


def follow_hourly_receipts(
    notifies: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally update ``hourly_receipts``, counting each payment in the local hour of its earliest notification.

    If an earlier notification arrives late, the payment is retracted from the hour it was previously counted in.
    """
    message = F.struct("notify_time", "id", "total_fee").alias("message")
    receipts = _select_timestamped_receipts(notifies).select(*PAYMENT_KEY, message)
    table_schemas = {
        HOURLY_RECEIPTS: _HOURLY_SCHEMA,
        EARLIEST_NOTIFIES: bucketed_schema(receipts.drop("lone_id").schema),
    }
    initialize_buckets = partial(
        fix_hash_buckets, name=EARLIEST_NOTIFIES, buckets=buckets
    )
    return apply_batches(
        receipts,
        target,
        table_schemas,
        _update_hourly_totals,
        interval,
        begin=initialize_buckets,
    )


def _update_hourly_totals(commit: Commit, receipts: DataFrame) -> None:
    has_trade_no = F.isnull("lone_id")
    trades = with_hash_bucket(
        commit, EARLIEST_NOTIFIES, receipts.filter(has_trade_no), "trade_no"
    )
    earliest_in_batch = materialize(
        trades.groupBy("trade_no", BUCKET_COLUMN).agg(F.min("message").alias("message"))
    )
    affected_buckets = collect_buckets(earliest_in_batch)
    stored_earliest = prefilter_by_keys(
        commit.target.read_partitions(EARLIEST_NOTIFIES, affected_buckets),
        earliest_in_batch.select("trade_no"),
    )
    counted_payments = map_columns(
        stored_earliest, trade_no="trade_no", counted="message"
    )
    is_new_or_earlier = F.isnull("counted") | (F.col("message") < F.col("counted"))
    upserts = materialize(
        earliest_in_batch.join(counted_payments, "trade_no", "left").filter(
            is_new_or_earlier
        )
    )
    merge_into_buckets(
        commit,
        EARLIEST_NOTIFIES,
        affected_buckets,
        upserts.select("trade_no"),
        upserts.drop("counted"),
    )

    deltas = [
        map_columns(
            receipts, hour_start=_notify_hour("message"), receipt_count=F.lit(1)
        ),
        _build_payment_deltas(receipts.filter(~has_trade_no), "message", 1),
        _build_payment_deltas(upserts, "message", 1),
        _build_payment_deltas(upserts.filter(F.isnotnull("counted")), "counted", -1),
    ]
    grouped_by_hour = union_all([commit.target.read(HOURLY_RECEIPTS), *deltas]).groupBy(
        "hour_start"
    )
    count_aggs = (
        total(name).alias(name) for name in ("receipt_count", "payment_count")
    )
    commit.truncate(HOURLY_RECEIPTS)
    commit.append(
        HOURLY_RECEIPTS,
        grouped_by_hour.agg(
            *count_aggs, money_total("paid_amount").alias("paid_amount")
        ),
    )


def _notify_hour(message_column: str) -> Column:
    return start_of_hour(local_time(f"{message_column}.notify_time"))


def _build_payment_deltas(
    payments: DataFrame, message_column: str, sign: int
) -> DataFrame:
    amount = sign * F.col(f"{message_column}.total_fee")
    return map_columns(
        payments,
        hour_start=_notify_hour(message_column),
        payment_count=F.lit(sign),
        paid_amount=amount,
    )


def stream_hourly_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Aggregate streamed receipts and payments by local hour, deduplicating resent payments."""
    notifies = read_table(spark, source, NOTIFIES).select(*_REPLAYED_NOTIFY_COLUMNS)
    warehouse = Warehouse(spark, target)
    replay(follow_hourly_receipts, warehouse, HOURLY_RECEIPTS, notifies)
    return warehouse.read(HOURLY_RECEIPTS)


def follow_payment_matches(
    orders: DataFrame,
    notifies: DataFrame,
    target: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Write receipts sent within a day of their order to ``payment_matches``, regardless of arrival order.

    An order stays in ``unpaid_orders`` until it has a matching receipt.
    """
    eligible_orders = orders.filter(is_migrated(ORDERS) & F.isnotnull("created_at"))
    join_inputs = {
        SEEN_ORDERS: eligible_orders.select(
            F.col("id").alias("order_id"), "created_at", "total_price"
        ),
        SEEN_RECEIPTS: _select_timestamped_receipts(notifies)
        .filter(F.isnotnull("order_id"))
        .select(
            "order_id", F.col("id").alias("receipt_id"), "notify_time", "total_fee"
        ),
    }
    output_schemas = {
        PAYMENT_MATCHES: _MATCH_SCHEMA,
        UNPAID_ORDERS: bucketed_schema(layout(order_id=BIGINT)),
    }
    table_schemas = output_schemas | {
        name: bucketed_schema(df.schema) for name, df in join_inputs.items()
    }
    return apply_batches(
        union_all(join_inputs.values()),
        target,
        table_schemas,
        _match_orders_to_receipts,
        interval,
    )


def _match_orders_to_receipts(commit: Commit, arrivals: DataFrame) -> None:
    """Join orders to receipts, emitting each pair exactly once, in the micro-batch where its later side arrives."""
    arrivals = arrivals.select("*", id_bucket("order_id"))
    new_orders = arrivals.filter(F.isnull("receipt_id")).select(
        *commit.table(SEEN_ORDERS).schema.names
    )
    new_receipts = arrivals.filter(F.isnotnull("receipt_id")).select(
        *commit.table(SEEN_RECEIPTS).schema.names
    )
    append_to_buckets(commit, SEEN_ORDERS, new_orders)
    append_to_buckets(commit, SEEN_RECEIPTS, new_receipts)
    stored_orders = commit.target.read_partitions(
        SEEN_ORDERS, collect_buckets(new_receipts)
    )
    stored_receipts = commit.target.read_partitions(
        SEEN_RECEIPTS, collect_buckets(new_orders)
    )

    join_inputs = (
        (new_receipts, stored_orders.union(new_orders).drop(BUCKET_COLUMN)),
        (stored_receipts, new_orders.drop(BUCKET_COLUMN)),
    )
    joined = union_all(
        skew_join(*dfs, "order_id", "inner", spread_by="receipt_id")
        for dfs in join_inputs
    )
    created_at = F.col("created_at")
    matches = map_columns(
        joined.filter(
            F.col("notify_time").between(
                created_at, created_at + hours_interval(HOURS_TO_PAY)
            )
        ),
        order_id="order_id",
        receipt_id="receipt_id",
        delay_seconds=seconds_between(created_at, "notify_time"),
        amount_agrees=F.col("total_fee") == F.col("total_price"),
    )
    matches = materialize(matches)
    commit.append(PAYMENT_MATCHES, matches)
    paid_order_ids = matches.select("order_id").distinct()
    unpaid_orders = new_orders.select("order_id", BUCKET_COLUMN).join(
        paid_order_ids, "order_id", "anti"
    )
    merge_into_buckets(
        commit,
        UNPAID_ORDERS,
        collect_buckets(matches.select(id_bucket("order_id"))),
        paid_order_ids,
        unpaid_orders,
    )


def stream_payment_matches(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Join the order and notification streams, and report orders not paid within a day.

    Returns one row per matching pair, including resent messages, and one row with a null receipt per unpaid order.
    """
    orders, notifies = read_tables(spark, source, ORDERS, NOTIFIES)
    orders = orders.select("id", "items_total_price", "created_at", "total_price")
    warehouse = Warehouse(spark, target)
    replay(
        follow_payment_matches,
        warehouse,
        PAYMENT_MATCHES,
        orders,
        notifies.select(*_REPLAYED_NOTIFY_COLUMNS),
    )
    return union_all(
        [
            warehouse.read(PAYMENT_MATCHES),
            warehouse.read(UNPAID_ORDERS).drop(BUCKET_COLUMN),
        ]
    )
