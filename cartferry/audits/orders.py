"""Reconcile migrated orders with their lines, coupons and payments, and validate their lifecycle timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label, is_one_of
from cartferry.functions.numbers import TOTAL_TYPE, money_or_zero, money_total
from cartferry.functions.times import seconds_between
from cartferry.operators.frames import explode_matching_cases
from cartferry.operators.layout import map_columns
from cartferry.plans.codes import PAID_STATES, OrderState
from cartferry.plans.payments import PAYMENT_KEY, select_keyed_receipts
from cartferry.plans.scope import is_migrated
from cartferry.sources.legacy import (
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    Source,
    read_table,
    read_tables,
)

# The timestamp column that records when an order entered each state.
TIME_COLUMN_BY_STATE = {
    OrderState.PAID: "deal_time",
    OrderState.SHIPPED: "send_goods_at",
    OrderState.COMPLETED: "complete_time",
    OrderState.REFUND_REQUESTED: "request_refundment_time",
    OrderState.REFUND_CONFIRMED: "affirm_refundment_time",
    OrderState.REFUNDED: "complete_refundment_time",
    OrderState.CANCELLED: "cancel_time",
}

# Maps each timestamp column to its predecessor, which must not be later.
PRECEDING_TIME_COLUMN = {
    "deal_time": "created_at",
    "cancel_time": "created_at",
    "send_goods_at": "deal_time",
    "request_refundment_time": "deal_time",
    "complete_time": "send_goods_at",
    "affirm_refundment_time": "request_refundment_time",
    "complete_refundment_time": "affirm_refundment_time",
}


def _filter_migrated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_migrated(ORDERS)).withColumnRenamed("id", "order_id")


def reconcile_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find the migrated orders with no lines, an incomplete line, or lines that do not sum to the item total."""
    orders, order_items = read_tables(spark, source, ORDERS, ORDER_ITEMS)
    line_amount = F.col("unit_price") * F.col("quantity")
    line_totals = (
        order_items.filter(is_migrated(ORDER_ITEMS))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(line_amount).alias("value"),
            F.bool_or(F.isnull("unit_price") | F.isnull("quantity")).alias(
                "is_incomplete"
            ),
        )
    )
    difference = (F.col("items_total_price") - money_or_zero("value")).cast(TOTAL_TYPE)
    comparison = map_columns(
        _filter_migrated_orders(orders).join(line_totals, "order_id", "left"),
        order_id="order_id",
        line_count=F.zeroifnull("lines"),
        line_total=money_or_zero("value"),
        order_total="items_total_price",
        difference=difference,
        verdict=first_matching_label(
            {
                "no_lines": F.isnull("lines"),
                "incomplete_line": F.col("is_incomplete"),
                "mismatch": difference != 0,
            }
        ),
    )
    return comparison.filter(F.isnotnull("verdict"))


def reconcile_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Find the migrated orders whose total does not equal the item total plus shipping minus migrated coupons.

    The new shop stores no discount on a migrated order, so only its coupons can explain one. ``difference`` is
    the total minus the expected amount. An order without a total or a shipping fee is ``incomplete``. One whose
    coupons exceed its cost cannot be charged the expected amount, and is labeled ``coupon_exceeds_order``.
    """
    orders, coupons = read_tables(spark, source, ORDERS, COUPONS)
    discounts = (
        coupons.filter(is_migrated(COUPONS))
        .groupBy("order_id")
        .agg(F.count("*").alias("coupons"), F.sum("discount_fee").alias("discount"))
    )
    expected = (
        F.col("items_total_price") + F.col("shipping_fee") - F.zeroifnull("discount")
    )
    difference = F.col("total_price") - expected
    verdict_conditions = {
        "incomplete": difference.isNull(),
        "coupon_exceeds_order": (difference != 0)
        & (expected < 0)
        & (F.col("discount") > 0),
        "undercharged": difference < 0,
        "overcharged": difference > 0,
    }
    comparison = map_columns(
        _filter_migrated_orders(orders).join(discounts, "order_id", "left"),
        order_id="order_id",
        coupon_count=F.zeroifnull("coupons"),
        expected_amount=expected.cast(TOTAL_TYPE),
        order_amount="total_price",
        difference=difference.cast(TOTAL_TYPE),
        verdict=first_matching_label(verdict_conditions),
    )
    return comparison.filter(F.isnotnull("verdict"))


def reconcile_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each migrated order's state and amount with the payments received for it.

    Resent notifications for the same transaction are deduplicated to one payment, using the amount of the first.
    """
    orders, notifications = read_tables(spark, source, ORDERS, NOTIFIES)
    payment_totals = (
        select_keyed_receipts(notifications)
        .groupBy("order_id", *PAYMENT_KEY)
        .agg(F.count("*").alias("copies"), F.min_by("total_fee", "id").alias("fee"))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("payments"),
            money_total("fee").alias("paid"),
        )
    )
    paid_amount = F.col("paid")
    order_amount = F.col("total_price")
    expects_payment = is_one_of("state", PAID_STATES)
    verdict = first_matching_label(
        {
            "missing_payment": paid_amount.isNull() & expects_payment,
            "unexpected_payment": paid_amount.isNotNull() & ~expects_payment,
            "no_amount": paid_amount.isNotNull() & order_amount.isNull(),
            "underpaid": paid_amount < order_amount,
            "overpaid": paid_amount > order_amount,
            "ok": F.lit(True),
        }
    )
    return map_columns(
        _filter_migrated_orders(orders).join(payment_totals, "order_id", "left"),
        order_id="order_id",
        receipt_count=F.zeroifnull("copies"),
        payment_count=F.zeroifnull("payments"),
        paid_amount=money_or_zero(paid_amount),
        order_amount=order_amount,
        verdict=verdict,
    )


def order_timeline_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find the migrated orders with no timestamp for their current state, or with timestamps out of order."""

    def build_violation(fault: str, time_col: str, gap: Column) -> Column:
        return F.struct(
            F.lit(fault).alias("fault"),
            F.lit(time_col).alias("column_name"),
            gap.alias("seconds_early"),
        )

    null_gap = F.lit(None).cast("bigint")
    missing_cases = [
        (
            (F.col("state") == state) & F.isnull(time_col),
            build_violation("missing", time_col, null_gap),
        )
        for state, time_col in TIME_COLUMN_BY_STATE.items()
    ]
    too_early_cases = [
        (
            F.col(time_col) < F.col(prev_col),
            build_violation("too_early", time_col, seconds_between(time_col, prev_col)),
        )
        for time_col, prev_col in PRECEDING_TIME_COLUMN.items()
    ]
    return explode_matching_cases(
        _filter_migrated_orders(read_table(spark, source, ORDERS)),
        ["order_id"],
        missing_cases + too_early_cases,
    )
