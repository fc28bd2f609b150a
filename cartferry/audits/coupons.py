"""Audits of the data loss and assumptions involved in splitting coupons into headers and issued numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.frames import explode_violations
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans.campaigns import HEADER_ATTRIBUTES, with_coupon_key
from cartferry.plans.scope import is_migrated
from cartferry.sources.legacy import COUPONS, ORDERS, Source, read_table, read_tables


def coupon_header_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the campaigns whose coupons have conflicting names, reasons, thresholds or amounts.

    A header keeps only the values of its lowest-id coupon. This audit compares text exactly and treats null as a
    distinct value. The coupons are aggregated to their distinct variants before being unpivoted by attribute.
    """
    variants = (
        with_coupon_key(read_table(spark, source, COUPONS))
        .groupBy("coupon_key", *HEADER_ATTRIBUTES)
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("coupons"),
            F.count("user_id").alias("issued"),
        )
        .withColumns({name: F.col(name).cast("string") for name in HEADER_ATTRIBUTES})
    )
    value_counts = (
        variants.unpivot(
            ["coupon_key", "id", "coupons", "issued"], None, "attribute", "value"
        )
        .groupBy("coupon_key", "attribute", "value")
        .agg(
            F.min("id").alias("id"),
            F.sum("coupons").alias("coupons"),
            F.sum("issued").alias("issued"),
        )
    )
    attribute_stats = value_counts.groupBy("coupon_key", "attribute").agg(
        F.min("id").alias("header_coupon_id"),
        F.count("*").alias("distinct_values"),
        F.sum("coupons").alias("coupon_count"),
        (F.sum("coupons") - F.min_by("coupons", "id")).alias("differing_coupons"),
        (F.sum("issued") - F.min_by("issued", "id")).alias("differing_issued"),
    )
    return attribute_stats.filter(F.col("distinct_values") > 1)


def coupon_redemption_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate issued coupons against the orders they were redeemed on; return one row per coupon and fault.

    ``used_by_default`` marks coupons that a customer loses only because the migration treats a null flag as
    used. A comparison with a null is not reported as a fault.
    """
    coupons, orders = read_tables(spark, source, COUPONS, ORDERS)
    issued_coupons = coupons.filter(is_migrated(COUPONS))
    has_order_id = F.zeroifnull("order_id") != 0
    order_lookup = map_columns(
        orders,
        order_id="id",
        has_order=F.lit(True),
        buyer_id="user_id",
        ordered_at="created_at",
        item_total="items_total_price",
    )
    is_used = F.col("is_used")
    no_order_checks = {
        "used_by_default": is_used.isNull(),
        "used_without_order": is_used == 1,
    }
    order_checks = {
        "unused_with_order": is_used == 0,
        "order_missing": F.isnull("has_order"),
        "other_user": F.col("buyer_id") != F.col("user_id"),
        "outside_validity": ~F.col("ordered_at").between(
            F.col("coupon_start"), F.col("coupon_end")
        ),
        "below_threshold": F.col("item_total") < F.col("limit_price"),
    }
    passthrough_cols = ["id", "user_id", "discount_fee"]
    violations = explode_violations(
        issued_coupons.filter(~has_order_id), passthrough_cols, no_order_checks
    ).unionByName(
        explode_violations(
            skew_join(issued_coupons.filter(has_order_id), order_lookup, "order_id"),
            passthrough_cols,
            order_checks,
        )
    )
    return violations.select(
        F.col("id").alias("coupon_id"), "fault", "user_id", "discount_fee"
    )
