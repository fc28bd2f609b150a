"""Derivation of campaigns from the denormalized coupon table.

The legacy shop repeats a campaign's attributes on each of its coupons. Coupons belong to the same campaign if
their codes have the same match key, ``coupon_key``, whether or not they have been issued to a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.text import match_key
from cartferry.operators.layout import map_columns
from cartferry.operators.ordering import with_sequence

# Columns copied to the campaign header from one of its coupons.
HEADER_ATTRIBUTES = ("coupon_name", "obtain_reason", "limit_price", "discount_fee")

# Aggregate function for each campaign summary column. Structs compare by their first field, so "first" is the
# coupon with the lowest id, including any null attributes.
CAMPAIGN_AGGREGATES = {
    "first": F.min,
    "latest_start": F.max,
    "latest_end": F.max,
    "earliest_update": F.min,
    "coupon_count": F.sum,
    "issued_count": F.sum,
    "used_count": F.sum,
}


def used_flag() -> Column:
    """Return ``is_used``, treating null as used so that a coupon cannot be redeemed twice."""
    return F.coalesce("is_used", F.lit(1).cast("tinyint"))


def with_coupon_key(coupons_df: DataFrame) -> DataFrame:
    """Drop coupons with a null code and add the campaign key, ``coupon_key``."""
    return coupons_df.filter(F.isnotnull("coupon_string")).withColumn(
        "coupon_key", match_key("coupon_string")
    )


def summarize_campaigns(coupons_df: DataFrame) -> DataFrame:
    """Return one row per ``coupon_key`` with the :data:`CAMPAIGN_AGGREGATES`. Also supports streaming input.

    Partial aggregation leaves one row per campaign per task before the shuffle, so a campaign may be any size.
    """
    is_issued = F.isnotnull("user_id")
    coupon_summaries_df = map_columns(
        with_coupon_key(coupons_df),
        coupon_key="coupon_key",
        first=F.struct("id", "coupon_string", *HEADER_ATTRIBUTES),
        latest_start="coupon_start",
        latest_end="coupon_end",
        earliest_update="updated_at",
        coupon_count=F.lit(1),
        issued_count=is_issued.cast("int"),
        used_count=(is_issued & (used_flag() == 1)).cast("int"),
    )
    return merge_campaign_summaries(coupon_summaries_df)


def merge_campaign_summaries(summaries_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge summaries of disjoint sets of coupons into one row per campaign."""
    campaign_aggs = (
        agg_func(name).alias(name) for name, agg_func in CAMPAIGN_AGGREGATES.items()
    )
    return summaries_df.groupBy("coupon_key").agg(*campaign_aggs, *extra_aggs)


def assign_campaign_ids(campaigns_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign consecutive ids ordered by ``latest_start``. ``coupon_key`` breaks ties, so reruns are deterministic."""
    return with_sequence(campaigns_df, ["latest_start", "coupon_key"], "id", after)
