"""Source-to-target mappings for the legacy tables.

Each ``map_*`` function is a pure DataFrame transformation. Its output uses the target column names but is
not yet cast to the target types, so invalid values can still be reported. The ``source_id`` column
identifies the legacy row that each output row came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.text import match_key, collation_equals
from cartferry.functions.times import local_time, time_text
from cartferry.operators.layout import map_columns
from cartferry.operators.skew import skew_join, prefilter_by_keys
from cartferry.plans.campaigns import (
    assign_campaign_ids,
    summarize_campaigns,
    used_flag,
    with_coupon_key,
)
from cartferry.plans.codes import PAYMENT_PROVIDER, MemberGroup, MemberStatus
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import PROVIDER_FIELDS
from cartferry.runtime import fits_broadcast
from cartferry.sources.legacy import COUPONS, NOTIFIES, ORDER_ITEMS, ORDERS, USERS

# Legacy user types that map to a dedicated member group.
USER_TYPE_TO_GROUP = {"staff": MemberGroup.STAFF, "partner": MemberGroup.PARTNER}


def _to_int_flag(value: bool) -> Column:
    """Encode a boolean as the 1 or 0 flag used by the target tables."""
    return F.lit(value).cast("tinyint")


def map_areas(areas: DataFrame) -> DataFrame:
    """Map all areas without repairing the hierarchy. Root nodes get ``parent_id`` 0."""
    return map_columns(
        areas,
        area_id="id",
        parent_id=F.zeroifnull("parent_id"),
        lft="lft",
        rgt="rgt",
        area_name="name",
        active="active",
        source_id="id",
    )


def user_columns() -> dict[str, Column | str]:
    """Return the column mapping for account credentials. Hashes and salts are treated as opaque strings."""
    return dict(
        id="id",
        username="username",
        password="encrypted_password",
        password_salt="password_salt",
        email="email",
    )


def member_columns() -> dict[str, Column | str]:
    """Return the column mapping for profiles. Group and status are derived from the user row without a join."""
    group_cases = (
        F.when(collation_equals("user_type", name), group)
        for name, group in USER_TYPE_TO_GROUP.items()
    )
    status = F.when(F.isnotnull("blocked_at"), MemberStatus.BLOCKED).otherwise(
        MemberStatus.NORMAL
    )
    return dict(
        user_id="id",
        true_name="name",
        telephone="telephone",
        mobile="mobile",
        contact_addr="address",
        qq="qq",
        msn="msn",
        sex="gender",
        birthday="birthday",
        group_id=F.coalesce(*group_cases, F.lit(MemberGroup.ORDINARY)),
        point="integral",
        zip="zipcode",
        status=status.cast("tinyint"),
        time=local_time("created_at"),
        last_login=local_time("last_sign_in_at"),
    )


def map_users(users: DataFrame) -> DataFrame:
    """Map the login credentials of each migrated account."""
    return map_columns(
        users.filter(is_migrated(USERS)), **user_columns(), source_id="id"
    )


def map_members(users: DataFrame) -> DataFrame:
    """Map the member profile of each migrated account, keyed by the same id as its user row."""
    return map_columns(
        users.filter(is_migrated(USERS)), **member_columns(), source_id="id"
    )


def map_accounts(users: DataFrame) -> DataFrame:
    """Map the user and member columns into a single row for account-level validation."""
    return map_columns(
        users.filter(is_migrated(USERS)),
        **user_columns(),
        **member_columns(),
        source_id="id",
    )


def map_orders(orders: DataFrame, **more: Column | str) -> DataFrame:
    """Map orders with a positive id and a non-null item total. State codes are copied unchanged."""
    return map_columns(
        orders.filter(is_migrated(ORDERS)),
        id="id",
        order_no="salt",
        user_id="user_id",
        pay_type=F.lit(PAYMENT_PROVIDER),
        status="state",
        accept_name="shipping_contact_name",
        postcode="shipping_zipcode",
        telphone="shipping_telephone",
        address="shipping_address",
        mobile="shipping_mobile",
        payable_amount="items_total_price",
        real_amount="items_total_price",
        payable_freight="shipping_fee",
        real_freight="shipping_fee",
        province="shipping_state",
        city="shipping_city",
        area="shipping_district",
        cancel_time=local_time("cancel_time"),
        request_refundment_time=local_time("request_refundment_time"),
        affirm_refundment_time=local_time("affirm_refundment_time"),
        complete_refundment_time=local_time("complete_refundment_time"),
        create_time=local_time("created_at"),
        pay_time=local_time("deal_time"),
        send_time=local_time("send_goods_at"),
        completion_time=local_time("complete_time"),
        updated_at=local_time("updated_at"),
        # Legacy invoice types are 0-based with null for "no invoice"; the target reserves 0 for "no invoice".
        invoice=F.zeroifnull(F.col("invoice_type").cast("bigint") + 1),
        postscript="buyer_order_message",
        note="seller_memo",
        invoice_title="invoice_title",
        order_amount="total_price",
        point="integral",
        order_type="order_type",
        source_id="id",
        **more,
    )


def map_order_goods(order_items: DataFrame) -> DataFrame:
    """Map order items, including those whose order is missing or not migrated."""
    return map_columns(
        order_items.filter(is_migrated(ORDER_ITEMS)),
        id="id",
        order_id="order_id",
        goods_id="product_id",
        goods_price="unit_price",
        real_price="unit_price",
        goods_nums="quantity",
        color="swap_colors",
        color_content="swap_colors_content",
        source_id="id",
    )


def map_receipts(notifies: DataFrame) -> DataFrame:
    """Map each successful payment notification to a receipt, without deduplicating resent notifications."""
    string_casts = {
        "notify_time": time_text("notify_time"),
        "total_fee": F.col("total_fee").cast("string"),
    }
    return map_columns(
        notifies.filter(is_migrated(NOTIFIES)),
        id="id",
        order_id="order_id",
        user_id=F.lit(None).cast("bigint"),
        **{f"ali_{name}": string_casts.get(name, name) for name in PROVIDER_FIELDS},
        amount="total_fee",
        time=local_time("notify_time"),
        payment_id=F.lit(PAYMENT_PROVIDER),
        pay_status=_to_int_flag(True),
        if_del=_to_int_flag(False),
        source_id="id",
    )


def map_campaigns(campaigns: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each campaign summary to a header based on its lowest-id coupon, with ``passthrough_cols`` first."""
    return map_columns(
        campaigns,
        **{name: name for name in passthrough_cols},
        old_string="first.coupon_string",
        obtain_reason="first.obtain_reason",
        name="first.coupon_name",
        rule="first.limit_price",
        money="first.discount_fee",
        isActivity=_to_int_flag(True),
        startTime=local_time("latest_start"),
        endTime=local_time("latest_end"),
        updateTime=local_time("earliest_update"),
        source_id="first.id",
    )


def map_coupon_headers(coupons: DataFrame) -> DataFrame:
    """Build one header per campaign and assign it an id."""
    return map_campaigns(assign_campaign_ids(summarize_campaigns(coupons)), "id")


def map_coupon_numbers(
    coupons: DataFrame, headers: DataFrame | None, *header_cols: str
) -> DataFrame:
    """Map issued coupons, enriched with the id and ``header_cols`` of their campaign header.

    If ``headers`` is None, the join is skipped and ``cid`` is null, which is sufficient for validation.
    """
    issued = coupons.filter(is_migrated(COUPONS))
    if headers is None:
        enriched = issued.withColumn("cid", F.lit(None).cast("bigint"))
    else:
        lookup = headers.select(
            match_key("old_string").alias("coupon_key"),
            F.col("id").alias("cid"),
            *header_cols,
        )
        enriched = skew_join(with_coupon_key(issued), lookup, "coupon_key")
    return map_columns(
        enriched,
        id="id",
        number="coupon_number",
        cid="cid",
        userid="user_id",
        money="discount_fee",
        status=_to_int_flag(True),
        isUse=used_flag(),
        order_id=F.zeroifnull("order_id"),
        startTime=local_time("coupon_start"),
        endTime=local_time("coupon_end"),
        createTime=local_time("created_at"),
        source_id="id",
        **{name: name for name in header_cols},
    )


def comment_status() -> Column:
    """Invert the legacy ``disabled`` flag, giving 1 for visible comments and 0 for hidden ones."""
    return F.abs(F.col("disabled") - 1)


def select_order_item_keys(order_items: DataFrame) -> DataFrame:
    """Select the ``order_item_id`` and ``order_id`` join keys that link comments to orders."""
    return map_columns(order_items, order_item_id="id", order_id="order_id")


def select_order_attributes(orders: DataFrame) -> DataFrame:
    """Select the order id, number and creation time used to enrich comments."""
    return map_columns(orders, order_id="id", order_no="salt", ordered_at="created_at")


def map_comments(
    comments: DataFrame, order_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Map all comments, enriched with the order number and time where a matching order exists.

    The lookup includes order items and orders that are not migrated. Unless both can be broadcast, commented items
    are joined to their orders first, so the comment text is shuffled only once.
    """
    items = select_order_item_keys(order_items)
    attrs = select_order_attributes(orders)
    if fits_broadcast(items) and fits_broadcast(attrs):
        return map_enriched_comments(
            comments.join(items, "order_item_id", "left").join(
                attrs, "order_id", "left"
            )
        )
    item_ids = comments.select("order_item_id")
    commented_items = prefilter_by_keys(items, item_ids).join(
        item_ids.distinct(), "order_item_id", "semi"
    )
    order_lookup = skew_join(
        commented_items,
        attrs,
        "order_id",
        "inner",
        spread_by="order_item_id",
        costly_rows=True,
    )
    return map_enriched_comments(skew_join(comments, order_lookup, "order_item_id"))


def map_unlinked_comments(comments: DataFrame) -> DataFrame:
    """Map all comments with null order attributes, which avoids the joins and is sufficient for validation."""
    null_order_cols = {
        "order_no": F.lit(None).cast("string"),
        "ordered_at": F.lit(None).cast("timestamp_ntz"),
    }
    return map_enriched_comments(comments.withColumns(null_order_cols))


def map_enriched_comments(comments: DataFrame) -> DataFrame:
    """Map comments that are already joined with the output of :func:`select_order_attributes`."""
    return map_columns(
        comments,
        id="id",
        user_id="user_id",
        goods_id="product_id",
        order_no="order_no",
        contents="content",
        status=comment_status(),
        is_like="is_like",
        time=local_time("ordered_at"),
        comment_time=local_time("created_at"),
        source_id="id",
    )
