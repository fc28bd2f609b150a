"""Example-based tests: small inputs and hand-written expected results that cover every label each job can emit."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cartferry.jobs import JOBS
from cartferry.sources import legacy
from tests.helpers import collect_sorted_rows
from tests.shops import make_account, make_valid_tables, make_order_change, table

OUT_OF_RANGE_TIME = "9999-12-31 16:00:00"


@pytest.fixture
def result_of(spark, make_shop):
    return lambda job, *columns, **tables: collect_sorted_rows(
        JOBS[job](spark, make_shop(**tables)), *columns
    )


def order(order_id: int, **values) -> dict:
    return {"id": order_id, "items_total_price": "10", **values}


def make_receipt(notify_id: int, **values) -> dict:
    return {"id": notify_id, "trade_status": "TRADE_SUCCESS", **values}


def test_migrate_orders_maps_all_columns(spark, make_shop):
    text_values = {
        field.name: f"<{field.name}>"
        for field in legacy.SCHEMAS[legacy.ORDERS]
        if field.dataType == legacy.TEXT
    }
    source_row = text_values | {
        "id": 11,
        "user_id": 12,
        "state": -10,
        "invoice_type": 1,
        "integral": 14,
        "items_total_price": "15.01",
        "shipping_fee": "16.02",
        "total_price": "17.03",
        "created_at": "2024-01-01",
        "deal_time": "2024-01-02",
        "send_goods_at": "2024-01-03",
        "complete_time": "2024-01-04",
        "cancel_time": "2024-01-05",
        "request_refundment_time": "2024-01-06",
        "affirm_refundment_time": "2024-01-07",
        "complete_refundment_time": "2024-01-08",
        "updated_at": "2024-01-31 16:00:01",
    }
    [row] = JOBS["migrate_orders"](
        spark, make_shop(legacy_orders=[source_row])
    ).collect()
    assert row.asDict() == {
        "id": 11,
        "order_no": "<salt>",
        "user_id": 12,
        "pay_type": 5,
        "status": -10,
        "accept_name": "<shipping_contact_name>",
        "postcode": "<shipping_zipcode>",
        "telphone": "<shipping_telephone>",
        "address": "<shipping_address>",
        "mobile": "<shipping_mobile>",
        "payable_amount": Decimal("15.01"),
        "real_amount": Decimal("15.01"),
        "payable_freight": Decimal("16.02"),
        "real_freight": Decimal("16.02"),
        "province": "<shipping_state>",
        "city": "<shipping_city>",
        "area": "<shipping_district>",
        "create_time": datetime(2024, 1, 1, 8),
        "pay_time": datetime(2024, 1, 2, 8),
        "send_time": datetime(2024, 1, 3, 8),
        "completion_time": datetime(2024, 1, 4, 8),
        "cancel_time": datetime(2024, 1, 5, 8),
        "request_refundment_time": datetime(2024, 1, 6, 8),
        "affirm_refundment_time": datetime(2024, 1, 7, 8),
        "complete_refundment_time": datetime(2024, 1, 8, 8),
        "updated_at": datetime(2024, 2, 1, 0, 0, 1),
        "invoice": 2,
        "postscript": "<buyer_order_message>",
        "note": "<seller_memo>",
        "invoice_title": "<invoice_title>",
        "order_amount": Decimal("17.03"),
        "point": 14,
        "order_type": "<order_type>",
    }


def test_migrate_receipts_maps_all_columns(spark, make_shop):
    fields = legacy.SCHEMAS[legacy.NOTIFIES]
    text_values = {
        field.name: f"<{field.name}>"
        for field in fields
        if field.dataType == legacy.TEXT
    }
    non_text_values = {
        "id": 21,
        "order_id": 22,
        "total_fee": "12.5",
        "notify_time": "2024-02-29 20:01:02",
    }
    source_dir = make_shop(
        legacy_payment_notifies=[
            text_values | non_text_values | {"trade_status": "Trade_Success "}
        ]
    )
    [row] = JOBS["migrate_receipts"](spark, source_dir).collect()
    assert row.asDict() == {
        "id": 21,
        "order_id": 22,
        "user_id": None,
        "ali_body": "<body>",
        "ali_buyer_email": "<buyer_email>",
        "ali_buyer_id": "<buyer_id>",
        "ali_exterface": "<exterface>",
        "ali_is_success": "<is_success>",
        "ali_notify_id": "<notify_id>",
        "ali_notify_time": "2024-02-29 20:01:02",
        "ali_notify_type": "<notify_type>",
        "ali_out_trade_no": "<out_trade_no>",
        "ali_payment_type": "<payment_type>",
        "ali_seller_email": "<seller_email>",
        "ali_seller_id": "<seller_id>",
        "ali_subject": "<subject>",
        "ali_total_fee": "12.50",
        "ali_trade_no": "<trade_no>",
        "ali_trade_status": "Trade_Success ",
        "ali_sign": "<sign>",
        "ali_sign_type": "<sign_type>",
        "amount": Decimal("12.50"),
        "time": datetime(2024, 3, 1, 4, 1, 2),
        "payment_id": 5,
        "pay_status": 1,
        "if_del": 0,
    }


def test_migrate_all_restart(result_of):
    assert result_of("migrate_all_restart", **make_valid_tables()) == [
        ("shop_areas", 2, 3, 1),
        ("shop_collection_doc", 1, 1, 2),
        ("shop_comment", 1, 1, 2),
        ("shop_coupon", 2, 3, 1),
        ("shop_coupon_number", 2, 3, 2),
        ("shop_member", 4, 10, 1),
        ("shop_order", 1, 1, 1),
        ("shop_order_goods", 2, 21, 1),
        ("shop_refundment_doc", 0, 0, 2),
        ("shop_user", 4, 10, 1),
    ]


def test_load_report(result_of):
    overrides = {
        legacy.USERS: [make_account(0), make_account(70)],
        legacy.ORDERS: [order(1), {"id": 9}],
        legacy.COMMENTS: [],
    }
    assert result_of("load_report", **make_valid_tables() | overrides) == [
        ("shop_areas", "legacy_areas", 2, 2, 2),
        ("shop_collection_doc", "legacy_payment_notifies", 1, 1, 1),
        ("shop_comment", "legacy_comments", 0, None, 0),
        ("shop_coupon", "legacy_coupons", 3, 3, 2),
        ("shop_coupon_number", "legacy_coupons", 3, 3, 2),
        ("shop_member", "legacy_users", 2, 70, 1),
        ("shop_order", "legacy_orders", 2, 9, 1),
        ("shop_order_goods", "legacy_order_items", 2, 11, 2),
        ("shop_user", "legacy_users", 2, 70, 1),
    ]


def test_clear_refunds(result_of):
    columns = "id,order_id,user_id,amount,requested_at,reason"
    assert result_of("clear_refunds", **make_valid_tables()) == [
        ("shop_refundment_doc", 3, 0, columns)
    ]


def test_key_range_batches(result_of):
    orders = [order(0), order(1), order(1000), {"id": 1001}, order(5000)]
    assert result_of(
        "key_range_batches",
        legacy_orders=orders,
        legacy_users=[make_account(-1), make_account(2)],
    ) == [
        ("shop_member", 0, 1000, 1, 1),
        ("shop_order", 0, 1000, 2, 2),
        ("shop_order", 1000, 2000, 1, 0),
        ("shop_order", 4000, 5000, 1, 1),
        ("shop_user", 0, 1000, 1, 1),
    ]


def test_area_enclosing_pairs(result_of):
    areas = table(
        "id lft rgt name",
        (1, 1, 6, "a"),
        (2, 1, 6, "b"),
        (3, 5, 9, None),
        (4, 8, 7, "d"),
        (5, None, 3, "e"),
    )
    assert result_of("area_enclosing_pairs", legacy_areas=areas) == [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, "a"),
        (2, 2, "b"),
        (3, 3, None),
        (4, 3, None),
        (4, 4, "d"),
    ]


def test_area_bound_faults(result_of):
    bounds = [
        (1, 2),
        (None, 1),
        (10, 10),
        (20, 21),
        (21, 22),
        (30, 32),
        (31, 33),
        (40, 45),
    ]
    areas = table(
        "id lft rgt", *((area_id, *pair) for area_id, pair in enumerate(bounds, 1))
    )
    assert result_of("area_bound_faults", legacy_areas=areas) == [
        (2, "null_bound"),
        (3, "not_increasing"),
        (4, "shared_bound"),
        (5, "shared_bound"),
        (6, "crossing"),
        (6, "wrong_size"),
        (7, "crossing"),
        (7, "wrong_size"),
        (8, "wrong_size"),
    ]


def test_area_parent_mismatches(result_of):
    rows = (
        (1, None, 1, 9),
        (2, 1, 2, 8),
        (3, 1, 2, 8),
        (4, 3, 3, 4),
        (5, 77, 20, 21),
        (6, None, 5, 6),
        (7, 1, None, 2),
    )
    areas = table("id parent_id lft rgt", *rows)
    assert result_of("area_parent_mismatches", legacy_areas=areas) == [
        (4, 3, 2),
        (5, 77, 0),
        (6, 0, 2),
    ]


def test_area_root_paths(result_of):
    rows = (
        (1, 0, "N", 1),
        (2, 1, None, 0),
        (3, 2, "x/y", 1),
        (4, 99, "lost", 1),
        (5, 5, "loop", 1),
        (6, 5, "in", 1),
    )
    assert result_of(
        "area_root_paths", legacy_areas=table("id parent_id name active", *rows)
    ) == [
        (1, "rooted", 1, 1, "N", True),
        (2, "rooted", 1, 2, "N/", False),
        (3, "rooted", 1, 3, "N//x/y", False),
        (4, "orphaned", None, None, None, None),
        (5, "cyclic", None, None, None, None),
        (6, "cyclic", None, None, None, None),
    ]


def test_area_order_rollup(result_of):
    areas = table(
        "id parent_id name active",
        (1, None, "P", 1),
        (2, 1, "C", 0),
        (3, 2, "D", 1),
        (4, 1, "c", 1),
    )
    orders = table(
        "id items_total_price user_id total_price shipping_state shipping_city shipping_district",
        (1, "1", 7, "1", "p ", "c", "D"),
        (2, "1", 7, "20", "P", "C", None),
        (3, "1", 8, None, "P", "elsewhere", "D"),
        (4, None, 9, "300", "P", "C", "D"),
    )
    assert result_of("area_order_rollup", legacy_areas=areas, legacy_orders=orders) == [
        (1, 1, 1, 3, 1, 2, 21),
        (2, 2, 0, 2, 1, 1, 21),
        (3, 3, 1, 1, 1, 1, 1),
    ]


def test_required_value_violations(result_of):
    id_only_tables = dict.fromkeys(
        (legacy.AREAS, legacy.ORDER_ITEMS, legacy.COMMENTS), [{"id": 1}]
    )
    coupons = table(
        "id coupon_string obtain_reason", (1, "a", None), (2, "b", ""), (3, "B ", None)
    )
    tables = {
        legacy.USERS: [{"id": 0}, {"id": 1}],
        legacy.ORDERS: [order(1), {"id": 2}],
        legacy.COUPONS: coupons,
    }
    assert result_of("required_value_violations", **id_only_tables, **tables) == [
        ("shop_areas", "active", 1),
        ("shop_areas", "lft", 1),
        ("shop_areas", "rgt", 1),
        ("shop_comment", "status", 1),
        ("shop_coupon", "obtain_reason", 1),
        ("shop_member", "sex", 1),
        ("shop_order", "order_type", 1),
        ("shop_order_goods", "color_content", 1),
        ("shop_user", "password", 1),
        ("shop_user", "password_salt", 1),
        ("shop_user", "username", 1),
    ]


def test_domain_violations(result_of):
    users = [
        make_account(1, encrypted_password="🌿" * 128, gender=300),
        make_account(2, encrypted_password="x" * 128 + " "),
    ]
    orders = [
        order(
            1,
            state=-128,
            deal_time=OUT_OF_RANGE_TIME,
            cancel_time="9999-12-31 15:59:59",
        )
    ]
    assert result_of("domain_violations", legacy_users=users, legacy_orders=orders) == [
        ("shop_member", "sex", 1, "range", 300),
        ("shop_order", "pay_time", 1, "time", None),
        ("shop_user", "password", 2, "length", 129),
    ]


def test_profile_source_columns(result_of):
    areas = table(
        "id lft name",
        (0, 5, "🌿🌿🌿"),
        (1, 5, "  "),
        (2, None, ""),
        (3, None, "\t"),
        (4, None, None),
    )
    profile = {
        row[:2]: row[2:]
        for row in result_of("profile_source_columns", legacy_areas=areas)
    }
    assert profile["legacy_areas", "name"] == (5, 1, 4, 2, 3)
    assert profile["legacy_areas", "lft"] == (5, 3, 1, None, None)
    assert profile["legacy_users", "email"] == (0, 0, 0, 0, None)


def test_code_value_audit(result_of):
    orders = table("id state", (5, -10), (-1, -10), (2, 4), (3, None))
    assert result_of("code_value_audit", legacy_orders=orders) == [
        ("legacy_orders", "state", "-10", 2, -1, True),
        ("legacy_orders", "state", "4", 1, 2, False),
        ("legacy_orders", "state", "null", 1, 3, False),
    ]


def test_text_matching_impact(result_of):
    coupons = table(
        "id coupon_string", *enumerate(["e", "e", "E ", "É", " e", "o", "ø", None])
    )
    assert result_of("text_matching_impact", legacy_coupons=coupons)[:4] == [
        ("coupon_string", "accent", 4, 1, 4, 1),
        ("coupon_string", "case", 5, 1, 3, 1),
        ("coupon_string", "exact", 6, 1, 2, 0),
        ("email", "accent", 0, 0, 0, 0),
    ]


def test_money_control_totals(result_of):
    assert result_of(
        "money_control_totals",
        legacy_orders=[
            order(1, total_price="-3"),
            {"id": 2, "shipping_fee": "4", "total_price": "5"},
        ],
        legacy_order_items=table(
            "id unit_price quantity", (0, "1", 1), (1, "2.50", 2), (2, "9", None)
        ),
        legacy_payment_notifies=[
            make_receipt(1, total_fee="7"),
            {"id": 2, "total_fee": "1"},
        ],
    ) == [
        ("coupon_value", 0, 0, 0, 0),
        ("freight", 4, 0, 4, 1),
        ("item_total", 10, 10, 0, 0),
        ("line_value", 6, 5, 1, 1),
        ("order_total", 2, -3, 5, 0),
        ("receipts", 8, 7, 1, 0),
    ]


def test_comment_link_audit(result_of):
    comments = table(
        "id order_item_id user_id",
        (1, None, 1),
        *((item_id, item_id, 1) for item_id in range(2, 9)),
    )
    order_items = table(
        "id order_id", *((item_id, item_id * 10) for item_id in range(3, 9))
    )
    orders = [
        {"id": 40},
        order(50),
        order(60, salt="a"),
        order(61, salt="A "),
        order(70, salt="b", user_id=2),
    ]
    orders.append(order(80, salt="c"))
    actual = result_of(
        "comment_link_audit",
        legacy_comments=comments,
        legacy_order_items=order_items,
        legacy_orders=orders,
    )
    assert actual == [
        (1, "no_line_id", None),
        (2, "line_missing", None),
        (3, "order_missing", None),
        (4, "order_not_migrated", 40),
        (5, "no_order_number", 50),
        (6, "ambiguous_number", 60),
        (7, "other_buyer", 70),
    ]


def test_reconcile_order_lines(result_of):
    rows = (
        (0, 1, "10", 1),
        (1, 2, "5", 2),
        (2, 2, None, 1),
        (3, 3, "3.33", 3),
        (4, 4, "2.50", 4),
    )
    order_items = table("id order_id unit_price quantity", *rows)
    orders = map(order, (1, 2, 3, 4))
    assert result_of(
        "reconcile_order_lines", legacy_orders=orders, legacy_order_items=order_items
    ) == [
        (1, 0, 0, 10, 10, "no_lines"),
        (2, 2, 10, 10, 0, "incomplete_line"),
        (3, 1, Decimal("9.99"), 10, Decimal("0.01"), "mismatch"),
    ]


def test_reconcile_order_totals(result_of):
    totals = {1: "9", 2: "8", 3: "13", 4: "0.01", 5: None}
    orders = [
        order(order_id, shipping_fee="2", total_price=total)
        for order_id, total in totals.items()
    ]
    rows = (1, "a", 7, 1, "3"), (2, "a", None, 2, "4"), (3, "a", 7, 4, "20")
    coupons = table("id coupon_string user_id order_id discount_fee", *rows)
    assert result_of(
        "reconcile_order_totals", legacy_orders=orders, legacy_coupons=coupons
    ) == [
        (2, 0, 12, 8, -4, "undercharged"),
        (3, 0, 12, 13, 1, "overcharged"),
        (4, 1, -8, Decimal("0.01"), Decimal("8.01"), "coupon_exceeds_order"),
        (5, 0, 12, None, None, "incomplete"),
    ]


def test_reconcile_payments(result_of):
    cases = {
        1: (1, "5"),
        2: (0, "5"),
        3: (None, "5"),
        4: (2, None),
        5: (3, "6"),
        6: (8, "5"),
        7: (10, "5"),
    }
    orders = [
        order(order_id, state=state, total_price=total)
        for order_id, (state, total) in cases.items()
    ]
    payments = [(3, "T"), (4, "T"), (5, "T"), (6, ""), (6, ""), (7, "T"), (7, "T")]
    notifications = [
        make_receipt(n, order_id=order_id, trade_no=trade_no, total_fee="5")
        for n, (order_id, trade_no) in enumerate(payments, 1)
    ]
    assert result_of(
        "reconcile_payments",
        legacy_orders=orders,
        legacy_payment_notifies=notifications,
    ) == [
        (1, 0, 0, 0, 5, "missing_payment"),
        (2, 0, 0, 0, 5, "ok"),
        (3, 1, 1, 5, 5, "unexpected_payment"),
        (4, 1, 1, 5, None, "no_amount"),
        (5, 1, 1, 5, 6, "underpaid"),
        (6, 2, 2, 10, 5, "overpaid"),
        (7, 2, 1, 5, 5, "ok"),
    ]


def test_order_timeline_audit(result_of):
    orders = [
        order(1, state=2, created_at="2024-01-02", deal_time="2024-01-01 23:59:58.500"),
        order(
            2,
            state=3,
            created_at="2024-01-02",
            deal_time="2024-01-02",
            complete_time="2020-01-01",
        ),
    ]
    assert result_of("order_timeline_audit", legacy_orders=orders) == [
        (1, "missing", "send_goods_at", None),
        (1, "too_early", "deal_time", 1),
    ]


def test_coupon_header_conflicts(result_of):
    rows = (
        (4, "a", None, "5", 1),
        (5, "A ", "x", "5", 1),
        (6, "a", "X", "5", None),
        (7, "b", "y", "1", 1),
    )
    coupons = table("id coupon_string coupon_name discount_fee user_id", *rows)
    assert result_of("coupon_header_conflicts", legacy_coupons=coupons) == [
        ("a", "coupon_name", 4, 3, 3, 2, 1)
    ]


def test_coupon_redemption_audit(result_of):
    redemptions = [
        {},
        {"is_used": 1, "order_id": 0},
        {"is_used": 0, "order_id": 99},
        {
            "order_id": 1,
            "user_id": 8,
            "coupon_end": "2023-12-31",
            "limit_price": "10.01",
        },
        {
            "order_id": 1,
            "coupon_start": "2024-01-01",
            "coupon_end": "2024-01-01",
            "limit_price": "10",
        },
    ]
    coupons = [
        {"id": coupon_id, "coupon_string": "a", "user_id": 7, **redemption}
        for coupon_id, redemption in enumerate(redemptions, 1)
    ]
    orders = [order(1, user_id=7, created_at="2024-01-01")]
    assert result_of(
        "coupon_redemption_audit",
        "coupon_id",
        "fault",
        legacy_coupons=coupons,
        legacy_orders=orders,
    ) == [
        (1, "used_by_default"),
        (2, "used_without_order"),
        (3, "order_missing"),
        (3, "unused_with_order"),
        (4, "below_threshold"),
        (4, "other_user"),
        (4, "outside_validity"),
    ]


def test_time_shift_daily_totals(result_of):
    timestamps = {1: "2023-12-31 15:59:59", 20: "2023-12-31 16:00:00"}
    orders = [
        order(order_id, created_at=ts, total_price=str(order_id))
        for order_id, ts in timestamps.items()
    ]
    assert result_of("time_shift_daily_totals", legacy_orders=orders) == [
        (date(2023, 12, 31), 2, 21, 1, 1, 1, 0),
        (date(2024, 1, 1), 0, 0, 1, 20, 0, 1),
    ]


def test_goods_totals_after_load(result_of):
    rows = (1, 1, 5, "2", 3), (2, 1, 5, "2", -1), (3, 2, 5, None, 4), (4, 3, 6, "9", 9)
    assert result_of(
        "goods_totals_after_load",
        legacy_orders=[
            order(1, state=1, user_id=7),
            order(2, state=3, user_id=7),
            order(3, state=10),
        ],
        legacy_order_items=table("id order_id product_id unit_price quantity", *rows),
        legacy_comments=table(
            "id product_id disabled is_like", (1, 5, 2, 1), (2, 5, 1, 1), (3, 8, 0, 0)
        ),
    ) == [(5, 3, 6, 4, 2, 1, 1, 1), (8, 0, 0, 0, 0, 0, 1, 0)]


def test_repeated_source_rows(result_of):
    order_items = table(
        "id order_id swap_colors",
        (0, 1, "a"),
        (4, 1, "a"),
        (5, 1, "a"),
        (6, 1, "A"),
        (7, 1, "a"),
    )
    assert result_of(
        "repeated_source_rows",
        legacy_order_items=order_items,
        legacy_comments=[{"id": 1}, {"id": 2}],
    ) == [
        ("legacy_comments", 2, 1),
        ("legacy_order_items", 5, 4),
        ("legacy_order_items", 7, 4),
    ]


def test_repeated_numbers(result_of):
    rows = [("A1", 7), ("a1 ", 8), ("A1", 8), (" ", 1), ("", 2), ("B", 1)]
    orders = [
        order(order_id, salt=order_no, user_id=user_id)
        for order_id, (order_no, user_id) in enumerate(rows, 1)
    ]
    assert result_of("repeated_numbers", legacy_orders=orders) == [
        ("legacy_orders", "salt", "a1", 3, 2, 1, 3)
    ]


def test_one_receipt_per_trade(result_of):
    notifications = [
        make_receipt(
            2, trade_no="T", order_id=1, total_fee="5", notify_time="2024-01-02"
        ),
        make_receipt(1, trade_no="T", order_id=1, notify_time="2024-01-01"),
        make_receipt(3, trade_no=""),
        make_receipt(4, trade_no=""),
    ]
    assert result_of(
        "one_receipt_per_trade", legacy_payment_notifies=notifications
    ) == [
        (1, "T", 1, None, datetime(2024, 1, 1, 8), 2, datetime(2024, 1, 2, 8), True),
        (3, "", None, None, None, 1, None, False),
        (4, "", None, None, None, 1, None, False),
    ]


def test_order_drift_since_snapshot(result_of):
    change_log = [
        make_order_change(1, 1, "delete"),
        make_order_change(2, 2, salt="", items_total_price="11"),
        make_order_change(3, 3, items_total_price="10"),
        make_order_change(4, 4, "insert"),
        make_order_change(5, 5, "insert"),
        make_order_change(6, 5, "delete"),
    ]
    assert result_of(
        "order_drift_since_snapshot",
        legacy_orders=map(order, (1, 2, 3)),
        legacy_order_changes=change_log,
    ) == [
        (1, "removed", None, None),
        (2, "changed", "items_total_price,salt", 2),
        (4, "added", None, None),
    ]


def test_stream_comments(result_of):
    columns = "id user_id product_id order_item_id content disabled is_like created_at"
    assert result_of(
        "stream_comments",
        legacy_comments=table(
            columns,
            (0, 7, 8, 1, "好", 1, 1, "2024-01-02"),
            (2, 7, 8, 99, "", -128, 0, OUT_OF_RANGE_TIME),
        ),
        legacy_order_items=table("id order_id", (1, 5)),
        legacy_orders=table("id salt created_at", (5, "not migrated", "2024-01-01")),
    ) == [
        (
            0,
            7,
            8,
            "not migrated",
            "好",
            0,
            1,
            datetime(2024, 1, 1, 8),
            datetime(2024, 1, 2, 8),
        ),
        (2, 7, 8, None, "", None, 0, None, None),
    ]


def test_approx_orphan_screen(result_of):
    order_items = table(
        "id order_id",
        (0, 9),
        (1, 64),
        (2, 63),
        (3, 63),
        (4, 65),
        (5, None),
        (6, 0),
        (7, 127),
    )
    orders = [order(0), order(64), {"id": 65}, order(127)]
    actual = result_of(
        "approx_orphan_screen", legacy_order_items=order_items, legacy_orders=orders
    )
    assert actual == [(0, 1, 6), (63, 2, 2), (65, 1, 4)]
