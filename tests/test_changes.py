"""Tests for incremental loads into stored tables: partition overwrites, idempotency and failure recovery."""

from __future__ import annotations

from datetime import datetime

import pytest

from cartferry.changes import merging
from cartferry.changes.headers import extend_coupon_headers, upsert_coupon_headers
from cartferry.changes.history import order_status_history
from cartferry.migration.tables import migrate_orders
from cartferry.plans.targets import SHOP_ORDER
from cartferry.sources.legacy import COUPONS, ORDERS, read_table
from cartferry.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows, read_stored_rows
from tests.shops import make_order_change, table

SNAPSHOT = table(
    "id salt state items_total_price created_at",
    (1, "one", 0, "1", "2024-01-31 16:00:00"),
    (2, "two", 0, "1", "2024-03-01"),
    (3, "three", 0, "1", "2024-04-01"),
    (4, "four", 0, "1", "2024-04-02"),
)


def test_merge_is_idempotent_and_ignores_stale_changes(spark, make_shop, target):
    def merge(*changes):
        shop = make_shop(legacy_orders=SNAPSHOT, legacy_order_changes=changes)
        return collect_sorted_rows(
            merging.merge_order_changes(spark, shop, target),
            "id",
            "order_no",
            "last_change_id",
        )

    change_log = [
        make_order_change(5, 1, "delete"),
        make_order_change(6, 2, salt="new"),
        make_order_change(7, 3, items_total_price=None),
    ]
    expected = [(2, "new", 6), (4, "four", None)]
    assert merge(*change_log) == expected
    assert merge(*change_log) == expected
    assert (
        merge(
            *(
                make_order_change(order_id, order_id, salt="stale")
                for order_id in (1, 2, 3)
            )
        )
        == expected
    )
    assert Warehouse(spark, target).read("shop_order").columns == [
        *SHOP_ORDER.layout.names,
        "last_change_id",
    ]


def test_change_log_can_be_replayed_after_snapshot_reload(spark, make_shop, target):
    shop = make_shop(
        legacy_orders=SNAPSHOT, legacy_order_changes=[make_order_change(1, 1, "delete")]
    )
    for _ in range(2):
        assert migrate_orders(spark, shop, target).count() == 4
        assert collect_sorted_rows(
            merging.merge_order_changes(spark, shop, target), "id"
        ) == [(2,), (3,), (4,)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, make_shop, target, monkeypatch
):
    shop = make_shop(
        legacy_orders=SNAPSHOT, legacy_order_changes=[make_order_change(1, 1, "delete")]
    )
    original_merge_rows = merging.merge_rows

    def fail_after_writing(*args):
        original_merge_rows(*args)
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="disk full"):
        patched.setattr(merging, "merge_rows", fail_after_writing)
        merging.merge_order_changes(spark, shop, target)
    assert len(read_stored_rows(spark, target, "shop_order", "id")) == 4
    assert merging.merge_order_changes(spark, shop, target).count() == 3


def test_overwrites_only_affected_month_partitions(spark, make_shop, target):
    merging.refresh_changed_order_months(
        spark, make_shop(legacy_orders=SNAPSHOT), target
    )
    original_paths = Warehouse(spark, target).paths("shop_order")
    change_log = [
        make_order_change(1, 1, "delete"),
        make_order_change(2, 3, created_at=None),
    ]
    report_df = merging.refresh_changed_order_months(
        spark, make_shop(legacy_order_changes=change_log), target
    )
    assert collect_sorted_rows(report_df.drop("amount_after")) == [
        ("2024-02", 1, 0, True),
        ("2024-03", 1, 1, False),
        ("2024-04", 2, 1, True),
        ("unknown", 0, 1, True),
    ]
    unchanged_by_month = {
        path.rpartition("=")[2]: path in original_paths
        for path in Warehouse(spark, target).paths("shop_order")
    }
    assert unchanged_by_month == {"2024-03": True, "2024-04": False, "unknown": False}


def test_deleted_then_restored_order_has_three_history_versions(spark, make_shop):
    change_log = [
        make_order_change(3, 1, state=0, changed_at="2024-07-03"),
        make_order_change(2, 1, "delete", changed_at="2024-07-02"),
        make_order_change(1, 1, state=0),
        make_order_change(2, 1, "delete", changed_at="2024-07-02"),
    ]
    deleted_at = datetime(2024, 7, 2, 8)
    restored_at = datetime(2024, 7, 3, 8)
    assert collect_sorted_rows(
        order_status_history(
            spark,
            make_shop(legacy_orders=SNAPSHOT[:1], legacy_order_changes=change_log),
        )
    ) == [
        (1, 1, 0, False, None, deleted_at, False),
        (1, 2, None, True, deleted_at, restored_at, False),
        (1, 3, 0, False, restored_at, None, True),
    ]


def test_header_ids_are_stable_across_reruns_and_incremental_loads(
    spark, make_shop, target
):
    columns = "id coupon_string created_at coupon_start"
    shop = make_shop(
        legacy_coupons=table(
            columns, (5, "Z", "2023-01-01", "2023-06-01"), (6, "A", None, None)
        )
    )
    for _ in range(2):
        headers_df = extend_coupon_headers(spark, shop, target)
        assert collect_sorted_rows(headers_df, "id", "old_string", "coupon_count") == [
            (1, "Z", 1),
            (2, "A", 1),
        ]
    incremental_shop = make_shop(
        legacy_coupons=table(columns, (1, "z ", None, None), (7, "0", None, None))
    )
    upsert_coupon_headers(
        Warehouse(spark, target),
        read_table(spark, incremental_shop, COUPONS),
        load_number=3,
    )
    assert read_stored_rows(
        spark, target, "shop_coupon", "id", "old_string", "coupon_count", "first_load"
    ) == [
        (1, "z ", 2, 1),
        (2, "A", 1, 2),
        (3, "0", 1, 3),
    ]
