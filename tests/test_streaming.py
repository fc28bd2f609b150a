"""Streaming tests with worst-case arrival order, checked after every batch. Each delivery restarts the query."""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartferry.changes.merging import APPLIED_CHANGES, prepare_for_changes
from cartferry.migration.tables import migrate_receipts
from cartferry.plans.targets import SHOP_COLLECTION_DOC
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    NOTIFIES,
    ORDER_CHANGES,
    ORDERS,
    SCHEMAS,
    USERS,
)
from cartferry.sources.warehouse import Warehouse
from cartferry.streaming import emails, loads, order_changes, payments
from cartferry.streaming.buckets import ID_RANGE_BITS
from cartferry.streaming.feeds import REPLAY_SLICES, read_feed
from tests.helpers import collect_sorted_rows, read_stored_rows
from tests.shops import (
    make_account,
    make_valid_tables,
    make_order_change,
    table,
    write_rows,
)


class Feeds:
    """Manage the file source directories for one ``follow_*`` streaming function."""

    def __init__(self, spark, folder: Path, target: str, follow, *names: str):
        self.spark = spark
        self.folder = folder
        self.target = target
        self.follow = follow
        self.numbers = count()
        for name in names:
            (folder / name).mkdir()
        self.streams = [
            read_feed(spark, str(folder / name), SCHEMAS[name]) for name in names
        ]

    def drop(self, name: str, rows: list[dict]) -> Path:
        staging_path = self.folder / "draft"
        write_rows(staging_path, name, rows)
        return staging_path.rename(self.folder / name / f"{next(self.numbers)}.parquet")

    def deliver(self, **tables: list[dict]) -> Warehouse:
        for name, rows in tables.items():
            self.drop(name, rows)
        warehouse = Warehouse(self.spark, self.target)
        self.follow(*self.streams, warehouse).awaitTermination()
        return warehouse


@pytest.fixture
def feeds_for(spark, tmp_path, target):
    return lambda follow, *names: Feeds(spark, tmp_path, target, follow, *names)


def make_success_notification(
    notify_id: int, notify_time: str | None = None, **overrides
) -> dict:
    return {
        "id": notify_id,
        "trade_status": "TRADE_SUCCESS",
        "notify_time": notify_time,
        **overrides,
    }


def test_late_account_with_lower_id_becomes_email_owner(feeds_for):
    feeds = feeds_for(emails.follow_accounts, USERS)
    warehouse = feeds.deliver(
        legacy_users=[
            make_account(5, email="x"),
            make_account(7, email="X "),
            make_account(8, email=None),
        ]
    )
    assert collect_sorted_rows(warehouse.read("shop_user"), "id") == [(5,), (8,)]
    assert collect_sorted_rows(emails.read_email_conflicts(warehouse)) == [
        (7, "X ", "x", 5)
    ]
    warehouse = feeds.deliver(
        legacy_users=[make_account(2, email="X"), make_account(9, email=None)]
    )
    assert collect_sorted_rows(warehouse.read("shop_user"), "id") == [(2,), (8,), (9,)]
    assert collect_sorted_rows(emails.read_email_conflicts(warehouse)) == [
        (5, "x", "x", 2),
        (7, "X ", "x", 2),
    ]


def test_out_of_order_notification_moves_payment_to_earlier_hour(feeds_for):
    feeds = feeds_for(payments.follow_hourly_receipts, NOTIFIES)
    later_hour = datetime(2024, 7, 1, 18)
    earlier_hour = datetime(2020, 1, 1, 8)
    warehouse = feeds.deliver(
        legacy_payment_notifies=[
            make_success_notification(
                1, "2024-07-01 10:59:59", trade_no="T", total_fee="5"
            )
        ]
    )
    assert collect_sorted_rows(warehouse.read(payments.HOURLY_RECEIPTS)) == [
        (later_hour, 1, 1, 5)
    ]
    warehouse = feeds.deliver(
        legacy_payment_notifies=[
            make_success_notification(2, "2020-01-01", trade_no="T", total_fee="7")
        ]
    )
    assert collect_sorted_rows(warehouse.read(payments.HOURLY_RECEIPTS)) == [
        (earlier_hour, 1, 1, 7),
        (later_hour, 1, 0, 0),
    ]


def test_orders_match_payments_regardless_of_arrival_order(feeds_for):
    feeds = feeds_for(payments.follow_payment_matches, ORDERS, NOTIFIES)
    order_1, order_2, order_3 = (
        {"id": n, "items_total_price": "1", "created_at": "2024-07-01"}
        for n in (1, 2, 3)
    )
    early_notifications = [
        make_success_notification(20, "2024-07-01", order_id=2),
        make_success_notification(30, "2024-07-02 00:00:01", order_id=3),
    ]
    warehouse = feeds.deliver(
        legacy_orders=[order_1], legacy_payment_notifies=early_notifications
    )
    assert collect_sorted_rows(warehouse.read(payments.UNPAID_ORDERS), "order_id") == [
        (1,)
    ]
    late_notifications = [make_success_notification(10, "2024-07-02", order_id=1)]
    warehouse = feeds.deliver(
        legacy_orders=[order_2, order_3], legacy_payment_notifies=late_notifications
    )
    assert collect_sorted_rows(warehouse.read(payments.PAYMENT_MATCHES)) == [
        (1, 10, 86400, None),
        (2, 20, 0, None),
    ]
    assert collect_sorted_rows(warehouse.read(payments.UNPAID_ORDERS), "order_id") == [
        (3,)
    ]


def test_stored_orders_are_up_to_date_after_each_cdc_batch(
    spark, feeds_for, make_shop, target
):
    feeds = feeds_for(order_changes.follow_order_changes, ORDER_CHANGES)
    with pytest.raises(ValueError, match="not ready"):
        feeds.deliver()
    snapshot = table(
        "id salt items_total_price", (1, "one", "1"), (2, "two", "1"), (3, "three", "1")
    )
    prepare_for_changes(make_shop(legacy_orders=snapshot), Warehouse(spark, target))

    feeds.deliver(
        legacy_order_changes=[
            make_order_change(5, 1, "delete"),
            make_order_change(6, 2, salt="new"),
        ]
    )
    assert read_stored_rows(spark, target, "shop_order", "id", "order_no") == [
        (2, "new"),
        (3, "three"),
    ]
    late_changes = [
        make_order_change(1, 1, salt="stale"),
        make_order_change(2, 2, salt="stale"),
        make_order_change(3, 4, salt="four"),
    ]
    feeds.deliver(legacy_order_changes=late_changes)
    assert read_stored_rows(spark, target, "shop_order", "id", "order_no") == [
        (2, "new"),
        (3, "three"),
        (4, "four"),
    ]
    feeds.deliver(legacy_order_changes=[make_order_change(7, 2)])
    assert read_stored_rows(spark, target, APPLIED_CHANGES) == [(1, 5), (2, 7), (4, 3)]


def test_delete_rewrites_only_one_file_of_multi_file_table(
    spark_at_scale, make_shop, tmp_path, target
):
    snapshot = [{"id": n * 37 % 401, "items_total_price": "1"} for n in range(1, 401)]
    prepare_for_changes(
        make_shop(legacy_orders=snapshot), Warehouse(spark_at_scale, target)
    )
    original_files = set(
        Warehouse(spark_at_scale, target).read("shop_order").inputFiles()
    )
    feeds = Feeds(
        spark_at_scale,
        tmp_path,
        target,
        order_changes.follow_order_changes,
        ORDER_CHANGES,
    )
    for deleted_ids in ([400], [398, 399]):
        orders_df = feeds.deliver(
            legacy_order_changes=[
                make_order_change(n, n, "delete") for n in deleted_ids
            ]
        ).read("shop_order")
        assert collect_sorted_rows(orders_df, "id") == [
            (n,) for n in range(1, deleted_ids[0])
        ]
        assert (
            len(original_files),
            len(original_files - set(orders_df.inputFiles())),
        ) == (4, 1)


def far_order(number: int) -> dict:
    return {
        "id": number << ID_RANGE_BITS,
        "items_total_price": "1",
        "created_at": "2024-07-01",
    }


def make_cross_bucket_receipt(number: int, notify_time: str) -> dict:
    return make_success_notification(
        number,
        notify_time,
        order_id=number % 100 << ID_RANGE_BITS,
        trade_no=f"T{number % 100}",
    )


@pytest.mark.parametrize(
    ("follow", "states", "history", "one_row"),
    [
        (
            emails.follow_accounts,
            [emails.EMAIL_OWNERS],
            {USERS: [make_account(n) for n in range(10, 40)]},
            {USERS: [make_account(1, email="USER17@shop.example")]},
        ),
        (
            loads.follow_coupon_headers,
            [loads.LIVE_HEADERS],
            {COUPONS: table("id coupon_string", *((n, f"c{n}") for n in range(30)))},
            {COUPONS: table("id coupon_string", (99, "C17"))},
        ),
        (
            payments.follow_hourly_receipts,
            [payments.EARLIEST_NOTIFIES],
            {
                NOTIFIES: [
                    make_cross_bucket_receipt(n, "2024-07-05") for n in range(1, 30)
                ]
            },
            {NOTIFIES: [make_cross_bucket_receipt(107, "2024-07-01")]},
        ),
        (
            payments.follow_payment_matches,
            [payments.SEEN_ORDERS, payments.SEEN_RECEIPTS, payments.UNPAID_ORDERS],
            {
                ORDERS: [*map(far_order, range(1, 9))],
                NOTIFIES: [
                    make_cross_bucket_receipt(n, "2024-07-05") for n in range(1, 9)
                ],
            },
            {NOTIFIES: [make_cross_bucket_receipt(107, "2024-07-01")]},
        ),
    ],
    ids=["emails", "coupon headers", "hourly receipts", "payment matches"],
)
def test_single_row_batch_reads_and_writes_only_one_state_bucket(
    feeds_for, monkeypatch, follow, states, history, one_row
):
    feeds = feeds_for(follow, *history)
    original_scan = Warehouse.scan
    scanned_paths = set()
    before = feeds.deliver(**history)
    monkeypatch.setattr(
        Warehouse,
        "scan",
        lambda warehouse, table: scanned_paths.update(table.paths)
        or original_scan(warehouse, table),
    )
    after = feeds.deliver(**one_row)
    for name in states:
        old_paths, new_paths = set(before.table(name).paths), set(
            after.table(name).paths
        )
        assert len(old_paths) > 4
        assert (
            len(
                {
                    path.rpartition("=")[2]
                    for path in old_paths & scanned_paths | old_paths ^ new_paths
                }
            )
            == 1
        )


@pytest.mark.parametrize(
    "is_published", [True, False], ids=["after the commit", "before the commit"]
)
def test_rows_are_counted_exactly_once_after_mid_batch_crash(
    feeds_for, monkeypatch, is_published
):
    feeds = feeds_for(loads.follow_coupon_headers, COUPONS)
    original_publish = Warehouse._publish
    feeds.deliver()

    def simulate_crash(warehouse, changed_tables):
        if is_published:
            original_publish(warehouse, changed_tables)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Warehouse, "_publish", simulate_crash)
        feeds.deliver(legacy_coupons=table("id coupon_string", (5, "a"), (6, "a")))
    recovered_warehouse = feeds.deliver(
        legacy_coupons=table("id coupon_string", (1, "A"))
    )
    assert collect_sorted_rows(
        recovered_warehouse.read(loads.LIVE_HEADERS), "old_string", "coupon_count"
    ) == [("A", 3)]


def test_running_stream_appends_to_snapshot_regardless_of_file_age(
    spark, feeds_for, make_shop, target
):
    migrate_receipts(spark, make_shop(**make_valid_tables()), target)
    feeds = feeds_for(loads.follow_receipts, NOTIFIES)
    query = loads.follow_receipts(
        *feeds.streams, Warehouse(spark, target), interval="500 milliseconds"
    )
    try:
        feeds.drop(NOTIFIES, [make_success_notification(2)])
        query.processAllAvailable()
        one_year_ago = time.time() - 365 * 86400
        os.utime(
            feeds.drop(NOTIFIES, [make_success_notification(3)]),
            (one_year_ago, one_year_ago),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_rows(spark, target, SHOP_COLLECTION_DOC.name, "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_stream_fails_to_start_when_checkpoint_is_missing(feeds_for):
    feeds = feeds_for(loads.follow_receipts, NOTIFIES)
    warehouse = feeds.deliver(legacy_payment_notifies=[make_success_notification(1)])
    with warehouse.commit() as commit:
        commit.record(SHOP_COLLECTION_DOC.name, checkpoint="_checkpoints/nowhere")
    with pytest.raises(RuntimeError, match="checkpoint"):
        feeds.deliver()


def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, make_shop, target):
    shop = make_shop(
        legacy_payment_notifies=[make_success_notification(n) for n in range(1, 31)]
    )
    for _ in range(2):
        assert loads.stream_receipts(spark, shop, target).count() == 30
    warehouse = Warehouse(spark, target)
    assert (
        warehouse.progress(SHOP_COLLECTION_DOC.name)["last_batch"] == REPLAY_SLICES - 1
    )
    assert warehouse.read(SHOP_COLLECTION_DOC.name).schema == SHOP_COLLECTION_DOC.layout


def test_replay_rejects_already_loaded_table(spark, make_shop, target):
    shop = make_shop(**make_valid_tables())
    migrate_receipts(spark, shop, target)
    with pytest.raises(ValueError, match="already holds rows"):
        loads.stream_receipts(spark, shop, target)
