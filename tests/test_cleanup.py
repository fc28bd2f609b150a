"""Tests for the output tables of the cleanup jobs."""

from __future__ import annotations

from cartferry.audits.links import orphan_references
from cartferry.audits.rules import duplicate_emails
from cartferry.cleanup.accounts import ACCOUNT_MERGES, merge_accounts_by_email
from cartferry.cleanup.rehearsal import rehearsal_subset
from cartferry.cleanup.renumbering import ORDER_ID_MAP, renumber_orders
from cartferry.migration.full import migrate_all
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    USERS,
    OverlayReader,
    read_shop,
)
from cartferry.sources.warehouse import Warehouse
from tests.helpers import collect_multiset, collect_sorted_rows, read_stored_rows
from tests.shops import make_edge_case_tables, table


def test_account_merge_remaps_foreign_keys_and_deduplicates_emails(
    spark, make_shop, target
):
    # Synthetic email addresses.
    emails = ["a@shop.example", "A@shop.example", "a@shop.example ", "", " ", None]
    child_rows = table("id user_id", (1, 1), (2, 2), (3, 4), (4, 99), (5, None))
    shop = make_shop(
        legacy_users=table("id email", *enumerate(emails)),
        **dict.fromkeys((ORDERS, COUPONS, COMMENTS), child_rows),
    )
    merge_accounts_by_email(spark, shop, target)
    assert read_stored_rows(spark, target, ACCOUNT_MERGES, "old_id", "new_id") == [
        (2, 1)
    ]
    assert dict(read_stored_rows(spark, target, USERS, "id", "email")) == {
        0: emails[0],
        1: emails[1],
        3: None,
        4: None,
        5: None,
    }
    for table_name in (ORDERS, COUPONS, COMMENTS):
        assert read_stored_rows(spark, target, table_name, "id", "user_id") == [
            (1, 1),
            (2, 1),
            (3, 4),
            (4, 99),
            (5, None),
        ]
    assert duplicate_emails(
        spark, OverlayReader(Warehouse(spark, target), shop)
    ).isEmpty()


def test_order_renumbering_remaps_foreign_keys(spark_at_scale, make_shop, target):
    orders = table(
        "id items_total_price created_at",
        (1, "1", "2024-02-01"),
        (2, None, None),
        (3, "1", None),
    )
    child_rows = table("id order_id", (1, 1), (2, 2), (3, 3), (4, 51), (5, None))
    shop = make_shop(
        legacy_orders=orders,
        prior_shop_order=table("id", (50,)),
        **dict.fromkeys((ORDER_ITEMS, NOTIFIES, COUPONS), child_rows),
    )
    renumber_orders(spark_at_scale, shop, target)
    assert read_stored_rows(spark_at_scale, target, ORDER_ID_MAP) == [(1, 52), (3, 51)]
    renumbered_tables = read_shop(
        spark_at_scale, OverlayReader(Warehouse(spark_at_scale, target), shop)
    )
    assert collect_sorted_rows(renumbered_tables[ORDERS], "id") == [(51,), (52,)]
    for table_name in (ORDER_ITEMS, NOTIFIES, COUPONS):
        assert collect_sorted_rows(renumbered_tables[table_name], "id", "order_id") == [
            (1, 52),
            (2, None),
            (3, 51),
            (4, None),
            (5, None),
        ]


def test_rehearsal_subset_preserves_rows_and_references_and_can_be_migrated(
    spark, make_shop, target
):
    shop = make_shop(**make_edge_case_tables(seed=2))
    rehearsal_subset(spark, shop, target)
    subset = Warehouse(spark, target)
    for table_name, source_df in read_shop(spark, shop).items():
        assert subset.read(table_name).schema == source_df.schema
        assert collect_multiset(subset.read(table_name)) <= collect_multiset(source_df)
    assert collect_multiset(orphan_references(spark, subset)) < collect_multiset(
        orphan_references(spark, shop)
    )
    row_counts = dict(
        collect_sorted_rows(migrate_all(spark, subset), "target_table", "row_count")
    )
    assert row_counts["shop_comment"] == subset.read(COMMENTS).count() > 0
