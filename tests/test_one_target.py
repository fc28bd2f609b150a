"""Tests for jobs run in sequence on a shared target: load, incremental merge, repair, audit and rollback."""

from __future__ import annotations

from pathlib import Path
from zlib import crc32

import pytest

from cartferry.areas.bounds import audit_childless_areas
from cartferry.audits.completeness import (
    money_control_totals,
    order_goods_range_checksums,
)
from cartferry.audits.sign_off import audit_stored_target
from cartferry.changes.merging import merge_order_changes, refresh_changed_order_months
from cartferry.cleanup.receipts import backfill_receipt_payers
from cartferry.cli import main
from cartferry.migration import rollback
from cartferry.migration.full import load_report, migrate_all
from cartferry.migration.guarded import migrate_all_strict
from cartferry.migration.in_place import update_members_by_keys
from cartferry.migration.loading import PRIOR_TABLES, QUARANTINE, create_missing_tables
from cartferry.migration.ranges import key_range_load_restart
from cartferry.sources import legacy
from cartferry.sources.legacy import read_table
from cartferry.sources.warehouse import Commit, Warehouse
from tests.helpers import collect_multiset, collect_sorted_rows, read_stored_rows
from tests.shops import (
    make_account,
    make_valid_tables,
    make_order_change,
    table,
    write_rows,
)

ORDERS = table(
    "id items_total_price order_type created_at",
    (1, "1", "normal", "2024-01-05"),
    (2, "1", "normal", "2024-02-05"),
    (3, "1", None, "2024-02-06"),
    (4, "1", None, "2024-03-05"),
    (5, "1", "normal", "2024-04-05"),
)


def snapshot_tables(warehouse: Warehouse, *table_names: str) -> dict:
    return {
        name: (warehouse.read(name).dtypes, collect_multiset(warehouse.read(name)))
        for name in table_names
    }


def test_merge_after_strict_load_quarantines_invalid_rows(spark, make_shop, target):
    source_dir = make_shop(
        **make_valid_tables(), legacy_order_changes=[make_order_change(1, 2, "insert")]
    )
    migrate_all_strict(spark, source_dir, target)
    assert collect_sorted_rows(
        merge_order_changes(spark, source_dir, target), "id"
    ) == [(1,)]
    assert read_stored_rows(spark, target, QUARANTINE, "source_id", "reason") == [
        (2, "required")
    ]


def test_target_audits_detect_missing_rows(spark, make_shop, target):
    order_items = table(
        "id unit_price quantity swap_colors_content",
        (10, "1.50", 2, ""),
        (1011, "4", 1, "red"),
    )
    source_dir = make_shop(**make_valid_tables() | {legacy.ORDER_ITEMS: order_items})
    audits = (
        audit_childless_areas,
        load_report,
        money_control_totals,
        order_goods_range_checksums,
    )
    expected = [collect_sorted_rows(audit(spark, source_dir)) for audit in audits]
    migrate_all(spark, source_dir, target)
    assert [
        collect_sorted_rows(audit(spark, source_dir, target)) for audit in audits
    ] == expected
    assert set(
        collect_sorted_rows(audit_stored_target(spark, source_dir, target), "agrees")
    ) == {(True,)}

    warehouse = Warehouse(spark, target)
    warehouse.replace(
        "shop_order_goods", warehouse.read("shop_order_goods").filter("id = 10")
    )
    warehouse.replace("shop_areas", warehouse.read("shop_areas").filter("area_id = 2"))
    manifests = warehouse.root.names("_manifests/*")
    assert all(
        collect_sorted_rows(audit(spark, source_dir, target)) != rows
        for audit, rows in zip(audits, expected)
    )
    assert collect_sorted_rows(
        audit_stored_target(spark, source_dir, target)
        .filter("not agrees")
        .drop("agrees")
    ) == [
        ("cents", "line_value", 700, 300),
        ("checksum", "1000", crc32(b"1011|<null>|<null>|4.00|1|<null>|red"), 0),
        ("childless", "2", 1, 0),
        ("rows", "shop_areas", 2, 1),
        ("rows", "shop_order_goods", 2, 1),
    ]
    assert warehouse.root.names("_manifests/*") == manifests


def test_audit_reports_zero_stored_values_when_target_tables_are_missing(
    spark, make_shop, target
):
    assert set(
        collect_sorted_rows(
            audit_stored_target(spark, make_shop(**make_valid_tables()), target),
            "stored_value",
        )
    ) == {(0,)}


def test_cli_supports_custom_source_table_names(spark, tmp_path, target):
    write_rows(tmp_path / "users.parquet", legacy.USERS, [make_account(7)])
    main(
        [
            "migrate_users",
            "--source",
            str(tmp_path),
            "--table-name",
            "legacy_users=users",
            "--target",
            target,
        ]
    )
    assert read_stored_rows(spark, target, "shop_user", "id") == [(7,)]


def test_rollback_restores_dropped_columns_and_preserves_original_backup(
    spark, make_shop, target
):
    source_dir = make_shop(
        **make_valid_tables(),
        prior_shop_comment=table("id disable contents", (5, 1, ""), (6, None, None)),
    )
    report = collect_sorted_rows(
        rollback.roll_back_migration(spark, source_dir, target)
    )
    old_columns = "id,user_id,goods_id,order_no,contents,point,disable,status,is_like,time,comment_time"
    assert len(report) == 30
    assert [row[1:] for row in report if row[0] == "shop_comment"] == [
        ("before", 2, 11, old_columns, 4),
        ("migrated", 1, 1, old_columns.replace("disable,", ""), 4),
        ("restored", 2, 11, old_columns, 4),
    ]

    migrate_all(spark, source_dir, target)
    backup = Warehouse(spark, str(Path(target, "_backup")))
    rollback.back_up(Warehouse(spark, target), backup)
    rollback.restore(backup, Warehouse(spark, target))
    for target_table, prior_table in PRIOR_TABLES.items():
        assert (
            Warehouse(spark, target).table(target_table.name).schema
            == target_table.installed
        )
        assert read_stored_rows(
            spark, target, target_table.name
        ) == collect_sorted_rows(read_table(spark, source_dir, prior_table))


def test_failed_backup_and_restore_are_not_committed(
    spark, make_shop, target, monkeypatch
):
    warehouse = Warehouse(spark, target)
    backup = Warehouse(spark)
    original_write = Commit._write
    create_missing_tables(make_shop(**make_valid_tables()), warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Commit,
            "_write",
            lambda *args: 1 / 0 if args[1] == "shop_order" else original_write(*args),
        )
        rollback.back_up(warehouse, backup)
    assert Warehouse(spark, backup.location).table_names() == []

    rollback.back_up(warehouse, backup)
    monkeypatch.setattr(
        Commit, "_write", lambda *args: original_write(*args[:-1], args[-1].limit(1))
    )
    with pytest.raises(RuntimeError, match="nothing restored"):
        rollback.restore(backup, warehouse)
    assert len(read_stored_rows(spark, target, "shop_order")) == 2
