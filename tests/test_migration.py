"""Tests for migration output, idempotency, validation failures and recovery from interrupted loads."""

from __future__ import annotations

import zlib
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cartferry.audits.completeness import order_goods_range_checksums
from cartferry.audits.profiles import id_width_audit
from cartferry.migration import full, tables
from cartferry.migration.evolution import (
    evolve_all_target_schemas,
    evolve_order_schema,
    evolve_tables,
)
from cartferry.migration.guarded import (
    COERCION_WARNINGS,
    coerce_users_to_target,
    migrate_all_strict,
)
from cartferry.migration.in_place import (
    COMBINED_ORDERS,
    append_orders_with_defaults,
    update_members_by_keys,
)
from cartferry.migration.loading import read_stored_violations
from cartferry.migration.preview import preview_refresh
from cartferry.migration.ranges import RangeLoader, key_range_load_restart
from cartferry.migration.text_files import (
    COMMENT_LOAD_FILES,
    REJECTED_LINES,
    export_comment_load_files,
    read_comment_dump,
)
from cartferry.operators.layout import conform_to_schema
from cartferry.plans.mappings import map_order_goods
from cartferry.plans.targets import (
    SHOP_COUPON,
    SHOP_COUPON_NUMBER,
    SHOP_ORDER,
    SHOP_ORDER_GOODS,
    SHOP_USER,
    TARGET_TABLES,
)
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    ORDER_ITEMS,
    ORDERS,
    SCHEMAS,
    USERS,
    read_table,
)
from cartferry.sources.text_lines import format_lines, parse_lines
from cartferry.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows, read_stored_rows
from tests.shops import make_account, make_valid_tables, table

CLEAN_TOTALS = [
    ("shop_areas", 2, 3),
    ("shop_collection_doc", 1, 1),
    ("shop_comment", 1, 1),
    ("shop_coupon", 2, 3),
    ("shop_coupon_number", 2, 3),
    ("shop_member", 4, 10),
    ("shop_order", 1, 1),
    ("shop_order_goods", 2, 21),
    ("shop_refundment_doc", 0, 0),
    ("shop_user", 4, 10),
]


def test_full_migration_overwrites_trial_rows_idempotently_and_matches_preview(
    spark, make_shop, target
):
    source_tables = make_valid_tables()
    source_dir = make_shop(**source_tables)
    preview_counts = {
        name: counts
        for name, *counts in collect_sorted_rows(
            preview_refresh(spark, source_dir, target)
        )
    }
    assert preview_counts["shop_user"] == [4, 0, 0, 0]
    assert preview_counts["shop_order"] == [0, 1, 1, 0]
    assert preview_counts["shop_refundment_doc"] == [0, 3, 0, 0]

    for _ in range(2):
        assert (
            collect_sorted_rows(full.migrate_all(spark, source_dir, target))
            == CLEAN_TOTALS
        )
    warehouse = Warehouse(spark, target)
    assert [warehouse.read(table.name).schema for table in TARGET_TABLES] == [
        t.layout for t in TARGET_TABLES
    ]
    assert collect_sorted_rows(
        warehouse.read("shop_order"), "order_no", "pay_status", "country"
    ) == [("A", None, None)]
    assert read_stored_violations(warehouse).isEmpty()

    source_tables[USERS][0]["qq"] = "new"
    assert collect_sorted_rows(
        preview_refresh(spark, make_shop(**source_tables), target)
    ) == [
        (name, 0, 0, 1, 3) if name == "shop_member" else (name, 0, 0, 0, count)
        for name, count, _ in CLEAN_TOTALS
    ]


def test_resume_after_failure_skips_completed_tables(
    spark, make_shop, target, monkeypatch
):
    source_dir = make_shop(**make_valid_tables())
    original_stage_report = full.stage_report

    def fail_after_writing_issued_coupons(commit, candidates, table):
        if table is SHOP_COUPON_NUMBER:
            raise OSError("disk full")
        original_stage_report(commit, candidates, table)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(full, "stage_report", fail_after_writing_issued_coupons)
        full.migrate_all(spark, source_dir, target)
    interrupted = Warehouse(spark, target)
    assert interrupted.read(SHOP_COUPON_NUMBER.name).isEmpty()

    assert (
        collect_sorted_rows(full.migrate_all(spark, source_dir, target, resume=True))
        == CLEAN_TOTALS
    )
    resumed = Warehouse(spark, target)
    rewritten_tables = [
        table
        for table in TARGET_TABLES
        if resumed.paths(table.name) != interrupted.paths(table.name)
    ]
    assert rewritten_tables == [SHOP_COUPON_NUMBER]


def test_resume_reloads_issued_coupons_when_headers_are_overwritten(
    spark, make_shop, target
):
    source_tables = make_valid_tables()
    coupon_tables = [SHOP_COUPON, SHOP_COUPON_NUMBER]
    full.Migration(make_shop(**source_tables), Warehouse(spark, target)).run(
        coupon_tables
    )
    source_tables[COUPONS].append({"id": 4, "coupon_string": "0 comes first"})
    source_dir = make_shop(**source_tables)
    tables.migrate_coupon_headers(spark, source_dir, target)
    full.Migration(source_dir, Warehouse(spark, target), resume=True).run(coupon_tables)
    assert read_stored_rows(spark, target, "shop_coupon_number", "id", "cid") == [
        (1, 3),
        (2, 2),
    ]


def test_strict_migration_publishes_only_when_source_is_valid(spark, make_shop, target):
    invalid_tables = make_valid_tables()
    invalid_tables[USERS].append(make_account(5, email="USER1@shop.example "))
    failure_report_df = migrate_all_strict(spark, make_shop(**invalid_tables), target)
    assert ("shop_user", 5, 2, False, 0) in collect_sorted_rows(failure_report_df)
    assert Warehouse(spark, target).read("shop_order").schema == SHOP_ORDER.installed
    assert read_stored_rows(spark, target, "shop_order", "id", "order_no") == [
        (1, "trial"),
        (900, "trial"),
    ]
    assert read_stored_rows(
        spark, target, "shop_user_violations", "source_id", "rule"
    ) == [(1, "unique"), (5, "unique")]

    success_report_df = migrate_all_strict(
        spark, make_shop(**make_valid_tables()), target
    )
    assert collect_sorted_rows(success_report_df) == [
        (name, count, 0, True, count) for name, count, _ in CLEAN_TOTALS
    ]


def test_rows_with_constraint_violations_are_loaded_and_reported(
    spark, make_shop, target
):
    users = [
        make_account(0),
        make_account(1, user_type="Staff ", created_at="2013-12-31 16:00:00"),
        make_account(
            2, user_type="partner", blocked_at="2014-01-01", gender=300, qq="9" * 256
        ),
        make_account(
            3, user_type=" staff", gender=None, created_at="9999-12-31 16:00:00"
        ),
    ]
    members_df = tables.migrate_members(spark, make_shop(legacy_users=users), target)
    assert collect_sorted_rows(
        members_df, "user_id", "group_id", "sex", "status", "time"
    ) == [
        (1, 5, 1, 1, datetime(2014, 1, 1)),
        (2, 6, None, 3, None),
        (3, 4, None, 1, None),
    ]
    assert read_stored_rows(
        spark,
        target,
        "shop_member_violations",
        "source_id",
        "column_name",
        "rule",
        "found",
    ) == [
        (2, "qq", "length", 256),
        (2, "sex", "range", 300),
        (3, "sex", "required", None),
        (3, "time", "time", None),
    ]


def test_coupon_headers_use_lowest_id_row_and_are_numbered_by_latest_start_time(
    spark, make_shop, target
):
    coupons = table(
        "id coupon_string coupon_name discount_fee user_id is_used order_id coupon_start",
        (1, "A", None, "5.00", None, 0, None, "2014-03-01"),
        (2, "a ", "second", "7.00", 11, None, None, "2014-01-01"),
        (3, "it's", "quoted", "9.00", 12, 0, 2**40, "2014-02-01"),
        (4, "B", "b", "2.00", None, 0, None, "2014-02-01"),
        (5, "Z", "z", "1.00", None, 0, None, None),
        (6, None, "none", "3.00", 13, 1, None, None),
    )
    issued_df = tables.migrate_coupon_numbers(
        spark, make_shop(legacy_coupons=coupons), target
    )
    assert collect_sorted_rows(
        issued_df, "id", "cid", "money", "isUse", "order_id"
    ) == [(2, 4, 7, 1, 0), (3, 3, 9, 0, 2**40)]
    assert read_stored_rows(
        spark, target, "shop_coupon", "id", "old_string", "name", "money", "startTime"
    ) == [
        (1, "Z", "z", 1, None),
        (2, "B", "b", 2, datetime(2014, 2, 1, 8)),
        (3, "it's", "quoted", 9, datetime(2014, 2, 1, 8)),
        (4, "A", None, 5, datetime(2014, 3, 1, 8)),
    ]


def test_comment_load_reports_out_of_range_timestamp_from_unmigrated_order(
    spark, make_shop, target
):
    source_tables = make_valid_tables() | {
        ORDERS: table("id salt created_at", (1, "A", "9999-12-31 23:00:00"))
    }
    assert collect_sorted_rows(
        tables.migrate_comments(spark, make_shop(**source_tables), target),
        "order_no",
        "time",
    ) == [("A", None)]
    assert read_stored_rows(
        spark, target, "shop_comment_violations", "column_name", "rule"
    ) == [("time", "time")]


def test_evolve_order_schema_persists_constraints_and_is_idempotent(
    spark, make_shop, target
):
    source_dir = make_shop(**make_valid_tables())
    evolved_df = evolve_order_schema(spark, source_dir, target)
    assert collect_sorted_rows(evolved_df, "id", "order_type", "status") == [
        (1, "1", None),
        (900, None, None),
    ]
    assert (
        spark.read.parquet(*Warehouse(spark, target).paths("shop_order")).schema
        == SHOP_ORDER.layout
    )
    assert read_stored_rows(
        spark, target, "shop_order_violations", "source_id", "rule"
    ) == [(900, "required")]
    assert (
        evolve_order_schema(spark, source_dir, target).inputFiles()
        == evolved_df.inputFiles()
    )


def test_evolve_all_target_schemas_reports_changes_and_is_idempotent(
    spark, make_shop, target
):
    source_dir = make_shop(**make_valid_tables())
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            evolve_all_target_schemas(spark, source_dir, target)
        )
    }
    changes = [change for change, *_ in report.values()]
    assert (changes.count("added"), changes.count("dropped")) == (33, 2)
    assert report["shop_order", "order_type"] == (
        "retyped",
        "tinyint",
        "string(255) required",
        1,
        1,
    )
    assert report["shop_user", "username"] == (
        "rules_changed",
        "string unique",
        "string(255) required",
        0,
        0,
    )
    assert set(
        collect_sorted_rows(
            evolve_all_target_schemas(spark, source_dir, target), "change"
        )
    ) == {("unchanged",)}


def test_schema_evolution_rewrites_only_tables_with_changed_values(spark, target):
    warehouse = Warehouse(spark, target)
    tables_to_evolve = [SHOP_USER, SHOP_COUPON_NUMBER]
    for target_table in tables_to_evolve:
        warehouse.replace(
            target_table.name,
            conform_to_schema(spark.range(7, 8), target_table.installed),
        )
    coupon_paths = warehouse.paths(SHOP_COUPON_NUMBER.name)
    evolve_tables(warehouse, tables_to_evolve)
    assert warehouse.unused_folders() == coupon_paths
    assert warehouse.read(SHOP_USER.name).schema == SHOP_USER.layout
    assert read_stored_rows(spark, target, "shop_user", "id", "password_salt") == [
        (7, None)
    ]
    assert read_stored_rows(spark, target, "shop_coupon_number", "id", "order_id") == [
        (7, 0)
    ]
    assert ("password_salt", "required") in read_stored_rows(
        spark, target, "shop_user_violations", "column_name", "rule"
    )


def test_append_preserves_existing_files_and_quarantines_conflicting_ids(
    spark, make_shop, target
):
    orders = table("id salt items_total_price", (1, "taken", "1"), (2, "free", "1"))
    source_dir = make_shop(**make_valid_tables() | {ORDERS: orders})
    first_run_df = append_orders_with_defaults(spark, source_dir, target)
    assert collect_sorted_rows(
        first_run_df, "id", "order_no", "status", "pay_status", "appended"
    ) == [
        (1, "trial", None, None, False),
        (2, "free", None, 0, True),
        (900, "trial", None, None, False),
    ]
    assert read_stored_rows(
        spark, target, f"{COMBINED_ORDERS}_refused", "order_no"
    ) == [("taken",)]
    second_run_df = append_orders_with_defaults(spark, source_dir, target)
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(first_run_df)
    assert set(first_run_df.inputFiles()) <= set(second_run_df.inputFiles())


def test_keyed_updates_match_member_load_and_are_idempotent(spark, data_dir, target):
    source_dir = str(data_dir / "sf0.001")
    columns = ("user_id", "group_id", "status")
    expected = collect_sorted_rows(tables.migrate_members(spark, source_dir), *columns)
    for _ in range(2):
        assert (
            collect_sorted_rows(
                update_members_by_keys(spark, source_dir, target), *columns
            )
            == expected
        )


def test_coercion_logs_each_changed_value(spark, make_shop, target):
    coerce_users_to_target(
        spark,
        make_shop(
            legacy_users=[make_account(1), make_account(2, username=None, gender=-200)]
        ),
        target,
    )
    assert read_stored_rows(
        spark, target, COERCION_WARNINGS, "id", "column_name", "rule"
    ) == [
        (2, "sex", "range"),
        (2, "username", "required"),
    ]


def test_restart_loads_uncommitted_range_exactly_once(spark, make_shop, target):
    source_dir = make_shop(
        legacy_order_items=table("id", (0,), (1,), (2000,), (2001,), (4999,))
    )
    expected = [(1, 1), (2000, 1), (2001, 2), (4999, 2)]
    assert (
        collect_sorted_rows(
            key_range_load_restart(spark, source_dir, target), "id", "load_run"
        )
        == expected
    )
    [uncommitted_path] = Warehouse(spark, target).unused_folders()
    assert collect_sorted_rows(spark.read.parquet(uncommitted_path), "id") == [(2001,)]
    assert (
        collect_sorted_rows(
            key_range_load_restart(spark, source_dir, target), "id", "load_run"
        )
        == expected
    )


def test_range_loader_commits_equal_sized_batches_for_sparse_ids(
    spark, make_shop, target
):
    source_dir = make_shop(legacy_order_items=[{"id": 3**power} for power in range(30)])
    warehouse = Warehouse(spark, target)
    loader = RangeLoader(
        map_order_goods(read_table(spark, source_dir, ORDER_ITEMS)),
        SHOP_ORDER_GOODS,
        warehouse,
    )
    loader.run(rows_per_commit=10)
    assert [
        spark.read.parquet(path).count()
        for path in warehouse.paths(SHOP_ORDER_GOODS.name)
    ] == [10, 10, 10]
    assert loader.cursor == 3**29


def test_format_and_parse_lines_round_trip(spark, make_shop):
    texts = [
        None,
        "",
        r"\N",
        "tab\tfeed\n",
        "\\n",
        "\\\\\t",
        '"quoted"',
        " 好 👍",
        "long " * 5000,
    ]
    rows = [
        {"id": n, "content": text, "created_at": "2024-03-10 02:30:00"}
        for n, text in enumerate(texts)
    ]
    comments_df = read_table(spark, make_shop(legacy_comments=rows), COMMENTS)
    parsed_df = parse_lines(
        format_lines(comments_df).toDF("raw_line"), SCHEMAS[COMMENTS]
    )
    assert collect_sorted_rows(parsed_df, *comments_df.columns) == collect_sorted_rows(
        comments_df
    )


def test_malformed_lines_are_quarantined_unchanged(spark, make_shop, target):
    # Both lines are intentionally malformed.
    lines = [
        (1, "7\tcut", "field_count"),
        (2, "7\t1\t1\t1\tok\t0\t1\t2023-02-30 10:00:00", "bad_time"),
    ]
    dump = [{"line_no": line_no, "raw_line": line} for line_no, line, _ in lines]
    read_comment_dump(spark, make_shop(legacy_comment_dump=dump), target)
    assert read_stored_rows(spark, target, REJECTED_LINES) == lines


def test_export_overwrites_previous_output(spark, make_shop, target):
    export_comment_load_files(spark, make_shop(**make_valid_tables()), target)
    source_dir = make_shop(
        legacy_comments=table("id content disabled", (5, "a\r\nb", -128))
    )
    expected_line = "\t".join(
        ["5", r"\N", r"\N", r"\N", r"a\r\nb", "129", r"\N", r"\N", r"\N"]
    )
    assert collect_sorted_rows(
        export_comment_load_files(spark, source_dir, target)
    ) == [(5, expected_line)]
    assert [
        file.read_text() for file in Path(target, COMMENT_LOAD_FILES).glob("part-*")
    ] == [expected_line + "\n"]


def test_range_checksums_are_sums_of_standard_crc32(spark, make_shop):
    order_items = table(
        "id order_id product_id unit_price quantity swap_colors swap_colors_content",
        (0, 1, 1, "1", 1, "", ""),
        (1, 2, 3, Decimal("12.5"), -1, "c|1", "深蓝色"),
        (1000, None, None, "0", None, "", None),
        (1001, 2**40, 3, "-0.05", 0, None, ""),
    )
    serialized_rows = [
        "1|2|3|12.50|-1|c|1|深蓝色",
        "1000|<null>|<null>|0.00|<null>||<null>",
        f"1001|{2**40}|3|-0.05|0|<null>|",
    ]
    first_crc, second_crc, third_crc = (
        zlib.crc32(row.encode()) for row in serialized_rows
    )
    checksums_df = order_goods_range_checksums(
        spark, make_shop(legacy_order_items=order_items)
    )
    assert collect_sorted_rows(checksums_df) == [
        (0, 2, first_crc + second_crc),
        (1000, 1, third_crc),
    ]


def test_id_width_audit_counts_ids_outside_int32_and_uint32_ranges(spark, make_shop):
    order_items = table(
        "id order_id",
        (0, 2**50),
        (1, -1),
        (2, 2**31 - 1),
        (3, 2**31),
        (4, 2**32),
        (5, None),
    )
    report = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            id_width_audit(spark, make_shop(legacy_order_items=order_items))
        )
    }
    assert report[ORDER_ITEMS, "order_id"] == (-1, 2**32, 2, 2)
    assert report[ORDER_ITEMS, "id"] == (1, 5, 0, 0)
    assert report[USERS, "id"] == (None, None, 0, 0)
