"""Registry of the jobs that can be run by name, and access to their reference SQL.

A job takes a Spark session and a source and returns a DataFrame. Jobs that write tables also take a
``target`` location; if it is omitted, the tables are written to temporary storage.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from cartferry.areas import bounds, parents, places
from cartferry.audits import (
    completeness,
    coupons,
    links,
    orders,
    profiles,
    repeats,
    rules,
    sales,
    sign_off,
)
from cartferry.changes import cut_over, headers, history, merging
from cartferry.cleanup import accounts, receipts, rehearsal, renumbering
from cartferry.estimates import models, sketches
from cartferry.migration import (
    evolution,
    full,
    guarded,
    in_place,
    preview,
    quarantine,
    ranges,
    rollback,
    tables,
    text_files,
)
from cartferry.streaming import emails, loads, order_changes, payments

Job = Callable[..., DataFrame]

JOBS_BY_TOPIC: dict[str, list[Job]] = {
    "Loading the new shop": [
        full.migrate_all,
        full.migrate_all_restart,
        full.load_report,
        guarded.migrate_all_strict,
        guarded.coerce_users_to_target,
        quarantine.migrate_all_quarantine,
        tables.migrate_areas,
        tables.migrate_users,
        tables.migrate_members,
        tables.migrate_orders,
        tables.migrate_order_goods,
        tables.migrate_coupon_headers,
        tables.migrate_coupon_numbers,
        tables.clear_refunds,
        tables.migrate_receipts,
        tables.migrate_comments,
        evolution.evolve_order_schema,
        evolution.evolve_all_target_schemas,
        in_place.append_orders_with_defaults,
        in_place.update_members_by_keys,
        ranges.key_range_batches,
        ranges.key_range_load_restart,
        text_files.read_comment_dump,
        text_files.export_comment_load_files,
        preview.preview_refresh,
        sign_off.audit_stored_target,
        rollback.roll_back_migration,
    ],
    "The area tree": [
        bounds.audit_childless_areas,
        bounds.area_depth_and_size,
        bounds.area_enclosing_pairs,
        bounds.area_bound_faults,
        bounds.area_parent_mismatches,
        parents.area_root_paths,
        parents.rebuild_area_bounds,
        places.resolve_order_areas,
        places.backfill_member_areas,
        places.area_order_rollup,
    ],
    "Audits": [
        rules.duplicate_emails,
        rules.required_value_violations,
        rules.domain_violations,
        profiles.profile_source_columns,
        profiles.code_value_audit,
        profiles.text_matching_impact,
        profiles.id_width_audit,
        completeness.rows_left_behind,
        completeness.money_control_totals,
        completeness.order_goods_range_checksums,
        links.orphan_references,
        links.comment_link_audit,
        orders.reconcile_order_lines,
        orders.reconcile_payments,
        orders.order_timeline_audit,
        orders.reconcile_order_totals,
        coupons.coupon_header_conflicts,
        coupons.coupon_redemption_audit,
        sales.time_shift_daily_totals,
        sales.goods_totals_after_load,
        repeats.repeated_source_rows,
        repeats.repeated_numbers,
    ],
    "Cleaning up before the move": [
        accounts.merge_accounts_by_email,
        accounts.linked_account_groups,
        renumbering.renumber_orders,
        receipts.one_receipt_per_trade,
        receipts.backfill_receipt_payers,
        rehearsal.rehearsal_subset,
    ],
    "Catching up with changes": [
        cut_over.cut_over_shop,
        merging.merge_order_changes,
        merging.refresh_changed_order_months,
        history.order_drift_since_snapshot,
        history.order_status_history,
        headers.extend_coupon_headers,
    ],
    "Streams": [
        loads.stream_receipts,
        loads.stream_comments,
        loads.stream_coupon_headers,
        order_changes.stream_order_changes,
        emails.stream_email_conflicts,
        payments.stream_hourly_receipts,
        payments.stream_payment_matches,
    ],
    "Estimates": [
        sketches.approx_key_cardinality,
        sketches.approx_hot_keys,
        sketches.approx_balanced_key_ranges,
        sketches.approx_amount_quantiles,
        sketches.approx_orphan_screen,
        models.learn_coupon_use,
        models.learn_comment_visibility,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}


def get_reference_sql(job: Job) -> str | None:
    """Return the unoptimized DuckDB query that defines a job's result, or None if it has no SQL equivalent."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
