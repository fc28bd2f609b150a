"""Merge the order change log into the migrated order table.

For each order, the change with the highest ``change_id`` takes precedence, regardless of out-of-order or duplicate
delivery. A ``delete`` removes the order; any other change is a full-row upsert.

Upserted rows are validated like loaded rows, and ``shop_order_violations`` is kept up to date. If the table was
loaded with quarantine, a row that violates a constraint is quarantined instead, and a later change can release it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import ColumnOrName
from cartferry.functions.numbers import money_total
from cartferry.functions.times import local_time, month_text
from cartferry.migration.loading import stage_report
from cartferry.migration.quarantine import merge_checked
from cartferry.operators.frames import union_all
from cartferry.operators.layout import (
    BIGINT,
    TEXT,
    AddColumn,
    column,
    conform_to_schema,
    evolve_schema,
    layout,
    map_columns,
)
from cartferry.operators.skew import prefilter_by_keys
from cartferry.plans.candidates import Candidates
from cartferry.plans.mappings import map_orders
from cartferry.plans.targets import SHOP_ORDER
from cartferry.runtime import map_concurrently, materialize
from cartferry.sources.legacy import ORDER_CHANGES, ORDERS, Source, read_table
from cartferry.sources.rewriting import append_clustered, merge_rows
from cartferry.sources.warehouse import Commit, Warehouse

# The last change applied to each order. Deleted orders remain as tombstones, so a late change cannot restore them.
APPLIED_CHANGES = "applied_order_changes"
APPLIED_CHANGES_SCHEMA = layout(order_id=BIGINT, applied_change_id=BIGINT)

ORDER_MONTH = "order_month"

_ADD_LAST_CHANGE_ID = AddColumn(column("last_change_id", BIGINT, working=True))
_ADD_ORDER_MONTH = AddColumn(column(ORDER_MONTH, TEXT, working=True))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Map-side aggregation allows any number of changes per order."""
    payload = F.struct(*(name for name in changes.columns if name != "id"))
    return (
        changes.groupBy("id")
        .agg(F.max_by(payload, "change_id").alias("latest"))
        .select("id", "latest.*")
    )


def filter_upserts(changes: DataFrame) -> DataFrame:
    """Return all changes except deletes."""
    return changes.filter(F.col("op") != "delete")


def prepare_for_changes(
    source: Source,
    target: Warehouse,
    *,
    note_last_change: bool = True,
    by_month: bool = False,
) -> None:
    """Prepare ``shop_order`` for :func:`apply_changes`, loading the snapshot only if it has not been migrated.

    ``note_last_change`` adds the working column ``last_change_id``, and ``by_month`` partitions the table by
    month. Both persist until the next full load.
    """
    name = SHOP_ORDER.name
    progress = target.progress(SHOP_ORDER.name)
    schema_changes = [_ADD_LAST_CHANGE_ID] * note_last_change + [
        _ADD_ORDER_MONTH
    ] * by_month
    with target.commit() as commit:
        if not progress.get("migrated"):
            candidates = Candidates(target.spark, source, [SHOP_ORDER], target)
            stage_report(commit, candidates, SHOP_ORDER)
            schema, orders = candidates.layouts[SHOP_ORDER], _to_shop_orders(
                candidates.shop[ORDERS]
            )
        elif by_month and target.table(name).partition_by != ORDER_MONTH:
            schema, orders = target.table(name).schema, target.read(name).withColumn(
                ORDER_MONTH, _month_partition("create_time")
            )
        else:
            schema, orders = target.table(name).schema, None
        schema = evolve_schema(schema, schema_changes)
        if orders is None:
            commit.widen(name, schema)
        else:
            commit.create_empty(name, schema, ORDER_MONTH if by_month else None)
            append_clustered(commit, name, conform_to_schema(orders, schema), "id")
        if not progress.get("follows_changes"):
            commit.create_empty(APPLIED_CHANGES, APPLIED_CHANGES_SCHEMA)
        commit.record(name, **{**progress, "migrated": True, "follows_changes": True})


def get_current_changes(target: Warehouse, changes: DataFrame) -> DataFrame:
    """Return each order's latest change in any subset of the log, with an ``is_applied`` flag.

    Changes superseded by an already applied change are excluded.
    """
    applied = prefilter_by_keys(
        target.read(APPLIED_CHANGES), map_columns(changes, order_id="id")
    )
    joined = get_latest_changes(changes).join(
        applied, F.col("order_id") == F.col("id"), "left"
    )
    applied_id = F.col("applied_change_id")
    change_id = F.col("change_id")
    return joined.filter(applied_id.isNull() | (applied_id <= change_id)).withColumn(
        "is_applied", applied_id.eqNullSafe(change_id)
    )


def apply_changes(commit: Commit, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes from any subset of the log to ``shop_order``. Returns the newly applied changes."""
    new_changes = materialize(
        get_current_changes(commit.target, changes).filter(~F.col("is_applied"))
    )
    applied = map_columns(new_changes, order_id="id", applied_change_id="change_id")
    orders = _to_shop_orders(filter_upserts(new_changes), last_change_id="change_id")
    merges = (
        lambda: merge_rows(
            commit, APPLIED_CHANGES, applied.select("order_id"), applied
        ),
        lambda: merge_checked(commit, SHOP_ORDER, new_changes.select("id"), orders),
    )
    map_concurrently(commit.target.spark, lambda merge: merge(), merges)
    return new_changes


def merge_order_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Bring ``shop_order`` up to date before the cut-over by merging the change log into it.

    An update can add or remove an order by setting or clearing its item total. Only files containing a changed
    order are rewritten, the previous table version stays readable until the merge completes, and the merge is
    idempotent. Returns each order's main columns and the id of its last applied change.
    """
    changes = read_table(spark, source, ORDER_CHANGES)
    warehouse = Warehouse(spark, target)
    prepare_for_changes(source, warehouse)
    with warehouse.commit() as commit:
        apply_changes(commit, changes)
    return warehouse.read(SHOP_ORDER.name).select(
        "id",
        "order_no",
        "user_id",
        "status",
        "address",
        "real_amount",
        "order_amount",
        "note",
        "pay_time",
        "updated_at",
        "last_change_id",
    )


def refresh_changed_order_months(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Partition ``shop_order`` by local month and apply the change log, rewriting files only in affected partitions.

    A partition is affected if it contains a newly changed order before or after the merge. Orders with a null
    creation time go to partition ``unknown``. Returns each month's row counts before and after, its final amount
    and whether it was rewritten.
    """
    changes = read_table(spark, source, ORDER_CHANGES)
    warehouse = Warehouse(spark, target)
    name = SHOP_ORDER.name
    prepare_for_changes(source, warehouse, by_month=True)
    orders_before = warehouse.read(name)
    with warehouse.commit() as commit:
        changed_ids = map_columns(
            apply_changes(commit, changes), id="id", is_changed=F.lit(True)
        )
    versions = [
        orders_before.select("id", ORDER_MONTH, F.lit(True).alias("was_there")),
        warehouse.read(name).select(
            "id", ORDER_MONTH, F.lit(True).alias("is_there"), "order_amount"
        ),
    ]
    return (
        union_all(versions)
        .join(changed_ids, "id", "left")
        .groupBy(ORDER_MONTH)
        .agg(
            F.count("was_there").alias("rows_before"),
            F.count("is_there").alias("rows_after"),
            money_total("order_amount").alias("amount_after"),
            (F.count("is_changed") > 0).alias("rewritten"),
        )
    )


def _to_shop_orders(orders: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    return map_orders(
        orders, order_month=_month_partition(local_time("created_at")), **extra_columns
    )


def _month_partition(time: ColumnOrName) -> Column:
    return F.coalesce(month_text(time), F.lit("unknown"))
