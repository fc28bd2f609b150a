"""Receipt cleanup beyond the base migration: deduplicate by payment and backfill the payer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label
from cartferry.functions.text import match_key
from cartferry.functions.times import stored_local_time
from cartferry.migration.loading import get_loaded_rows, stage_report
from cartferry.operators.layout import conform_to_schema, map_columns
from cartferry.operators.skew import skew_join
from cartferry.plans.candidates import Candidates
from cartferry.plans.payments import PAYMENT_KEY, select_keyed_receipts
from cartferry.plans.targets import SHOP_COLLECTION_DOC, SHOP_USER, TargetTable
from cartferry.runtime import materialize
from cartferry.sources.legacy import NOTIFIES, ORDERS, Source, read_table
from cartferry.sources.warehouse import Warehouse


def one_receipt_per_trade(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the notifications for each payment, keeping the one with the lowest id.

    ``copies`` counts the notifications, and ``conflicting`` flags those that differ in order or amount. All
    aggregates are fixed-width, so each task can use hash aggregation on its duplicates.
    """
    payments = (
        select_keyed_receipts(read_table(spark, source, NOTIFIES))
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.min("id").alias("id"),
            F.min_by("order_id", "id").alias("order_id"),
            F.min_by("total_fee", "id").alias("amount"),
            stored_local_time(F.min_by("notify_time", "id")).alias("time"),
            F.count("*").alias("copies"),
            stored_local_time(F.max("notify_time")).alias("last_time"),
            (
                _has_multiple_values("order_id") | _has_multiple_values("total_fee")
            ).alias("conflicting"),
        )
    )
    return payments.select(
        "id",
        "trade_no",
        "order_id",
        "amount",
        "time",
        "copies",
        "last_time",
        "conflicting",
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has more than one distinct value, treating null as a value."""
    is_partly_null = F.count(column).between(1, F.count("*") - 1)
    return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))


def backfill_receipt_payers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Backfill each receipt's ``user_id``, which the migration leaves empty, with the buyer of its order.

    Returns every stored receipt with its payer or the first failure reason in ``obstacle``: ``no_order_id``,
    ``order_missing``, ``other_order_number`` (the provider reports a different number, so the match is unreliable),
    ``no_buyer``, ``buyer_not_migrated`` or ``buyer_out_of_range`` (the id does not fit the column). Receipts and
    accounts are read from ``target`` if loaded there, so a quarantined account is never assigned as a payer;
    otherwise they are mapped from the source.
    """
    warehouse = Warehouse(spark, target)
    table = SHOP_COLLECTION_DOC

    def get_rows(target_table: TargetTable) -> DataFrame:
        return get_loaded_rows(
            spark,
            source,
            warehouse.location if _is_loaded(warehouse, target_table) else None,
            target_table,
        )

    schema = table.layout_in(warehouse)
    receipts = (
        warehouse.read(table.name) if _is_loaded(warehouse, table) else get_rows(table)
    )
    orders = read_table(spark, source, ORDERS)
    id_range = schema["user_id"].metadata["value_range"]
    payers = materialize(
        _resolve_payers(receipts, orders, get_rows(SHOP_USER), id_range)
    )
    backfilled = receipts.drop("user_id").join(
        map_columns(payers, id="receipt_id", user_id="user_id"), "id", "left"
    )
    with warehouse.commit() as commit:
        if not _is_loaded(warehouse, table):
            commit.create_empty(table.name, schema)
            commit.record(table.name, migrated=True)
            stage_report(commit, Candidates(spark, source, [table], warehouse), table)
        commit.rewrite(table.name, conform_to_schema(backfilled, schema))
    return payers


def _is_loaded(target: Warehouse, table: TargetTable) -> bool:
    """Check whether the table was populated by a batch or streaming load, not just the new shop's own test data."""
    return bool(target.progress(table.name).keys() & {"migrated", "checkpoint"})


def _resolve_payers(
    receipts: DataFrame, orders: DataFrame, accounts: DataFrame, id_range: Sequence[int]
) -> DataFrame:
    buyers = map_columns(
        orders, order_id="id", order_no="salt", user_id="user_id", has_order=F.lit(True)
    )
    with_orders = skew_join(
        receipts.select("id", "order_id", "ali_out_trade_no"), buyers, "order_id"
    )
    with_accounts = skew_join(
        with_orders,
        map_columns(accounts, user_id="id", has_account=F.lit(True)),
        "user_id",
        costly_rows=True,
    )
    failure_reason = first_matching_label(
        {
            "no_order_id": F.isnull("order_id"),
            "order_missing": F.isnull("has_order"),
            "other_order_number": match_key("ali_out_trade_no")
            != match_key("order_no"),
            "no_buyer": F.isnull("user_id"),
            "buyer_not_migrated": F.isnull("has_account"),
            "buyer_out_of_range": ~F.col("user_id").between(*id_range),
        }
    )
    payer_id = F.when(failure_reason.isNull(), F.col("user_id"))
    return map_columns(
        with_accounts,
        receipt_id="id",
        order_id="order_id",
        user_id=payer_id,
        obstacle=failure_reason,
    )
