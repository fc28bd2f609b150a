"""Completeness audits: dropped rows, monetary control totals and checksums."""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label
from cartferry.functions.numbers import id_range_start, money_total
from cartferry.migration.loading import get_loaded_rows
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.plans import targets
from cartferry.plans.scope import FILTERED_TABLES, is_migrated, migration_conditions
from cartferry.plans.targets import TargetTable
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import Source, read_shop, read_table


class Measure(NamedTuple):
    """A monetary amount, defined as a product of columns in the source schema and in the target schema."""

    name: str
    in_source: list[str]
    in_target: list[str]


MEASURES = {
    targets.SHOP_ORDER: [
        Measure("item_total", ["items_total_price"], ["real_amount"]),
        Measure("freight", ["shipping_fee"], ["real_freight"]),
        Measure("order_total", ["total_price"], ["order_amount"]),
    ],
    targets.SHOP_ORDER_GOODS: [
        Measure("line_value", ["unit_price", "quantity"], ["real_price", "goods_nums"])
    ],
    targets.SHOP_COLLECTION_DOC: [Measure("receipts", ["total_fee"], ["amount"])],
    targets.SHOP_COUPON_NUMBER: [Measure("coupon_value", ["discount_fee"], ["money"])],
}

FINGERPRINTED_COLUMNS = (
    "id",
    "order_id",
    "goods_id",
    "goods_price",
    "goods_nums",
    "color",
    "color_content",
)


def rows_left_behind(spark: SparkSession, source: Source) -> DataFrame:
    """List every legacy row that the migration silently drops, with the first reason that applies."""

    def find_dropped_rows(table: str, df: DataFrame) -> DataFrame:
        reason = first_matching_label(
            {
                reason: ~condition
                for reason, condition in migration_conditions(table).items()
            }
        )
        dropped = df.filter(~is_migrated(table))
        return map_columns(
            dropped, source_table=F.lit(table), source_id="id", reason=reason
        )

    source_tables = read_shop(spark, source, *FILTERED_TABLES)
    return union_all(
        find_dropped_rows(table, df) for table, df in source_tables.items()
    )


def money_control_totals(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile six amounts to the cent: the source total must equal the loaded plus the dropped total.

    The loaded total is computed independently of the other two, from the target columns: over the rows stored in
    ``target`` if given, otherwise over the mapped rows. A lost row, a wrong mapping or a wrong filter therefore shows
    up as a discrepancy.
    """

    def compute_table_totals(table: TargetTable) -> DataFrame:
        source_totals = _compute_source_totals(
            table, read_table(spark, source, table.source)
        )
        return union_all(
            [
                source_totals,
                compute_loaded_totals(
                    table, get_loaded_rows(spark, source, target, table)
                ),
            ]
        )

    metric_cols = ("source_total", "loaded_total", "dropped_total", "null_amounts")
    totals = union_all(map_concurrently(spark, compute_table_totals, MEASURES))
    return totals.groupBy("measure").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def compute_loaded_totals(table: TargetTable, df: DataFrame) -> DataFrame:
    """Compute ``loaded_total`` and ``null_amounts`` per ``measure`` over mapped or stored rows."""

    def build_metrics(measure: Measure) -> Column:
        amount = _product(measure.in_target)
        null_count = F.count_if(amount.isNull()).alias("null_amounts")
        return F.struct(
            F.lit(measure.name).alias("measure"),
            money_total(amount).alias("loaded_total"),
            null_count,
        )

    return df.agg(F.inline(F.array(*map(build_metrics, MEASURES[table]))))


def _compute_source_totals(table: TargetTable, df: DataFrame) -> DataFrame:
    def build_metrics(measure: Measure) -> Column:
        amount = _product(measure.in_source)
        dropped_total = money_total(F.when(~is_migrated(table.source), amount)).alias(
            "dropped_total"
        )
        return F.struct(
            F.lit(measure.name).alias("measure"),
            money_total(amount).alias("source_total"),
            dropped_total,
        )

    return df.agg(F.inline(F.array(*map(build_metrics, MEASURES[table]))))


def _product(factors: list[str]) -> Column:
    return reduce(operator.mul, map(F.col, factors))


def order_goods_range_checksums(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Checksum the migrated order lines per range of 1000 ids, using the rows stored in ``target`` if given.

    A range's checksum is the sum of the CRC-32 of each row's values joined by ``|``. The target database can
    compute the same with plain SQL, and a checksum mismatch narrows a differing row down to its range.
    """
    return compute_range_checksums(
        get_loaded_rows(spark, source, target, targets.SHOP_ORDER_GOODS)
    )


def compute_range_checksums(order_lines: DataFrame) -> DataFrame:
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("<null>"))
        for name in FINGERPRINTED_COLUMNS
    )
    row_checksum = F.crc32(F.concat_ws("|", *fields).cast("binary"))
    return order_lines.groupBy(id_range_start("id").alias("range_start")).agg(
        F.count("*").alias("row_count"), F.sum(row_checksum).alias("checksum")
    )
