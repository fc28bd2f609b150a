"""One job per target table.

Each job overwrites its table in ``target``, reports constraint violations in ``<table>_violations``, and
returns the loaded columns of the stored rows. Rows that violate a constraint are still loaded. The jobs are
idempotent, and an empty source produces an empty table. The column mappings are defined in
:mod:`cartferry.plans.mappings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.migration.loading import (
    create_missing_tables,
    release_quarantined,
    stage_report,
    stage_table,
)
from cartferry.plans import targets
from cartferry.plans.candidates import Candidates
from cartferry.plans.targets import TargetTable
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse


def _load_tables(
    source: Source, target: Warehouse, tables: list[TargetTable], *default_columns: str
) -> DataFrame:
    """Load tables in order in one commit, and return the last one's populated columns plus ``default_columns``."""
    candidates = Candidates(target.spark, source, tables, target)
    with target.commit() as commit:
        for table in tables:
            stage_table(commit, candidates, table)
            stage_report(commit, candidates, table)
        release_quarantined(commit, tables)
    return target.read(tables[-1].name).select(
        *candidates.filled_columns(tables[-1]), *default_columns
    )


def migrate_areas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the area hierarchy into ``shop_areas`` as is, without repairing integrity errors."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_AREAS])


def migrate_users(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load account credentials into ``shop_user`` verbatim."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_USER])


def migrate_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load account profiles into ``shop_member``, with member group, blocked status and local timestamps."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_MEMBER])


def migrate_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the orders that have an item total into ``shop_order``, with local timestamps."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_ORDER])


def migrate_order_goods(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the order lines into ``shop_order_goods``, whether or not their order is migrated."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_ORDER_GOODS])


def migrate_coupon_headers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Extract one header per campaign code from the flat coupon table into ``shop_coupon``, assigning each an id."""
    return _load_tables(
        source, Warehouse(spark, target), [targets.SHOP_COUPON], "reg_obtain"
    )


def migrate_coupon_numbers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the campaign headers, then load the issued coupons into ``shop_coupon_number`` with their header ids."""
    return _load_tables(
        source,
        Warehouse(spark, target),
        [targets.SHOP_COUPON, targets.SHOP_COUPON_NUMBER],
    )


def migrate_receipts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the successful payment notifications into ``shop_collection_doc``, with their raw fields."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_COLLECTION_DOC])


def migrate_comments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the product comments into ``shop_comment``, each with its order's number and timestamp."""
    return _load_tables(source, Warehouse(spark, target), [targets.SHOP_COMMENT])


def clear_refunds(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Truncate ``shop_refundment_doc``, keeping its schema, so trial refunds cannot reference migrated orders.

    Returns one row with the row counts before and after, and the remaining column names.
    """
    warehouse = Warehouse(spark, target)
    name = targets.SHOP_REFUNDMENT_DOC.name
    create_missing_tables(source, warehouse, [targets.SHOP_REFUNDMENT_DOC])
    rows_before = warehouse.read(name).count()
    with warehouse.commit() as commit:
        commit.truncate(name)
    truncated_df = warehouse.read(name)
    return truncated_df.agg(
        F.lit(name).alias("target_table"),
        F.lit(rows_before).cast("bigint").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.lit(",".join(truncated_df.columns)).alias("column_names"),
    )
