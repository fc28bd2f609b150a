"""Preview the changes of a full refresh, as a dry run before a migration or a verification after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.migration.loading import group_tables_by_dependency, read_trial_rows
from cartferry.operators.differences import CHANGE_TYPES, compare_rows, row_hash
from cartferry.operators.frames import (
    create_literal_df,
    create_empty_df,
    with_label_columns,
    union_all,
)
from cartferry.operators.layout import conform_to_schema
from cartferry.plans.candidates import Candidates
from cartferry.plans.targets import (
    SHOP_COUPON,
    SHOP_COUPON_NUMBER,
    TARGET_TABLES,
    TargetTable,
)
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse


def preview_refresh(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Count the rows that a full refresh would add, remove, change and leave unchanged in each table.

    No table is modified. A table missing from ``target`` is assumed to be in its pre-migration state. Right
    after a migration every row is unchanged; any difference means the source or the target has since changed.
    Rows are compared by a 64-bit fingerprint, so only two numbers per row are shuffled regardless of table width.
    """
    warehouse = Warehouse(spark, target)
    candidates = Candidates(spark, source, TARGET_TABLES, warehouse)

    def diff_table(table: TargetTable) -> DataFrame:
        existing_df = (
            warehouse.read(table.name)
            if table.name in warehouse
            else read_trial_rows(spark, source, table)
        )
        schema = candidates.layouts[table]
        old_df = (
            create_empty_df(spark, schema)
            if existing_df is None
            else conform_to_schema(existing_df, schema)
        )
        headers_df = (
            candidates.rows(SHOP_COUPON) if table is SHOP_COUPON_NUMBER else None
        )
        new_df = (
            candidates.converted(table, candidates.rows(table, headers_df))
            if table.source
            else old_df.limit(0)
        )
        diff_df = compare_rows(
            _compute_fingerprints(old_df, table.key),
            _compute_fingerprints(new_df, table.key),
            table.key,
        )
        return with_label_columns(diff_df.select("kind"), target_table=table.name)

    diff_dfs = map_concurrently(
        spark,
        lambda tables: union_all(map(diff_table, tables)),
        group_tables_by_dependency(TARGET_TABLES),
    )
    all_tables_df = create_literal_df(
        spark, target_table=[table.name for table in TARGET_TABLES]
    )
    return (
        union_all([*diff_dfs, all_tables_df])
        .groupBy("target_table")
        .agg(
            *(
                F.count_if(F.col("kind") == change_type).alias(f"{change_type}_rows")
                for change_type in CHANGE_TYPES
            )
        )
    )


def _compute_fingerprints(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, row_hash(df.columns).alias("fingerprint"))
