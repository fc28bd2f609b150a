"""Helpers shared by all load jobs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.frames import (
    create_literal_df,
    create_empty_df,
    with_label_columns,
    union_all,
)
from cartferry.operators.layout import conform_to_schema
from cartferry.plans import targets
from cartferry.plans.candidates import Candidates
from cartferry.plans.targets import (
    LOADED_TABLES,
    SHOP_COUPON,
    SHOP_COUPON_NUMBER,
    TARGET_TABLES,
    TargetTable,
)
from cartferry.runtime import map_concurrently
from cartferry.sources import legacy
from cartferry.sources.legacy import Source, TableReader, as_reader, read_table
from cartferry.sources.warehouse import Commit, Warehouse

QUARANTINE = "quarantine"

# Optional source tables that contain the new shop's pre-migration rows.
PRIOR_TABLES = {
    targets.SHOP_AREAS: legacy.PRIOR_AREAS,
    targets.SHOP_USER: legacy.PRIOR_USERS,
    targets.SHOP_MEMBER: legacy.PRIOR_MEMBERS,
    targets.SHOP_ORDER: legacy.PRIOR_ORDERS,
    targets.SHOP_ORDER_GOODS: legacy.PRIOR_ORDER_GOODS,
    targets.SHOP_REFUNDMENT_DOC: legacy.PRIOR_REFUNDS,
    targets.SHOP_COMMENT: legacy.PRIOR_COMMENTS,
}
# Only these tables are seeded before a load. Seeding the others just to overwrite them would be wasted work.
_TRIAL_TRANSACTION_TABLES = (targets.SHOP_ORDER, targets.SHOP_REFUNDMENT_DOC)


def report_name(table: TargetTable) -> str:
    """Return the name of the table that lists ``table``'s constraint violations since its latest load began."""
    return f"{table.name}_violations"


def read_stored_violations(target: Warehouse) -> DataFrame:
    """Read all violation reports in ``target`` into one DataFrame."""
    return union_all(
        target.read(name) for name in map(report_name, LOADED_TABLES) if name in target
    )


def clear_violations_and_quarantine(commit: Commit) -> None:
    """Truncate the violation reports and the quarantine. Use when all the rows they refer to are replaced."""
    for name in (QUARANTINE, *map(report_name, LOADED_TABLES)):
        if name in commit:
            commit.truncate(name)


def release_quarantined(commit: Commit, tables: Sequence[TargetTable]) -> None:
    """Remove the quarantine entries of tables that are loaded with all their candidate rows."""
    if QUARANTINE in commit:
        is_released = F.col("target_table").isin([table.name for table in tables])
        commit.rewrite(QUARANTINE, commit.read(QUARANTINE).filter(~is_released))


def read_stored_rows(target: Warehouse, table: TargetTable) -> DataFrame:
    """Read a table conformed to its post-load schema, or return an empty DataFrame if it does not exist."""
    if table.name not in target:
        return create_empty_df(target.spark, table.layout)
    return conform_to_schema(target.read(table.name), table.layout)


def count_stored_rows(target: Warehouse) -> DataFrame:
    """Return the current row counts of the nine loaded tables as ``target_table`` and ``loaded_rows``."""
    count_dfs = {
        table.name: read_stored_rows(target, table).agg(
            F.count("*").alias("loaded_rows")
        )
        for table in LOADED_TABLES
    }
    return union_all(
        with_label_columns(count_df, target_table=name)
        for name, count_df in count_dfs.items()
    )


def get_loaded_rows(
    spark: SparkSession, source: Source, target: str | None, table: TargetTable
) -> DataFrame:
    """Return the rows stored in ``target``, or the rows a load would write if no target is given."""
    if target is None:
        return Candidates(spark, source, [table]).rows(table)
    return read_stored_rows(Warehouse(spark, target), table)


def read_trial_rows(
    spark: SparkSession,
    source: Source,
    table: TargetTable,
    filled: Collection[TargetTable] = _TRIAL_TRANSACTION_TABLES,
) -> DataFrame | None:
    """Read a table's pre-migration rows, or return None if it is not in ``filled`` or the source lacks them."""
    is_available = table in filled and PRIOR_TABLES[table] in as_reader(spark, source)
    return read_table(spark, source, PRIOR_TABLES[table]) if is_available else None


def create_missing_tables(
    source: Source,
    target: Warehouse,
    tables: Sequence[TargetTable] = TARGET_TABLES,
    filled: Collection[TargetTable] = _TRIAL_TRANSACTION_TABLES,
) -> None:
    """Create missing tables with their pre-migration schemas, seeding those in ``filled`` with trial rows."""
    with target.commit() as commit:
        for table in tables:
            if table.name not in target:
                commit.create_empty(table.name, table.installed)
                if (
                    trial_df := read_trial_rows(target.spark, source, table, filled)
                ) is not None:
                    commit.append(table.name, trial_df)


def group_tables_by_dependency(
    tables: Sequence[TargetTable],
) -> list[list[TargetTable]]:
    """Split tables into groups that can load concurrently. Only issued coupons have a dependency: header ids."""
    coupon_tables = [
        table for table in (SHOP_COUPON, SHOP_COUPON_NUMBER) if table in tables
    ]
    return [coupon_tables, *([table] for table in tables if table not in coupon_tables)]


def stage_table(commit: Commit, candidates: Candidates, table: TargetTable) -> None:
    """Overwrite a table with all its candidate rows, using its evolved schema. A table with no source is emptied."""
    if table.source is None:
        commit.create_empty(table.name, candidates.layouts[table])
    else:
        headers_df = (
            commit.read(SHOP_COUPON.name) if table is SHOP_COUPON_NUMBER else None
        )
        commit.replace(
            table.name, candidates.converted(table, candidates.rows(table, headers_df))
        )
    commit.record(table.name, migrated=True)


def stage_report(commit: Commit, candidates: Candidates, table: TargetTable) -> None:
    """Overwrite a table's violation report. Reads only the source columns that a constraint applies to."""
    if table.source is not None:
        commit.replace(report_name(table), candidates.violations(table))


def compute_table_totals(
    spark: SparkSession, target: TableReader | Commit
) -> DataFrame:
    """Return ``target_table``, ``row_count`` and ``key_sum`` for the ten tables, computed from stored data."""

    def read_keys(table: TargetTable) -> DataFrame:
        key = F.col(table.key).cast("decimal(38,0)")
        return target.read(table.name).select(
            F.lit(table.name).alias("target_table"), key.alias("key")
        )

    keys_df = union_all(map_concurrently(spark, read_keys, TARGET_TABLES)).withColumn(
        "is_row", F.lit(True)
    )
    all_tables_df = create_literal_df(
        spark, target_table=[table.name for table in TARGET_TABLES]
    )
    return (
        union_all([keys_df, all_tables_df])
        .groupBy("target_table")
        .agg(
            F.count("is_row").alias("row_count"),
            F.zeroifnull(F.sum("key")).alias("key_sum"),
        )
    )
