"""Back up the new shop's tables before a migration overwrites them, and restore them on rollback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.columns import count_true
from cartferry.functions.numbers import total
from cartferry.migration.full import Migration
from cartferry.migration.loading import (
    PRIOR_TABLES,
    clear_violations_and_quarantine,
    create_missing_tables,
)
from cartferry.operators.differences import row_hash
from cartferry.operators.frames import union_all
from cartferry.plans.targets import TARGET_TABLES, TargetTable
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse

_BACKUP_FOLDER = "_backup"


def back_up(target: Warehouse, backup: Warehouse) -> None:
    """Atomically copy the rows and schemas of the ten tables. An existing backup is never overwritten."""
    if not backup.table_names():
        with backup.commit() as commit:
            for table in TARGET_TABLES:
                commit.create_empty(table.name, target.table(table.name).schema)
                commit.append(table.name, target.read(table.name))


def restore(backup: Warehouse, target: Warehouse) -> None:
    """Restore the ten tables, committing only after the new files are verified against the backup."""
    with target.commit() as commit:

        def restore_table(table: TargetTable) -> None:
            backup_df = backup.read(table.name)
            commit.create_empty(table.name, backup.table(table.name).schema)
            commit.append(table.name, backup_df)
            restored_df = commit.read(table.name)
            if (restored_df.dtypes, _compute_count_and_checksum(restored_df)) != (
                backup_df.dtypes,
                _compute_count_and_checksum(backup_df),
            ):
                raise RuntimeError(
                    f"nothing restored: the copy of {table.name} differs from its backup"
                )

        map_concurrently(target.spark, restore_table, TARGET_TABLES)
        clear_violations_and_quarantine(commit)


def _compute_count_and_checksum(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(row_hash(df.columns).cast("decimal(38,0)"))
    ).first()


def roll_back_migration(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    backup: str | None = None,
) -> DataFrame:
    """Simulate a rollback: back up the new shop's tables, migrate, and restore them using only the backup.

    The backup location defaults to ``<target>/_backup``. Returns each table's row count, key sum, column names
    and non-null value count at the ``before``, ``migrated`` and ``restored`` stages.
    """
    warehouse = Warehouse(spark, target)
    backup = backup or warehouse.root.path(_BACKUP_FOLDER)
    create_missing_tables(source, warehouse, filled=PRIOR_TABLES)
    snapshots = {"before": Warehouse(spark, warehouse.location)}
    back_up(warehouse, Warehouse(spark, backup))
    Migration(source, warehouse).run()
    snapshots |= {
        "migrated": warehouse,
        "restored": Warehouse(spark, warehouse.location),
    }
    restore(Warehouse(spark, backup), snapshots["restored"])

    def summarize_stages(table: TargetTable) -> DataFrame:
        return union_all(
            _summarize_table(table, stage, snapshot.read(table.name))
            for stage, snapshot in snapshots.items()
        )

    return union_all(map_concurrently(spark, summarize_stages, TARGET_TABLES))


def _summarize_table(table: TargetTable, stage: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(table.name).alias("target_table"),
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        total(F.col(table.key).cast("decimal(38,0)")).alias("key_sum"),
        F.lit(",".join(df.columns)).alias("column_names"),
        total(count_true(map(F.isnotnull, df.columns))).alias("value_count"),
    )
