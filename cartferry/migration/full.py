"""Resumable full migration of all ten tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession

from cartferry.migration.loading import (
    group_tables_by_dependency,
    create_missing_tables,
    release_quarantined,
    stage_report,
    stage_table,
    count_stored_rows,
    compute_table_totals,
)
from cartferry.operators.frames import create_literal_df
from cartferry.plans.candidates import Candidates
from cartferry.plans.targets import (
    SHOP_COUPON_NUMBER,
    SHOP_REFUNDMENT_DOC,
    TARGET_TABLES,
    TargetTable,
)
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse


class Migration:
    """A single run of the full migration.

    Each table is committed atomically with its violation report and completion marker, so a partially
    written table is neither visible nor skipped later. With ``resume``, completed tables are skipped;
    otherwise the run starts from scratch.
    """

    def __init__(self, source: Source, target: Warehouse, resume: bool = False):
        self.target = target
        self.candidates = Candidates(target.spark, source, TARGET_TABLES, target)
        if not resume:
            with target.commit() as commit:
                for table in filter(self.finished_in_run, TARGET_TABLES):
                    commit.record(table.name, finished_in_run=None)
        self.run_number = 1 + max(
            self.finished_in_run(table) or 0 for table in TARGET_TABLES
        )

    def run(self, tables: Sequence[TargetTable] = TARGET_TABLES) -> None:
        """Load the unfinished tables in ``tables``, along with any that depend on them."""
        pending_groups = [
            list(dropwhile(self.finished_in_run, group))
            for group in group_tables_by_dependency(tables)
        ]
        map_concurrently(self.target.spark, self._load_in_turn, pending_groups)
        with self.target.commit() as commit:
            release_quarantined(commit, tables)

    def finished_in_run(self, table: TargetTable) -> int | None:
        return self.target.progress(table.name).get("finished_in_run")

    def _load_in_turn(self, tables: Sequence[TargetTable]) -> None:
        for table in tables:
            with self.target.commit() as commit:
                stage_table(commit, self.candidates, table)
                stage_report(commit, self.candidates, table)
                commit.record(table.name, finished_in_run=self.run_number)


def migrate_all(
    spark: SparkSession, source: Source, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Fully refresh all ten target tables from the seven legacy tables. This is the main entry point.

    Every table is written with its evolved schema, and all of the new shop's trial rows are removed. Rows that
    violate a constraint are still loaded and are reported in ``<table>_violations``. Set ``resume`` to continue
    an interrupted run. Returns each table's row count and key sum.
    """
    warehouse = Warehouse(spark, target)
    create_missing_tables(source, warehouse)
    Migration(source, warehouse, resume).run()
    return compute_table_totals(spark, warehouse)


def migrate_all_restart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Simulate recovery from the worst-case failure: header ids are assigned, but their coupons are not loaded.

    The first run completes the tables up to ``shop_coupon`` and leaves the files of ``shop_coupon_number``
    uncommitted. The second run loads the rest using only persisted state. Returns each table's totals and
    the run that completed it.
    """
    warehouse = Warehouse(spark, target)
    create_missing_tables(source, warehouse, [SHOP_REFUNDMENT_DOC])
    first_run = Migration(source, warehouse)
    first_run.run(TARGET_TABLES[: TARGET_TABLES.index(SHOP_COUPON_NUMBER)])
    with warehouse.commit() as commit:
        stage_table(commit, first_run.candidates, SHOP_COUPON_NUMBER)
        commit.abandon()

    resumed_run = Migration(source, Warehouse(spark, warehouse.location), resume=True)
    resumed_run.run()
    run_by_table = {
        table.name: resumed_run.finished_in_run(table) for table in TARGET_TABLES
    }
    runs_df = create_literal_df(
        spark, target_table=run_by_table, finished_in_run=run_by_table.values()
    )
    totals_df = compute_table_totals(spark, resumed_run.target).join(
        runs_df, "target_table"
    )
    return totals_df.withColumn("finished_in_run", runs_df.finished_in_run.cast("int"))


def load_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Report the source row count, maximum source id and loaded row count for each loaded table.

    If ``target`` is given, loaded rows are counted there. Ids have gaps, so the maximum id is not a row count.
    """
    counts_df = Candidates(spark, source).counts()
    if target is None:
        return counts_df
    return counts_df.drop("loaded_rows").join(
        count_stored_rows(Warehouse(spark, target)), "target_table"
    )
