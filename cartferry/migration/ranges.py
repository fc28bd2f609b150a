"""Load and count rows by id range. Ranges are start-exclusive and end-inclusive."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.numbers import ID_RANGE_WIDTH, id_range_start
from cartferry.operators.frames import union_all
from cartferry.operators.key_ranges import compute_range_boundaries
from cartferry.operators.layout import (
    INT,
    AddColumn,
    column,
    conform_to_schema,
    evolve_schema,
)
from cartferry.plans.mappings import map_order_goods
from cartferry.plans.scope import RANGED_TABLES, is_migrated
from cartferry.plans.targets import LOADED_TABLES, SHOP_ORDER_GOODS, TargetTable
from cartferry.sources.legacy import ORDER_ITEMS, Source, read_shop, read_table
from cartferry.sources.warehouse import Commit, Warehouse

# Large enough to keep a big cluster busy, but small enough to retry after a failure.
ROWS_PER_COMMIT = 5_000_000_000


def key_range_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Count source rows and loaded rows per range of 1000 ids for the five tables that are loaded by id range.

    Use the counts to reconcile a batched copy one range at a time. Empty ranges are omitted, so the cost
    scales with the row count rather than the id span.
    """

    def count_by_range(name: str, df: DataFrame) -> DataFrame:
        target_names = F.lit(
            [table.name for table in LOADED_TABLES if table.source == name]
        )
        return (
            df.filter(F.col("id") > 0)
            .groupBy(id_range_start("id").alias("range_start"))
            .agg(
                F.count("*").alias("source_rows"),
                F.count_if(is_migrated(name)).alias("loaded_rows"),
            )
            .select(
                F.explode(target_names).alias("target_table"),
                "range_start",
                F.try_add("range_start", F.lit(ID_RANGE_WIDTH)).alias("range_end"),
                "source_rows",
                "loaded_rows",
            )
        )

    return union_all(
        count_by_range(name, df)
        for name, df in read_shop(spark, source, *RANGED_TABLES).items()
    )


class RangeLoader:
    """A single run that appends mapped rows to a table in id order, tracking progress with a persisted cursor.

    Each range is committed atomically with the cursor. Data that an interrupted run wrote past its cursor is
    never visible, and committed ranges are never rewritten. The ``load_run`` column holds the run number.
    Raises ``ValueError`` if another job has already populated the table.
    """

    def __init__(self, df: DataFrame, table: TargetTable, target: Warehouse):
        self._rows = df
        self._table = table
        self._target = target
        self._layout = evolve_schema(
            table.layout_in(target), [AddColumn(column("load_run", INT, working=True))]
        )
        if "cursor" not in target.progress(table.name):
            if table.name in target and not target.read(table.name).isEmpty():
                raise ValueError(
                    f"{table.name} already holds rows from another job; load into a new target"
                )
            with target.commit() as commit:
                commit.create_empty(table.name, self._layout)
                commit.record(table.name, cursor=0, load_run=0)
        self.run_number = target.progress(table.name)["load_run"] + 1

    @property
    def cursor(self) -> int:
        """The high-water mark: all ids up to and including this one are committed."""
        return self._target.progress(self._table.name)["cursor"]

    def run(
        self, up_to: int | None = None, rows_per_commit: int = ROWS_PER_COMMIT
    ) -> None:
        """Commit the rows past the cursor in ranges of roughly equal row count, even if the ids are sparse."""
        key = self._table.key
        pending_df = self._pending(up_to)
        [(row_count, max_id)] = pending_df.agg(F.count("*"), F.max(key)).collect()
        num_ranges = math.ceil(row_count / rows_per_commit)
        boundaries = (
            compute_range_boundaries(pending_df, key, num_ranges)[:-1]
            if num_ranges > 1
            else []
        )
        for end in (*boundaries, max_id if up_to is None else up_to):
            if end is not None and end >= self.cursor:
                with self._target.commit() as commit:
                    self.stage_range(commit, end)

    def stage_range(self, commit: Commit, end: int) -> None:
        batch_df = self._pending(end).withColumn("load_run", F.lit(self.run_number))
        commit.append(self._table.name, conform_to_schema(batch_df, self._layout))
        commit.record(self._table.name, cursor=end, load_run=self.run_number)

    def _pending(self, end: int | None) -> DataFrame:
        key = F.col(self._table.key)
        pending_df = self._rows.filter(key > self.cursor)
        return pending_df if end is None else pending_df.filter(key <= end)


def key_range_load_restart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Simulate an order line load that is interrupted halfway through the ids and then resumed.

    The first run commits up to the midpoint of the id span, rounded down to a multiple of 1000, then writes the
    next range without committing it. The second run resumes using only persisted state. Returns the stored
    order lines with the run that loaded each one.
    """
    order_lines_df = map_order_goods(read_table(spark, source, ORDER_ITEMS)).drop(
        "source_id"
    )
    [(min_id, max_id)] = order_lines_df.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id"))
    ).collect()
    stop_id = (min_id + max_id) // 2 // ID_RANGE_WIDTH * ID_RANGE_WIDTH

    warehouse = Warehouse(spark, target)
    first_run = RangeLoader(order_lines_df, SHOP_ORDER_GOODS, warehouse)
    first_run.run(up_to=stop_id)
    [(next_id,)] = (
        order_lines_df.filter(F.col("id") > first_run.cursor).agg(F.min("id")).collect()
    )
    if next_id is not None:
        with warehouse.commit() as commit:
            first_run.stage_range(commit, min(next_id + ID_RANGE_WIDTH, max_id))
            commit.abandon()

    reopened_warehouse = Warehouse(spark, warehouse.location)
    RangeLoader(order_lines_df, SHOP_ORDER_GOODS, reopened_warehouse).run()
    return reopened_warehouse.read(SHOP_ORDER_GOODS.name).select(
        *order_lines_df.columns, "load_run"
    )
