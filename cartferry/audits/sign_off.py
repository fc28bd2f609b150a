"""Sign-off reconciliation of the stored tables, independent of the job that wrote them and the metadata it recorded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.areas.bounds import get_leaf_areas
from cartferry.audits.completeness import (
    MEASURES,
    compute_loaded_totals,
    compute_range_checksums,
)
from cartferry.functions.columns import ColumnOrName, as_column
from cartferry.functions.numbers import total
from cartferry.migration.loading import count_stored_rows, read_stored_rows
from cartferry.migration.quarantine import load_with_quarantine
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.plans.candidates import Candidates
from cartferry.plans.targets import SHOP_AREAS, SHOP_ORDER_GOODS, TargetTable
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse


def audit_stored_target(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile the stored tables against the expected result of a full load, without modifying them.

    The audits are ``rows`` per table, ``cents`` per monetary measure, ``checksum`` per range of order items and
    ``childless`` per city without districts. A missing table is treated as empty. Without a ``target``, a load with
    quarantine is written to a temporary location and audited, which shows the impact of quarantining rows.
    """
    warehouse = Warehouse(spark, target)
    candidates = Candidates(spark, source)
    if target is None:
        load_with_quarantine(source, warehouse)
    metrics_by_side = {
        "expected_value": _compute_audit_metrics(candidates.counts(), candidates.rows),
        "stored_value": _compute_audit_metrics(
            count_stored_rows(warehouse),
            lambda table: read_stored_rows(warehouse, table),
        ),
    }
    all_metrics = union_all(
        metrics.withColumnRenamed("value", side)
        for side, metrics in metrics_by_side.items()
    )
    compared = all_metrics.groupBy("audit", "item").agg(
        *(total(side).alias(side) for side in metrics_by_side)
    )
    return compared.withColumn(
        "agrees", F.col("expected_value") == F.col("stored_value")
    )


def _compute_audit_metrics(
    row_counts: DataFrame, get_rows: Callable[[TargetTable], DataFrame]
) -> DataFrame:
    def select_metric(
        name: str, df: DataFrame, item_column: str, value: ColumnOrName
    ) -> DataFrame:
        metric_value = as_column(value).cast("decimal(38,0)")
        return map_columns(
            df,
            audit=F.lit(name),
            item=F.col(item_column).cast("string"),
            value=metric_value,
        )

    amounts = union_all(
        compute_loaded_totals(table, get_rows(table)) for table in MEASURES
    )
    return union_all(
        [
            select_metric("rows", row_counts, "target_table", "loaded_rows"),
            select_metric("cents", amounts, "measure", F.col("loaded_total") * 100),
            select_metric(
                "checksum",
                compute_range_checksums(get_rows(SHOP_ORDER_GOODS)),
                "range_start",
                "checksum",
            ),
            select_metric(
                "childless", get_leaf_areas(get_rows(SHOP_AREAS)), "area_id", F.lit(1)
            ),
        ]
    )
