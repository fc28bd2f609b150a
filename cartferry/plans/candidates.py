"""Candidate rows from the legacy shop for each target table, and their constraint violations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import match_key
from cartferry.functions.times import overflows_when_shifted
from cartferry.operators.constraints import ALL_RULES, violations
from cartferry.operators.frames import with_label_columns, union_all
from cartferry.operators.layout import conform_to_schema, require_columns
from cartferry.plans import mappings, targets
from cartferry.plans.campaigns import summarize_campaigns
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import LOADED_TABLES, TargetTable
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    ORDER_ITEMS,
    ORDERS,
    Source,
    read_shop,
)
from cartferry.sources.warehouse import Warehouse

_SINGLE_SOURCE_MAPPERS = {
    targets.SHOP_AREAS: mappings.map_areas,
    targets.SHOP_USER: mappings.map_users,
    targets.SHOP_MEMBER: mappings.map_members,
    targets.SHOP_ORDER: mappings.map_orders,
    targets.SHOP_ORDER_GOODS: mappings.map_order_goods,
    targets.SHOP_COUPON: mappings.map_coupon_headers,
    targets.SHOP_COLLECTION_DOC: mappings.map_receipts,
}


class Candidates:
    """Reads and validates the legacy sources of the given target tables, and maps their rows on demand.

    If ``target`` is given, its stored schemas are used, including any site-specific columns and constraints.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        tables: Sequence[TargetTable] = LOADED_TABLES,
        target: Warehouse | None = None,
    ):
        self.tables = [table for table in tables if table.source]
        self.layouts = {
            table: table.layout_in(target) if target else table.layout
            for table in tables
        }
        source_names = [table.source for table in self.tables]
        if targets.SHOP_COMMENT in tables:
            source_names += [ORDER_ITEMS, ORDERS]
        self.shop = read_shop(spark, source, *source_names) if source_names else {}
        self._mapped: dict[TargetTable, DataFrame] = {}

    def rows(self, table: TargetTable, headers: DataFrame | None = None) -> DataFrame:
        """Return a table's mapped rows before type casting. Issued coupons require the stored ``headers``."""
        shop = self.shop
        if table is targets.SHOP_COUPON_NUMBER:
            return mappings.map_coupon_numbers(shop[COUPONS], headers)
        if table is targets.SHOP_COMMENT:
            return mappings.map_comments(
                shop[COMMENTS], shop[ORDER_ITEMS], shop[ORDERS]
            )
        if table not in self._mapped:
            self._mapped[table] = _SINGLE_SOURCE_MAPPERS[table](shop[table.source])
        return self._mapped[table]

    def filled_columns(self, table: TargetTable) -> list[str]:
        """Return the columns populated by the load, key first. All other columns use their defaults."""
        mapped_cols = self._rows_to_check(table, kinds=()).columns
        return [
            table.key,
            *(name for name in mapped_cols if name not in (table.key, "source_id")),
        ]

    def converted(self, table: TargetTable, df: DataFrame) -> DataFrame:
        """Conform mapped rows to the table's schema. Raises if a mapped column is missing from the schema."""
        df = df.drop("source_id")
        require_columns(table.name, self.layouts[table].names, df.columns)
        return conform_to_schema(df, self.layouts[table])

    def violations(
        self, table: TargetTable, kinds: Collection[str] = ALL_RULES
    ) -> DataFrame:
        """Return ``target_table``, ``column_name``, ``source_id``, ``rule`` and ``found`` for each violation."""
        violations_df = violations(
            self._rows_to_check(table, kinds), self.layouts[table], kinds
        )
        return with_label_columns(violations_df, target_table=table.name)

    def counts(self) -> DataFrame:
        """Return the source table, source row count, maximum source id and candidate count for each target."""
        return union_all(
            map(self._counts_of, dict.fromkeys(table.source for table in self.tables))
        )

    def _counts_of(self, source: str) -> DataFrame:
        n_migrated = F.count_if(is_migrated(source))
        n_campaigns = F.count_distinct(match_key("coupon_string"))
        tables = [table for table in self.tables if table.source == source]
        totals = self.shop[source].agg(
            F.lit(source).alias("source_table"),
            F.count("*").alias("source_rows"),
            F.max("id").alias("source_max_id"),
            *(
                (n_campaigns if table is targets.SHOP_COUPON else n_migrated).alias(
                    table.name
                )
                for table in tables
            ),
        )
        source_cols = ["source_table", "source_rows", "source_max_id"]
        target_counts = totals.unpivot(source_cols, None, "target_table", "loaded_rows")
        return target_counts.select("target_table", *source_cols, "loaded_rows")

    def _rows_to_check(self, table: TargetTable, kinds: Collection[str]) -> DataFrame:
        """Like :meth:`rows`, but skip the id assignment and joins that cannot affect validation."""
        shop = self.shop
        # Headers with assigned ids are already materialized, so they are cheaper to validate than the coupons.
        if table is targets.SHOP_COUPON and table not in self._mapped:
            return mappings.map_campaigns(summarize_campaigns(shop[COUPONS]))
        if table is not targets.SHOP_COMMENT:
            return self.rows(table)
        # An order can only invalidate a comment through timestamp overflow, so join only those few orders.
        overflowing_orders = shop[ORDERS].filter(overflows_when_shifted("created_at"))
        if "time" in kinds and not overflowing_orders.isEmpty():
            return mappings.map_comments(
                shop[COMMENTS], shop[ORDER_ITEMS], overflowing_orders
            )
        return mappings.map_unlinked_comments(shop[COMMENTS])
