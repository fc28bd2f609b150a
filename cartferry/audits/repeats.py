"""Audits for duplicates that violate no unique key in the target schema and are therefore migrated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import match_key, null_if_empty
from cartferry.operators.constraints import with_first_duplicate_id
from cartferry.operators.frames import with_label_columns, union_all
from cartferry.operators.layout import map_columns
from cartferry.plans.scope import is_migrated
from cartferry.runtime import map_concurrently, materialize_unless_small
from cartferry.sources.legacy import (
    AREAS,
    COMMENTS,
    COUPONS,
    ORDER_ITEMS,
    ORDERS,
    Source,
    read_shop,
)

MANUAL_ENTRY_TABLES = (ORDER_ITEMS, COMMENTS, AREAS)

# Business keys that customers and staff use to identify a row.
BUSINESS_KEY_COLUMNS = {ORDERS: "salt", COUPONS: "coupon_number"}


def repeated_source_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find migrated order items, comments and areas that duplicate another row under a new id.

    A duplicate matches the ``first_id`` row in every column except ``id``. Rows are matched by hash first, so
    only the few that share a hash are shuffled in full for an exact comparison.
    """
    source_tables = read_shop(spark, source, *MANUAL_ENTRY_TABLES)

    def find_duplicate_rows(name: str) -> DataFrame:
        content = F.struct(
            *(column for column in source_tables[name].columns if column != "id")
        )
        hashed = map_columns(
            source_tables[name].filter(is_migrated(name)),
            id="id",
            content=content,
            hash=F.xxhash64(content),
        )
        hash_matches = with_first_duplicate_id(hashed, "hash", "id").filter(
            F.isnotnull("first_holder")
        )
        compared = with_first_duplicate_id(
            materialize_unless_small(hash_matches.select("id", "content")),
            "content",
            "id",
        )
        duplicates = compared.filter(F.col("first_holder") < F.col("id"))
        return map_columns(
            duplicates,
            source_table=F.lit(name),
            source_id="id",
            first_id="first_holder",
        )

    return union_all(map_concurrently(spark, find_duplicate_rows, source_tables))


def repeated_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate order numbers and coupon numbers among the migrated rows.

    The new shop looks up a comment's order and a customer's coupon by these keys, so if ``user_count`` exceeds 1
    a lookup can return another user's record. Matching ignores case and trailing spaces. Blank keys are excluded.
    """

    def find_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
        number_key = null_if_empty(match_key(BUSINESS_KEY_COLUMNS[table]))
        duplicates = (
            df.filter(is_migrated(table) & number_key.isNotNull())
            .groupBy(number_key.alias("number_key"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("user_id").alias("user_count"),
                F.min("id").alias("first_id"),
                F.max("id").alias("last_id"),
            )
            .filter(F.col("row_count") > 1)
        )
        return with_label_columns(
            duplicates, source_table=table, column_name=BUSINESS_KEY_COLUMNS[table]
        )

    return union_all(
        find_duplicate_keys(table, df)
        for table, df in read_shop(spark, source, *BUSINESS_KEY_COLUMNS).items()
    )
