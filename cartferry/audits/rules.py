"""Audits for values that would violate the target schema's constraints."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import match_key
from cartferry.operators.constraints import DOMAIN_RULES, REQUIRED_RULES
from cartferry.operators.frames import union_all
from cartferry.plans.candidates import Candidates
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import LOADED_TABLES, SHOP_AREAS, TargetTable
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import USERS, Source, read_table


def duplicate_emails(spark: SparkSession, source: Source) -> DataFrame:
    """Find emails shared by multiple accounts, which would violate the target's unique key.

    Matching ignores case and trailing spaces. Empty strings can be duplicates; nulls cannot.
    """
    return (
        read_table(spark, source, USERS)
        .filter(is_migrated(USERS) & F.isnotnull("email"))
        .groupBy(match_key("email").alias("email_key"))
        .agg(
            F.count("*").alias("user_count"),
            F.min("id").alias("first_user_id"),
            F.max("id").alias("last_user_id"),
            F.count_distinct("email").alias("spellings"),
        )
        .filter(F.col("user_count") > 1)
    )


def required_value_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List every null that would be loaded into a required column. Defaults do not apply to explicit nulls."""
    tables = [
        table
        for table in LOADED_TABLES
        if any("required" in field.metadata for field in table.layout)
    ]
    return _find_violations(spark, source, tables, REQUIRED_RULES).drop("rule", "found")


def domain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List every value that is too long, out of range, or shifted past year 9999.

    ``found`` is the length in code points for rule ``length``, the value for ``range`` and null for ``time``.
    Areas are skipped because their column types are the same in the source and the target.
    """
    tables = [table for table in LOADED_TABLES if table is not SHOP_AREAS]
    return _find_violations(spark, source, tables, DOMAIN_RULES)


def _find_violations(
    spark: SparkSession,
    source: Source,
    tables: Sequence[TargetTable],
    rule_types: Collection[str],
) -> DataFrame:
    candidates = Candidates(spark, source, tables)
    return union_all(
        map_concurrently(
            spark, lambda table: candidates.violations(table, rule_types), tables
        )
    )
