"""Keep invalid rows out of the target by rejecting the whole load or by coercing their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.functions.numbers import total
from cartferry.migration.loading import (
    clear_violations_and_quarantine,
    create_missing_tables,
    stage_report,
    stage_table,
    read_stored_violations,
    compute_table_totals,
)
from cartferry.operators.constraints import coerce_to_constraints, violations
from cartferry.operators.frames import union_all
from cartferry.operators.layout import INT, column, conform_to_schema
from cartferry.plans.candidates import Candidates
from cartferry.plans.mappings import map_accounts
from cartferry.plans.targets import LOADED_TABLES, SHOP_MEMBER, SHOP_USER, TARGET_TABLES
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import USERS, Source, read_table
from cartferry.sources.warehouse import Warehouse

COERCED_USERS = "coerced_users"
COERCION_WARNINGS = "coercion_warnings"


def migrate_all_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Migrate all ten tables in one atomic commit, only if no row violates a constraint.

    Violations are persisted either way. A rejected load does not raise: the result lists each table's candidate
    row count, invalid row count, whether the load was published, and its row count afterwards.
    """
    warehouse = Warehouse(spark, target)
    create_missing_tables(source, warehouse)
    candidates = Candidates(spark, source, TARGET_TABLES, warehouse)
    with warehouse.commit() as commit:
        map_concurrently(
            spark, lambda table: stage_report(commit, candidates, table), LOADED_TABLES
        )
    violations_df = read_stored_violations(warehouse)
    if is_valid := violations_df.isEmpty():
        with warehouse.commit() as commit:
            for table in TARGET_TABLES:
                stage_table(commit, candidates, table)
                commit.record(table.name, guarded=True)
            clear_violations_and_quarantine(commit)
    bad_row_counts_df = violations_df.groupBy("target_table").agg(
        F.count_distinct("source_id").alias("bad_rows")
    )
    return (
        union_all(
            [
                compute_table_totals(spark, warehouse),
                candidates.counts(),
                bad_row_counts_df,
            ]
        )
        .groupBy("target_table")
        .agg(
            total("loaded_rows").alias("candidate_rows"),
            total("bad_rows").alias("bad_rows"),
            F.lit(is_valid).alias("published"),
            total("row_count").alias("stored_rows"),
        )
    )


def coerce_users_to_target(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load accounts like a database in non-strict mode, coercing invalid values and logging each change.

    Long strings are truncated, codes are clamped, and a null in a required column becomes the type's empty
    value, not the column's default. The ``coercion_warnings`` table has one row per coerced value.
    """
    user_schema = SHOP_USER.layout
    member_schema = SHOP_MEMBER.layout
    schema = StructType(
        [
            *(field for field in user_schema if field.name != "email"),
            member_schema["qq"],
            member_schema["sex"],
        ]
    )
    accounts_df = map_accounts(read_table(spark, source, USERS))
    coerced_df = conform_to_schema(
        coerce_to_constraints(accounts_df, schema),
        StructType([*schema, column("warnings", INT)]),
    )
    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.replace(COERCED_USERS, coerced_df)
        commit.replace(
            COERCION_WARNINGS,
            violations(accounts_df, schema).withColumnRenamed("source_id", "id"),
        )
    return warehouse.read(COERCED_USERS)
