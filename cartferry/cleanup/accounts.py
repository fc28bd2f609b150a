"""Find linked accounts and merge duplicates before the new shop enforces unique emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import match_key
from cartferry.operators.components import connected_components
from cartferry.operators.constraints import with_first_duplicate_id
from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.operators.rekeying import remap_foreign_key, with_reference_counts
from cartferry.operators.skew import skew_join
from cartferry.plans.scope import is_migrated
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import (
    COMMENTS,
    COUPONS,
    ORDERS,
    USERS,
    Source,
    read_shop,
    read_table,
)
from cartferry.sources.warehouse import Warehouse

ACCOUNT_MERGES = "account_merges"

MATCH_COLUMNS = ("email", "mobile")

_MOVED_COUNTS = {
    "orders_moved": ORDERS,
    "coupons_moved": COUPONS,
    "comments_moved": COMMENTS,
}


def _blank_as_null(users: DataFrame, column: str) -> DataFrame:
    return users.withColumn(column, F.when(F.rtrim(column) != "", F.col(column)))


def _find_duplicate_accounts(users: DataFrame, column: str) -> DataFrame:
    """Return accounts sharing a non-blank ``column`` value with a lower id. ``first_holder`` is the lowest such id."""
    match_values = _blank_as_null(
        users.filter(is_migrated(USERS)).select("id", column), column
    )
    return with_first_duplicate_id(match_values, column, "id").filter(
        F.col("first_holder") < F.col("id")
    )


def merge_accounts_by_email(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate accounts by email, merging each set of duplicates into the account with the lowest id.

    Orders, coupons and comments are reassigned to the surviving account. Blank emails do not identify a user, so
    they never match and are stored as null. Table ``account_merges`` maps merged ids to surviving ids. Returns
    each merged account with its counts of reassigned rows.
    """
    source_tables = read_shop(spark, source, USERS, *_MOVED_COUNTS.values())
    duplicates = _find_duplicate_accounts(source_tables[USERS], "email")
    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.replace(
            ACCOUNT_MERGES,
            map_columns(
                duplicates,
                old_id="id",
                new_id="first_holder",
                email_key=match_key("email"),
            ),
        )
        id_map = commit.read(ACCOUNT_MERGES)
        surviving_users = source_tables[USERS].join(
            map_columns(id_map, id="old_id"), "id", "anti"
        )
        commit.replace(USERS, _blank_as_null(surviving_users, "email"))
        for name in _MOVED_COUNTS.values():
            commit.replace(
                name,
                remap_foreign_key(
                    source_tables[name], "user_id", id_map, keep_unmapped=True
                ),
            )
    reference_counts = with_reference_counts(
        id_map,
        "user_id",
        **{
            count_column: source_tables[name]
            for count_column, name in _MOVED_COUNTS.items()
        },
    )
    return reference_counts.withColumnsRenamed(
        {"old_id": "user_id", "new_id": "survivor_id"}
    )


def linked_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or mobile number.

    Each account is linked only to the lowest id with the same value, so a placeholder shared by a million accounts
    creates only a million edges. ``group_id`` is the group's lowest id; an unlinked account forms its own group.
    """
    users = read_table(spark, source, USERS)
    edges = map_concurrently(
        spark,
        lambda column: map_columns(
            _find_duplicate_accounts(users, column), a="id", b="first_holder"
        ),
        MATCH_COLUMNS,
    )
    components = connected_components(union_all(edges))
    components_with_size = skew_join(
        components, components.groupBy("component").count(), "component"
    )
    return map_columns(
        users.filter(is_migrated(USERS)).join(components_with_size, "id", "left"),
        user_id="id",
        group_id=F.coalesce("component", "id"),
        group_size=F.coalesce("count", F.lit(1)),
    )
