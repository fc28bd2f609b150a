"""Enforce email uniqueness on a stream of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartferry.functions.text import match_key
from cartferry.migration.quarantine import is_guarded
from cartferry.operators.constraints import with_first_duplicate_id
from cartferry.operators.frames import union_all
from cartferry.operators.layout import (
    BIGINT,
    TEXT,
    conform_to_schema,
    layout,
    map_columns,
)
from cartferry.operators.skew import skew_join
from cartferry.plans.mappings import map_users
from cartferry.plans.targets import SHOP_USER
from cartferry.runtime import materialize, materialize_unless_small
from cartferry.sources.legacy import USERS, Source, read_table
from cartferry.sources.rewriting import merge_rows
from cartferry.sources.warehouse import Commit, Warehouse
from cartferry.streaming.batches import apply_batches
from cartferry.streaming.buckets import (
    append_to_buckets,
    bucketed_schema,
    collect_buckets,
    fix_hash_buckets,
    merge_into_buckets,
    with_hash_bucket,
)
from cartferry.streaming.feeds import replay

EMAIL_CONFLICTS = "email_conflicts"
# Bucketed index of the emails in ``shop_user``.
EMAIL_OWNERS = "email_owners"

_OWNERS_SCHEMA = bucketed_schema(layout(email_key=TEXT, id=BIGINT))


def follow_accounts(
    users: DataFrame,
    target: Warehouse,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Deduplicate accounts by email, writing owners to ``shop_user`` and duplicates to ``email_conflicts``.

    The lowest id owns an email, so a late-arriving account can replace the owner. Conflict rows do not store the
    owner's id, so replacing an owner moves a single row, however many accounts share the email. Each micro-batch
    looks up owners only in the ``buckets`` that its emails hash to.
    """
    if is_guarded(target, SHOP_USER):
        raise ValueError(
            f"{SHOP_USER.name} is guarded, and a login cannot be judged without its member profile"
        )
    schema = SHOP_USER.layout_in(target)
    table_schemas = {
        SHOP_USER.name: schema,
        EMAIL_CONFLICTS: schema,
        EMAIL_OWNERS: _OWNERS_SCHEMA,
    }

    def initialize_owner_index(commit: Commit) -> None:
        fix_hash_buckets(commit, EMAIL_OWNERS, buckets)
        append_to_buckets(
            commit,
            EMAIL_OWNERS,
            _build_email_claims(commit, commit.read(SHOP_USER.name)),
        )

    return apply_batches(
        conform_to_schema(map_users(users), schema),
        target,
        table_schemas,
        _resolve_email_ownership,
        interval,
        begin=initialize_owner_index,
    )


def _build_email_claims(commit: Commit, accounts: DataFrame) -> DataFrame:
    claims = map_columns(
        accounts.filter(F.isnotnull("email")), email_key=match_key("email"), id="id"
    )
    return with_hash_bucket(commit, EMAIL_OWNERS, claims, "email_key")


def _resolve_email_ownership(commit: Commit, arrivals: DataFrame) -> None:
    """Resolve email conflicts among incoming accounts and current owners, keeping the lowest id."""
    claims = _build_email_claims(commit, arrivals)
    affected_buckets = collect_buckets(claims)
    owner_index = commit.target.read_partitions(EMAIL_OWNERS, affected_buckets)
    matched_owners = owner_index.join(
        claims.select("email_key").distinct(), "email_key", "semi"
    )
    owners = materialize_unless_small(
        map_columns(matched_owners, id="id", email="email_key", was_owner=F.lit(True))
    )
    candidates = materialize(
        with_first_duplicate_id(union_all([arrivals, owners]), "email", "id")
    )
    is_owner = F.coalesce("first_holder", "id") == F.col("id")
    was_owner = F.isnotnull("was_owner")
    accepted_accounts = candidates.filter(~was_owner & is_owner).select(
        *arrivals.columns
    )
    rejected_accounts = candidates.filter(~was_owner & ~is_owner).select(
        *arrivals.columns
    )
    former_owner_ids = candidates.filter(was_owner & ~is_owner).select("id")
    merge_into_buckets(
        commit,
        EMAIL_OWNERS,
        affected_buckets,
        former_owner_ids,
        _build_email_claims(commit, accepted_accounts),
    )
    former_owners = merge_rows(
        commit, SHOP_USER.name, former_owner_ids, accepted_accounts
    )
    commit.append(EMAIL_CONFLICTS, rejected_accounts.unionByName(former_owners))


def read_email_conflicts(target: Warehouse) -> DataFrame:
    """Return each conflicting account with the id of its email's current owner."""
    email_key = match_key("email")
    conflicts = map_columns(
        target.read(EMAIL_CONFLICTS), user_id="id", email="email", email_key=email_key
    )
    owners = map_columns(
        target.read(SHOP_USER.name), email_key=email_key, owner_id="id"
    )
    return skew_join(conflicts, owners, "email_key", spread_by="user_id").select(
        *conflicts.columns, "owner_id"
    )


def stream_email_conflicts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load accounts as a stream and return those rejected because an older account owns their email."""
    users = read_table(spark, source, USERS)
    warehouse = Warehouse(spark, target)
    credentials = users.select(
        "id", "username", "encrypted_password", "password_salt", "email"
    )
    replay(follow_accounts, warehouse, SHOP_USER.name, credentials)
    return read_email_conflicts(warehouse)
