"""Incremental coupon loads that preserve existing campaign header ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.functions.times import timestamp_ntz_literal
from cartferry.operators.frames import union_all
from cartferry.operators.layout import column, conform_to_schema
from cartferry.plans.campaigns import (
    CAMPAIGN_AGGREGATES,
    merge_campaign_summaries,
    assign_campaign_ids,
    summarize_campaigns,
)
from cartferry.plans.mappings import map_campaigns
from cartferry.plans.targets import SHOP_COUPON
from cartferry.runtime import materialize, materialize_unless_small
from cartferry.sources.legacy import COUPONS, Source, read_table
from cartferry.sources.rewriting import merge_rows
from cartferry.sources.warehouse import Warehouse

SECOND_LOAD_START = datetime(2024, 1, 1)

# Stored with each header so that later loads do not need to reread earlier coupons.
_TRACKING_COLUMNS = ("coupon_key", "first_load", *CAMPAIGN_AGGREGATES)


def upsert_coupon_headers(
    target: Warehouse, coupons: DataFrame, load_number: int
) -> None:
    """Upsert ``shop_coupon`` headers from coupons not included in any earlier load. Loads are numbered from 1.

    Existing campaigns keep their ids, and new ones get ids above the current maximum. A load that has already
    been merged is skipped.
    """
    name = SHOP_COUPON.name
    last_load = target.progress(name).get("coupon_load", 0)
    if load_number <= last_load:
        return
    if last_load == 0 and name in target and target.paths(name):
        raise ValueError(
            f"{name} comes from a full load; starting it afresh would change ids that are in use"
        )
    incoming = summarize_campaigns(coupons).withColumn("first_load", F.lit(load_number))
    with target.commit() as commit:
        if last_load == 0:
            commit.replace(name, _to_coupon_headers(assign_campaign_ids(incoming)))
        else:
            updates, inserts = _merge_campaigns(
                target.read(name).select("id", *_TRACKING_COLUMNS),
                materialize_unless_small(incoming),
            )
            merge_rows(
                commit,
                name,
                updates.select("id"),
                _to_coupon_headers(updates.unionByName(inserts)),
            )
        commit.record(name, coupon_load=load_number)


def _merge_campaigns(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matched existing campaigns with updated aggregates, and the new campaigns with assigned ids."""
    [(max_id,)] = existing.agg(F.zeroifnull(F.max("id"))).collect()
    matched = existing.join(incoming, "coupon_key", "semi")
    preserved_columns = (F.min(name).alias(name) for name in ("id", "first_load"))
    merged = materialize(
        merge_campaign_summaries(union_all([matched, incoming]), *preserved_columns)
    )
    is_new = F.isnull("id")
    return merged.filter(~is_new), assign_campaign_ids(
        merged.filter(is_new).drop("id"), after=max_id
    )


def _to_coupon_headers(campaigns: DataFrame) -> DataFrame:
    tracking_fields = (
        column(name, campaigns.schema[name].dataType, working=True)
        for name in _TRACKING_COLUMNS
    )
    schema = StructType([*SHOP_COUPON.layout, *tracking_fields])
    return conform_to_schema(map_campaigns(campaigns, "id", *_TRACKING_COLUMNS), schema)


def extend_coupon_headers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    second_load_from: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Build the campaign headers in two loads, preserving the ids assigned by the first.

    The first load covers coupons created before ``second_load_from`` and the second covers all others.
    Returns each stored header with the number of the load that created it.
    """
    coupons = read_table(spark, source, COUPONS)
    warehouse = Warehouse(spark, target)
    in_first_load = F.col("created_at") < timestamp_ntz_literal(second_load_from)
    upsert_coupon_headers(warehouse, coupons.filter(in_first_load), load_number=1)
    upsert_coupon_headers(
        warehouse,
        coupons.filter(~in_first_load | F.isnull("created_at")),
        load_number=2,
    )
    headers = warehouse.read(SHOP_COUPON.name)
    return headers.select(
        "coupon_key",
        "id",
        "first_load",
        "coupon_count",
        "old_string",
        "money",
        "startTime",
    )
