"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from cartferry.audits import orders
from cartferry.jobs import JOBS_BY_TOPIC
from cartferry.operators import skew
from cartferry.plans import targets
from cartferry.plans.candidates import Candidates
from tests.helpers import get_query_plan

SHUFFLE_FREE_TABLES = [
    targets.SHOP_AREAS,
    targets.SHOP_USER,
    targets.SHOP_MEMBER,
    targets.SHOP_ORDER,
    targets.SHOP_ORDER_GOODS,
    targets.SHOP_COLLECTION_DOC,
]


@pytest.fixture(scope="module")
def shop(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def candidates(spark_at_scale, shop):
    return Candidates(spark_at_scale, shop)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("table", SHUFFLE_FREE_TABLES, ids=lambda table: table.name)
def test_row_level_loads_do_not_shuffle(candidates, table):
    assert (
        count_shuffles(
            get_query_plan(candidates.converted(table, candidates.rows(table)))
        )
        == 0
    )


def test_order_filter_is_pushed_down_to_scan(candidates):
    [pushed_filters] = re.findall(
        r"PushedFilters: .*", get_query_plan(candidates.rows(targets.SHOP_ORDER))
    )
    assert (
        "GreaterThan(id,0)" in pushed_filters
        and "IsNotNull(items_total_price)" in pushed_filters
    )


def test_validation_prunes_columns_without_rules(candidates):
    plan = get_query_plan(candidates.violations(targets.SHOP_ORDER_GOODS))
    assert "ReadSchema: struct<id:bigint,swap_colors_content:string>" in plan


@pytest.mark.parametrize(
    "table",
    [targets.SHOP_COMMENT, targets.SHOP_COUPON_NUMBER],
    ids=lambda table: table.name,
)
def test_validation_does_not_repeat_load_joins(candidates, table):
    assert count_shuffles(get_query_plan(candidates.violations(table))) == 0


def test_comment_content_is_shuffled_once_and_never_materialized(
    candidates, monkeypatch
):
    materialized_columns = []
    materialize = skew.materialize
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    plan = get_query_plan(candidates.rows(targets.SHOP_COMMENT))
    assert (
        len(re.findall(r"^\(\d+\) Exchange\nInput .*content#", plan, re.MULTILINE)) == 1
    )
    assert materialized_columns == ["order_item_id", "order_id"]


def test_order_line_aggregation_and_join_share_partitioning(spark_at_scale, shop):
    assert (
        count_shuffles(
            get_query_plan(orders.reconcile_order_lines(spark_at_scale, shop))
        )
        == 2
    )


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Audits"], ids=lambda job: job.__name__)
def test_audits_avoid_python_udfs_windows_and_cross_joins(spark_at_scale, shop, job):
    plan = get_query_plan(job(spark_at_scale, shop))
    assert not re.search("Python|Pandas|Window|Cartesian|NestedLoop|collect_", plan)
