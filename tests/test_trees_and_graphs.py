"""Test tree and graph operators against brute force on inputs where joins or level-order traversal do not scale."""

from __future__ import annotations

import operator
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cartferry.areas.bounds import (
    audit_childless_areas,
    find_bound_violations,
    compute_depths,
)
from cartferry.areas.parents import (
    REBUILT_AREAS,
    UNREACHED_AREAS,
    compute_nested_set_bounds,
    rebuild_area_bounds,
)
from cartferry.areas.places import backfill_member_areas, resolve_order_areas
from cartferry.operators import dominance, intervals, kernels
from cartferry.operators.components import connected_components
from cartferry.operators.forest import fold_from_root
from cartferry.operators.intervals import find_enclosing_candidates, join_enclosing
from cartferry.runtime import estimate_size_bytes, materialize
from cartferry.sources.warehouse import Warehouse
from tests.helpers import (
    create_df,
    get_query_plan,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.shops import table


@pytest.mark.parametrize(
    "how, combine", [("sum", sum), ("max", lambda values: max(values, default=None))]
)
def test_dominance_aggregation_matches_brute_force_across_many_strips(
    spark, monkeypatch, how, combine
):
    monkeypatch.setattr(dominance, "MAX_STRIP_ROWS", 60)
    rng = random.Random(0)
    coordinates = [
        *range(-20, 20),
        *[3] * 20,
        -dominance.UNBOUNDED_COORDINATE,
        dominance.UNBOUNDED_COORDINATE,
    ]
    points = [
        (
            n,
            rng.choice(coordinates),
            rng.choice(coordinates),
            rng.randrange(-(2**54), 2**54),
        )
        for n in range(400)
    ]
    query_points = [
        (n, 0, rng.choice(coordinates), rng.choice(coordinates)) for n in range(400)
    ]
    result_df = dominance.aggregate_dominated(
        create_df(spark, "id long, x long, y long, value long", points),
        create_df(spark, "id long, tag int, x long, y long", query_points),
        how,
    )
    assert collect_sorted_rows(result_df, "id", "value") == [
        (n, combine([value for _, px, py, value in points if px <= x and py <= y]))
        for n, _, x, y in query_points
    ]


def test_computes_depths_for_chain_and_duplicates_with_billions_of_enclosing_pairs(
    spark,
):
    size, area_id = 60_000, F.col("id")
    chain_df = spark.range(size).select(area_id, area_id, 2 * size - area_id)
    duplicates_df = spark.range(size, 2 * size).select(area_id, F.lit(-2), F.lit(-1))
    result_df = compute_depths(
        chain_df.union(duplicates_df).toDF("area_id", "lft", "rgt")
    )
    assert (
        result_df.filter(
            F.col("depth") == F.least(F.col("area_id") + 1, F.lit(size))
        ).count()
        == 2 * size
    )


def create_interval_dfs(spark, bounds):
    intervals_df = create_df(
        spark,
        "inner long, low int, high int",
        [(n, *pair) for n, pair in enumerate(bounds)],
    )
    return intervals_df, intervals_df.toDF("outer", "opens", "closes")


def test_containment_join_matches_brute_force_on_equal_inverted_and_overlapping_bounds(
    spark_at_scale,
):
    rng = random.Random(0)
    endpoints = [*range(-30, 30), -(2**31), 2**31 - 1]
    bounds = [(rng.choice(endpoints), rng.choice(endpoints)) for _ in range(200)] + [
        (3, 3),
        (3, 9),
    ] * 12
    pairs_df = join_enclosing(*create_interval_dfs(spark_at_scale, bounds))
    assert "NestedLoop" not in get_query_plan(pairs_df)
    assert collect_sorted_rows(pairs_df, "inner", "outer") == [
        (inner, outer)
        for inner, (inner_start, inner_end) in enumerate(bounds)
        for outer, (outer_start, outer_end) in enumerate(bounds)
        if outer_start <= inner_start and inner_end <= outer_end
    ]


@pytest.mark.parametrize("size", [1000, 8000])
def test_candidate_count_is_bounded_for_partially_overlapping_intervals(spark, size):
    overlapping = [(n, n + size) for n in range(size)]
    # Add one interval enclosing all others and one enclosed by all, so each has a match and none is pruned early.
    for bounds, pair_count in (
        (overlapping, size),
        ([*overlapping, (-1, 3 * size), (size - 1, size)], 3 * size + 3),
    ):
        assert (
            pair_count
            <= find_enclosing_candidates(*create_interval_dfs(spark, bounds)).count()
            < 2 * pair_count
        )


def test_split_points_are_not_broadcast_when_only_interval_file_fits_threshold(
    spark, monkeypatch
):
    session = spark.newSession()
    size = 5000
    plans = []
    leaves = [(2 * n, 2 * n + 1) for n in range(size)]
    intervals_df = materialize(
        create_interval_dfs(session, [*leaves, (-1, 2 * size)])[0]
    )
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", 2 * estimate_size_bytes(intervals_df)
    )
    monkeypatch.setattr(
        intervals,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    pairs_df = join_enclosing(
        intervals_df, intervals_df.toDF("outer", "opens", "closes")
    )
    for plan in (*plans, get_query_plan(pairs_df)):
        assert (
            "BroadcastHashJoin Inner" not in plan
            and "BroadcastHashJoin LeftSemi" not in plan
        )
    assert collect_sorted_rows(pairs_df, "inner", "outer") == sorted(
        {(n, outer) for n in range(size + 1) for outer in (n, size)}
    )


def test_fold_from_root_distinguishes_deep_chains_from_cycles_and_orphans(spark):
    chain = [(n, n - 1 or None) for n in range(1, 201)]
    orphaned = [(n, n - 1) for n in range(301, 320)]
    cyclic = [(401, 403), (402, 401), (403, 402), (404, 403), (405, 405)]
    nodes_df = create_df(
        spark, "id long, parent long", chain + orphaned + cyclic
    ).withColumn("depth", F.lit(1))
    assert collect_sorted_rows(
        fold_from_root(nodes_df, depth=operator.add), "id", "status", "depth"
    ) == [
        *((n, "rooted", n) for n, _ in chain),
        *((n, "orphaned", None) for n, _ in orphaned),
        *((n, "cyclic", None) for n, _ in cyclic),
    ]


def test_computes_nested_set_bounds_for_chain_ending_in_high_fanout(spark):
    chain = [(n, n - 1 or None) for n in range(1, 21)]
    leaves = [(n, 20) for n in range(21, 501)]
    assert collect_sorted_rows(
        compute_nested_set_bounds(
            create_df(spark, "id long, parent long", chain + leaves)
        )
    ) == [
        *((n, n, 1001 - n) for n, _ in chain),
        *((n, 2 * n - 21, 2 * n - 20) for n, _ in leaves),
    ]


def test_connected_components_handles_permuted_chain_and_star_with_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(kernels, "MAX_LINKS_AT_ONCE", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    chain = random.Random(0).sample(range(150), k=150)
    edges = [
        *pairwise(chain),
        *((1099, n) for n in range(1000, 1099)),
        (5000, 5000),
        (1099, 1000),
    ]
    assert collect_sorted_rows(
        connected_components(create_df(session, "a long, b long", edges))
    ) == [
        *((n, 0) for n in range(150)),
        *((n, 1000) for n in range(1000, 1100)),
    ]


def test_childless_audit_reports_only_active_leaves_at_depth_two(spark, make_shop):
    areas = table(
        "id lft rgt name active",
        (1, 1, 14, "inactive root", 0),
        (2, 2, 5, "has a child", 1),
        (3, 3, 4, "too deep", 1),
        (9, 6, 7, "childless", 1),
        (5, 8, 9, "inactive leaf", 0),
        (6, 10, 10, "equal bounds", 1),
        (7, None, 1, "missing bound", 1),
        (8, 11, 13, None, 1),
    )
    result_df = audit_childless_areas(spark, make_shop(legacy_areas=areas))
    assert collect_sorted_rows(result_df) == [(1, 8, None), (2, 9, "childless")]


def test_rebuilt_bounds_have_no_violations(spark, make_shop, target):
    areas = table(
        "id parent_id lft rgt",
        (1, 0, 9, 2),
        (2, 5, 1, 1),
        (3, 3, 1, 2),
        (4, 77, 3, 4),
        (5, 1, None, 6),
    )
    rebuild_area_bounds(spark, make_shop(legacy_areas=areas), target)
    assert read_stored_rows(spark, target, REBUILT_AREAS, "area_id", "lft", "rgt") == [
        (1, 1, 6),
        (2, 3, 4),
        (5, 2, 5),
    ]
    assert read_stored_rows(spark, target, UNREACHED_AREAS, "area_id") == [(3,), (4,)]
    assert find_bound_violations(Warehouse(spark, target).read(REBUILT_AREAS)).isEmpty()


def test_area_names_are_matched_level_by_level_without_lookahead(spark, make_shop):
    areas = table(
        "id parent_id name",
        (1, None, "North"),
        (2, 0, "north "),
        (3, None, "North East"),
        (4, 1, "Easton"),
        (5, 2, "Port"),
        (6, 1, "Hill"),
        (7, 6, "Old Town"),
    )
    orders = table(
        "id items_total_price shipping_state shipping_city shipping_district",
        (1, "1", "NORTH", "hill ", "old town"),
        (2, "1", "North", "Port", None),
        (3, "1", "North", None, "Old Town"),
    )
    users = table(
        "id address",
        (1, "north hill OldTown 5"),
        (2, "North Easton"),
        (3, "North Old Town"),
        (4, ""),
    )
    shop = make_shop(legacy_areas=areas, legacy_orders=orders, legacy_users=users)
    assert collect_sorted_rows(resolve_order_areas(spark, shop)) == [
        (1, 1, 6, 7, 3),
        (2, 1, None, None, 1),
        (3, 1, None, None, 1),
    ]
    assert collect_sorted_rows(backfill_member_areas(spark, shop)) == [
        (1, 1, 6, 7),
        (2, 3, None, None),
        (3, 1, None, None),
        (4, None, None, None),
    ]
