"""Tests that skew-aware joins, sequences and windows match native Spark while spreading hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartferry.operators.key_ranges import compute_range_boundaries, range_index
from cartferry.operators.ordering import (
    SPLIT_ID_COLUMN,
    with_group_window_columns,
    split_hot_groups,
    with_sequence,
)
from cartferry.operators.skew import detect_hot_keys, skew_join
from cartferry.operators.updates import KeyedUpdate, update_where_in
from cartferry.runtime import materialize
from tests.helpers import (
    collect_multiset,
    create_df,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
)


def create_skewed_df(spark, size=3000):
    """Create a DataFrame where 60% of rows have key 7, 20% have a null key and the rest have unique keys."""
    bucket = F.col("id") % 10
    return spark.range(size).withColumn(
        "key", F.when(bucket < 6, 7).when(bucket >= 8, F.col("id"))
    )


def create_odd_keys_df(spark, size=3000):
    return spark.range(1, size, 2).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )


def test_detects_hot_keys_including_null(spark_at_scale):
    assert len(detect_hot_keys(create_skewed_df(spark_at_scale), ["key"])) == 2
    assert detect_hot_keys(spark_at_scale.range(3000), ["id"]) == {}
    assert detect_hot_keys(spark_at_scale.range(0), ["id"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_native_join(spark_at_scale, how):
    df = create_skewed_df(spark_at_scale)
    lookup_df = create_odd_keys_df(spark_at_scale)
    assert collect_multiset(skew_join(df, lookup_df, "key", how)) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_skew_join_spreads_hot_key_across_partitions(spark_at_scale):
    df = create_skewed_df(spark_at_scale)
    lookup_df = create_odd_keys_df(spark_at_scale)
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) >= 0.6
    assert max_partition_fraction(skew_join(df, lookup_df, "key")) < 0.5


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(spark):
    df = create_skewed_df(spark, 30)
    lookup_df = create_odd_keys_df(spark, 10_000_000)
    result_df = skew_join(df, lookup_df, "key")
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(result_df)
    assert collect_multiset(result_df) == collect_multiset(
        df.join(create_odd_keys_df(spark, 30), "key", "left")
    )


def test_small_input_pushes_key_range_down_to_lookup_scan(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    lookup_df = materialize(create_odd_keys_df(session))
    result_df = skew_join(
        create_df(session, "id long, key int", [(1, 2001), (2, 2010), (3, None)]),
        lookup_df,
        "key",
    )
    assert "GreaterThanOrEqual(key,2001), LessThanOrEqual(key,2010)" in get_query_plan(
        result_df
    )
    assert collect_sorted_rows(result_df, "id", "value") == [
        (1, -2001),
        (2, None),
        (3, None),
    ]
    assert collect_sorted_rows(
        skew_join(create_df(session, "id long, key int", [(1, None)]), lookup_df, "key")
    ) == [(None, 1, None)]


def test_skew_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(create_skewed_df(spark), create_odd_keys_df(spark), "key", "full")


@pytest.mark.parametrize("input_partitions", [1, 7])
def test_sequence_is_contiguous_regardless_of_ties_and_input_order(
    spark_at_scale, input_partitions
):
    df = create_skewed_df(spark_at_scale).repartition(input_partitions)
    numbered_df = with_sequence(df, ["key", "id"], "number", after=2**40)
    sequence_numbers = [
        number
        for _, _, number in collect_sorted_rows(numbered_df, "key", "id", "number")
    ]
    assert sequence_numbers == list(range(2**40 + 1, 2**40 + 3001))
    assert len(numbered_df.inputFiles()) > 1


def test_windows_over_split_groups_match_native_windows(spark_at_scale):
    value = F.when(F.col("id") % 7 > 0, F.col("id") % 5)
    df = (
        create_skewed_df(spark_at_scale)
        .fillna(-1)
        .withColumns({"value": value, "weight": F.col("id") % 3})
    )
    split_df = split_hot_groups(df, "key", "id")
    assert (
        split_df.groupBy("key", SPLIT_ID_COLUMN).count().agg(F.max("count")).first()[0]
        < 600
    )

    # This filter removes every row from some splits.
    predicate = ~F.col("id").between(500, 1700)
    result_df = with_group_window_columns(
        split_df.filter(predicate),
        "key",
        "id",
        running=["weight"],
        previous=["value"],
        following=["value"],
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_columns = (
        function.over(window)
        for function in (F.sum("weight"), F.lag("value"), F.lead("value"))
    )
    assert collect_sorted_rows(
        result_df, "id", "running_weight", "previous_value", "following_value"
    ) == collect_sorted_rows(df.filter(predicate).select("id", *expected_columns))


def test_key_ranges_are_balanced_across_gaps_and_preserve_64_bit_precision(spark):
    ids_df = spark.range(1, 901).union(spark.range(2**62, 2**62 + 100))
    boundaries = compute_range_boundaries(ids_df, "id", 20)
    assert boundaries[-2:] == [2**62 + 49, 2**62 + 99]
    assert all(
        49 <= size <= 51
        for _, size in ids_df.groupBy(range_index(F.col("id"), boundaries))
        .count()
        .collect()
    )
    assert compute_range_boundaries(ids_df.limit(0), "id", 20) == []


def test_keyed_updates_apply_in_order_and_ignore_unmatched_keys(spark):
    df = create_df(spark, "id long, a int, b int", [(1, 0, 0), (2, 0, 0), (3, 0, None)])
    updates = [
        KeyedUpdate(
            create_df(spark, "key long", [(1,), (1,), (2,), (9,), (None,)]), {"a": 5}
        ),
        KeyedUpdate(create_df(spark, "key long", [(2,)]), {"a": 6, "b": F.col("a")}),
        KeyedUpdate(create_df(spark, "key long", []), {"b": 1}),
    ]
    assert collect_sorted_rows(update_where_in(df, "id", updates)) == [
        (1, 5, 0, 1),
        (2, 6, 5, 2),
        (3, 0, None, 0),
    ]
