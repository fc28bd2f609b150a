"""Tests that compare sketch estimates with exact results and evaluate models on held-out rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cartferry.estimates import models, sketches
from cartferry.plans.scope import RANGED_TABLES
from cartferry.sources.legacy import COMMENTS, COUPONS
from tests.helpers import (
    create_duckdb_connection,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.shops import make_edge_case_tables, write_shop


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def shop(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        # Large enough to exceed the sketches' capacity and force approximation.
        return str(data_dir / "sf0.1")
    tables = make_edge_case_tables(seed=3) if request.param == "awkward" else {}
    return write_shop(tmp_path_factory.mktemp(request.param), **tables)


def get_normalized_values(shop, table, column, condition="true"):
    query = f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL AND {condition} ORDER BY 1"
    values = (
        value for (value,) in create_duckdb_connection(shop).sql(query).fetchall()
    )
    return [
        value.rstrip(" ").lower() if isinstance(value, str) else value
        for value in values
    ]


def test_cardinality_estimates_are_within_three_percent(spark, shop):
    report = collect_sorted_rows(sketches.approx_key_cardinality(spark, shop))
    assert len(report) == 10
    for table, column, value_count, estimate in report:
        values = get_normalized_values(shop, table, column)
        assert estimate <= value_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03, abs=2)


def test_reports_all_hot_keys_and_no_rare_keys(spark, shop):
    report = collect_sorted_rows(sketches.approx_hot_keys(spark, shop))
    for table, columns in sketches.SKEW_PRONE_COLUMNS.items():
        for column in columns:
            exact_counts = Counter(map(str, get_normalized_values(shop, table, column)))
            total_count = exact_counts.total()
            hot_keys = {row[2]: row[3:] for row in report if row[:2] == (table, column)}
            assert {
                key
                for key, count in exact_counts.items()
                if count >= 0.01 * total_count
            } <= set(hot_keys)
            for key, (value_count, estimate) in hot_keys.items():
                assert (
                    value_count == total_count
                    and exact_counts[key] >= 0.005 * total_count
                )
                assert estimate == pytest.approx(
                    exact_counts[key], abs=0.005 * total_count
                )


def test_key_ranges_are_contiguous_and_balanced(spark, shop):
    report = collect_sorted_rows(sketches.approx_balanced_key_ranges(spark, shop))
    for table in RANGED_TABLES:
        ids = get_normalized_values(shop, table, "id", "id > 0")
        ranges = [row[1:] for row in report if row[0] == table]
        assert len(ranges) == (32 if ids else 0)
        previous_end = cumulative_count = 0
        for range_number, start, end, row_count in ranges:
            cumulative_count += row_count
            assert (start, end, cumulative_count) == (
                previous_end,
                ids[cumulative_count - 1],
                bisect_right(ids, end),
            )
            assert cumulative_count == pytest.approx(
                range_number * len(ids) / 32, abs=0.002 * len(ids) + 1
            )
            previous_end = end
        assert cumulative_count == len(ids)


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, shop):
    load_predicates = {
        "order_total": "id > 0 AND items_total_price IS NOT NULL",
        "payment": "id > 0 AND lower(rtrim(trade_status, ' ')) = 'trade_success'",
    }
    report = collect_sorted_rows(sketches.approx_amount_quantiles(spark, shop))
    for measure, (table, column) in sketches.AMOUNT_COLUMNS.items():
        for population, truth_test in (
            ("loaded", "IS TRUE"),
            ("dropped", "IS NOT TRUE"),
        ):
            amounts = get_normalized_values(
                shop, table, column, f"({load_predicates[measure]}) {truth_test}"
            )
            quantile_rows = [
                row[2:] for row in report if row[:2] == (measure, population)
            ]
            assert [percentile for percentile, _, _ in quantile_rows] == (
                sketches.PERCENTILES if amounts else []
            )
            for percentile, value_count, amount in quantile_rows:
                ranks = range(
                    bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
                )
                assert value_count == len(amounts)
                assert (
                    min(abs(rank - value_count * percentile / 100) for rank in ranks)
                    <= 0.002 * value_count + 1
                )


@pytest.mark.parametrize(
    "learn, table, share_of_baseline",
    [
        (models.learn_coupon_use, models.COUPON_USE, 0.5),
        (models.learn_comment_visibility, models.COMMENT_VISIBILITY, 0.75),
    ],
)
def test_models_outperform_baseline_on_held_out_rows(
    spark, data_dir, target, learn, table, share_of_baseline
):
    predictions = [
        row[1:4] for row in learn(spark, str(data_dir / "sf0.1"), target).collect()
    ]
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    train_labels = [label for split, label, _ in predictions if split == "train"]
    test_rows = [
        (label, probability)
        for split, label, probability in predictions
        if split == "test"
    ]
    train_mean = sum(train_labels) / len(train_labels)
    model_mse = sum(
        (label - probability) ** 2 for label, probability in test_rows
    ) / len(test_rows)
    baseline_mse = sum((label - train_mean) ** 2 for label, _ in test_rows) / len(
        test_rows
    )
    assert model_mse <= share_of_baseline * baseline_mse
    [reported_metrics] = read_stored_rows(spark, target, f"{table}_error")
    assert reported_metrics == pytest.approx(
        (len(train_labels), len(test_rows), model_mse, baseline_mse)
    )


@pytest.mark.parametrize(
    "learn, table, flag",
    [
        (models.learn_coupon_use, COUPONS, "is_used"),
        (models.learn_comment_visibility, COMMENTS, "disabled"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, make_shop, learn, table, flag
):
    def predict_with_held_out_label(label):
        rows = [
            row | {flag: label} if row["id"] % 5 == 0 else row
            for row in make_edge_case_tables(seed=3)[table]
        ]
        return [
            row[3]
            for row in collect_sorted_rows(learn(spark, make_shop(**{table: rows})))
        ]

    assert predict_with_held_out_label(0) == pytest.approx(
        predict_with_held_out_label(1)
    )


@pytest.mark.parametrize(
    "label, p_used, p_hidden", [(None, 1.0, 0.0), (0, 0.0, 0.0), (1, 1.0, 1.0)]
)
def test_predictions_are_constant_with_fewer_than_two_training_classes(
    spark, make_shop, label, p_used, p_hidden
):
    flags_by_id = {1: label, 2: 2, 5: 0, 10: 1}
    shop = make_shop(
        legacy_coupons=[
            {"id": n, "coupon_string": "", "user_id": 1, "is_used": flag}
            for n, flag in flags_by_id.items()
        ],
        legacy_comments=[
            {"id": n, "disabled": flag} for n, flag in flags_by_id.items()
        ],
    )
    assert (
        collect_sorted_rows(models.learn_coupon_use(spark, shop), "p_used")
        == [(p_used,)] * 4
    )
    assert collect_sorted_rows(models.learn_comment_visibility(spark, shop))[1:] == [
        (2, "unknown", None, p_hidden, 1 - p_hidden),
        (5, "test", 0, p_hidden, 1),
        (10, "test", 1, p_hidden, 0),
    ]


def test_detects_spam_at_end_of_long_comment(spark, make_shop):
    # Synthetic comments.
    review_text = "质量很好"
    spam_text = "加群领券"
    labelled_rows = [
        {"id": n, "content": review_text + spam_text * (n % 2), "disabled": n % 2}
        for n in range(100)
    ]
    unlabelled_rows = [
        {"id": 100, "content": review_text * 5000},
        {"id": 101, "content": review_text * 5000 + spam_text},
    ]
    predictions_df = models.learn_comment_visibility(
        spark, make_shop(legacy_comments=labelled_rows + unlabelled_rows)
    )
    assert collect_sorted_rows(predictions_df, "comment_id", "status")[-2:] == [
        (100, 1),
        (101, 0),
    ]
