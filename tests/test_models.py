"""Test the models against held-out outcomes, synthetic effects and brute-force references."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest

from saleday.models.categories import category_from_item_name
from saleday.models.forecast import dday_demand_forecast
from saleday.models.incrementality import campaign_incremental_sales
from saleday.models.propensity import SCORING_DAY, variant_sale_propensity
from saleday.models.recommendation import deal_price_recommendation
from saleday.models.segments import FEATURES, shop_segments
from saleday.plans.pricing.response import daily_price_index
from tests.comparison import assert_same_rows, run_query
from tests.marketplace import (
    DDAY,
    LOADED_AT,
    make_edge_case_tables,
    epoch,
    line,
    variant,
)


def make_tables_changed_from(first_changed_day: str) -> dict:
    """Build the edge-case tables with sales replaced and snapshots dropped from the given day."""
    tables = make_edge_case_tables(seed=1)
    cutoff = date.fromisoformat(first_changed_day)
    past = [
        row
        for row in tables["order_item_fact"]
        if row["create_timestamp"] < epoch(str(cutoff))
    ]
    return tables | {
        "order_item_fact": past + [line(first_changed_day, item_id=2, model_id=0)] * 50,
        "model_dim": [row for row in tables["model_dim"] if row["grass_date"] < cutoff],
    }


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_four_week_mean_baseline(spark, sample_dir, size):
    forecast = dday_demand_forecast(spark, sample_dir(size)).collect()
    expected = run_query(
        sample_dir(size),
        """-- uses: dated_orders
        SELECT item_id, coalesce(sum(units) FILTER (before = 0), 0),
               coalesce(sum(units) FILTER (before BETWEEN 1 AND 28), 0) / 28
        FROM (SELECT *, greatest(item_amount, 0) AS units,
                     DATE '2024-10-10' - business_day AS before FROM dated_orders)
        GROUP BY ALL HAVING max(before) > 0""",
    )
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(0 <= row.predicted_units < math.inf for row in forecast)
    error = sum(abs(row.predicted_units - row.actual_units) for row in forecast)
    assert error <= 0.95 * sum(
        abs(row.baseline_units - row.actual_units) for row in forecast
    )


def test_forecast_does_not_leak_future_data(spark, awkward_dir, make_tables):
    original_df, modified_df = (
        dday_demand_forecast(spark, data_dir).select("item_id", "predicted_units")
        for data_dir in (awkward_dir, make_tables(**make_tables_changed_from(DDAY)))
    )
    assert sorted(original_df.collect()) == sorted(modified_df.collect())


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_propensity_separates_sold_from_unsold_variants(spark, sample_dir, size):
    rows = variant_sale_propensity(spark, sample_dir(size)).collect()
    outcomes = run_query(
        sample_dir(size),
        """-- uses: dated_orders
        SELECT item_id, model_id, count(order_id) > 0
        FROM (FROM model_dim WHERE grass_date = '2024-10-25' AND model_status = 1)
        LEFT JOIN (FROM dated_orders WHERE business_day BETWEEN '2024-10-26' AND '2024-10-31')
            USING (item_id, model_id)
        GROUP BY ALL""",
    )
    assert_same_rows([row[:3] for row in rows], outcomes)
    sold, probability = (np.array(column) for column in list(zip(*rows))[2:])
    roc_auc = (np.sign(probability[sold][:, None] - probability[~sold]).mean() + 1) / 2
    assert roc_auc >= 0.8
    assert np.mean((probability - sold) ** 2) < sold.var()


def test_propensity_does_not_leak_future_data(spark, awkward_dir, make_tables):
    original_df, modified_df = (
        variant_sale_propensity(spark, data_dir).drop("did_sell")
        for data_dir in (
            awkward_dir,
            make_tables(**make_tables_changed_from("2024-10-26")),
        )
    )
    assert sorted(original_df.collect()) == sorted(modified_df.collect())


def test_propensity_scores_variants_without_sales_history(spark, make_tables):
    data_dir = make_tables(
        model_dim=[variant(item, grass_date=SCORING_DAY) for item in (1, 2)]
    )
    rows = variant_sale_propensity(spark, data_dir).collect()
    assert [row.sale_probability for row in rows] == [0.25, 0.25]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_clusters(spark, sample_dir, size):
    rows = shop_segments(spark, sample_dir(size)).collect()
    features = run_query(
        sample_dir(size),
        """-- uses: dated_orders, ddays
        SELECT shop_id, ln(count(*)), avg(flash::INT), avg((rebate_amt > 0 IS true)::INT),
               count(dday) / count(*)
        FROM dated_orders LEFT JOIN ddays ON dday = business_day GROUP BY ALL""",
    )
    assert_same_rows([row[:-1] for row in rows], features)
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_shops_with_identical_features_share_a_segment(spark, make_tables):
    data_dir = make_tables(
        order_item_fact=[line(shop_id=shop) for shop in (1, 2, 3, 3)]
    )
    segments_df = shop_segments(spark, data_dir).select("shop_id", "segment")
    assert dict(segments_df.collect()) == {1: 0, 2: 0, 3: 1}


@pytest.mark.parametrize(("size", "accuracy"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_item_names_predict_held_out_categories(spark, sample_dir, size, accuracy):
    held_out = (
        category_from_item_name(spark, sample_dir(size))
        .filter("usage = 'test'")
        .collect()
    )
    assert (
        fmean(row.predicted_category == row.known_category for row in held_out)
        >= accuracy
    )


def test_categories_are_learned_from_training_items_only(spark, make_tables):
    catalogue = [
        variant(1, category="Toys", item_name="wooden train"),
        variant(1, model_id=2, category="Pantry", item_name="wooden spoon"),
        variant(2, category="Toys", item_name="paper kite"),
        variant(3, category="Pantry", item_name="green tea"),
        variant(5, category="Garden", item_name="  GREEN Tea "),
        variant(6, category=None, item_name=None),
    ]
    rows = sorted(
        category_from_item_name(spark, make_tables(model_dim=catalogue)).collect()
    )
    assert rows[0] == (1, "Toys", "train", "Toys")
    assert rows[3:] == [
        (5, "Garden", "test", "Pantry"),
        (6, None, "unlabelled", "Toys"),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_price_index_matches_alternating_means_reference(
    spark, sample_dir, awkward_dir, tables
):
    data_dir = sample_dir("sf0.01") if tables == "sample" else awkward_dir
    log_prices = run_query(
        data_dir,
        """-- uses: dated_orders
        SELECT (item_id, model_id), business_day, ln(avg(item_price_pp))
        FROM dated_orders WHERE item_price_pp > 0 GROUP BY ALL""",
    )
    by_variant = defaultdict(dict)
    by_day = defaultdict(dict)
    for key, day, value in log_prices:
        by_variant[key][day] = by_day[day][key] = value

    def mean_residuals(groups: dict, offsets: dict) -> dict:
        return {
            k: fmean(v - offsets[o] for o, v in group.items())
            for k, group in groups.items()
        }

    effects = dict.fromkeys(by_day, 0.0)
    for _ in range(10):
        effects = mean_residuals(by_day, mean_residuals(by_variant, effects))
    baseline = effects[min(effects)]
    expected = [
        (day, len(by_day[day]), 100 * math.exp(effects[day] - baseline))
        for day in by_day
    ]
    assert_same_rows(daily_price_index(spark, data_dir), expected)


def test_recovers_synthetic_campaign_effects(spark, make_tables):
    days = [date(2024, 9, 12) + timedelta(days=n) for n in range(50)]
    regular = {str(day): 150 if day.weekday() >= 5 else 100 for day in days}
    regular |= {
        "2024-10-09": 100 - 25,
        DDAY: 100 - 30,
        "2024-10-12": 150 - 15,
        "2024-10-15": 999,
    }
    lines = [line(day, gmv_usd=usd) for day, usd in regular.items()]
    lines.append(line(DDAY, gmv_usd=500, flash_sale_type_id=1))
    # A second shop has constant sales, except on its own special day a week before the D-day.
    lines += [
        line(day, shop_id=2, gmv_usd=800 if day == "2024-10-03" else 40)
        for day in regular
    ]
    data_dir = make_tables(
        order_item_fact=lines,
        model_dim=[variant()],
        special_day_list=[("2", "2024-10-03", LOADED_AT)],
    )
    metrics = (610.0, 140.0, 500.0, -30.0, -40.0, 430.0, 0.0, 430 / 610)
    expected = [(date(2024, 10, 10), "Toys", *metrics)]
    assert_same_rows(campaign_incremental_sales(spark, data_dir), expected)


def test_standard_errors_are_calibrated_under_null_effect(spark, make_tables):
    rng, items = random.Random(5), range(200)
    days = [str(date(2024, 9, 12) + timedelta(days=n)) for n in range(50)]
    lines = [
        line(day, item_id=item, gmv_usd=rng.randrange(99))
        for item in items
        for day in days
    ]
    data_dir = make_tables(
        order_item_fact=lines,
        model_dim=[variant(item, category=f"category {item}") for item in items],
    )
    rows = campaign_incremental_sales(spark, data_dir).collect()
    z_scores = np.array([row.incremental_usd / row.standard_error_usd for row in rows])
    assert abs(z_scores.mean()) < 0.25
    assert 0.85 < z_scores.std() < 1.2


def test_price_recommendation_includes_reason_code(spark, make_tables):
    catalogue = [
        variant(1),
        variant(2),
        variant(3, model_stock=1),
        variant(4, model_stock=0),
    ]
    catalogue += [variant(5), variant(6, model_price=None), variant(7, model_status=0)]
    lines = [line(DDAY, item_id=item, item_amount=10) for item in (1, 2, 3, 4, 6, 7)]
    lines += [line(item_id=1, item_price_pp=80), line(item_id=2, item_price_pp=1)]
    result_df = deal_price_recommendation(
        spark, make_tables(order_item_fact=lines, model_dim=catalogue)
    )
    assert sorted(result_df.select("item_id", "advice", "deal_price").collect()) == [
        (1, "cut", 80),
        (2, "keep_price", 100),
        (3, "stock_limited", 100),
        (4, "no_stock", None),
        (5, "no_history", None),
        (6, "no_price", None),
    ]


def test_recommendation_keeps_rebate_counts_all_units_and_flags_discount_limit(
    spark, make_tables
):
    catalogue = [
        variant(1, model_price=590, model_rebate_amt=35),
        variant(2),
        variant(3),
    ]
    lines = [
        line(DDAY, item_price_pp=590, rebate_amt=35),
        line(DDAY, item_id=3, item_price_pp=30),
    ]
    lines += [line(DDAY, item_id=2, item_price_pp=price) for price in (100, 1, 0, None)]
    data_dir = make_tables(order_item_fact=lines, model_dim=catalogue)
    cols = [
        "advice",
        "deal_price",
        "deal_rebate",
        "dday_demand",
        "is_at_discount_limit",
    ]
    assert_same_rows(
        deal_price_recommendation(spark, data_dir, max_discount_percent=62).select(
            "item_id", *cols
        ),
        [
            (1, "keep_price", 590, 35, 1.0, False),
            (2, "keep_price", 100, 0, 4.0, False),
            (3, "cut", 38, 0, 1.0, True),
        ],
    )


def test_recommended_discount_maximises_net_sales(spark, sample_dir):
    result_df = deal_price_recommendation(spark, sample_dir("sf0.01")).dropna(
        subset="deal_price"
    )

    def min_net_price(row) -> Decimal:
        current_net_price = row.model_price + (row.model_rebate_amt or 0)
        return min(current_net_price, row.accepted_price or current_net_price)

    def net_sales(row, price: Decimal) -> float:
        rebate = max(min_net_price(row) - price, 0)
        demand = row.dday_demand * (float(price) / row.mean_price) ** row.elasticity
        units = demand if row.model_stock is None else min(demand, row.model_stock)
        is_within_rebate_cap = rebate <= max(price / 10, row.model_rebate_amt or 0)
        return float(price - rebate) * units if is_within_rebate_cap else 0.0

    recommendations = result_df.collect()
    assert len(recommendations) > 500
    for row in recommendations:
        assert row.deal_price + row.deal_rebate >= min_net_price(row)
        best = max(
            net_sales(row, row.model_price * (100 - pct) / 100)
            for pct in range(0, 55, 5)
        )
        assert float(
            row.deal_price - row.deal_rebate
        ) * row.expected_units == pytest.approx(best)
