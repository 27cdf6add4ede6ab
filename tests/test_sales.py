"""Boundary tests for the sales and stock analyses, with hand-computed results."""

from datetime import date
from math import log

from saleday.plans.history.stock import stockout_lost_sales
from saleday.plans.pricing.deals import stock_cover
from saleday.plans.pricing.response import price_elasticity
from saleday.plans.sales.assortment import new_variant_ramp
from saleday.plans.sales.ddays import dday_hourly_pace, top_items_per_category
from saleday.plans.sales.window import (
    campaign_uplift,
    category_sales_rollup,
    rebate_spend_cube,
)
from tests.comparison import assert_same_rows
from tests.marketplace import DDAY, LOADED_AT, MIDMONTH, epoch, line, variant


def test_stock_cover_uses_positive_units_in_four_week_window(spark, make_tables):
    units = {
        "2024-10-02 23:59:59": 99,
        "2024-10-03": 4,
        DDAY: 10,
        MIDMONTH: -3,
        "2024-10-31": 99,
    }
    data_dir = make_tables(
        order_item_fact=[line(ts, item_amount=amount) for ts, amount in units.items()],
        model_dim=[
            variant(n, model_stock=stock) for n, stock in enumerate([7, -1, None], 1)
        ],
    )
    assert_same_rows(
        stock_cover(spark, data_dir).drop("model_id", "shop_id"),
        [(1, 7, 14, 10, 14.0, 3), (2, -1, 0, 0, None, 1), (3, None, 0, 0, None, None)],
    )


def test_lost_sales_use_sales_share_and_exclude_first_stockout_day(spark, make_tables):
    stocks = {(9, 1): 5, (9, 2): 5, (9, 30): 0, (10, 1): -1, (10, 2): 0, (10, 4): 0}
    history = [
        (1, 1, 1, 100, 0, 1, stock, date(2024, *day)) for day, stock in stocks.items()
    ]
    lines = [
        line("2024-09-01"),
        line("2024-09-02"),
        line("2024-09-02", item_id=2, gmv_usd=30),
    ]
    lines += [line("2024-09-30", item_id=2), line("2024-10-01", item_id=2, gmv_usd=200)]
    restocked = variant(grass_date=date(2024, 10, 2))
    data_dir = make_tables(
        order_item_fact=lines, model_history=history, model_dim=[restocked]
    )
    assert_same_rows(
        stockout_lost_sales(spark, data_dir),
        [
            (1, 1, date(2024, 9, 30), date(2024, 10, 1), True, 1, 10, 50.0),
            (1, 1, date(2024, 10, 4), date(2024, 10, 4), False, 1, 0, None),
        ],
    )


def test_partition_count_scales_with_stock_history_size(
    spark, make_tables, monkeypatch
):
    monkeypatch.setattr(
        "saleday.plans.history.stock._ROWS_PER_TASK", 100, raising=False
    )
    days = [date(2024, 9, day) for day in range(1, 31)]
    history = [
        (1, item, 1, 100, 0, 1, 30 - day.day, day)
        for item in range(100)
        for day in days
    ]
    stockouts = stockout_lost_sales(spark, make_tables(model_history=history))
    assert stockouts.rdd.getNumPartitions() >= len(history) / 100
    expected = [
        (item, 1, days[-1], days[-1], False, 28, 0, None) for item in range(100)
    ]
    assert_same_rows(stockouts, expected)


def test_elasticity_excludes_constant_price_series(spark, make_tables):
    prev = {"grass_date": date(2024, 10, 29)}
    catalogue = [
        variant(1),
        variant(1, model_price=50, **prev),
        variant(2),
        variant(2, **prev),
    ]
    lines = [
        line("2024-10-29", item_amount=3),
        line("2024-10-30"),
        line("2024-10-30", item_id=2),
    ]
    lines.append(line("2024-10-30", item_amount=50, is_wholesale=1))
    data_dir = make_tables(order_item_fact=lines, model_dim=catalogue)
    assert_same_rows(price_elasticity(spark, data_dir), [("Toys", 1, 2, -1 / log(2))])


def test_variant_age_is_relative_to_its_launch_date(spark, make_tables):
    launches = ["2024-10-06 23:59:59", "2024-09-30", "2024-07-31 23:59:59"]
    catalogue = [
        variant(n, model_create_timestamp=epoch(ts)) for n, ts in enumerate(launches, 1)
    ]
    lines = [
        *map(line, ["2024-10-05", "2024-10-06", "2024-10-12", "2024-10-13"]),
        line(item_id=3),
    ]
    ramp = new_variant_ramp(
        spark, make_tables(order_item_fact=lines, model_dim=catalogue)
    )
    cohort_week = date(2024, 9, 30)
    assert_same_rows(
        ramp, [(cohort_week, 0, 2, 1, 2, 20), (cohort_week, 1, 2, 1, 1, 10)]
    )


def test_hourly_pace_includes_every_hour_of_business_day(spark, make_tables):
    lines = [
        line(f"{DDAY} 00:59:59"),
        line(f"{DDAY} 23:59:59", gmv_usd=30),
        line("2024-10-11"),
    ]
    pace = dday_hourly_pace(spark, make_tables(order_item_fact=lines)).drop(
        "dday", "main_category"
    )
    zero_sales_hours = [(hour, 0, 0, 10, 0.25) for hour in range(1, 23)]
    assert_same_rows(
        pace, [(0, 1, 10, 10, 0.25), *zero_sales_hours, (23, 1, 30, 40, 1.0)]
    )


def test_ranks_top_twenty_items_and_breaks_ties_by_lowest_id(spark, make_tables):
    lines = [line(DDAY, item_id=item) for item in range(1, 23)]
    lines += [line(DDAY, item_id=22, model_id=2), line(item_id=21, gmv_usd=999)]
    top_items = top_items_per_category(spark, make_tables(order_item_fact=lines))
    expected = [(1, 22, 20, 2), *[(item + 1, item, 10, 1) for item in range(1, 20)]]
    assert_same_rows(top_items.drop("dday", "main_category"), expected)


def test_special_day_takes_precedence_over_dday_in_rebate_cube(spark, make_tables):
    lines = [
        line(DDAY, rebate_amt=10),
        line(DDAY, shop_id=2, gmv=0),
        line(rebate_amt=30),
    ]
    data_dir = make_tables(
        order_item_fact=lines, special_day_list=[("1", DDAY, LOADED_AT)]
    )
    assert_same_rows(
        rebate_spend_cube(spark, data_dir).filter("rolled_up IN (5, 7)"),
        [
            (5, None, "special", None, 1, 1, 10, 100, 0.1),
            (5, None, "dday", None, 1, 0, 0, 0, None),
            (5, None, "ordinary", None, 1, 1, 30, 100, 0.3),
            (7, None, None, None, 3, 1, 40, 200, 0.2),
        ],
    )


def test_uplift_counts_baseline_days_across_all_items(spark, make_tables):
    lines = [line(), line(DDAY, gmv_usd=30), line(MIDMONTH, item_id=2)]
    lines.append(line("2024-10-08", item_id=2, gmv_usd=0))
    uplift = campaign_uplift(spark, make_tables(order_item_fact=lines))
    assert_same_rows(
        uplift, [(1, 30, 0, 10, 2, 6.0, 0.0), (2, 0, 10, 0, 2, None, None)]
    )


def test_multi_category_order_counts_once_per_rollup_level(spark, make_tables):
    lines = [
        line(DDAY, order_id=1),
        line(order_id=1, line_no=2, item_id=9),
        line(order_id=2),
    ]
    data_dir = make_tables(order_item_fact=lines, model_dim=[variant()])
    assert_same_rows(
        category_sales_rollup(spark, data_dir),
        [
            (2, "Toys", "Other", 2, 1, 1, 20, 10),
            (2, None, None, 1, 1, 1, 10, 0),
            (1, "Toys", None, 2, 1, 1, 20, 10),
            (1, None, None, 1, 1, 1, 10, 0),
            (0, None, None, 2, 1, 2, 30, 10),
        ],
    )
