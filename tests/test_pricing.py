"""Boundary-value tests for the price checks."""

from datetime import date

from saleday.plans.pricing.deals import deal_price_check, deal_shortlist
from saleday.plans.pricing.discounts import (
    flash_discount_depth,
    price_outlier_lines,
    price_raised_before_dday,
    trailing_lowest_price,
)
from saleday.plans.sales.assortment import variant_sales_concentration
from tests.comparison import assert_same_rows
from tests.marketplace import DDAY, line, variant


def test_lookback_is_thirty_calendar_days(spark, make_tables):
    prices = {"2024-09-01": 10, "2024-10-01": 20, "2024-10-02": 15, "2024-10-03": 15}
    lines = [line(day, item_price_pp=price) for day, price in prices.items()]
    lowest_prices_df = trailing_lowest_price(spark, make_tables(order_item_fact=lines))
    assert sorted(row[2:] for row in lowest_prices_df.collect()) == [
        (date(2024, 9, 1), 10, None, 0, False),
        (date(2024, 10, 1), 20, 10, 1, False),
        (date(2024, 10, 2), 15, 20, 1, True),
        (date(2024, 10, 3), 15, 15, 2, False),
    ]


def test_flags_price_increase_of_exactly_ten_percent(spark, make_tables):
    prices = {1: (100, 110, 100), 2: (100, "109.9999", 100), 3: (100, 110, "99.9999")}
    lines = [
        line(day, item_id=item, item_price_pp=price)
        for item, history in prices.items()
        for day, price in zip(["2024-10-02", "2024-10-03", DDAY], history, strict=True)
    ]
    increases_df = price_raised_before_dday(spark, make_tables(order_item_fact=lines))
    assert dict(increases_df.select("item_id", "is_sham_discount").collect()) == {
        1: True,
        3: False,
    }


def test_flash_discount_uses_lowest_strictly_earlier_regular_price(spark, make_tables):
    lines = [line("2024-08-01", item_price_pp=price) for price in (100, 200)]
    lines += [line(DDAY, item_price_pp=10)]
    lines += [
        line(day, item_price_pp=50, flash_sale_type_id=1)
        for day in ("2024-08-01", DDAY)
    ]
    depth_df = flash_discount_depth(spark, make_tables(order_item_fact=lines))
    assert_same_rows(depth_df, [(1, 1, 2, 1, 0, 0.5)])


def test_outliers_require_over_tenfold_deviation_and_more_than_four_prices(
    spark, make_tables
):
    prices = ["9.9999", 10, 100, 100, 1000, "1000.0001"]
    lines = [line(order_id=n, item_price_pp=price) for n, price in enumerate(prices)]
    lines += [
        line(item_id=2, item_price_pp=price) for price in (100, 100, 100, 9000, None)
    ]
    outliers_df = price_outlier_lines(spark, make_tables(order_item_fact=lines))
    assert_same_rows(
        outliers_df.select("order_id", "direction"), [(0, "low"), (5, "high")]
    )


def test_deal_price_check_classifies_current_price(spark, make_tables):
    current_prices = {1: 80, 2: 100, 3: 101, 4: None}
    lines = [line(item_id=item) for item in current_prices]
    lines += [
        line(item_id=item, item_price_pp=80, flash_sale_type_id=3)
        for item in current_prices
    ]
    catalogue = [
        variant(item, model_price=price) for item, price in current_prices.items()
    ]
    data_dir = make_tables(order_item_fact=lines, model_dim=[*catalogue, variant(5)])
    assert_same_rows(
        deal_price_check(spark, data_dir).select("item_id", "verdict", "cut_needed"),
        [
            (1, "best_price", 0),
            (2, "best_regular_price", 20),
            (3, "dearer", 21),
            (4, "no_price", None),
            (5, "no_history", None),
        ],
    )


def test_shortlist_excludes_ineligible_best_sellers(spark, make_tables):
    lines = [
        line(item_id=item, gmv_usd=100 - item, item_price_pp=90) for item in range(2, 6)
    ]
    data_dir = make_tables(
        order_item_fact=[line(shop_id=2, gmv_usd=500), *lines],
        model_dim=[variant(1), variant(2, model_stock=0), variant(3, item_status=3)]
        + [variant(4), variant(5)],
        shop_penalty=[(2, "2024-10-01", "2024-12-01")],
    )
    shortlist_df = deal_shortlist(spark, data_dir, places=1)
    assert_same_rows(
        shortlist_df.select("item_id", "price_to_ask", "place"), [(4, 90, 1)]
    )


def test_abc_class_ends_exactly_at_cumulative_share_threshold(spark, make_tables):
    lines = [
        line(item_id=n, gmv_usd=usd) for n, usd in enumerate([40, 40, 15, 5, 0, -9])
    ]
    ranked_df = variant_sales_concentration(spark, make_tables(order_item_fact=lines))
    assert_same_rows(
        ranked_df.select("item_id", "place", "running_share", "abc_class"),
        [(0, 1, 0.4, "A"), (1, 2, 0.8, "A"), (2, 3, 0.95, "B"), (3, 4, 1.0, "C")],
    )


def test_shortlist_ranks_variants_by_sales_and_ignores_outlier_prices(
    spark, make_tables
):
    lines = [line(item_price_pp=price) for price in (0, 1, 90, 100, 100, 100)]
    lines += [
        line(item_id=2, shop_id=shop, item_price_pp=100 - 5 * shop)
        for shop in (2, 3, 4)
    ]
    lines += [line(item_id=3, item_price_pp="0.95"), line(item_id=4, gmv_usd=9)]
    data_dir = make_tables(
        order_item_fact=lines, model_dim=[variant(item) for item in (1, 2, 3, 4)]
    )
    shortlist_df = deal_shortlist(spark, data_dir, places=3)
    assert_same_rows(
        shortlist_df.select(
            "place", "item_id", "shop_id", "total_gmv_usd", "price_to_ask"
        ),
        [(1, 1, 1, 60, 90), (2, 2, 2, 30, 80), (3, 3, 1, 10, 100)],
    )
