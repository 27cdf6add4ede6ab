"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from saleday.plans.estimates.distributions import (
    approx_best_sellers,
    approx_price_quantiles,
)
from saleday.plans.estimates.reach import (
    approx_distinct_orders,
    shop_day_sketches,
    store_sketches,
)
from saleday.sources.tables import Tables
from tests.comparison import run_query
from tests.marketplace import DDAY, line


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_dir, awkward_dir):
    return sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def test_distinct_order_and_variant_counts_are_within_error_bounds(spark, folder):
    rows = run_query(
        folder,
        """-- uses: dated_orders, campaign_window_days
        SELECT campaign_date, shop_id, count(*), count(DISTINCT order_id),
               count(DISTINCT (item_id, model_id))
        FROM dated_orders JOIN campaign_window_days USING (business_day)
        WHERE NOT is_excluded GROUP BY ALL""",
    )
    approx_rows = sorted(approx_distinct_orders(spark, folder).collect())
    exact_rows = sorted(rows)
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    pairs = [
        pair
        for approx, exact in zip(approx_rows, exact_rows)
        for pair in zip(approx[3:], exact[3:])
    ]
    assert all(
        approx >= 1 and abs(approx - exact) <= max(0.15 * exact, 5)
        for approx, exact in pairs
    )
    assert sum(
        abs(approx - exact) <= max(0.05 * exact, 2) for approx, exact in pairs
    ) >= 0.99 * len(pairs)


def test_recomputes_sketches_for_selected_day_only(spark, make_tables, tmp_path):
    def make_orders_df(*lines):
        return Tables(spark, make_tables(order_item_fact=list(lines)))[
            "order_item_fact"
        ]

    table = shop_day_sketches(spark, str(tmp_path))
    store_sketches(table, make_orders_df(line(), line(DDAY)))
    store_sketches(
        table,
        make_orders_df(line(), line(), line(DDAY), line(DDAY)),
        [date(2024, 10, 10)],
    )
    assert sorted(table.read().select("business_day", "lines").collect()) == [
        (date(2024, 10, 7), 1),
        (date(2024, 10, 10), 2),
    ]


def test_price_quantiles_are_within_error_bounds(spark, folder):
    rows = run_query(
        folder,
        """-- uses: dated_orders, current_models
        SELECT main_category, flash::INT, list(item_price_pp ORDER BY item_price_pp)
        FROM dated_orders LEFT JOIN current_models USING (item_id, model_id)
        WHERE item_price_pp > 0 GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:] for row in approx_price_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(rows)
    for category, is_flash, prices in rows:
        line_count, *quantiles = estimates[category, is_flash]
        assert line_count == len(prices)
        for prob, price in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(prices, price)
            upper_rank = bisect_right(prices, price)
            assert lower_rank < upper_rank
            assert (
                lower_rank / line_count <= prob + 0.005
                and upper_rank / line_count >= prob - 0.005
            )


def test_price_quantiles_preserve_decimal_precision(spark, make_tables):
    price = Decimal("99999999999999.9997")
    quantiles_df = approx_price_quantiles(
        spark, make_tables(order_item_fact=[line(item_price_pp=price)])
    )
    assert quantiles_df.collect() == [(None, 0, 1, price, price, price, price)]


def assert_best_sellers(spark, data_dir):
    rows = run_query(
        data_dir,
        """-- uses: dated_orders
        SELECT business_day, item_id, model_id, sum(count(*)) OVER (PARTITION BY business_day),
               count(*)
        FROM dated_orders GROUP BY business_day, item_id, model_id""",
    )
    exact = {row[:3]: row[3:] for row in rows}
    estimates = {
        row[:3]: row[3:] for row in approx_best_sellers(spark, data_dir).collect()
    }
    assert {
        key for key, (day_total, count) in exact.items() if count > 0.002 * day_total
    } <= set(estimates)
    for key, (day_total, estimate) in estimates.items():
        assert exact[key][0] == day_total
        assert exact[key][1] >= 0.001 * day_total
        assert abs(estimate - exact[key][1]) <= 0.001 * day_total


def test_best_sellers_are_within_error_bounds(spark, folder):
    assert_best_sellers(spark, folder)


def test_best_sellers_when_variant_count_exceeds_sketch_capacity(spark, make_tables):
    frequent_lines = [
        line(item_id=-n, model_id=-n) for n in range(1, 40) for _ in range(4 * n)
    ]
    long_tail_lines = [line(item_id=n) for n in range(40_000)]
    lines = frequent_lines[::2] + long_tail_lines + frequent_lines[1::2]
    assert_best_sellers(spark, make_tables(order_item_fact=lines))
