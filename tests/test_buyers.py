"""Test cohorts and the exclusive-price audit against hand-computed results for synthetic buyers."""

from datetime import date, datetime

import pytest

from saleday.plans.buyers.cohorts import buyer_cohort_retention
from saleday.plans.buyers.orders import exclusive_price_audit
from tests.comparison import assert_same_rows
from tests.marketplace import DDAY, LOADED_AT, epoch, line


@pytest.fixture(scope="module")
def folder(make_tables):
    def make_line(order_id: int, at: str, promotion_id: int = 0, **changes) -> dict:
        return line(at, order_id=order_id, item_promotion_id=promotion_id, **changes)

    lines = [
        make_line(2, "2024-10-06 23:59:59", 7),
        make_line(3, "2024-10-06 23:59:59", 7),
        *[make_line(1, "2024-10-21", 7)] * 2,
        make_line(1, "2024-10-21", line_no=2),
        make_line(4, DDAY),
        make_line(5, "2024-10-14", 7),
        make_line(5, "2024-10-14", arrived_at=datetime(2024, 10, 30)),
        make_line(6, "2024-10-30", 7),
    ]
    buyers = [(1, 10), (2, 10), (3, 10), (4, 20), (5, 20), (6, None), (99, 20)]
    promotions = [("7", LOADED_AT)] * 2
    return make_tables(
        order_item_fact=lines, order_buyer=buyers, exclusive_promo=promotions
    )


def test_audit_flags_exclusive_prices_after_first_order(spark, folder):
    assert_same_rows(
        exclusive_price_audit(spark, folder),
        [
            (3, 10, epoch("2024-10-06 23:59:59"), 2, 1, 1, 1, 10),
            (1, 10, epoch("2024-10-21"), 2, 2, 2, 1, 10),
        ],
    )


def test_cohort_retention_includes_weeks_without_orders(spark, folder):
    assert_same_rows(
        buyer_cohort_retention(spark, folder),
        [
            (date(2024, 9, 30), "exclusive", 0, 1, 1, 2, 20, 20.0),
            (date(2024, 9, 30), "exclusive", 1, 1, 0, 0, 0, 20.0),
            (date(2024, 9, 30), "exclusive", 2, 1, 0, 0, 0, 20.0),
            (date(2024, 9, 30), "exclusive", 3, 1, 1, 1, 20, 40.0),
            (date(2024, 10, 7), "dday", 0, 1, 1, 1, 10, 10.0),
            (date(2024, 10, 7), "dday", 1, 1, 1, 1, 10, 20.0),
            (date(2024, 10, 7), "dday", 2, 1, 0, 0, 0, 20.0),
        ],
    )
