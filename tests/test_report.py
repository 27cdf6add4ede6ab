"""Tests for the report's business rules, using small datasets with hand-computed results.

All users, including the SQL injection string, are synthetic test data.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from saleday import defaults
from saleday.plans.quality.exclusions import (
    order_line_exclusion_funnel,
    promo_exclusion_strict,
)
from saleday.plans.report.assembly import campaign_report
from saleday.plans.report.campaigns import AmbiguousCampaignError, campaign_window_days
from saleday.plans.report.catalogue import catalogue_snapshot
from saleday.plans.report.lines import qualified_order_lines
from saleday.plans.report.params import ReportParams
from saleday.plans.report.penalties import cutoff_day, penalised_shops
from saleday.sources.tables import SchemaMismatchError
from tests.marketplace import DDAY, LOADED_AT, MIDMONTH, campaign, line, variant

SPECIAL_DAY = "2024-10-03"


@pytest.fixture(scope="module")
def shop_floor(make_tables):
    """Create input tables with one item per rule. Items default to shop 1, which has no tier."""
    lines = [
        *[line(item_price_pp=100)] * 3,
        line(
            DDAY, item_price_pp=60, rebate_amt=20, item_amount=2, flash_sale_type_id=0
        ),
        line(MIDMONTH, item_price_pp=130, item_amount=5),
        line(SPECIAL_DAY, item_price_pp=1, item_amount=7),
        line(item_id=2, is_wholesale=1),
        line(item_id=3),
        line(item_id=4),
        line(item_id=6, shop_id=2),
        line(item_id=7, model_id=23),
    ]
    catalogue = [
        variant(1),
        variant(2),
        variant(3, model_status=0),
        variant(5, model_status=0),
    ]
    catalogue += [
        variant(6, shop_id=2, category="Pantry"),
        variant(7, 23),
        variant(72, 3),
    ]
    grants = ["Overall Platform"], ["Overall Platform", "Toys"], ["CB", "LT"]
    users = defaults.PLATFORM_USER, "two@staff.example", "buckets@staff.example"
    return make_tables(
        order_item_fact=lines,
        model_dim=catalogue,
        special_day_list=[("1.0", SPECIAL_DAY, LOADED_AT)],
        seller_tier=[(2, "CB", "CB-1", LOADED_AT), (2, "MT", "MT-A", LOADED_AT)],
        managed_seller=[(" 2 ", "Pantry", LOADED_AT), ("1", "toys", LOADED_AT)],
        shop_penalty=[(2, "2024-10-30", "2024-10-30")],
        staff_access=[
            (user, s, LOADED_AT) for user, scopes in zip(users, grants) for s in scopes
        ],
    )


@pytest.fixture(scope="module")
def rows_of(spark, shop_floor):
    report = campaign_report(spark, shop_floor).collect()
    return lambda item_id: [row for row in report if row.item_id == item_id]


def test_price_metrics_use_distinct_prices_and_exclude_special_days(rows_of):
    (row,) = rows_of(1)
    assert (row.avg_price_incl_flash, row.lowest_price_incl_flash) == (100, 70)
    assert (row.avg_price_excl_flash, row.lowest_price_excl_flash) == (115, 100)


def test_midmonth_lines_also_count_as_ordinary_sales(rows_of):
    (row,) = rows_of(1)
    assert (row.dday_qty, row.midmonth_qty, row.special_qty) == (2, 5, 7)
    assert row.ordinary_nonflash_qty == 3 + 5
    assert (row.total_gmv_usd, row.item_daily_gmv_usd) == (60, 60 / 20)


def test_wholesale_only_variant_is_reported_as_unsold_but_keeps_totals(rows_of):
    (row,) = rows_of(2)
    assert (row.seller_type, row.ordinary_nonflash_usd, row.total_gmv_usd) == (
        None,
        0,
        10,
    )


def test_variants_must_be_in_catalogue_and_either_sold_or_active(rows_of):
    assert [row.seller_type for row in rows_of(3)] == ["LT"]
    assert rows_of(4) == rows_of(5) == []


def test_two_seller_tiers_double_totals_and_duplicate_rows(rows_of):
    rows = rows_of(6)
    assert sorted(row.seller_type for row in rows) == ["CB-1"] * 4 + ["MT-A"] * 4
    assert {row.total_gmv_usd for row in rows} == {20}


def test_shop_flags(rows_of):
    assert {(row.is_official_or_managed, row.is_penalised) for row in rows_of(6)} == {
        (1, 1)
    }
    assert {(row.is_official_or_managed, row.is_penalised) for row in rows_of(1)} == {
        (0, 0)
    }


def test_joins_on_composite_key_and_unsold_item_has_null_item_metrics(rows_of):
    (row,) = rows_of(72)
    assert (row.total_orders, row.item_orders) == (0, None)


@pytest.mark.parametrize(
    ("params", "items"),
    [
        (
            ReportParams("two@staff.example", shop_ids=[1], exclude_unsold=True),
            [1, 1, 3, 3, 7, 7],
        ),
        (ReportParams("buckets@staff.example", seller_types=["MT-A", "LT"]), [6]),
        (ReportParams(item_ids=[2, 6], managed_flags=[0]), [2]),
        (ReportParams("' OR '1' = '1"), []),
    ],
    ids=["overlapping grants", "bucket grants", "lists", "stranger"],
)
def test_params_filter_rows(spark, shop_floor, params, items):
    report = campaign_report(spark, shop_floor, params)
    assert sorted(item for (item,) in report.select("item_id").collect()) == items


@pytest.mark.parametrize(
    "wrong",
    [
        {"user_email": None},
        {"campaign_date": "2024-11-11"},
        {"now": None},
        {"seller_types": "LT"},
    ],
)
def test_params_reject_invalid_types(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ReportParams(**wrong)


@pytest.mark.parametrize(
    "job",
    [
        campaign_report,
        qualified_order_lines,
        catalogue_snapshot,
        order_line_exclusion_funnel,
    ],
)
def test_conflicting_calendar_rows_raise_error(spark, make_tables, job):
    data_dir = make_tables(campaign_calendar=[campaign(), campaign(exclude_date=None)])
    with pytest.raises(AmbiguousCampaignError):
        job(spark, data_dir)


def test_missing_column_raises_instead_of_reading_as_null(spark, make_tables):
    data_dir = make_tables(order_item_fact=[line()])
    path = f"{data_dir}/order_item_fact.parquet"
    pq.write_table(pq.read_table(path).drop_columns("bundle_deal_id"), path)
    with pytest.raises(SchemaMismatchError, match="bundle_deal_id is missing"):
        campaign_report(spark, data_dir)


def test_exclusion_lists_match_as_plain_text(spark, make_tables):
    cases = {
        "": [],
        None: [1, 2, 12],
        "2024-10-02,": [1, 2, 12],
        "2024-10-01,2024-10-12": [1, 12],
        "2024-10-01, 2024-10-12": [1],
        "2024-10-0": [1, 2],
        "20241001,2024-10-.2": [],
    }
    calendar = [
        campaign(f"2024-12-1{n}", exclude_date=text) for n, text in enumerate(cases)
    ]
    lines = [line(f"2024-10-{day:02d}") for day in (1, 2, 12)]
    data_dir = make_tables(campaign_calendar=calendar, order_item_fact=lines)
    df = campaign_window_days(spark, data_dir)
    actual = {
        (r.campaign_date.day, r.business_day.day)
        for r in df.filter("is_excluded").collect()
    }
    assert actual == {
        (10 + n, day) for n, days in enumerate(cases.values()) for day in days
    }


def test_unparseable_promotion_id_does_not_exclude_all_lines(spark, make_tables):
    data_dir = make_tables(
        order_item_fact=[
            line(item_promotion_id=promotion) for promotion in (0, 5, None)
        ],
        exclusive_promo=[(" 5", LOADED_AT), ("see mail", LOADED_AT)],
    )
    assert qualified_order_lines(spark, data_dir).count() == 1
    assert promo_exclusion_strict(spark, data_dir).collect() == [
        (LOADED_AT, 1, 0, 1, 0, 10)
    ]


@pytest.mark.parametrize(
    ("clock", "day"),
    [("00:00", 30), ("11:29", 30), ("11:30", 31), ("23:29", 31), ("23:30", 30)],
)
def test_penalty_cutoff_changes_30_minutes_before_noon_and_midnight(clock, day):
    assert cutoff_day(datetime.fromisoformat(f"2024-11-01 {clock}")) == date(
        2024, 10, day
    )


def test_only_penalties_with_latest_end_date_apply(spark, make_tables):
    active_range = ("2024-10-01", "2024-11-01")
    penalties = [
        (1, *active_range),
        (2, *reversed(active_range)),
        *[(3, *active_range), (3, "2024-12-01", "2024-12-02")],
        *[(4, *active_range), (4, "2024-01-01", "tbc")],
        *[(5, *active_range), (5, "soon", "2024-11-01"), (5, "2024-01-01", None)],
        (6, "2024-11-01", "2024-11-01"),
        (None, *active_range),
    ]
    shops = penalised_shops(spark, make_tables(shop_penalty=penalties))
    assert sorted(shops.collect()) == [
        (1, True, False),
        (2, True, False),
        (5, True, False),
    ]
