"""Test report flags and audits against hand-computed results. All users are synthetic."""

from datetime import date, datetime

from saleday.plans.history.penalties import penalty_days
from saleday.plans.history.sellers import seller_tier_moves
from saleday.plans.quality.consistency import (
    business_day_mismatch,
    order_catalogue_check,
    variant_key_collisions,
)
from saleday.plans.quality.reconciliation import (
    report_sales_reconciliation,
    tier_fanout_impact,
)
from saleday.plans.report.access import staff_portfolio_totals
from saleday.plans.report.assembly import campaign_report_counted_once
from saleday.plans.report.shops import official_or_managed_variants
from tests.comparison import assert_same_rows
from tests.marketplace import (
    DDAY,
    LOADED_AT,
    PREVIOUS_LOADED_AT,
    MIDMONTH,
    line,
    variant,
)

LATE_ARRIVAL = datetime(2024, 10, 31)
TWO_TIERS = [(1, "any", "MT-A", LOADED_AT), (1, "any", "KEY", LOADED_AT)]


def test_official_flag_requires_active_yesterday_and_managed_flag_matches_category(
    spark, make_tables
):
    yesterday = date(2024, 10, 31)
    two_days_ago = date(2024, 10, 30)
    data_dir = make_tables(
        model_dim=[variant(shop, shop_id=shop) for shop in (1, 2, 3, 4)],
        shop_dim=[(1, 1, 1, yesterday), (2, 1, 0, yesterday), (3, 1, 1, two_days_ago)],
        managed_seller=[
            *[(" 2 ", "Toys", LOADED_AT)] * 2,
            ("3", "toys", LOADED_AT),
            ("4", "Toys", PREVIOUS_LOADED_AT),
        ],
    )
    flags_df = official_or_managed_variants(spark, data_dir).drop(
        "item_id", "model_id", "main_category"
    )
    assert_same_rows(flags_df, [(1, 0, 1, 1), (2, 1, 0, 1), (3, 0, 0, 0), (4, 0, 0, 0)])


def test_deduplicates_lines_by_latest_arrival_before_date_filter(spark, make_tables):
    lines = [
        *[line(order_id=1, gmv_usd=1)] * 2,
        line(order_id=2, gmv_usd=5),
        line(order_id=2, gmv_usd=20, arrived_at=LATE_ARRIVAL),
        line(order_id=3, gmv_usd=300),
        line("2024-09-30", order_id=3, arrived_at=LATE_ARRIVAL),
        line("2024-10-21", order_id=4),
        line(order_id=4, gmv_usd=4000, arrived_at=LATE_ARRIVAL),
    ]
    data_dir = make_tables(
        order_item_fact=lines, model_dim=[variant()], seller_tier=TWO_TIERS
    )
    report_df = campaign_report_counted_once(spark, data_dir)
    assert_same_rows(report_df.select("seller_type", "total_gmv_usd"), [("KEY", 4021)])


def test_overlapping_grants_do_not_duplicate_variants(spark, make_tables):
    grants = [("a", "Toys"), ("a", "MT"), ("b", "Overall Platform"), ("c", "toys")]
    data_dir = make_tables(
        order_item_fact=[line("2024-01-01"), line(item_id=2), line(item_id=9)],
        model_dim=[variant(1), variant(2, category="Pantry", shop_id=2)],
        seller_tier=TWO_TIERS,
        staff_access=[(*grant, LOADED_AT) for grant in grants],
    )
    expected = [("a", 1, 1, 10), ("b", 2, 2, 20), ("c", 0, 0, 0)]
    assert_same_rows(staff_portfolio_totals(spark, data_dir), expected)


def test_concatenated_variant_keys_collide_unless_signs_differ(spark, make_tables):
    lines = [line(item_id=1, model_id=23)] * 2
    data_dir = make_tables(
        order_item_fact=lines, model_dim=[variant(12, 3), variant(-1, 23)]
    )
    expected = [(1, 23, "123", 2, True, False), (12, 3, "123", 2, False, True)]
    assert_same_rows(variant_key_collisions(spark, data_dir), expected)


def test_create_datetime_mismatch_changes_special_day_status(spark, make_tables):
    lines = [
        line("2024-10-09 23:30:00", create_datetime=f"{DDAY} 00:30:00"),
        line(DDAY, create_datetime=f"{DDAY}T00:00:00"),
        line(DDAY),
    ]
    data_dir = make_tables(
        order_item_fact=lines, special_day_list=[("1", DDAY, LOADED_AT)]
    )
    expected = [(date(2024, 10, 9), 1, 0, 1, 1, 0), (date(2024, 10, 10), 2, 1, 0, 0, 1)]
    assert_same_rows(business_day_mismatch(spark, data_dir), expected)


def test_validates_lines_against_same_day_catalogue_snapshot(spark, make_tables):
    day = "2024-10-30"
    lines = [line(day, item_price_pp=price) for price in (120, "120.0001", None)]
    lines += [
        line(day, item_id=9),
        line(day, item_id=2, shop_id=2),
        line("2024-10-29 23:59:59"),
    ]
    catalogue = [variant(), variant(2, model_status=None)]
    data_dir = make_tables(order_item_fact=lines, model_dim=catalogue)
    audit_df = order_catalogue_check(spark, data_dir).drop("business_day")
    assert_same_rows(audit_df, [(1, 4, 1, 0, 0, 1), (2, 1, 0, 1, 1, 0)])


def test_reconciliation_assigns_status_to_each_sold_variant(spark, make_tables):
    lines = [
        line(),
        line(MIDMONTH),
        *[line(item_id=item, is_wholesale=1) for item in (2, 3, 4)],
    ]
    catalogue = [variant(1, model_status=0), variant(2), variant(3, model_status=0)]
    data_dir = make_tables(order_item_fact=lines, model_dim=catalogue)
    assert_same_rows(
        report_sales_reconciliation(spark, data_dir).drop("model_id"),
        [
            (1, "reported", 20, 10),
            (2, "shown_as_unsold", 10, 0),
            (3, "lost_inactive", 10, 0),
            (4, "not_in_catalogue", 10, 0),
        ],
    )


def test_null_tier_causes_join_fanout_but_duplicate_tier_does_not(spark, make_tables):
    extra_tiers = [(1, None), (2, "LT"), (2, "LT"), (3, "LT"), (3, "CB-1")]
    tiers = [
        *TWO_TIERS,
        *[(shop, "any", tier, LOADED_AT) for shop, tier in extra_tiers],
    ]
    data_dir = make_tables(order_item_fact=[line(), line(shop_id=2)], seller_tier=tiers)
    expected = [(1, 3, "KEY,MT-A", 3, 1, 30, 10), (3, 2, "CB-1,LT", 0, 0, 0, 0)]
    assert_same_rows(tier_fanout_impact(spark, data_dir), expected)


def test_penalty_days_are_capped_at_today_and_skip_ranges_with_malformed_end(
    spark, make_tables
):
    penalties = [(1, "2024-10-31", "2024-11-05"), (1, "2024-10-31", "2024-10-30")]
    penalties += [(2, "2024-11-01", "2024-11-02"), (2, "2024-01-01", "tbc")]
    assert_same_rows(
        penalty_days(spark, make_tables(shop_penalty=penalties)),
        [
            (1, date(2024, 10, 30), 1, False),
            (1, date(2024, 10, 31), 2, True),
            (1, date(2024, 11, 1), 1, True),
            (2, date(2024, 11, 1), 1, False),
        ],
    )


def test_tier_transitions_use_min_tier_and_include_added_and_removed_shops(
    spark, make_tables
):
    previous_tiers = [(shop, "any", "LT", PREVIOUS_LOADED_AT) for shop in (1, 2, None)]
    data_dir = make_tables(
        seller_tier=[*previous_tiers, *TWO_TIERS, (3, "any", "LT", LOADED_AT)]
    )
    expected = [
        (LOADED_AT, "LT", "KEY", 1),
        (LOADED_AT, "LT", None, 1),
        (LOADED_AT, None, "LT", 1),
    ]
    assert_same_rows(seller_tier_moves(spark, data_dir), expected)
