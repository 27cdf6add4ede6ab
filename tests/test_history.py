"""Tests for change history and trend jobs, covering gaps, ties and boundary conditions."""

from datetime import date, datetime

from saleday.plans.history.catalogue import catalogue_changes, category_tree
from saleday.plans.history.penalties import penalty_periods
from saleday.plans.history.sellers import managed_seller_changes, sales_by_tier_as_of
from saleday.plans.sales.ddays import shop_campaign_trend, special_day_uplift
from tests.comparison import assert_same_rows
from tests.marketplace import DDAY, LOADED_AT, campaign, line, variant


def test_snapshots_are_compared_across_a_missing_day(spark, make_tables):
    first = date(2024, 10, 25)
    second = date(2024, 10, 28)
    rows = [variant(item, grass_date=first, kpi_categories=None) for item in (1, 2, 3)]
    rows += [variant(item, grass_date=second, kpi_categories=None) for item in (1, 4)]
    rows.append(
        variant(
            2, grass_date=second, kpi_categories=[], model_price=None, model_stock=0
        )
    )
    assert_same_rows(
        catalogue_changes(spark, make_tables(model_dim=rows)),
        [
            (second, 2, 1, "changed", "model_price,kpi_categories"),
            (second, 3, 1, "removed", None),
            (second, 4, 1, "added", None),
        ],
    )


def test_category_node_shared_by_two_paths_counts_variant_once(spark, make_tables):
    paths = [["1:Toys", "plain"], ["1:Toys", None, "3:Cut off"], None]
    tree_df = category_tree(
        spark, make_tables(model_dim=[variant(kpi_categories=paths)])
    )
    assert_same_rows(
        tree_df.select("node_path", "category_name", "variants", "stock"),
        [(["1:Toys"], "Toys", 1, 1000), (["1:Toys", "plain"], None, 1, 1000)],
    )


def test_upload_with_only_invalid_ids_removes_all_sellers(spark, make_tables):
    days = [datetime(2024, 10, day) for day in (1, 2, 3)]
    rows = [
        (shop, "Toys", day) for shop, day in zip(["1", "1.0", " 1"], days, strict=True)
    ]
    changes_df = managed_seller_changes(spark, make_tables(managed_seller=rows))
    assert [row.change_type for row in sorted(changes_df.collect())] == [
        "added",
        "removed",
        "added",
    ]


def test_seller_tier_is_effective_from_its_timestamp_until_next_run(spark, make_tables):
    tiers = [
        (1, "any", "KEY", datetime(2024, 10, 10, 1)),
        (1, "any", "CB-1", datetime(2024, 10, 10, 1)),
        (2, "any", "KEY", datetime(2024, 10, 10, 1, 0, 1, 1)),
        (1, "any", "MT-A", LOADED_AT),
    ]
    timestamps = [
        "2024-10-09 23:59:59",
        *[f"{DDAY} 00:00:0{second}" for second in range(3)],
    ]
    data_dir = make_tables(
        seller_tier=tiers, order_item_fact=list(map(line, timestamps))
    )
    assert sorted(
        row[:4] for row in sales_by_tier_as_of(spark, data_dir).collect()
    ) == [
        (date(2024, 10, 9), "LT", "MT-A", 1),
        (date(2024, 10, 10), "CB-1", "MT-A", 2),
        (date(2024, 10, 10), "LT", "MT-A", 1),
    ]


def test_overlapping_penalties_do_not_double_count_sales(spark, make_tables):
    ranges = [
        ("2024-10-01", DDAY),
        ("2024-10-11", "2024-10-05"),
        ("2024-10-13", "9999-12-31"),
    ]
    data_dir = make_tables(
        shop_penalty=[(1, *days) for days in ranges],
        order_item_fact=[line(), line("2024-10-12")],
    )
    assert sorted(penalty_periods(spark, data_dir).collect()) == [
        (1, date(2024, 10, 1), date(2024, 10, 11), 2, 1, 10),
        (1, date(2024, 10, 13), date.max, 1, 0, 0),
    ]


def test_shop_trend_tracks_retention_status_and_growth(spark, make_tables):
    ddays = [f"2024-0{month}-01" for month in range(1, 6)]
    data_dir = make_tables(
        campaign_calendar=[campaign(day, is_dday=day) for day in ddays],
        order_item_fact=[line(ddays[0]), line(ddays[1], gmv_usd=25), line(ddays[4])],
    )
    trend = sorted(shop_campaign_trend(spark, data_dir).collect())
    assert [row.status for row in trend] == ["new", "kept", "lapsed", "returned"]
    assert [row.growth for row in trend] == [None, 2.5, 0.0, None]


def test_uplift_baseline_excludes_other_shop_special_days(spark, make_tables):
    sales = {"2024-09-25": 999, "2024-09-26": 13, "2024-10-03": 999, DDAY: 5}
    data_dir = make_tables(
        special_day_list=[
            ("1", day, LOADED_AT) for day in ("2024-10-03", DDAY, "2024-11-01")
        ],
        order_item_fact=[line(day, gmv_usd=usd) for day, usd in sales.items()],
    )
    _, latest = sorted(special_day_uplift(spark, data_dir).collect())
    assert latest == (1, date(2024, 10, 10), 5, 13, 13, 5.0)
