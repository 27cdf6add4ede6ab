"""Tests for publishing the report from catalog tables in a non-default time zone."""

from datetime import date, datetime

import pytest

from saleday import defaults
from saleday.cli import main
from saleday.functions.clock import business_day
from saleday.plans.delivery.publish import warehouse_report_publish
from saleday.plans.report.assembly import REPORT_INPUTS
from saleday.plans.report.campaigns import AmbiguousCampaignError
from saleday.plans.report.sales import variant_totals
from saleday.sources.tables import SchemaMismatchError
from tests.comparison import assert_same_rows
from tests.marketplace import campaign, epoch, line, variant

# 09:00 on 1 November in Sydney.
CALLER_PARAMS = {
    "user_email": defaults.PLATFORM_USER,
    "now": datetime(2024, 10, 31, 22),
}


@pytest.fixture(scope="module")
def names(spark, make_tables, tmp_path_factory):
    """Register the input tables. Sydney moves from UTC+10 to UTC+11 during the campaign window."""
    times = [
        "2024-09-30 13:59:59",
        "2024-09-30 14:00",
        "2024-10-20 12:59:59",
        "2024-10-20 13:00",
    ]
    listing = variant(model_create_timestamp=epoch(times[-1]))
    conflicting = [campaign("2024-11-25"), campaign("2024-11-25", is_dday=None)]
    data_dir = make_tables(
        order_item_fact=[
            line(timestamp, gmv_usd=10**i) for i, timestamp in enumerate(times)
        ],
        model_dim=[
            listing,
            listing | {"grass_date": date(2024, 10, 29), "item_name": "older"},
        ],
        campaign_calendar=[campaign(), *conflicting],
    )
    for table in REPORT_INPUTS[1:]:
        spark.catalog.createTable(f"mart_{table}", f"{data_dir}/{table}.parquet")
    orders_df = spark.read.parquet(f"{data_dir}/order_item_fact.parquet")
    writer = orders_df.withColumn("business_day", business_day()).write.partitionBy(
        "business_day"
    )
    writer.saveAsTable(
        "mart_order_item_fact", path=f"{tmp_path_factory.mktemp('mart')}/orders"
    )
    return {table: f"mart_{table}" for table in REPORT_INPUTS}


def test_publish_respects_time_zone_and_rerun_overwrites_table(spark, names, tmp_path):
    cols = ["item_name", "is_new_sku", "total_gmv_usd"]
    out_dir = f"{tmp_path}/it's here"
    published_df = warehouse_report_publish(
        spark,
        names,
        target="deals",
        zone="Australia/Sydney",
        out_dir=out_dir,
        **CALLER_PARAMS,
    )
    assert_same_rows(published_df.select(cols), [("item 1", "Yes", 110)])

    table_args = [f"{table}={name}" for table, name in names.items()]
    caller_args = [
        "--user-email",
        CALLER_PARAMS["user_email"],
        "--now",
        CALLER_PARAMS["now"].isoformat(),
    ]
    target_args = ["--target", "deals", "--out-dir", out_dir]
    main(
        [
            "warehouse_report_publish",
            "--tables",
            *table_args,
            *caller_args,
            *target_args,
        ]
    )
    assert_same_rows(spark.table("deals").select(cols), [("older", "No", 1100)])


def test_publish_rejects_invalid_arguments_and_tables(spark, names):
    def publish(tables=names, **overrides):
        warehouse_report_publish(
            spark, tables, target="refused", **(CALLER_PARAMS | overrides)
        )

    for overrides in ({"user_email": None}, {"now": None}, {"zone": "Mars/Olympus"}):
        with pytest.raises(ValueError, match="needs its user_email|unknown time zone"):
            publish(**overrides)
    with pytest.raises(AmbiguousCampaignError):
        publish(campaign_date=date(2024, 11, 25))
    spark.table(names["shop_dim"]).drop("status").createOrReplaceTempView("lame_shops")
    with pytest.raises(SchemaMismatchError, match="lame_shops.status is missing"):
        publish(names | {"shop_dim": "lame_shops"})
    assert not spark.catalog.tableExists("refused")


def test_variant_totals_reads_catalog_tables_with_partition_pruning(
    spark, names, capsys
):
    totals_df = variant_totals(spark, names)
    assert_same_rows(totals_df.select("total_gmv_usd"), [(1100,)])
    totals_df.explain("formatted")
    filters = [
        text
        for text in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in text
    ]
    assert ">= 2024-10-01" in filters[0] and "<= 2024-10-20" in filters[0]
