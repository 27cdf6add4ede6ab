"""Reconcile the report's metrics with actual sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, sort_array

from saleday import defaults
from saleday.functions.catalogue import is_active
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import MONEY_SUM, line_count_and_gmv_aggs, zero_if_null
from saleday.operators.snapshots import filter_snapshot_days
from saleday.plans.report.figures import ConditionalSum, parse_sum_name
from saleday.plans.report.lines import load_campaign_lines
from saleday.plans.report.sales import (
    roll_up_shop_sales,
    aggregate_shop_sums,
    with_seller_types,
)
from saleday.plans.report.tiers import shop_tiers
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables


def report_sales_reconciliation(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Classify each variant with sales as reported, shown as unsold or missing from the report.

    double_counted_usd is the GMV counted in both the mid-month and ordinary-day totals.
    """
    tables = Tables(spark, data_dir)
    sum_specs = [
        ConditionalSum("gmv_usd", "gmv_usd", MONEY_SUM),
        parse_sum_name("midmonth_ordinary_usd"),
    ]
    lines = load_campaign_lines(tables, campaign_date, flag_special=True)
    sales = roll_up_shop_sales(
        with_seller_types(aggregate_shop_sums(lines, sum_specs), tables),
        VARIANT_KEY,
        sum_specs,
    )
    report_status = first_matching_label(
        {
            "not_in_catalogue": col("grass_date").isNull(),
            "reported": col("has_retail"),
            "shown_as_unsold": is_active(),
        },
        otherwise="lost_inactive",
    )
    return sales.join(
        filter_snapshot_days(tables["model_dim"], catalogue_day), VARIANT_KEY, "left"
    ).select(
        *VARIANT_KEY,
        report_status.alias("fate"),
        zero_if_null("gmv_usd").alias("gmv_usd"),
        zero_if_null("midmonth_ordinary_usd").alias("double_counted_usd"),
    )


def tier_fanout_impact(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Compare reported and actual sales for shops whose multiple seller types cause join fan-out.

    Every shop returned has a tier assignment that should be corrected.
    """
    tables = Tables(spark, data_dir)
    shops = shop_tiers(tables).select(
        "shop_id",
        size("tiers").alias("tiers"),
        array_join(sort_array("tiers"), ",").alias("seller_types"),
    )
    sales = (
        load_campaign_lines(tables, campaign_date)
        .groupBy("shop_id")
        .agg(*line_count_and_gmv_aggs())
    )
    line_count = zero_if_null("lines")
    gmv_usd = zero_if_null("gmv_usd")
    return (
        shops.filter("tiers > 1")
        .join(sales, "shop_id", "left")
        .select(
            *shops.columns,
            (line_count * col("tiers")).alias("reported_lines"),
            line_count.alias("true_lines"),
            (gmv_usd * col("tiers")).cast(MONEY_SUM).alias("reported_gmv_usd"),
            gmv_usd.alias("true_gmv_usd"),
        )
    )
