"""Aggregations over the order lines that qualify for a campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
)

from saleday import defaults
from saleday.functions.catalogue import sub_category
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import (
    sum_money,
    ratio_to_positive_base,
    null_unless,
    safe_divide,
    total,
)
from saleday.operators.joins import lookup
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.lines import load_campaign_lines
from saleday.plans.report.tiers import explode_by_tier
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables


def rebate_spend_cube(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Aggregate platform rebate spend as a cube over seller type, day type and flash sale flag.

    rolled_up is the grouping ID: a bitmask of the dimensions that a row aggregates over
    (4, 2 and 1 respectively).
    """
    tables = Tables(spark, data_dir)
    day_type = first_matching_label(
        {label: col(f"is_{label}") == 1 for label in ("special", "dday", "midmonth")},
        "ordinary",
    )
    shop_totals = (
        load_campaign_lines(tables, campaign_date, flag_special=True)
        .groupBy("shop_id", day_type.alias("day_type"), "is_flash")
        .agg(
            count("*").alias("lines"),
            (F.max("rebate_amt") > 0).alias("is_rebated"),
            F.sum("rebate_amt").alias("rebate"),
            F.sum("gmv").alias("gmv"),
        )
    )
    dimensions = ["seller_type", "day_type", "is_flash"]
    return (
        explode_by_tier(shop_totals, tables, spread_by=["day_type", "is_flash"])
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            total("lines").alias("lines"),
            count_distinct(null_unless("shop_id", col("is_rebated"))).alias(
                "rebated_shops"
            ),
            sum_money("rebate").alias("rebate"),
            sum_money("gmv").alias("gmv"),
        )
        .select("rolled_up", *dimensions, "lines", "rebated_shops", "rebate", "gmv")
        .withColumn("rebate_rate", safe_divide("rebate", "gmv"))
    )


def campaign_uplift(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Compute each item's D-day and mid-month sales as multiples of its daily baseline sales.

    A baseline day is any other day in the window on which anything sold. Uplift is null for
    items without positive baseline sales.
    """
    tables = Tables(spark, data_dir)
    is_dday = col("is_dday") == 1
    is_midmonth = col("is_midmonth") == 1
    is_base = ~is_dday & ~is_midmonth
    measure_filters = {
        "dday_usd": is_dday,
        "midmonth_usd": is_midmonth,
        "base_usd": is_base,
    }
    # Grouping sets compute the item totals and the days with baseline sales in a single pass.
    item_key = ["shop_id", "item_id"]
    day_key = ["business_day"]
    subtotals = materialize(
        load_campaign_lines(tables, campaign_date)
        .groupingSets([item_key, day_key], *item_key, *day_key)
        .agg(
            bool_or(is_base).alias("is_base"),
            *[
                sum_money("gmv_usd", condition).alias(name)
                for name, condition in measure_filters.items()
            ],
        )
    )
    base_days = subtotals.filter("is_base AND business_day IS NOT NULL").count()
    return (
        explode_by_tier(
            subtotals.filter("business_day IS NULL"), tables, spread_by=["item_id"]
        )
        .groupBy("item_id")
        .agg(*[sum_money(name).alias(name) for name in measure_filters])
        .select(
            "*",
            lit(base_days).alias("base_days"),
            ratio_to_positive_base(col("dday_usd") * base_days, "base_usd").alias(
                "dday_uplift"
            ),
            ratio_to_positive_base(col("midmonth_usd") * base_days, "base_usd").alias(
                "midmonth_uplift"
            ),
        )
    )


def category_sales_rollup(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Roll up sales by subcategory (depth 2), main category (1) and total (0), with exact counts."""
    tables = Tables(spark, data_dir)
    categories = get_variant_categories(
        tables, catalogue_day, sub_category().alias("sub_category")
    )
    lines = load_campaign_lines(tables, campaign_date)
    lines = lines.select("order_id", "shop_id", *VARIANT_KEY, "gmv_usd", "is_dday")
    lines = materialize(lookup(lines, categories, VARIANT_KEY, spread_by=["order_id"]))
    levels = ["main_category", "sub_category"]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")

    # Only orders need a distinct count at line grain. Computing all three distinct counts there
    # would expand each line into nine rows.
    order_counts = lines.rollup(*levels).agg(
        depth, count_distinct("order_id").alias("orders")
    )
    shop_variant_sales = lines.groupBy(*levels, "shop_id", *VARIANT_KEY).agg(
        sum_money("gmv_usd").alias("gmv_usd"),
        sum_money("gmv_usd", col("is_dday") == 1).alias("dday_gmv_usd"),
    )
    gmv_aggs = [sum_money(name).alias(name) for name in ("gmv_usd", "dday_gmv_usd")]
    sales = (
        explode_by_tier(shop_variant_sales, tables, spread_by=VARIANT_KEY)
        .rollup(*levels)
        .agg(
            depth,
            count_distinct("shop_id").alias("shops"),
            count_distinct(*VARIANT_KEY).alias("variants"),
            *gmv_aggs,
        )
    )
    return (
        order_counts.unionByName(sales, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(
            *[total(name).alias(name) for name in ("orders", "shops", "variants")],
            *gmv_aggs,
        )
    )
