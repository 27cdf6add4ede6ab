"""Price and sales metrics per variant and item within a campaign window.

Order lines are aggregated once, to one row per campaign, shop and variant. All downstream steps,
including the seller tier join, operate on that aggregate.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    transform,
    when,
)

from saleday import defaults
from saleday.functions.logic import holds
from saleday.functions.measures import null_unless, safe_divide
from saleday.functions.orders import is_retail, net_price
from saleday.plans.report.campaigns import Calendar, Campaign
from saleday.plans.report.figures import (
    DAY_TYPE_SUMS,
    PRICE_TYPES,
    TOTAL_SUMS,
    ConditionalSum,
)
from saleday.plans.report.lines import (
    get_campaign_lines,
    load_campaign_lines,
    explode_sales_by_campaign,
)
from saleday.plans.report.tiers import or_default_type, with_tiers
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables

_SHOP_VARIANT_KEY = ["campaign_date", "shop_id", *VARIANT_KEY]


def comparable_price() -> Column:
    """Return the net price for retail lines outside the shop's special days, otherwise null."""
    return when(is_retail() & (col("is_special") == 0), net_price())


def aggregate_shop_sums(lines: DataFrame, sums: Sequence[ConditionalSum]) -> DataFrame:
    """Aggregate `sums` by campaign, shop and variant, setting has_retail if any line is retail."""
    return lines.groupBy(*_SHOP_VARIANT_KEY).agg(
        bool_or(holds(is_retail())).alias("has_retail"), *[s.over_lines() for s in sums]
    )


def aggregate_shop_metrics(
    lines: DataFrame, sums: Sequence[ConditionalSum]
) -> DataFrame:
    """Compute `aggregate_shop_sums` plus the minimum price and the mean of distinct prices.

    Grouping by price first deduplicates prices in the same pass that sums the lines,
    and reduces skew by splitting a best seller's lines across its prices.
    """
    return _aggregate_sums_and_prices(_with_comparable_price(lines), sums)


def aggregate_multi_campaign_metrics(
    lines: DataFrame,
    campaigns: Sequence[Campaign],
    sums: Sequence[ConditionalSum],
    num_partitions: int,
) -> DataFrame:
    """Compute `aggregate_shop_metrics` for multiple campaigns from `get_eligible_lines` output.

    Only narrow daily subtotals are shuffled, regardless of how many campaign windows overlap.
    They are exploded by campaign within the task that aggregates their variant.
    """
    dimensions = ["business_day", "price", "has_retail", "is_flash", "is_special"]
    measures = dict.fromkeys(s.source for s in sums)
    daily_subtotals = (
        _with_comparable_price(lines)
        .groupBy("shop_id", *VARIANT_KEY, *dimensions)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .repartition(num_partitions, *VARIANT_KEY)
        # A variant's rows are similar across campaigns, so clustering them improves compression.
        .sortWithinPartitions(*VARIANT_KEY)
    )
    return _aggregate_sums_and_prices(
        explode_sales_by_campaign(daily_subtotals, campaigns), sums
    )


def _with_comparable_price(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"price": comparable_price(), "has_retail": holds(is_retail())}
    )


def _aggregate_sums_and_prices(
    priced_sales: DataFrame, sums: Sequence[ConditionalSum]
) -> DataFrame:
    price_points = priced_sales.groupBy(*_SHOP_VARIANT_KEY, "price").agg(
        bool_or("has_retail").alias("has_retail"),
        (F.min("is_flash") == 0).alias("is_regular"),
        *[s.over_lines() for s in sums],
    )
    regular_price = null_unless("price", col("is_regular"))
    return price_points.groupBy(*_SHOP_VARIANT_KEY).agg(
        bool_or("has_retail").alias("has_retail"),
        safe_divide(F.sum("price"), count("price")).alias("avg_price_incl_flash"),
        safe_divide(F.sum(regular_price), count(regular_price)).alias(
            "avg_price_excl_flash"
        ),
        F.min("price").alias("lowest_price_incl_flash"),
        F.min(regular_price).alias("lowest_price_excl_flash"),
        *[s.over_parts() for s in sums],
    )


def with_seller_types(shop_sales: DataFrame, tables: Tables) -> DataFrame:
    """Add the shop's `tiers` and copy them to `seller_types`, so sales count under every tier."""
    sales_with_tiers = with_tiers(shop_sales, tables, spread_by=VARIANT_KEY)
    return sales_with_tiers.withColumn("seller_types", col("tiers"))


def roll_up_shop_sales(
    shop_sales: DataFrame, group_cols: Sequence[str], sums: Sequence[ConditionalSum]
) -> DataFrame:
    """Roll up shop sales by `group_cols`, keeping has_retail. Requires a seller_types column."""
    has_retail = bool_or("has_retail").alias("has_retail")
    return shop_sales.groupBy(*group_cols).agg(
        has_retail, *[s.over_shops() for s in sums]
    )


def get_retail_offers(shop_sales: DataFrame) -> DataFrame:
    """Return one row per shop, seller_type and variant with at least one retail line."""
    seller_types = array_distinct(transform("seller_types", or_default_type))
    return shop_sales.filter("has_retail").withColumn(
        "seller_type", explode(seller_types)
    )


def item_figures(
    shop_sales: DataFrame, group_cols: Sequence[str], window_days: Column
) -> DataFrame:
    """Compute totals and daily averages. The divisor is the full window, counting excluded days."""
    return roll_up_shop_sales(shop_sales, group_cols, TOTAL_SUMS).select(
        *group_cols,
        col("total_orders").alias("item_orders"),
        col("total_gmv_usd").alias("item_gmv_usd"),
        safe_divide("total_orders", window_days).alias("item_daily_orders"),
        safe_divide("total_gmv_local", window_days).alias("item_daily_gmv_local"),
        safe_divide("total_gmv_usd", window_days).alias("item_daily_gmv_usd"),
    )


def aggregate_day_type_sums(
    orders: DataFrame, tables: Tables, campaign: Campaign
) -> DataFrame:
    """Compute the eighteen day-type sums per variant from a campaign's qualifying order lines."""
    lines = get_campaign_lines(orders, tables, [campaign], flag_special=True)
    shop_sales = aggregate_shop_sums(lines, DAY_TYPE_SUMS)
    return roll_up_shop_sales(
        with_seller_types(shop_sales, tables), VARIANT_KEY, DAY_TYPE_SUMS
    ).drop("has_retail")


def offer_price_stats(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Return the lowest and average net price per shop and variant, with and without flash sales."""
    tables = Tables(spark, data_dir)
    lines = load_campaign_lines(tables, campaign_date, flag_special=True).filter(
        is_retail()
    )
    prices = aggregate_shop_metrics(lines, sums=[])
    offers = get_retail_offers(with_seller_types(prices, tables))
    return offers.select("shop_id", "seller_type", *VARIANT_KEY, *PRICE_TYPES)


def day_type_performance(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Break down each variant's sales by day type and flash-sale status.

    Returns the report's eighteen `DAY_TYPE_SUMS`. A sum with no matching lines is null, not 0.
    """
    tables = Tables(spark, data_dir)
    campaign = Calendar(tables).campaign(campaign_date)
    return aggregate_day_type_sums(tables["order_item_fact"], tables, campaign)


def variant_totals(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Return total sales per variant in a campaign window, including wholesale and special days."""
    tables = Tables(spark, data_dir)
    shop_sales = aggregate_shop_sums(
        load_campaign_lines(tables, campaign_date), TOTAL_SUMS
    )
    return roll_up_shop_sales(
        with_seller_types(shop_sales, tables), VARIANT_KEY, TOTAL_SUMS
    ).drop("has_retail")


def item_daily_averages(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Return daily averages per item in a campaign window, as a baseline for its variants' deals."""
    tables = Tables(spark, data_dir)
    campaign = Calendar(tables).campaign(campaign_date)
    shop_sales = aggregate_shop_sums(
        get_campaign_lines(tables["order_item_fact"], tables, [campaign]), TOTAL_SUMS
    )
    sales = with_seller_types(shop_sales, tables)
    return item_figures(sales, ["item_id"], lit(campaign.window_days))
