"""Campaign readiness checks for variants, based on price, stock and sales."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, least

from saleday import defaults
from saleday.functions.catalogue import is_active, offer_price
from saleday.functions.clock import placed_between, placed_on
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import (
    PRICE,
    clip_at_zero,
    null_unless,
    safe_divide,
    total,
)
from saleday.functions.orders import has_price, is_retail, units_sold
from saleday.operators.joins import lookup
from saleday.operators.ordered import top_n_per_group
from saleday.operators.snapshots import filter_snapshot_days
from saleday.plans.pricing.discounts import outlier_direction, compute_reference_prices
from saleday.plans.report.assembly import FULL_REPORT_PARAMS, campaign_report
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.lines import load_campaign_lines
from saleday.plans.report.params import ReportParams
from saleday.plans.report.sales import comparable_price
from saleday.sources.schemas import ORDER_LINE_KEY, VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

RECENT_DAYS = 28


def _get_lowest_prices(lines: DataFrame) -> DataFrame:
    """Return each variant's lowest net prices in a campaign's retail lines, across all shops."""
    return (
        lines.filter(is_retail())
        .withColumn("price", comparable_price())
        .groupBy(*VARIANT_KEY)
        .agg(
            F.min("price").alias("lowest_price_incl_flash"),
            F.min(null_unless("price", col("is_flash") == 0)).alias(
                "lowest_price_excl_flash"
            ),
        )
    )


def deal_price_check(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
) -> DataFrame:
    """Compare each active variant's offer price with its lowest selling price in the window."""
    tables = Tables(spark, data_dir)
    price_history = _get_lowest_prices(
        load_campaign_lines(tables, campaign_date, flag_special=True)
    )
    current_price = offer_price()
    lowest_price = col("lowest_price_incl_flash")
    verdict = first_matching_label(
        {
            "no_price": current_price.isNull(),
            "no_history": lowest_price.isNull(),
            "best_price": current_price <= lowest_price,
            "best_regular_price": current_price <= col("lowest_price_excl_flash"),
        },
        otherwise="dearer",
    )
    active_variants = filter_snapshot_days(tables["model_dim"], catalogue_day).filter(
        is_active()
    )
    return active_variants.join(price_history, VARIANT_KEY, "left").select(
        *VARIANT_KEY,
        "shop_id",
        current_price.alias("current_offer_price"),
        "lowest_price_incl_flash",
        "lowest_price_excl_flash",
        verdict.alias("verdict"),
        clip_at_zero(current_price - lowest_price).cast(PRICE).alias("cut_needed"),
    )


def stock_cover(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Compute days of stock cover and the expected D-day shortfall for each active variant.

    Cover uses units sold in the last four weeks; the shortfall uses units sold on the latest D-day.
    """
    tables = Tables(spark, data_dir)
    is_recent = placed_between(
        catalogue_day - timedelta(days=RECENT_DAYS - 1), catalogue_day
    )
    is_last_dday = placed_on(
        [dday for dday in Calendar(tables).ddays() if dday <= catalogue_day][-1:]
    )
    demand = (
        tables["order_item_fact"]
        .filter(is_recent | is_last_dday)
        .groupBy(*VARIANT_KEY)
        .agg(
            total(units_sold(), is_recent).alias("recent_units"),
            total(units_sold(), is_last_dday).alias("dday_units"),
        )
    )
    stock = col("model_stock")
    return (
        filter_snapshot_days(tables["model_dim"], catalogue_day)
        .filter(is_active())
        .select(*VARIANT_KEY, "shop_id", "model_stock")
        .join(demand, VARIANT_KEY, "left")
        .fillna(0, ["recent_units", "dday_units"])
        .withColumn(
            "cover_days", safe_divide(stock * float(RECENT_DAYS), "recent_units")
        )
        .withColumn("shortfall", clip_at_zero(col("dday_units") - stock))
    )


def deal_shortlist(
    spark: SparkSession,
    data_dir: Source,
    params: ReportParams = FULL_REPORT_PARAMS,
    places: int = 50,
) -> DataFrame:
    """Return the top `places` deal candidates per main category, to prioritise seller outreach.

    Candidates are the report's active, in-stock variants, ranked by GMV. Each appears once, under
    the lowest `shop_id` among the unpenalised shops that sold it. `price_to_ask` is the minimum of
    the variant's lowest valid selling price and its current offer price.
    """
    report_params = replace(params, exclude_unsold=True, single_rows=True)
    is_available = (
        is_active() & (col("item_status") == "normal") & (col("model_stock") > 0)
    )
    variant_cols = [
        *VARIANT_KEY,
        "total_gmv_usd",
        "dday_qty",
        "model_stock",
        "current_offer_price",
    ]
    candidates = (
        campaign_report(spark, data_dir, report_params)
        .filter(is_available & (col("is_penalised") == 0))
        .groupBy("main_category", *variant_cols)
        .agg(F.min("shop_id").alias("shop_id"))
    )
    sort_order = [desc("total_gmv_usd"), *map(asc, VARIANT_KEY)]
    top_variants = materialize(
        top_n_per_group(candidates, ["main_category"], sort_order, places)
    )
    lowest_prices = _get_lowest_valid_prices(
        Tables(spark, data_dir), params, top_variants
    )
    price_to_ask = least("lowest_price", "current_offer_price").alias("price_to_ask")
    priced_variants = top_variants.join(lowest_prices, VARIANT_KEY, "left")
    return priced_variants.select(
        "main_category", "shop_id", *variant_cols, price_to_ask, "place"
    )


def _get_lowest_valid_prices(
    tables: Tables, params: ReportParams, variants: DataFrame
) -> DataFrame:
    """Return each variant's lowest net price in the window, excluding free lines and outliers.

    If a variant has too few lines for a median, its current offer price is the outlier reference.
    """
    orders = tables["order_item_fact"]
    variant_lines = lookup(
        orders,
        variants.select(*VARIANT_KEY),
        VARIANT_KEY,
        spread_by=ORDER_LINE_KEY,
        how="left_semi",
    )
    reference_prices = variants.join(
        compute_reference_prices(variant_lines), VARIANT_KEY, "left"
    ).select(
        *VARIANT_KEY,
        coalesce("median_price", "current_offer_price").alias("usual_price"),
    )
    lines = load_campaign_lines(tables, params.campaign_date, flag_special=True)
    lines = lines.filter(params.selects_ids() & has_price() & (comparable_price() > 0))
    return (
        lookup(
            lines, reference_prices, VARIANT_KEY, spread_by=ORDER_LINE_KEY, how="inner"
        )
        .filter(outlier_direction("item_price_pp", col("usual_price")).isNull())
        .groupBy(*VARIANT_KEY)
        .agg(F.min(comparable_price()).alias("lowest_price"))
    )
