"""Validation of claimed discounts against each variant's historical selling prices."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, unix_date

from saleday.functions.clock import SECONDS_PER_DAY, business_day, placed_on
from saleday.functions.logic import first_matching_label, holds
from saleday.functions.measures import null_unless, safe_divide, total
from saleday.functions.orders import has_price, is_flash_sale
from saleday.operators.joins import lookup
from saleday.operators.ordered import asof_join, lower_median
from saleday.plans.report.campaigns import Calendar
from saleday.sources.schemas import ORDER_LINE_KEY, VARIANT_KEY
from saleday.sources.small import create_local_df
from saleday.sources.tables import Source, Tables

LOOKBACK_DAYS = 30

# Periods whose median prices are compared, as offsets in days before the D-day.
PRICE_PERIODS = {
    "usual_price": range(8, 29),
    "runup_price": range(1, 8),
    "dday_price": range(1),
}
SUSPICIOUS_RISE = Decimal("1.1")

# Given enough lines, a price off the median by more than this factor is treated as an entry error.
OUTLIER_FACTOR = 10
OUTLIER_MIN_LINES = 5

# With at most one regular price per second, a week of data fits in one task even for a hot key.
_AS_OF_BLOCK_SECONDS = 7 * SECONDS_PER_DAY


def trailing_lowest_price(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute each variant's trailing 30-day minimum price, the baseline for a genuine discount.

    Returns one row per variant and day with sales. The lookback window excludes the current day.
    """
    daily_min_prices = (
        Tables(spark, data_dir)["order_item_fact"]
        .filter(has_price())
        .groupBy(*VARIANT_KEY, business_day().alias("business_day"))
        .agg(F.min("item_price_pp").alias("day_low"))
    )
    variant_window = Window.partitionBy(*VARIANT_KEY).orderBy(unix_date("business_day"))
    lookback_window = variant_window.rangeBetween(-LOOKBACK_DAYS, -1)
    return daily_min_prices.select(
        "*",
        F.min("day_low").over(lookback_window).alias("prior_low"),
        count("*").over(lookback_window).cast("int").alias("prior_selling_days"),
    ).withColumn("is_new_low", holds(col("day_low") < col("prior_low")))


def price_raised_before_dday(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find variants whose median price rose by 10% or more in the week before a D-day.

    `is_sham_discount` flags D-day prices below the run-up price but not below the usual price.
    """
    tables = Tables(spark, data_dir)
    period_rows = [
        (dday - timedelta(days=days_before), dday, period)
        for dday in Calendar(tables).ddays()
        for period, offsets in PRICE_PERIODS.items()
        for days_before in offsets
        if days_before < dday.toordinal()
    ]
    # Small enough to broadcast: 29 rows per D-day in the calendar.
    period_lookup = create_local_df(
        spark, period_rows, "business_day date, dday date, period string"
    )
    lines = (
        tables["order_item_fact"]
        .filter(has_price() & placed_on([day for day, _, _ in period_rows]))
        .withColumn("business_day", business_day())
        .join(broadcast(period_lookup), "business_day")
    )
    usual_price, runup_price, dday_price = (col(period) for period in PRICE_PERIODS)
    return (
        lower_median(lines, ["dday", *VARIANT_KEY, "period"], "item_price_pp")
        .groupBy("dday", *VARIANT_KEY)
        .agg(
            *[
                F.min(null_unless("median", col("period") == p)).alias(p)
                for p in PRICE_PERIODS
            ]
        )
        .filter(runup_price >= usual_price * lit(SUSPICIOUS_RISE))
        .withColumn(
            "is_sham_discount",
            holds((dday_price < runup_price) & (dday_price >= usual_price)),
        )
    )


def flash_discount_depth(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Measure each variant's flash sale prices against its preceding regular prices.

    An as-of join matches each flash line to the variant's latest prior regular line, with no
    lookback limit. Ties on timestamp are broken by lowest price.
    """
    lines = Tables(spark, data_dir)["order_item_fact"].filter(has_price())
    flash_sales = (
        lines.filter(is_flash_sale())
        .groupBy(*VARIANT_KEY, "create_timestamp", "item_price_pp")
        .agg(count("*").alias("lines"))
    )
    regular_prices = (
        lines.filter(~is_flash_sale())
        .groupBy(*VARIANT_KEY, "create_timestamp")
        .agg(F.min("item_price_pp").alias("regular_price"))
    )
    joined_prices = asof_join(
        flash_sales,
        regular_prices,
        VARIANT_KEY,
        "create_timestamp",
        "regular_price",
        _AS_OF_BLOCK_SECONDS,
    )
    flash_price = col("item_price_pp")
    regular_price = col("regular_price")
    compared_lines = total("lines", regular_price.isNotNull())
    ratio_sum = F.sum(safe_divide(flash_price, regular_price) * col("lines"))
    return joined_prices.groupBy(*VARIANT_KEY).agg(
        total("lines").alias("flash_lines"),
        compared_lines.alias("compared_lines"),
        total("lines", flash_price >= regular_price).alias("not_cheaper_lines"),
        safe_divide(ratio_sum, compared_lines).alias("mean_price_ratio"),
    )


def compute_reference_prices(lines: DataFrame) -> DataFrame:
    """Return `median_price`, `lowest` and `highest` for variants with enough priced lines."""
    return (
        lower_median(
            lines.filter("item_price_pp IS NOT NULL"), VARIANT_KEY, "item_price_pp"
        )
        .withColumnRenamed("median", "median_price")
        .filter((col("row_count") >= OUTLIER_MIN_LINES) & (col("median_price") > 0))
    )


def outlier_direction(price_col: str, reference_price: Column) -> Column:
    """Return 'high' or 'low' for an outlier relative to `reference_price`, otherwise null."""
    is_high = col(price_col) > reference_price * OUTLIER_FACTOR
    return first_matching_label(
        {"high": is_high, "low": col(price_col) * OUTLIER_FACTOR < reference_price}
    )


def price_outlier_lines(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return order lines priced above ten times or below a tenth of their variant's median."""
    lines = Tables(spark, data_dir)["order_item_fact"].filter(
        "item_price_pp IS NOT NULL"
    )
    median = col("median_price")

    # Few variants have outliers, so filter the lookup table to those before joining to all lines.
    variant_direction = coalesce(
        outlier_direction("lowest", median), outlier_direction("highest", median)
    )
    outlier_variants = (
        compute_reference_prices(lines)
        .filter(variant_direction.isNotNull())
        .select(*VARIANT_KEY, median)
    )
    return (
        lookup(
            lines, outlier_variants, VARIANT_KEY, spread_by=ORDER_LINE_KEY, how="inner"
        )
        .select(*ORDER_LINE_KEY, *VARIANT_KEY, "item_price_pp", median)
        .withColumn("direction", outlier_direction("item_price_pp", median))
        .filter("direction IS NOT NULL")
    )
