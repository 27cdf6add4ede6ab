"""Estimate each D-day's incremental sales by category.

A day's baseline is the category's mean sales on the same weekday in the surrounding weeks,
excluding sale days and days close to a D-day. Three effects are measured against that baseline:

- deal_lift_usd: the increase in flash and promotion sales on the D-day;
- regular_shift_usd: the change in the category's other sales on the D-day, negative if the deals
  cannibalised competing variants;
- nearby_shift_usd: the change on nearby days, negative if orders were deferred or pulled forward.

Their sum is incremental_usd, and standard_error_usd is its standard error from day-to-day noise.
A shop-specific sale day would bias a baseline or a nearby day, so the shop's sales on that day are
imputed with its non-sale-day mean.
"""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    isnotnull,
    size,
    sqrt,
    weekday,
    when,
)

from saleday import defaults
from saleday.functions.clock import business_day, is_in_dates
from saleday.functions.logic import holds
from saleday.functions.measures import clip_at_zero, ratio_to_positive_base, total
from saleday.functions.orders import is_flash_sale
from saleday.operators.joins import add_membership_flag
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.shops import special_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.small import collect_distinct_values, create_local_df
from saleday.sources.tables import Source, Tables

# A D-day is assumed to suppress demand for this long before and after it.
NEARBY_WINDOW = timedelta(days=3)
BASELINE_SPAN = timedelta(days=28)

# Each day's weights in a D-day's estimates. For a control day, `peers` counts the control days with
# the same weekday. `error_factor` scales their residual sum of squares to the estimate's variance.
_WEIGHTS_SCHEMA = """
    dday date, day date, on_dday double, in_baseline double, in_nearby_shift double,
    peers int, error_factor double"""


def _compute_dday_weights(
    dday: date, nearby_days: list[date], control_days: list[date]
) -> list[tuple]:
    def get_baseline_weights(target: date) -> Counter:
        matched = [
            day for day in control_days if day.weekday() == target.weekday()
        ] or control_days
        return Counter(dict.fromkeys(matched, 1 / len(matched)))

    baseline_weights = get_baseline_weights(dday)
    shift_weights = Counter(nearby_days)
    for day in nearby_days:
        shift_weights.subtract(get_baseline_weights(day))
    days = [dday, *nearby_days, *control_days]
    weights = [
        (float(day == dday), float(baseline_weights[day]), float(shift_weights[day]))
        for day in days
    ]

    weekday_counts = Counter(day.weekday() for day in control_days)
    degrees_of_freedom = len(control_days) - len(weekday_counts)
    sum_squared_weights = sum(
        (actual - baseline + shift) ** 2 for actual, baseline, shift in weights
    )
    error_factor = (
        sum_squared_weights / degrees_of_freedom if degrees_of_freedom else None
    )
    return [
        (
            dday,
            day,
            *weight,
            weekday_counts[day.weekday()] if day in control_days else None,
            error_factor,
        )
        for day, weight in zip(days, weights, strict=True)
    ]


def _build_weight_rows(days: list[date], calendar: Calendar) -> list[tuple]:
    """Build the weight rows for each D-day that has sales and at least one control day."""
    ddays = calendar.ddays()
    non_sale_days = sorted(set(days) - set(calendar.sale_days()))
    eligible_days = [
        day
        for day in non_sale_days
        if all(abs(day - dday) > NEARBY_WINDOW for dday in ddays)
    ]
    rows = []
    for dday in ddays:
        control_days = [
            day for day in eligible_days if abs(day - dday) <= BASELINE_SPAN
        ]
        if control_days and dday in days:
            nearby_days = [
                day for day in non_sale_days if abs(day - dday) <= NEARBY_WINDOW
            ]
            rows += _compute_dday_weights(dday, nearby_days, control_days)
    return rows


def _daily_category_sales(
    daily_shop_sales: DataFrame, tables: Tables, days: list[date], calendar: Calendar
) -> DataFrame:
    """Aggregate deal and regular sales by category and day, imputing shop-specific sale days."""
    non_sale_days = sorted(set(days) - set(calendar.sale_days()))
    shop_sale_days = special_days(tables).withColumnRenamed("special_day", "day")
    shop_sale_days = shop_sale_days.filter(is_in_dates("day", non_sale_days))
    observed = add_membership_flag(
        daily_shop_sales, shop_sale_days, "is_special", spread_by=["main_category"]
    )
    observed = observed.filter("is_special = 0")

    sales_cols = ["deal_usd", "regular_usd"]
    sale_days_by_shop = shop_sale_days.groupBy("shop_id").agg(
        collect_list("day").alias("own_days")
    )
    non_sale_totals = (
        observed.filter(is_in_dates("day", non_sale_days))
        .groupBy("shop_id", "main_category")
        .agg(*[F.sum(name).alias(name) for name in sales_cols])
    )
    num_non_sale_days = len(non_sale_days) - size("own_days")
    imputed = non_sale_totals.join(sale_days_by_shop, "shop_id").select(
        "main_category",
        explode("own_days").alias("day"),
        *[(col(name) / num_non_sale_days).alias(name) for name in sales_cols],
    )
    return (
        observed.select(imputed.columns)
        .union(imputed)
        .groupBy("main_category", "day")
        .agg(*[F.sum(name).alias(name) for name in sales_cols])
    )


def campaign_incremental_sales(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Return actual, baseline and incremental sales for each past D-day and main category."""
    tables = Tables(spark, data_dir)
    calendar = Calendar(tables)
    is_deal = is_flash_sale() | holds(col("item_promotion_id") != 0)
    gmv = col("gmv_usd").cast("double")
    daily_variant_sales = (
        tables["order_item_fact"]
        .groupBy("shop_id", *VARIANT_KEY, business_day().alias("day"))
        .agg(
            total(gmv, is_deal).alias("deal_usd"),
            total(gmv, ~is_deal).alias("regular_usd"),
        )
    )
    daily_shop_sales = materialize(
        daily_variant_sales.join(
            get_variant_categories(tables, catalogue_day), VARIANT_KEY, "left"
        )
        .groupBy("shop_id", "main_category", "day")
        .agg(
            F.sum("deal_usd").alias("deal_usd"),
            F.sum("regular_usd").alias("regular_usd"),
        )
    )
    days = collect_distinct_values(daily_shop_sales, "day")
    weights = create_local_df(
        spark, _build_weight_rows(days, calendar), _WEIGHTS_SCHEMA
    )

    deal_sales = col("deal_usd")
    regular_sales = col("regular_usd")
    sales = deal_sales + regular_sales
    lift_weight = col("on_dday") - col("in_baseline")
    terms = {
        "dday_usd": sales * col("on_dday"),
        "baseline_usd": sales * col("in_baseline"),
        "deal_lift_usd": deal_sales * lift_weight,
        "regular_shift_usd": regular_sales * lift_weight,
        "nearby_shift_usd": sales * col("in_nearby_shift"),
        "incremental_usd": sales * (lift_weight + col("in_nearby_shift")),
    }
    control_sales = when(isnotnull("peers"), sales)
    residual_sum_of_squares = F.sum(control_sales**2) - F.sum(
        control_sales
    ) ** 2 / F.max("peers")
    variance = clip_at_zero(residual_sum_of_squares) * F.max("error_factor")
    return (
        _daily_category_sales(daily_shop_sales, tables, days, calendar)
        .join(broadcast(weights), "day")
        .groupBy("dday", "main_category", weekday("day"))
        .agg(
            variance.alias("variance"),
            *[F.sum(term).alias(name) for name, term in terms.items()],
        )
        .groupBy("dday", "main_category")
        .agg(
            *[F.sum(name).alias(name) for name in terms],
            sqrt(F.sum("variance")).alias("standard_error_usd"),
        )
        .withColumn(
            "incremental_share", ratio_to_positive_base("incremental_usd", "dday_usd")
        )
    )
