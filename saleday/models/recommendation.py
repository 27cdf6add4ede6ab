"""Recommend a campaign price and rebate for each variant.

Each candidate discount is evaluated against a simple demand curve:

- Baseline demand, at the variant's mean price in the campaign window, is its share of the window's
  units multiplied by total D-day units. It varies with price according to category elasticity.
- Expected units are capped at available stock.
- The seller's net price floor is the lower of their current offer, including rebate, and the
  lowest price they accepted in the window. The platform covers any shortfall with a rebate, which
  cannot exceed the greater of MAX_REBATE_SHARE of the deal price and the current rebate.

The discount with the highest revenue net of rebates is selected; ties go to the smallest discount.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    transform,
    when,
)

from saleday import defaults
from saleday.functions.catalogue import is_active
from saleday.functions.logic import first_matching_label, holds
from saleday.functions.measures import (
    MONEY,
    null_unless,
    zero_if_null,
    safe_divide,
    total,
)
from saleday.functions.orders import is_retail, net_price, units_sold
from saleday.operators.joins import lookup
from saleday.plans.pricing.response import fit_category_elasticity
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.lines import get_campaign_lines
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

DISCOUNT_STEP_PERCENT = 5
MAX_REBATE_SHARE = Decimal("0.1")

# Each category's estimated elasticity is shrunk towards this prior, more strongly when data is
# sparse, and then clamped to a plausible range.
PRIOR_ELASTICITY = -1.5
_PRIOR_PRECISION = 4.0
ELASTICITY_LIMITS = (-4.0, -0.2)


def _elasticity() -> Column:
    numerator = coalesce("covariation", lit(0.0)) + PRIOR_ELASTICITY * _PRIOR_PRECISION
    estimate = numerator / (coalesce("variation", lit(0.0)) + _PRIOR_PRECISION)
    lower_bound, upper_bound = map(lit, ELASTICITY_LIMITS)
    return least(greatest(estimate, lower_bound), upper_bound)


def _sales_history(
    lines: DataFrame, variants: DataFrame, plausible_factor: int
) -> DataFrame:
    """Aggregate units, D-day units, mean price and lowest accepted net price per variant."""
    price = col("item_price_pp")
    units = units_sold()
    price_points = (
        lines.filter(is_retail() & (units > 0) & (col("is_special") == 0))
        .groupBy(*VARIANT_KEY, price)
        .agg(
            F.sum(units).alias("units"),
            total(units, col("is_dday") == 1).alias("dday_units"),
            F.min(greatest(net_price(), price)).alias("net_price"),
        )
    )
    is_plausible = safe_divide(price, "model_price").between(
        1 / plausible_factor, plausible_factor
    )
    gmv = total(price.cast("double") * col("units"), is_plausible)
    mean_price = coalesce(
        safe_divide(gmv, total("units", is_plausible)), F.max("model_price")
    )
    list_prices = variants.select(*VARIANT_KEY, "model_price")
    return (
        lookup(
            price_points,
            list_prices,
            VARIANT_KEY,
            spread_by=["item_price_pp"],
            how="inner",
        )
        .groupBy(*VARIANT_KEY)
        .agg(
            F.sum("units").alias("units"),
            F.sum("dday_units").alias("dday_units"),
            mean_price.alias("mean_price"),
            F.min(null_unless("net_price", is_plausible)).alias("accepted_price"),
        )
    )


def _discounted_price(percent: Column) -> Column:
    multiplier = ((100 - percent) / 100).cast("decimal(3,2)")
    return (col("model_price") * multiplier).cast(MONEY)


def _best_offer(max_discount_percent: int) -> Column:
    """Return the (yield, price, rebate, units) struct of the offer with the highest net revenue."""
    current_rebate = zero_if_null("model_rebate_amt")
    price_floor = least("accepted_price", col("model_price") + current_rebate)

    def evaluate_offer(price: Column) -> Column:
        rebate = greatest(price_floor - price, lit(0)).cast(MONEY)
        demand = col("dday_demand") * F.pow(
            safe_divide(price, "mean_price"), "elasticity"
        )
        units = least(demand, "model_stock")
        net_revenue = (price - rebate).cast("double") * units
        fields = {
            "yield": net_revenue,
            "price": price,
            "rebate": rebate,
            "units": units,
        }
        rebate_limit = greatest(price * lit(MAX_REBATE_SHARE), current_rebate)
        is_feasible = (price > 0) & (rebate <= rebate_limit)
        return when(is_feasible, struct(*[c.alias(name) for name, c in fields.items()]))

    percents = [
        *range(0, max_discount_percent, DISCOUNT_STEP_PERCENT),
        max_discount_percent,
    ]
    return array_max(
        transform(transform(lit(percents), _discounted_price), evaluate_offer)
    )


def deal_price_recommendation(
    spark: SparkSession,
    data_dir: Source,
    campaign_date: date = defaults.CAMPAIGN_DATE,
    catalogue_day: date = defaults.CATALOGUE_DAY,
    max_discount_percent: int = 50,
    plausible_factor: int = 4,
) -> DataFrame:
    """Return the recommended deal price, rebate, expected sales and reason per active variant.

    is_at_discount_limit flags recommendations that a higher `max_discount_percent` might change.
    A price that differs from the catalogue price by a factor above `plausible_factor` is treated
    as a pricing error: the line's units count towards demand, but its price is ignored.
    """
    tables = Tables(spark, data_dir)
    campaign = Calendar(tables).campaign(campaign_date)
    listing_cols = ["shop_id", "model_price", "model_rebate_amt", "model_stock"]
    variants = get_variant_categories(
        tables, catalogue_day, *listing_cols, "model_status"
    )
    variants = variants.filter(is_active())
    lines = get_campaign_lines(
        tables["order_item_fact"], tables, [campaign], flag_special=True
    )
    history = materialize(_sales_history(lines, variants, plausible_factor))
    (dday_share,) = history.agg(
        safe_divide(F.sum("dday_units"), F.sum("units"))
    ).first()
    dday_share = dday_share or 1 / max(campaign.window_days or 1, 1)

    # Wrap the category in a struct to make the join key null-safe.
    elasticity_stats = fit_category_elasticity(tables, until=catalogue_day).select(
        struct("main_category").alias("category"), "covariation", "variation"
    )
    enriched_variants = variants.join(history, VARIANT_KEY, "left")
    enriched_variants = enriched_variants.withColumn(
        "category", struct("main_category")
    )
    skip_reason = first_matching_label(
        {
            "no_price": ~holds(col("model_price") > 0),
            "no_stock": col("model_stock") <= 0,
            "no_history": isnull("units"),
        }
    )
    outcome = first_matching_label(
        {
            "stock_limited": col("best.units") >= col("model_stock"),
            "keep_price": col("best.price") == col("model_price"),
            "cut_with_rebate": col("best.rebate") > 0,
        },
        otherwise="cut",
    )
    is_at_limit = col("best.price") == _discounted_price(lit(max_discount_percent))
    return (
        lookup(enriched_variants, elasticity_stats, ["category"], spread_by=VARIANT_KEY)
        .withColumns(
            {"elasticity": _elasticity(), "dday_demand": col("units") * dday_share}
        )
        .withColumn(
            "best", null_unless(_best_offer(max_discount_percent), skip_reason.isNull())
        )
        .select(
            *VARIANT_KEY,
            *listing_cols,
            "main_category",
            "accepted_price",
            "mean_price",
            "dday_demand",
            "elasticity",
            coalesce(skip_reason, outcome).alias("advice"),
            col("best.price").alias("deal_price"),
            col("best.rebate").alias("deal_rebate"),
            col("best.units").alias("expected_units"),
            (col("best.price") * col("best.units")).alias("expected_gmv"),
            holds(is_at_limit).alias("is_at_discount_limit"),
        )
    )
