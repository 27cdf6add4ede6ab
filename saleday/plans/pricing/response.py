"""Daily price index and price elasticity of demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    lit,
    log,
    var_pop,
)

from saleday.functions.catalogue import main_category
from saleday.functions.clock import business_day, placed_on
from saleday.functions.measures import zero_if_null, safe_divide
from saleday.functions.orders import has_price, units_sold
from saleday.operators.snapshots import filter_snapshot_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import cached
from saleday.sources.small import (
    collect_small,
    collect_distinct_values,
    create_local_df,
)
from saleday.sources.tables import Source, Tables

INDEX_ITERATIONS = 10

_DAY_EFFECT_SCHEMA = "business_day date, variants bigint, day_effect double"


def daily_price_index(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute a like-for-like daily price index, normalised to 100 on the first day.

    Daily log prices are decomposed into variant and day fixed effects by iterative demeaning, so
    a shift in sales mix towards cheaper variants is not mistaken for a price cut.
    The data stays partitioned by variant; each iteration shuffles only per-day partial sums.
    """
    log_prices = (
        Tables(spark, data_dir)["order_item_fact"]
        .filter(has_price())
        .groupBy(*VARIANT_KEY, business_day().alias("business_day"))
        .agg(log(avg(col("item_price_pp").cast("double"))).alias("log_price"))
        .repartition(*VARIANT_KEY)
        .sortWithinPartitions(*VARIANT_KEY)
    )
    log_price = col("log_price")
    day_effect = col("day_effect")
    variant_effect = avg(log_price - day_effect).over(Window.partitionBy(*VARIANT_KEY))
    with cached(log_prices):
        prices_with_effects = log_prices.withColumn("day_effect", lit(0.0))
        for _ in range(INDEX_ITERATIONS):
            day_effects = (
                prices_with_effects.select(
                    "business_day", (log_price - variant_effect).alias("residual")
                )
                .groupBy("business_day")
                .agg(count("*"), avg("residual"))
            )
            effect_rows = sorted(collect_small(day_effects))
            day_effects = create_local_df(spark, effect_rows, _DAY_EFFECT_SCHEMA)
            prices_with_effects = log_prices.join(
                broadcast(day_effects), "business_day"
            )
    base_effect = effect_rows[0][-1] if effect_rows else 0.0
    price_index = 100 * exp(day_effect - base_effect)
    return day_effects.select(
        "business_day", "variants", price_index.alias("price_index")
    )


def fit_category_elasticity(tables: Tables, until: date = date.max) -> DataFrame:
    """Fit the least-squares slope of relative daily units on log price for each main category.

    Uses only within-variant variation across the snapshots up to `until`. The slope is
    `covariation / variation`; for Poisson demand, `variation` is also its precision.
    """
    snapshot_days = [
        day
        for day in collect_distinct_values(tables["model_dim"], "grass_date")
        if day <= until
    ]
    daily_units = (
        tables["order_item_fact"]
        .filter(placed_on(snapshot_days) & (col("is_wholesale") == 0))
        .groupBy(*VARIANT_KEY, business_day().alias("grass_date"))
        .agg(F.sum(units_sold()).alias("units"))
    )
    log_price = log("model_price")
    units = zero_if_null("units")
    row_count = count("*")
    variant_stats = (
        filter_snapshot_days(tables["model_dim"], *snapshot_days)
        .filter("model_price > 0")
        .withColumn("main_category", main_category())
        .join(daily_units, [*VARIANT_KEY, "grass_date"], "left")
        .groupBy(*VARIANT_KEY, "main_category")
        .agg(
            row_count.alias("observations"),
            ((F.min("model_price") < F.max("model_price")) & (F.sum(units) > 0)).alias(
                "is_usable"
            ),
            (row_count * covar_pop(log_price, units)).alias("covariation"),
            (F.sum(units) * var_pop(log_price)).alias("variation"),
        )
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("observations", "covariation", "variation")
    ]
    return (
        variant_stats.filter("is_usable")
        .groupBy("main_category")
        .agg(row_count.alias("variants"), *sum_aggs)
    )


def price_elasticity(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Estimate price elasticity per main category; -2 means a 1% price cut sells 2% more units.

    Only variants with sales and a catalogue price change between snapshots are included.
    """
    elasticity = safe_divide("covariation", "variation").alias("elasticity")
    category_stats = fit_category_elasticity(Tables(spark, data_dir))
    return category_stats.select(
        "main_category", "variants", "observations", elasticity
    )
