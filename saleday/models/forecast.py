"""Forecast units sold per item on a D-day.

The forecast is the product of four factors, all estimated from earlier days:

- the item's order lines per non-sale day, exponentially weighted towards recent days;
- the platform-wide uplift on earlier D-days, as a multiple of a non-sale day;
- the item's sale-day uplift relative to the platform's, with more shrinkage for low-volume items
  (a gamma prior on a Poisson rate);
- the item's mean units per order line.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, datediff, greatest, lit, when

from saleday import defaults
from saleday.functions.clock import (
    business_day,
    date_literal,
    day_end_epoch,
    is_in_dates,
)
from saleday.functions.measures import total
from saleday.functions.orders import units_sold
from saleday.plans.report.campaigns import Calendar
from saleday.sources.small import collect_small
from saleday.sources.tables import Source, Tables

BASELINE_DAYS = 28

# The half-life and the prior below were tuned to minimise error on the 2024-09-09 D-day.
HALF_LIFE_DAYS = 7

# Prior strength: at this many lines, an item's sale-day history weighs as much as the platform's.
_PRIOR_LINES = 5

# The median minimises absolute error, and a Poisson median is roughly this far below the mean.
_MEDIAN_SHIFT = 1 / 3


def _platform_uplift(
    lines_by_day: dict[date, int], ddays: list[date], non_sale_days: list[date]
) -> float:
    """Return the weighted mean ratio of D-day lines to nearby non-sale-day lines; 1 if unknown."""
    span = timedelta(days=BASELINE_DAYS)
    uplifts = []
    for dday in ddays:
        baseline_counts = [
            lines_by_day[day] for day in non_sale_days if abs(day - dday) <= span
        ]
        if baseline_counts and dday in lines_by_day:
            uplifts.append(lines_by_day[dday] / fmean(baseline_counts))
    # Campaigns change from month to month, so weight recent D-days more heavily.
    return fmean(uplifts, range(1, len(uplifts) + 1)) if uplifts else 1.0


def dday_demand_forecast(
    spark: SparkSession, data_dir: Source, dday: date = defaults.PREVIOUS_CAMPAIGN_DATE
) -> DataFrame:
    """Return each item's predicted and actual D-day units, and a four-week daily mean baseline."""
    tables = Tables(spark, data_dir)
    calendar = Calendar(tables)
    lines = (
        tables["order_item_fact"]
        .filter(col("create_timestamp") <= day_end_epoch(dday))
        .select("item_id", units_sold().alias("units"), business_day().alias("day"))
        .withColumn("age", datediff(date_literal(dday), "day"))
    )
    age = col("age")
    lines_by_day = dict(collect_small(lines.filter(age > 0).groupBy("day").count()))
    sale_days = sorted(set(lines_by_day) & set(calendar.sale_days()))
    non_sale_days = sorted(set(lines_by_day) - set(sale_days))

    is_sale_day = is_in_dates("day", sale_days)
    is_non_sale_day = (age > 0) & ~is_sale_day
    item_stats = lines.groupBy("item_id").agg(
        total("units", age == 0).alias("actual_units"),
        (total("units", age.between(1, BASELINE_DAYS)) / BASELINE_DAYS).alias(
            "baseline_units"
        ),
        avg(when(age > 0, col("units"))).alias("units_per_line"),
        total(F.pow(0.5, age / HALF_LIFE_DAYS), is_non_sale_day).alias(
            "weighted_lines"
        ),
        count_if(is_non_sale_day).alias("ordinary_lines"),
        count_if(is_sale_day).alias("sale_lines"),
    )

    weighted_days = (
        sum(0.5 ** ((dday - day).days / HALF_LIFE_DAYS) for day in non_sale_days) or 1
    )
    uplift = _platform_uplift(lines_by_day, calendar.ddays(), non_sale_days)
    sale_ratio = sum(map(lines_by_day.get, sale_days)) / max(
        sum(map(lines_by_day.get, non_sale_days)), 1
    )
    expected_sale_lines = col("ordinary_lines") * sale_ratio
    relative_uplift = (col("sale_lines") + _PRIOR_LINES) / (
        expected_sale_lines + _PRIOR_LINES
    )
    mean_lines = col("weighted_lines") * (uplift / weighted_days) * relative_uplift
    units = greatest(mean_lines - _MEDIAN_SHIFT, lit(0.0)) * col("units_per_line")
    return item_stats.filter("units_per_line IS NOT NULL").select(
        "item_id",
        "actual_units",
        "baseline_units",
        F.round(units).alias("predicted_units"),
    )
