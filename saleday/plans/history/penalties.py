"""Shop penalty periods and days, and the sales made while penalties were active."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from saleday import defaults
from saleday.functions.clock import business_day, date_literal
from saleday.functions.logic import flag
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    line_count_and_gmv_rollup_aggs,
)
from saleday.operators.intervals import (
    split_overlapping_ranges,
    join_ranges_to_days,
    merge_intervals,
)
from saleday.operators.joins import add_membership_flag
from saleday.plans.report.penalties import parse_penalties
from saleday.sources.tables import Source, Tables


def get_penalty_ranges(penalties: DataFrame) -> DataFrame:
    """Return penalties with a parseable date range, each with a `penalties` count of 1."""
    valid_penalties = parse_penalties(penalties).filter("first_day IS NOT NULL")
    return valid_penalties.withColumn("penalties", lit(1))


def penalty_periods(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Merge each shop's penalties into contiguous periods and aggregate sales per period."""
    tables = Tables(spark, data_dir)
    penalty_count = F.sum("penalties").alias("penalties")
    ranges_by_start = (
        get_penalty_ranges(tables["shop_penalty"])
        .groupBy("shop_id", "first_day")
        .agg(F.max("last_day").alias("last_day"), penalty_count)
    )
    periods = merge_intervals(
        ranges_by_start, ["shop_id"], "first_day", "last_day", 1, [penalty_count]
    )
    daily_sales = (
        tables["order_item_fact"]
        .groupBy("shop_id", business_day().alias("business_day"))
        .agg(*line_count_and_gmv_aggs())
    )
    return (
        join_ranges_to_days(periods, daily_sales, "shop_id", "business_day", how="left")
        .withColumnsRenamed({"first_day": "period_start", "last_day": "period_end"})
        .groupBy("shop_id", "period_start", "period_end", "penalties")
        .agg(*line_count_and_gmv_rollup_aggs())
    )


def penalty_days(
    spark: SparkSession, data_dir: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Return one row per shop and penalised day, up to and including `today`.

    `seen_by_range` flags the days matched by the report's rule, which only considers a shop's
    ranges with the maximum `end_date` string. Overlapping ranges are split before being exploded
    into days to avoid duplicates.
    """
    penalties = Tables(spark, data_dir)["shop_penalty"]
    max_end_dates = (
        parse_penalties(penalties)
        .groupBy("shop_id")
        .agg(F.max("end_date").alias("end_date"))
    )
    ranges = add_membership_flag(
        get_penalty_ranges(penalties),
        max_end_dates,
        "is_latest",
        spread_by=["first_day"],
    )
    matches_report_rule = (col("is_latest") == 1) & (col("first_day") < col("last_day"))
    days = sequence("first_day", least("last_day", date_literal(today)))
    return (
        split_overlapping_ranges(
            ranges.withColumn("seen", flag(matches_report_rule)),
            ["shop_id"],
            ["penalties", "seen"],
        )
        .filter(col("first_day") <= date_literal(today))
        .select(
            "shop_id",
            explode(days).alias("penalty_day"),
            "penalties",
            (col("seen") > 0).alias("seen_by_range"),
        )
    )
