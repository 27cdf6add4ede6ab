"""Buyer cohorts by acquisition week and channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    first,
    lit,
    sequence,
    struct,
    weekday,
)

from saleday.functions.clock import business_day, date_literal, is_in_dates
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import sum_money, safe_divide, total
from saleday.operators.rows import union_by_name
from saleday.plans.buyers.orders import aggregate_buyer_orders
from saleday.plans.report.campaigns import Calendar
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

_COHORT_KEY = ["cohort_week", "won_by"]


def _week_start(day: Column) -> Column:
    return date_sub(day, weekday(day))


def _cohort_age_weeks(week: Column) -> Column:
    return (datediff(week, "cohort_week") / 7).cast("int")


def _assign_cohorts(order_weeks: DataFrame, calendar: Calendar) -> DataFrame:
    """Assign each buyer a cohort. An order spanning weeks is exclusive if any of its lines is."""
    is_exclusive = F.max("exclusive_lines").over(Window.partitionBy("order_id")) > 0
    first_orders = (
        order_weeks.withColumn("is_exclusive", is_exclusive)
        .groupBy("buyer_id")
        .agg(F.min(struct("ordered_at", "order_id", "is_exclusive")).alias("first"))
    )
    day = business_day("first.ordered_at")
    channel_rules = {
        "exclusive": col("first.is_exclusive"),
        "dday": is_in_dates(day, calendar.ddays()),
    }
    channel = first_matching_label(channel_rules, otherwise="ordinary").alias("won_by")
    return first_orders.select(
        "buyer_id", _week_start(day).alias("cohort_week"), channel
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute weekly retention of buyers acquired by an exclusive price, on a D-day or otherwise.

    A cohort is the buyers with the same first-order week and acquisition channel. Each cohort has
    one row per week since acquisition, with its active buyers, orders and GMV.
    """
    tables = Tables(spark, data_dir)
    order_weeks = materialize(
        aggregate_buyer_orders(tables, _week_start(business_day()).alias("week"))
    )
    (last_week,) = order_weeks.agg(F.max("week")).first()
    gmv_sum = sum_money("gmv_usd").alias("gmv_usd")
    activity = materialize(
        order_weeks.groupBy("buyer_id", "week")
        .agg(count("*").alias("orders"), gmv_sum)
        .join(_assign_cohorts(order_weeks, Calendar(tables)), "buyer_id")
        .groupBy(*_COHORT_KEY, _cohort_age_weeks(col("week")).alias("age_weeks"))
        .agg(
            count("*").alias("active_buyers"), F.sum("orders").alias("orders"), gmv_sum
        )
    )
    ages = explode(sequence(lit(0), _cohort_age_weeks(date_literal(last_week)))).alias(
        "age_weeks"
    )
    cohort_window = Window.partitionBy(*_COHORT_KEY).orderBy("age_weeks")
    cohort_size = first("active_buyers").over(cohort_window)
    return (
        union_by_name(
            activity, activity.filter("age_weeks = 0").select(*_COHORT_KEY, ages)
        )
        .groupBy(*_COHORT_KEY, "age_weeks")
        .agg(
            *[total(name).alias(name) for name in ("active_buyers", "orders")], gmv_sum
        )
        .select(
            *_COHORT_KEY,
            "age_weeks",
            cohort_size.alias("cohort_buyers"),
            "active_buyers",
            "orders",
            "gmv_usd",
            safe_divide(F.sum("gmv_usd").over(cohort_window), cohort_size).alias(
                "running_usd_per_buyer"
            ),
        )
    )
