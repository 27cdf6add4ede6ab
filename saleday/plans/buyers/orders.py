"""Buyer order aggregation and the exclusive price audit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, floor, lit, min_by, struct

from saleday.functions.clock import SECONDS_PER_DAY
from saleday.functions.logic import flag
from saleday.functions.measures import sum_money
from saleday.operators.joins import add_membership_flag
from saleday.plans.report.promotions import exclusive_entries
from saleday.plans.warehouse.current_lines import get_latest_lines
from saleday.sources.schemas import ORDER_LINE_KEY
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables


def aggregate_buyer_orders(tables: Tables, *group_cols: Column) -> DataFrame:
    """Aggregate the latest order lines by order and `group_cols`, for orders with a buyer_id."""
    lines = get_latest_lines(tables["order_item_fact"])
    promotions = exclusive_entries(tables)
    is_exclusive = col("is_exclusive") == 1
    return (
        add_membership_flag(
            lines, promotions.distinct(), "is_exclusive", spread_by=ORDER_LINE_KEY
        )
        .groupBy("order_id", *group_cols)
        .agg(
            F.min("create_timestamp").alias("ordered_at"),
            sum_money("gmv_usd").alias("gmv_usd"),
            count_if(is_exclusive).alias("exclusive_lines"),
            sum_money("gmv_usd", is_exclusive).alias("exclusive_usd"),
        )
        .join(tables["order_buyer"].filter("buyer_id IS NOT NULL"), "order_id")
    )


def exclusive_price_audit(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find orders where a returning buyer received a new-buyer exclusive price.

    Running counts are split by day, so no window partition holds a reseller's full order history.
    """
    orders = materialize(aggregate_buyer_orders(Tables(spark, data_dir))).withColumns(
        {
            "day": floor(col("ordered_at") / SECONDS_PER_DAY),
            "orders": lit(1),
            "exclusive_orders": flag(col("exclusive_lines") > 0),
        }
    )
    count_cols = ["orders", "exclusive_orders"]
    buyer_window = Window.partitionBy("buyer_id").orderBy("day")
    daily_offsets = (
        orders.groupBy("buyer_id", "day")
        .agg(
            min_by("order_id", struct("ordered_at", "order_id")).alias(
                "first_order_id"
            ),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .withColumn("first_order_id", first("first_order_id").over(buyer_window))
        .withColumns(
            {f"earlier_{name}": _sum_before(name, buyer_window) for name in count_cols}
        )
        .filter("exclusive_orders > 0")
        .drop(*count_cols)
    )
    intraday_window = Window.partitionBy("buyer_id", "day").orderBy(
        "ordered_at", "order_id"
    )
    prior_counts = {
        f"earlier_{n}": col(f"earlier_{n}") + _sum_before(n, intraday_window)
        for n in count_cols
    }
    output_cols = [
        "ordered_at",
        "first_order_id",
        *prior_counts,
        "exclusive_lines",
        "exclusive_usd",
    ]
    return (
        orders.join(daily_offsets, ["buyer_id", "day"])
        .withColumns(prior_counts)
        .filter("exclusive_lines > 0 AND earlier_orders > 0")
        .select("order_id", "buyer_id", *output_cols)
    )


def _sum_before(column: str, window) -> Column:
    return F.sum(column).over(window) - col(column)
