"""Ingestion checks for late-arriving and duplicate order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    lit,
    max_by,
    timestamp_add,
    when,
)

from saleday.functions.clock import (
    BUSINESS_OFFSET_SECONDS,
    SECONDS_PER_HOUR,
    business_day,
    timestamp_literal,
)
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    sum_money,
    ratio_to_positive_base,
    safe_divide,
    total,
)
from saleday.sources.schemas import ORDER_LINE_KEY
from saleday.sources.tables import Source, Tables

WAITING_HOURS = (1, 8, 24, 72)


def order_arrival_completeness(
    spark: SparkSession, data_dir: Source, as_of: datetime | None = None
) -> DataFrame:
    """Compute the share of each day's order lines ingested by 1, 8, 24 and 72 hours after its end.

    This shows how long to wait before including a day in a campaign window. Only lines ingested
    by `as_of` (default: the latest arrival) are counted, and shares with a later cutoff are null.
    `is_settled` is true once the last cutoff has passed; until then, late data can lower the shares.
    """
    raw_lines = Tables(spark, data_dir)["order_item_fact"]
    as_of_ts = timestamp_literal(as_of or raw_lines.agg(F.max("arrived_at")).first()[0])

    def get_cutoff(hours: int) -> Column:
        offset_seconds = lit(BUSINESS_OFFSET_SECONDS + hours * SECONDS_PER_HOUR)
        next_midnight = date_add("business_day", 1).cast("timestamp_ntz")
        return timestamp_add("SECOND", offset_seconds, next_midnight)

    def compute_completeness(hours: int) -> Column:
        share = safe_divide(
            count_if(col("first_arrival") <= get_cutoff(hours)), count("*")
        )
        return when(get_cutoff(hours) <= as_of_ts, share).alias(f"share_after_{hours}h")

    is_settled = get_cutoff(max(WAITING_HOURS)) <= as_of_ts
    return (
        raw_lines.filter(col("arrived_at") <= as_of_ts)
        .groupBy(business_day().alias("business_day"), *ORDER_LINE_KEY)
        .agg(F.min("arrived_at").alias("first_arrival"))
        .groupBy("business_day")
        .agg(
            count("*").alias("lines"),
            *map(compute_completeness, WAITING_HOURS),
            when(is_settled, F.max("first_arrival")).alias("complete_at"),
            is_settled.alias("is_settled"),
        )
    )


def redelivery_inflation(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return shops whose GMV is overstated by double-counting resent or corrected order lines."""
    return (
        Tables(spark, data_dir)["order_item_fact"]
        .groupBy("shop_id", *ORDER_LINE_KEY)
        .agg(
            *line_count_and_gmv_aggs(),
            max_by("gmv_usd", "arrived_at").alias("latest_usd"),
        )
        .groupBy("shop_id")
        .agg(
            total("lines").alias("deliveries"),
            count("*").alias("lines"),
            sum_money("gmv_usd").alias("counted_usd"),
            sum_money("latest_usd").alias("true_usd"),
        )
        .filter("deliveries > lines")
        .withColumn("inflation", ratio_to_positive_base("counted_usd", "true_usd"))
    )
