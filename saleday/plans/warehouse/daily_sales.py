"""Daily sales per variant, updated incrementally by recomputing only the days that changed."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saleday.functions.clock import business_day, placed_on
from saleday.functions.measures import line_count_and_gmv_aggs, total
from saleday.plans.warehouse.arrivals import arrival_period, compute_fingerprints
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder
from saleday.sources.stored import DatePartitionedTable
from saleday.sources.tables import Source, Tables

DAILY_SALES_SCHEMA = """
    business_day date, item_id bigint, model_id bigint, lines bigint, orders double,
    quantity bigint, gmv_usd decimal(28,4), is_restated boolean"""

# The nightly run after the October D-day, when many of that day's lines had not yet arrived.
INITIAL_BUILD_TIME = datetime(2024, 10, 11, 2, 0)

_AGG_INPUT_COLUMNS = [*VARIANT_KEY, "order_fraction", "item_amount", "gmv_usd"]


def open_daily_sales_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, DAILY_SALES_SCHEMA, "business_day")


def _aggregate_daily_sales(lines: DataFrame) -> DataFrame:
    return lines.groupBy(business_day().alias("business_day"), *VARIANT_KEY).agg(
        *line_count_and_gmv_aggs(),
        total("order_fraction").alias("orders"),
        total("item_amount").alias("quantity"),
        (F.min("period") < F.max("period")).alias("is_restated"),
    )


def variant_daily_sales_incremental(
    spark: SparkSession,
    data_dir: Source,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (INITIAL_BUILD_TIME,),
) -> DataFrame:
    """Update the stored daily sales incrementally, restating days with late-arriving order lines.

    Aggregates are committed as of each cutoff in `cuts`, then for the full input. Each step
    recomputes the days whose fingerprints changed, so late lines are never dropped or double
    counted. The input must contain all lines for each day it covers; other stored days are left
    unchanged. A row has is_restated set if its lines arrived on both sides of a cutoff.
    """
    table = open_daily_sales_table(
        spark, resolve_job_folder(spark, "variant-daily-sales", out_dir)
    )
    lines = Tables(spark, data_dir)["order_item_fact"].withColumn(
        "period", arrival_period(cuts)
    )
    fingerprints = compute_fingerprints(
        lines, [business_day(), "period"], _AGG_INPUT_COLUMNS
    )
    periods = range(len(cuts) + 1)

    def get_fingerprint_as_of(day: date, period: int) -> str:
        return "/".join(
            fingerprints.get((day, p), "") for p in range(period + 1)
        ).rstrip("/")

    for period in periods:
        committed = table.notes()
        pending_days = [
            day
            for day, period_index in fingerprints
            if period_index == period
            if committed.get(str(day))
            not in [get_fingerprint_as_of(day, p) for p in periods[period:]]
        ]
        if pending_days:
            arrived_lines = lines.filter(
                placed_on(pending_days) & (col("period") <= period)
            )
            table.replace_days(
                pending_days,
                _aggregate_daily_sales(arrived_lines),
                {str(d): get_fingerprint_as_of(d, period) for d in pending_days},
            )
    return table.read()
