"""Approximate distinct orders and variants per shop for any window, from stored daily sketches."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    xxhash64,
)

from saleday.functions.clock import business_day, placed_on
from saleday.plans.report.campaigns import Calendar, Campaign, explode_by_campaign
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.scratch import resolve_job_folder
from saleday.sources.stored import DatePartitionedTable
from saleday.sources.tables import Source, Tables

SHOP_DAY_SCHEMA = (
    "shop_id bigint, business_day date, lines bigint, orders binary, variants binary"
)

# HyperLogLog with 2**13 registers has a standard error of 1.2% and takes at most 8 KB.
_HLL_LG_CONFIG_K = 13


def shop_day_sketches(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, SHOP_DAY_SCHEMA, "business_day")


def store_sketches(
    table: DatePartitionedTable, orders: DataFrame, days: Collection[date] | None = None
) -> None:
    """Build per-shop sketches for `days` (default: all days) and overwrite those partitions."""
    lines = orders if days is None else orders.filter(placed_on(days))
    sketches = lines.groupBy("shop_id", business_day().alias("business_day")).agg(
        count("*").alias("lines"),
        hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        hll_sketch_agg(xxhash64(*VARIANT_KEY), _HLL_LG_CONFIG_K).alias("variants"),
    )
    table.replace_days(table.days() if days is None else days, sketches)


def estimate_campaign_reach(
    sketches: DataFrame, campaigns: Sequence[Campaign]
) -> DataFrame:
    """Merge the daily sketches over the days included in each campaign's window."""

    def estimate_distinct(column: str) -> Column:
        approx_count = hll_sketch_estimate(hll_union_agg(column))
        return least(approx_count, F.sum("lines")).alias(f"approx_{column}")

    return (
        explode_by_campaign(sketches, campaigns)
        .groupBy("campaign_date", "shop_id")
        .agg(
            F.sum("lines").alias("lines"),
            estimate_distinct("orders"),
            estimate_distinct("variants"),
        )
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: Source, out_dir: str | None = None
) -> DataFrame:
    """Return line counts and estimated distinct orders and variants per campaign and shop."""
    tables = Tables(spark, data_dir)
    sketch_table = shop_day_sketches(
        spark, resolve_job_folder(spark, "shop-day-sketches", out_dir)
    )
    store_sketches(sketch_table, tables["order_item_fact"])
    return estimate_campaign_reach(sketch_table.read(), Calendar(tables).unambiguous())
