"""Exclusive promotions, whose sales do not reflect a seller's publicly available prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from saleday.functions.measures import line_count_and_gmv_aggs
from saleday.functions.text import readable_id
from saleday.sources.tables import Source, Tables


def exclusive_entries(tables: Tables) -> DataFrame:
    """Return the parseable IDs from the latest load as item_promotion_id, keeping duplicates."""
    promotions = tables.latest_load("exclusive_promo")
    return promotions.select(
        readable_id("promotionid").alias("item_promotion_id")
    ).dropna()


def aggregate_promotion_sales(tables: Tables) -> DataFrame:
    """Aggregate all-time line count and gmv_usd by item_promotion_id, including the null group."""
    return (
        tables["order_item_fact"]
        .groupBy("item_promotion_id")
        .agg(*line_count_and_gmv_aggs())
    )


def exclusive_promotions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return sales totals for each promotion whose prices are excluded from the report.

    `entries` counts its occurrences in the latest load. Zero sales may indicate a mistyped ID.
    """
    tables = Tables(spark, data_dir)
    return (
        exclusive_entries(tables)
        .groupBy("item_promotion_id")
        .agg(count("*").alias("entries"))
        .join(aggregate_promotion_sales(tables), "item_promotion_id", "left")
        .fillna(0, ["lines", "gmv_usd"])
        .withColumnRenamed("item_promotion_id", "promotion_id")
    )
