"""Seller type transitions and changes to the managed-seller list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from saleday.functions.clock import business_day, ceil_epoch_seconds, timestamp_literal
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    line_count_and_gmv_rollup_aggs,
)
from saleday.operators.snapshots import get_state_transitions
from saleday.plans.report.shops import parse_managed_sellers
from saleday.plans.report.tiers import or_default_type
from saleday.sources.small import collect_distinct_values
from saleday.sources.tables import Source, Tables


def managed_seller_changes(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return the (shop, category) pairs added or removed by each managed-seller upload.

    All pairs in the first upload count as added. Unparseable entries are ignored.
    """
    uploads = Tables(spark, data_dir)["managed_seller"]
    uploads = uploads.withColumnRenamed("ingestion_timestamp", "loaded_at")
    key_cols = ["shop_id", "main_category"]
    load_timestamps = collect_distinct_values(uploads, "loaded_at")
    change_type = first_matching_label(
        {"added": isnull("before"), "removed": isnull("after")}
    )
    return (
        get_state_transitions(
            parse_managed_sellers(uploads, "loaded_at"),
            key_cols,
            "loaded_at",
            load_timestamps,
            ["shop_id"],
        )
        .select("loaded_at", *key_cols, change_type.alias("change_type"))
        .filter("change_type IS NOT NULL")
    )


def _deduplicate_seller_types(ratings: DataFrame) -> DataFrame:
    """Return the minimum non-null `seller_type` per shop and rating run, where one exists."""
    return (
        ratings.dropna(subset=["shopid", "seller_tier_lv2"])
        .groupBy(col("shopid").alias("shop_id"), "exec_ts")
        .agg(F.min("seller_tier_lv2").alias("seller_type"))
    )


def seller_tier_moves(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count shops per seller type transition between consecutive rating runs."""
    ratings = Tables(spark, data_dir)["seller_tier"]
    run_timestamps = collect_distinct_values(ratings, "exec_ts")
    return (
        get_state_transitions(
            _deduplicate_seller_types(ratings),
            ["shop_id"],
            "exec_ts",
            run_timestamps,
            ["seller_type"],
        )
        .filter("NOT is_first_stamp")
        .groupBy(
            "exec_ts",
            col("before.seller_type").alias("from_type"),
            col("after.seller_type").alias("to_type"),
        )
        .agg(count("*").alias("shops"))
    )


def _find_effective_run(run_timestamps: Sequence) -> Column:
    """Return the latest run timestamp at or before the order time, falling back to the first.

    `run_timestamps` must be sorted. Binary search takes a few comparisons per row and avoids a join.
    """
    if len(run_timestamps) == 1:
        return timestamp_literal(run_timestamps[0])
    mid = len(run_timestamps) // 2
    is_at_or_after_mid = col("create_timestamp") >= ceil_epoch_seconds(
        run_timestamps[mid]
    )
    return when(
        is_at_or_after_mid, _find_effective_run(run_timestamps[mid:])
    ).otherwise(_find_effective_run(run_timestamps[:mid]))


def sales_by_tier_as_of(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Aggregate daily sales by the seller type as of order time and the current seller type."""
    tables = Tables(spark, data_dir)
    ratings = tables["seller_tier"]
    effective_run = _find_effective_run(
        [None, *collect_distinct_values(ratings, "exec_ts")]
    )
    historical_types = _deduplicate_seller_types(ratings).withColumnRenamed(
        "seller_type", "type_then"
    )
    current_types = _deduplicate_seller_types(tables.latest_load("seller_tier"))
    return (
        tables["order_item_fact"]
        .groupBy(
            "shop_id",
            business_day().alias("business_day"),
            effective_run.alias("exec_ts"),
        )
        .agg(*line_count_and_gmv_aggs())
        .join(historical_types, ["shop_id", "exec_ts"], "left")
        .join(
            current_types.selectExpr("shop_id", "seller_type AS type_now"),
            "shop_id",
            "left",
        )
        .groupBy(
            "business_day",
            *[or_default_type(name).alias(name) for name in ("type_then", "type_now")]
        )
        .agg(*line_count_and_gmv_rollup_aggs())
    )
