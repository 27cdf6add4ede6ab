"""Data quality checks that measure the impact of the report's exclusion rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from saleday import defaults
from saleday.functions.clock import business_day
from saleday.functions.logic import first_matching_label, holds
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    sum_money,
    line_count_and_gmv_rollup_aggs,
    total,
)
from saleday.functions.text import readable_id
from saleday.operators.joins import add_membership_flag
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.lines import is_main_purchase, is_outside_bundle
from saleday.plans.report.promotions import exclusive_entries, aggregate_promotion_sales
from saleday.sources.schemas import conform_to_schema
from saleday.sources.scratch import materialize
from saleday.sources.tables import Source, Tables

_STRICT_SCHEMA = """
    loaded_at timestamp_ntz, unreadable_entries bigint, strict_lines bigint, lenient_lines bigint,
    strict_gmv_usd decimal(28,4), lenient_gmv_usd decimal(28,4)"""


def order_line_exclusion_funnel(
    spark: SparkSession, data_dir: Source, campaign_date: date = defaults.CAMPAIGN_DATE
) -> DataFrame:
    """Aggregate order line counts and GMV by shop and first matching exclusion rule."""
    tables = Tables(spark, data_dir)
    campaign = Calendar(tables).campaign(campaign_date)
    line_outcome = first_matching_label(
        {
            "outside_window": ~campaign.order_in_window(),
            "excluded_day": campaign.excludes(business_day()),
            "bundle": ~is_outside_bundle(),
            "add_on": ~holds(is_main_purchase()),
        }
    )
    outcome = col("outcome")
    promotion_id = col("item_promotion_id")
    subtotals = (
        tables["order_item_fact"]
        .withColumn("outcome", line_outcome)
        .groupBy(
            "shop_id",
            outcome,
            when(outcome.isNull(), promotion_id).alias("item_promotion_id"),
        )
        .agg(*line_count_and_gmv_aggs())
    )

    exclusive_promos = exclusive_entries(tables)
    promotion_outcome = first_matching_label(
        {
            "exclusive_promotion": col("is_exclusive") == 1,
            "unknown_promotion": promotion_id.isNull()
            & lit(not exclusive_promos.isEmpty()),
        },
        otherwise="kept",
    )
    return (
        add_membership_flag(
            subtotals,
            exclusive_promos.distinct(),
            "is_exclusive",
            spread_by=["shop_id"],
        )
        .withColumn("outcome", coalesce(outcome, promotion_outcome))
        .groupBy("shop_id", "outcome")
        .agg(*line_count_and_gmv_rollup_aggs())
    )


def promo_exclusion_strict(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Compute the sales remaining after exclusion for each load of the promotion list.

    Under SQL's three-valued NOT IN, one unparseable entry excludes every line; the lenient metrics
    ignore such entries, as the report does. Remaining sales are computed as the total minus the
    listed promotions' sales, which avoids filtering the order lines once per load.
    """
    tables = Tables(spark, data_dir)
    sales = materialize(aggregate_promotion_sales(tables))
    has_promotion_id = col("item_promotion_id").isNotNull()
    grand_totals = sales.select(
        struct(
            total("lines").alias("all_lines"),
            total("lines", has_promotion_id).alias("known_lines"),
            sum_money("gmv_usd").alias("all_gmv_usd"),
            sum_money("gmv_usd", has_promotion_id).alias("known_gmv_usd"),
        )
    )
    loads = (
        tables["exclusive_promo"]
        .groupBy(
            col("ingestion_timestamp").alias("loaded_at"),
            readable_id("promotionid").alias("item_promotion_id"),
        )
        .agg(count("*").alias("entries"))
        .join(sales, "item_promotion_id", "left")
        .groupBy("loaded_at")
        .agg(
            total("entries", ~has_promotion_id).alias("unreadable_entries"),
            bool_or(has_promotion_id).alias("has_readable"),
            *line_count_and_gmv_rollup_aggs(),
        )
        .withColumn("overall", grand_totals.scalar())
    )
    for measure in ("lines", "gmv_usd"):
        remaining = col(f"overall.known_{measure}") - col(measure)
        strict = when(col("unreadable_entries") == 0, remaining).otherwise(0)
        lenient = when(col("has_readable"), remaining).otherwise(
            col(f"overall.all_{measure}")
        )
        loads = loads.withColumns(
            {f"strict_{measure}": strict, f"lenient_{measure}": lenient}
        )
    return conform_to_schema(loads, _STRICT_SCHEMA)
