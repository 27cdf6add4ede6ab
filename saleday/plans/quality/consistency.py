"""Consistency checks within order lines and against the catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, bool_or, col, concat, count, when

from saleday.functions.catalogue import is_active
from saleday.functions.clock import business_day, placed_on
from saleday.functions.logic import holds
from saleday.functions.measures import total
from saleday.functions.orders import create_date_string
from saleday.functions.text import parse_strict_date
from saleday.operators.joins import lookup, add_membership_flag, prune_dimension
from saleday.plans.report.shops import special_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.sizes import fits_broadcast
from saleday.sources.small import collect_distinct_values
from saleday.sources.tables import Source, Tables


def variant_key_collisions(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Find variants whose IDs collide when concatenated, such as (1, 23) and (12, 3).

    This library always uses the composite key. A spreadsheet or query that joins on the
    concatenated key can match an unsold variant to a sold one.
    """
    tables = Tables(spark, data_dir)
    sold_variants = tables["order_item_fact"].selectExpr(*VARIANT_KEY, "true AS sold")
    listed_variants = tables["model_dim"].selectExpr(*VARIANT_KEY, "false AS sold")
    concat_key = concat(*[col(name).cast("string") for name in VARIANT_KEY])
    # A key of at most 40 characters has at most 39 splits, which bounds the window partition size.
    variants_per_key = count("*").over(Window.partitionBy("text_key")).cast("int")
    return (
        sold_variants.union(listed_variants)
        .groupBy(*VARIANT_KEY)
        .agg(
            bool_or("sold").alias("has_sales"),
            (~bool_and("sold")).alias("in_catalogue"),
        )
        .withColumn("text_key", concat_key)
        .withColumn("sharing_variants", variants_per_key)
        .filter("sharing_variants > 1")
        .select(
            *VARIANT_KEY, "text_key", "sharing_variants", "has_sales", "in_catalogue"
        )
    )


def business_day_mismatch(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count recorded-date mismatches and the resulting special-day flag changes per business day.

    The report filters its window by business day but matches shops' sale days by recorded date.
    """
    tables = Tables(spark, data_dir)
    day = col("business_day")
    recorded_day = col("written_day")
    # shop_id is only needed where the dates differ, so most of a day's lines aggregate to one row.
    mismatch_shop_id = when(
        ~day.cast("string").eqNullSafe(recorded_day), col("shop_id")
    )
    line_counts = (
        tables["order_item_fact"]
        .withColumns(
            {"business_day": business_day(), "written_day": create_date_string()}
        )
        .groupBy(day, recorded_day, mismatch_shop_id.alias("shop_id"))
        .agg(count("*").alias("lines"))
        .withColumn("written_day", parse_strict_date(recorded_day))
    )
    shop_special_days = special_days(tables)
    for column in ("business_day", "written_day"):
        special_day_keys = shop_special_days.withColumnRenamed("special_day", column)
        line_counts = add_membership_flag(
            line_counts,
            special_day_keys,
            f"special_{column}",
            spread_by=["business_day", "written_day"],
        )
    flag_delta = col("special_written_day") - col("special_business_day")
    return line_counts.groupBy("business_day").agg(
        total("lines").alias("lines"),
        total("lines", recorded_day.isNull()).alias("unreadable_lines"),
        total("lines", recorded_day != day).alias("other_day_lines"),
        total("lines", flag_delta > 0).alias("special_gained"),
        total("lines", flag_delta < 0).alias("special_lost"),
    )


def order_catalogue_check(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Count order lines that conflict with the same day's catalogue snapshot, per shop and day.

    Checks for unlisted variants, inactive variants, shop mismatches and prices above list price.
    """
    tables = Tables(spark, data_dir)
    sales = (
        tables["order_item_fact"]
        .filter(placed_on(collect_distinct_values(tables["model_dim"], "grass_date")))
        .groupBy(
            "shop_id",
            business_day().alias("business_day"),
            *VARIANT_KEY,
            "item_price_pp",
        )
        .agg(count("*").alias("lines"))
    )
    listings = tables["model_dim"].select(
        col("grass_date").alias("business_day"),
        *VARIANT_KEY,
        col("shop_id").alias("listing_shop"),
        holds(is_active()).alias("is_active"),
        col("model_price_before_discount").alias("list_price"),
    )
    join_keys = ["business_day", *VARIANT_KEY]
    if not fits_broadcast(listings):
        # Prune before joining, since most listed variants have no sales on a given day.
        listings = prune_dimension(listings, sales, join_keys)
    return (
        lookup(sales, listings, join_keys, spread_by=["shop_id", "item_price_pp"])
        .groupBy("shop_id", "business_day")
        .agg(
            total("lines").alias("lines"),
            total("lines", col("listing_shop").isNull()).alias("unlisted_lines"),
            total("lines", ~col("is_active")).alias("inactive_lines"),
            total("lines", col("listing_shop") != col("shop_id")).alias(
                "other_shop_lines"
            ),
            total("lines", col("item_price_pp") > col("list_price")).alias(
                "above_list_lines"
            ),
        )
    )
