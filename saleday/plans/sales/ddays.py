"""Sales performance on the main sale days (D-days) and shop-specific special days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    unix_date,
)

from saleday import defaults
from saleday.functions.clock import business_day, business_hour, date_literal, placed_on
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import (
    MONEY_SUM,
    line_count_and_gmv_aggs,
    sum_money,
    ratio_to_positive_base,
    null_unless,
    zero_if_null,
    safe_divide,
    line_count_and_gmv_rollup_aggs,
    total,
)
from saleday.operators.ordered import top_n_per_group
from saleday.operators.snapshots import get_state_transitions
from saleday.plans.report.campaigns import Calendar
from saleday.plans.report.catalogue import get_variant_categories
from saleday.plans.report.shops import special_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables

SPECIAL_DAY_BASELINE_DAYS = 14


def _get_dday_lines(tables: Tables, ddays: list[date]) -> DataFrame:
    return (
        tables["order_item_fact"]
        .filter(placed_on(ddays))
        .withColumn("dday", business_day())
    )


def top_items_per_category(
    spark: SparkSession,
    data_dir: Source,
    catalogue_day: date = defaults.CATALOGUE_DAY,
    places: int = 20,
) -> DataFrame:
    """Return the top items per D-day and main category, as candidates for future campaigns.

    Items are ranked by GMV, with ties broken by ID. Unknown categories form one group.
    """
    tables = Tables(spark, data_dir)
    variant_sales = (
        _get_dday_lines(tables, Calendar(tables).ddays())
        .groupBy("dday", *VARIANT_KEY)
        .agg(F.sum("gmv_usd").alias("gmv_usd"), F.sum("item_amount").alias("quantity"))
    )
    item_sales = (
        variant_sales.join(
            get_variant_categories(tables, catalogue_day), VARIANT_KEY, "left"
        )
        .groupBy("dday", "main_category", "item_id")
        .agg(sum_money("gmv_usd").alias("gmv_usd"), total("quantity").alias("quantity"))
    )
    sort_order = [desc("gmv_usd"), asc("item_id")]
    return top_n_per_group(
        item_sales, ["dday", "main_category"], sort_order, places
    ).select("dday", "main_category", "place", "item_id", "gmv_usd", "quantity")


def dday_hourly_pace(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Return hourly and cumulative sales per main category for all 24 hours of each D-day."""
    tables = Tables(spark, data_dir)
    variant_sales = (
        _get_dday_lines(tables, Calendar(tables).ddays())
        .groupBy("dday", business_hour().alias("hour"), *VARIANT_KEY)
        .agg(*line_count_and_gmv_aggs())
    )
    hourly_sales = (
        variant_sales.join(
            get_variant_categories(tables, catalogue_day), VARIANT_KEY, "left"
        )
        .groupBy("dday", "main_category", "hour")
        .agg(*line_count_and_gmv_rollup_aggs())
    )
    # Exploding each row across all 24 hours fills hours without sales and yields running totals.
    sale_hour = col("hour")
    report_hour = col("business_hour")
    running_gmv = sum_money("gmv_usd", sale_hour <= report_hour)
    return (
        hourly_sales.withColumn("business_hour", explode(sequence(lit(0), lit(23))))
        .groupBy("dday", "main_category", "business_hour")
        .agg(
            total("lines", sale_hour == report_hour).alias("lines"),
            sum_money("gmv_usd", sale_hour == report_hour).alias("gmv_usd"),
            running_gmv.alias("running_gmv_usd"),
            safe_divide(running_gmv, sum_money("gmv_usd")).alias("running_share"),
        )
    )


def shop_campaign_trend(
    spark: SparkSession, data_dir: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Return each shop's retention status and GMV growth across consecutive D-days.

    A shop is 'new' on its first D-day, 'kept' if it also sold on the previous one, 'lapsed' if it
    sold on the previous one but not the current one, and 'returned' if it sells again after a gap.
    """
    tables = Tables(spark, data_dir)
    ddays = [day for day in Calendar(tables).ddays() if day < today]
    sales = (
        _get_dday_lines(tables, ddays)
        .groupBy("shop_id", "dday")
        .agg(*line_count_and_gmv_aggs())
    )
    is_first_dday = (
        row_number().over(Window.partitionBy("shop_id").orderBy("dday")) == 1
    )
    status = first_matching_label(
        {"lapsed": isnull("after"), "kept": isnotnull("before"), "new": is_first_dday},
        otherwise="returned",
    )
    return (
        get_state_transitions(sales, ["shop_id"], "dday", ddays, ["gmv_usd"])
        .select(
            "shop_id",
            "dday",
            status.alias("status"),
            zero_if_null("after.gmv_usd").alias("gmv_usd"),
            zero_if_null("before.gmv_usd").alias("previous_gmv_usd"),
        )
        .withColumn("growth", ratio_to_positive_base("gmv_usd", "previous_gmv_usd"))
    )


def special_day_uplift(
    spark: SparkSession, data_dir: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Return each shop's special-day GMV as a multiple of its baseline daily average.

    The baseline is the preceding 14 days, excluding the shop's other special days.
    """
    tables = Tables(spark, data_dir)
    sales = tables["order_item_fact"].select(
        "shop_id", business_day().alias("day"), "gmv_usd"
    )
    special_day_flags = special_days(tables).selectExpr(
        "shop_id", "special_day AS day", "true AS mark"
    )
    shop_days = (
        sales.unionByName(special_day_flags, allowMissingColumns=True)
        .groupBy("shop_id", "day")
        .agg(sum_money("gmv_usd").alias("usd"), (count("mark") > 0).alias("is_special"))
    )
    shop_window = Window.partitionBy("shop_id").orderBy(unix_date("day"))
    baseline_window = shop_window.rangeBetween(-SPECIAL_DAY_BASELINE_DAYS, -1)
    base_days = SPECIAL_DAY_BASELINE_DAYS - count_if("is_special").over(baseline_window)
    base_usd = F.sum(null_unless("usd", ~col("is_special"))).over(baseline_window)
    return (
        shop_days.withColumns(
            {
                "base_days": base_days.cast("int"),
                "base_usd": zero_if_null(base_usd).cast(MONEY_SUM),
            }
        )
        .filter(col("is_special") & (col("day") < date_literal(today)))
        .selectExpr(
            "shop_id",
            "day AS special_day",
            "usd AS special_usd",
            "base_days",
            "base_usd",
        )
        .withColumn(
            "uplift",
            ratio_to_positive_base(col("special_usd") * col("base_days"), "base_usd"),
        )
    )
