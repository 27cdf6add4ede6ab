"""Assortment analysis: sales concentration by variant and ramp-up of new variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    trunc,
)

from saleday import defaults
from saleday.functions.clock import business_day, day_start_epoch
from saleday.functions.logic import first_matching_label
from saleday.functions.measures import (
    line_count_and_gmv_aggs,
    sum_money,
    safe_divide,
    line_count_and_gmv_rollup_aggs,
)
from saleday.operators.ordered import running_total
from saleday.operators.snapshots import filter_snapshot_days
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables

# A variant is in a class if higher-ranked variants account for less than this percentage of GMV.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}

FIRST_LAUNCH_DAY = date(2024, 8, 1)


def variant_sales_concentration(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Assign ABC classes by cumulative GMV share, separating top variants from the long tail.

    Variants without positive GMV are excluded. Ties are broken by ascending IDs.
    """
    sales = (
        Tables(spark, data_dir)["order_item_fact"]
        .groupBy(*VARIANT_KEY)
        .agg(sum_money("gmv_usd").alias("gmv_usd"))
        .filter("gmv_usd > 0")
    )
    ranked = running_total(sales, [desc("gmv_usd"), *map(asc, VARIANT_KEY)], "gmv_usd")
    preceding_gmv = col("running_total") - col("gmv_usd")
    class_conditions = {
        name: preceding_gmv * 100 < col("grand_total") * threshold
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked.select(
        *sales.columns,
        "place",
        safe_divide("running_total", "grand_total").alias("running_share"),
        first_matching_label(class_conditions, otherwise="C").alias("abc_class"),
    )


def new_variant_ramp(
    spark: SparkSession,
    data_dir: Source,
    catalogue_day: date = defaults.CATALOGUE_DAY,
    launched_from: date = FIRST_LAUNCH_DAY,
) -> DataFrame:
    """Return the weekly sales ramp-up of new variants by launch-week cohort.

    `cohort_variants` includes variants with no sales. Orders dated before the launch are ignored.
    """
    tables = Tables(spark, data_dir)
    launches = (
        filter_snapshot_days(tables["model_dim"], catalogue_day)
        .filter(col("model_create_timestamp") >= day_start_epoch(launched_from))
        .select(
            *VARIANT_KEY, business_day("model_create_timestamp").alias("launch_day")
        )
        .withColumn("launch_week", trunc("launch_day", "week"))
    )
    cohorts = launches.groupBy("launch_week").agg(count("*").alias("cohort_variants"))
    age_weeks = floor(datediff("business_day", "launch_day") / 7).cast("int")
    return (
        tables["order_item_fact"]
        .filter(col("create_timestamp") >= day_start_epoch(launched_from))
        .groupBy(*VARIANT_KEY, business_day().alias("business_day"))
        .agg(*line_count_and_gmv_aggs())
        .join(launches, VARIANT_KEY)
        .filter("business_day >= launch_day")
        .groupBy("launch_week", age_weeks.alias("age_weeks"))
        .agg(
            count_distinct(*VARIANT_KEY).alias("selling_variants"),
            *line_count_and_gmv_rollup_aggs(),
        )
        .join(cohorts, "launch_week")
        .select(
            "launch_week",
            "age_weeks",
            "cohort_variants",
            "selling_variants",
            "lines",
            "gmv_usd",
        )
    )
