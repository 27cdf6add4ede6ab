"""Approximate price quantiles and best sellers, each in one pass with bounded memory per group."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    get,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    split,
    xxhash64,
)

from saleday import defaults
from saleday.functions.clock import business_day
from saleday.functions.logic import flag
from saleday.functions.measures import MONEY
from saleday.functions.orders import has_price, is_flash_sale
from saleday.plans.report.catalogue import get_variant_categories
from saleday.sources.schemas import VARIANT_KEY
from saleday.sources.tables import Source, Tables

PERCENTILES = (10, 50, 90, 99)

# A KLL sketch of this size takes about 100 KB and has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000

# Category and day have low cardinality, so each group is first pre-aggregated in this many buckets.
_MERGE_BUCKETS = 64

# Smallest price increment. Storing prices as integer ticks keeps them exact inside a sketch.
_TICK = Decimal("0.0001")

# With this many counters, the frequent-items error is at most 0.043% of a day's lines. A 0.15%
# threshold therefore returns every variant above 0.2% and none below 0.1%, so fewer than 1000.
_SKETCH_COUNTERS = 6000
_BEST_SELLER_SHARE = 0.0015
_MAX_BEST_SELLERS = 1000


def approx_price_quantiles(
    spark: SparkSession, data_dir: Source, catalogue_day: date = defaults.CATALOGUE_DAY
) -> DataFrame:
    """Estimate flash and regular price percentiles per main category, for benchmarking offers.

    The 10th, 50th, 90th and 99th percentiles are observed prices, within about 0.1% rank error.
    """
    tables = Tables(spark, data_dir)
    lines = tables["order_item_fact"].filter(has_price())
    price_ticks = (col("item_price_pp") * int(1 / _TICK)).cast("bigint")
    probabilities = lit([percentile / 100 for percentile in PERCENTILES])
    quantiles = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch"), probabilities
    )
    percentile_cols = {
        f"p{percentile}": (get("quantiles", index) * lit(_TICK)).cast(MONEY)
        for index, percentile in enumerate(PERCENTILES)
    }
    variant_sketches = lines.groupBy(
        *VARIANT_KEY, flag(is_flash_sale()).alias("is_flash")
    ).agg(
        count("*").alias("lines"),
        kll_sketch_agg_bigint(price_ticks, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    return (
        variant_sketches.join(
            get_variant_categories(tables, catalogue_day), VARIANT_KEY, "left"
        )
        .groupBy(
            "main_category", "is_flash", pmod(xxhash64(*VARIANT_KEY), _MERGE_BUCKETS)
        )
        .agg(
            F.sum("lines").alias("lines"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
        .groupBy("main_category", "is_flash")
        .agg(F.sum("lines").alias("lines"), quantiles.alias("quantiles"))
        .withColumns(percentile_cols)
        .drop("quantiles")
    )


def approx_best_sellers(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Return variants with more than about 0.15% of a day's order lines, with estimated counts."""
    num_counters = lit(_SKETCH_COUNTERS)
    sketch = call_function(
        "approx_top_k_accumulate", concat_ws(":", *VARIANT_KEY), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(_MAX_BEST_SELLERS)
    )
    key_parts = split("item", ":").cast("array<bigint>")
    return (
        Tables(spark, data_dir)["order_item_fact"]
        .withColumn("slice", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(business_day().alias("business_day"), "slice")
        .agg(count("*").alias("lines"), sketch.alias("sketch"))
        .groupBy("business_day")
        .agg(F.sum("lines").alias("day_lines"), frequent_items.alias("frequent"))
        .select("business_day", "day_lines", inline("frequent"))
        .filter(col("count") >= col("day_lines") * _BEST_SELLER_SHARE)
        .select(
            "business_day",
            *[key_parts[index].alias(name) for index, name in enumerate(VARIANT_KEY)],
            "day_lines",
            col("count").alias("approx_lines"),
        )
    )
